"""Technical indicators over a :class:`Series` of bars or trades.

Each factory function defines one indicator, and :func:`add_indicators` computes any combination
with one sort and at most one pass through Arrow. Periods count rows, not hours, so they span time
gaps. Values are null during an indicator's warm-up period.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    greatest,
    lag,
    lead,
    least,
    lit,
    signum,
    sin,
    try_divide,
    when,
)

from candlemill.functions.numbers import relative_change
from candlemill.functions.times import hour_of_day
from candlemill.operators.series import RunningAggregate, Series, WindowColumns
from candlemill.operators.smoothing import ExponentialAverage, Held, Step, prior
from candlemill.rules import TradingRules
from candlemill.schemas import POSITION

# Flags rows computed by an earlier run and included only as lookback context for the new rows.
IS_CONTEXT = "_is_context"


@dataclass(frozen=True)
class Indicator:
    """The steps of an indicator in execution order; each may depend on earlier ones.

    ``windows`` looks at most ``before`` rows back and ``after`` rows ahead. ``outputs`` reads only
    the current row.
    """

    windows: WindowColumns | None = None
    before: int = 0
    after: int = 0
    running: tuple[RunningAggregate, ...] = ()
    averages: tuple[Step, ...] = ()
    outputs: Mapping[str, Column] = field(default_factory=dict)


def add_indicators(
    series: Series, *indicators: Indicator, resume: bool = False
) -> Series:
    """Add the columns of all ``indicators`` to ``series``.

    With ``resume``, a series may begin with its last :func:`count_context_rows` rows from an
    earlier run, flagged by ``IS_CONTEXT`` and including their :func:`state_columns`. The new rows
    then get the same values as in a full recomputation, and the context rows are dropped.
    """
    windows = [indicator.windows for indicator in indicators if indicator.windows]
    running = list(
        {step.name: step for ind in indicators for step in ind.running}.values()
    )
    averages = list(dict.fromkeys(step for ind in indicators for step in ind.averages))
    if len({average.name for average in averages}) < len(averages):
        raise ValueError(
            "two indicators with different settings would write the same columns"
        )
    outputs = _merged(indicator.outputs for indicator in indicators)
    state_cols = state_columns(*indicators)

    if resume:
        windows.append(
            lambda w: {prior(name): lag(name).over(w) for name in state_cols}
        )
        running = [
            replace(r, value=r.merge(col(prior(r.name)), r.value)) for r in running
        ]
    if windows:
        series = series.windowed(
            lambda w: _merged(build_columns(w) for build_columns in windows),
            before=max(int(resume), *(indicator.before for indicator in indicators)),
            after=max(indicator.after for indicator in indicators),
        )
    if resume:
        series = series.transform(lambda df: _drop_context(df, state_cols))
    if running:
        prior_cols = [prior(step.name) for step in running]
        series = series.running(*running).transform(lambda df: df.drop(*prior_cols))
    if averages:
        series = series.smoothed(*averages)
    return series.transform(lambda df: df.withColumns(outputs)) if outputs else series


def state_columns(*indicators: Indicator) -> list[str]:
    """Return the columns holding the accumulated state that an incremental run resumes from."""
    steps = (step for ind in indicators for step in (*ind.running, *ind.averages))
    return list(dict.fromkeys(step.name for step in steps))


def count_context_rows(*indicators: Indicator) -> int:
    """Return the number of trailing rows that an incremental run needs to resume a series."""
    warmups = [step.ready_at + 1 for ind in indicators for step in ind.averages]
    return max(1, *warmups, *(ind.before for ind in indicators))


def rate_of_change(
    name: str, periods: int = 1, price: str = "close_price"
) -> Indicator:
    """Define the fractional price change over ``periods`` rows."""
    return Indicator(
        windows=lambda w: {name: relative_change(price, lag(price, periods).over(w))},
        before=periods,
    )


def ema(span: int, price: str = "close_price") -> Indicator:
    """Define ``ema_<span>``, seeded with the first price, and the price's relative distance."""
    name = f"ema_{span}"
    return Indicator(
        averages=(ExponentialAverage(name, price, _alpha(span)),),
        outputs={f"dist_ema{span}": try_divide(col(price) - col(name), col(name))},
    )


def next_ema(span: int, price: str) -> Column:
    """Return ``ema_<span>`` updated with one more price, or that price if the EMA is null."""
    average = coalesce(f"ema_{span}", price)
    return average + (col(price) - average) * _alpha(span)


def atr(periods: int = 14) -> Indicator:
    """Define ``true_range``, its simple moving average ``atr_<periods>``, and ATR / close."""
    name = f"atr_{periods}"
    high = col("high_price")
    low = col("low_price")

    def build_window_columns(w: WindowSpec) -> dict[str, Column]:
        prev_close = lag("close_price").over(w)
        true_range = greatest(
            high - low, F.abs(high - prev_close), F.abs(low - prev_close)
        )
        return {"true_range": true_range, name: _rolling(avg(true_range), w, periods)}

    atr_pct = try_divide(name, "close_price")
    return Indicator(build_window_columns, before=periods, outputs={"atr_pct": atr_pct})


def fibonacci(periods: int = 72, ratio: float = 0.618) -> Indicator:
    """Define the swing high and low, their retracement levels, and distance to the nearer level."""
    close = col("close_price")
    high = col("rolling_high")
    low = col("rolling_low")
    retracement = (high - low) * ratio
    levels = {"fib_support": high - retracement, "fib_resistance": low + retracement}
    min_distance = least(*(F.abs(close - level) for level in levels.values()))
    return Indicator(
        windows=lambda w: {
            "rolling_high": _rolling_extreme(F.max("high_price"), greatest, w, periods),
            "rolling_low": _rolling_extreme(F.min("low_price"), least, w, periods),
        },
        before=periods - 1,
        outputs={**levels, "dist_to_golden_pocket": try_divide(min_distance, close)},
    )


def obv(price: str = "close_price", volume: str = "volume") -> Indicator:
    """Define on-balance volume (Granville, 1963): cumulative volume signed by price direction."""
    return Indicator(
        windows=lambda w: {"_direction": signum(col(price) - lag(price).over(w))},
        before=1,
        running=(
            RunningAggregate(
                "obv", coalesce("_direction", lit(1.0)) * col(volume), "sum"
            ),
        ),
    )


def rsi(periods: int = 14) -> Indicator:
    """Define the relative strength index (Wilder, 1978); null until the close has changed.

    An unchanged close decays both averages by the same factor, and thousands in a row would make
    both underflow to zero. Their ratio is therefore taken from the last bar whose close changed.
    """

    def build_window_columns(w: WindowSpec) -> dict[str, Column]:
        change = col("close_price") - lag("close_price").over(w)
        up, down = (greatest(move, lit(0.0)) for move in (change, -change))
        return {"_gain": up, "_loss": down, "_moved": change != 0}

    means = [
        ExponentialAverage(
            f"mean_{side}_{periods}", f"_{side}", 1 / periods, warmup=periods, start=1
        )
        for side in ("gain", "loss")
    ]
    means_at_move = [
        Held(f"{mean.name}_at_move", mean.name, "_moved") for mean in means
    ]
    gain, loss = (col(step.name) for step in means_at_move)
    return Indicator(
        build_window_columns,
        before=1,
        averages=(*means, *means_at_move),
        outputs={
            f"rsi_{periods}": _from_position(
                periods, try_divide(gain, gain + loss) * 100
            )
        },
    )


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Define the MACD line and histogram (Appel); each EMA is seeded with a simple average."""
    price_emas = (
        ExponentialAverage("macd_fast", "close_price", _alpha(fast), warmup=fast),
        ExponentialAverage("macd_slow", "close_price", _alpha(slow), warmup=slow),
    )
    start = max(average.ready_at for average in price_emas)
    signal_ema = ExponentialAverage(
        "macd_signal", ("macd_fast", "macd_slow"), _alpha(signal), signal, start
    )
    macd_line = col("macd_fast") - col("macd_slow")
    return Indicator(
        averages=(*price_emas, signal_ema),
        outputs={
            "macd": _from_position(start, macd_line),
            "macd_histogram": _from_position(
                signal_ema.ready_at, macd_line - col("macd_signal")
            ),
        },
    )


def cyclical_hour_encoding() -> Indicator:
    """Define the UTC hour of day and its sine/cosine encoding, so 23:00 is adjacent to midnight."""
    hour = hour_of_day("ts")
    angle = hour * math.tau / 24
    return Indicator(
        outputs={"hour_of_day": hour, "hour_sin": sin(angle), "hour_cos": cos(angle)}
    )


def forward_fill(name: str, source: str, default: float = 0.0) -> Indicator:
    """Forward-fill ``source`` with no age limit, using ``default`` before the first non-null."""
    return Indicator(
        running=(RunningAggregate(name, col(source), "last"),),
        outputs={name: coalesce(name, lit(default))},
    )


def forward_label(
    horizon: int = TradingRules.horizon, rise_factor: float = TradingRules.rise
) -> Indicator:
    """Define the timestamp and close ``horizon`` bars ahead, and the binary label ``target``.

    The label is 1 if the future close exceeds the current close times ``rise_factor``, else 0.
    Rows with no future bar are also labeled 0, and have a null ``future_close``.
    """
    has_risen = col("future_close") > col("close_price") * rise_factor
    return Indicator(
        windows=lambda w: {
            "future_ts": lead("ts", horizon).over(w),
            "future_close": lead("close_price", horizon).over(w),
        },
        after=horizon,
        outputs={"target": when(has_risen, 1).otherwise(0)},
    )


def latest_row_flag() -> Indicator:
    """Define ``is_newest``, which flags the last row of each series."""
    return Indicator(
        windows=lambda w: {"is_newest": lead("ts").over(w).isNull()}, after=1
    )


def _alpha(span: int) -> float:
    return 2 / (span + 1)


def _from_position(min_position: int, value: Column) -> Column:
    return when(col(POSITION) >= min_position, value)


def _rolling(aggregate: Column, window: WindowSpec, periods: int) -> Column:
    return _from_position(
        periods - 1, aggregate.over(window.rowsBetween(1 - periods, 0))
    )


def _rolling_extreme(
    aggregate: Column,
    merge: Callable[[Column, Column], Column],
    window: WindowSpec,
    periods: int,
) -> Column:
    """Compute a rolling min or max by merging partial aggregates over short frames.

    Spark re-aggregates a sliding frame for every row, so short frames are cheaper.
    """
    frame_size = math.isqrt(periods)
    partial_agg = aggregate.over(window.rowsBetween(1 - frame_size, 0))
    offsets = [*range(0, periods - frame_size, frame_size), periods - frame_size]
    partial_aggs = (lag(partial_agg, offset).over(window) for offset in offsets)
    return _from_position(periods - 1, reduce(merge, partial_aggs))


def _drop_context(df: DataFrame, state_cols: list[str]) -> DataFrame:
    return df.where(~col(IS_CONTEXT)).drop(IS_CONTEXT, *state_cols)


def _merged(mappings: Iterable[Mapping[str, Column]]) -> dict[str, Column]:
    return {name: value for mapping in mappings for name, value in mapping.items()}
