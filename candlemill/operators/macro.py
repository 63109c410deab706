"""Compute macro series returns and join them to market bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from candlemill.execution import broadcast_if_small, checkpoint
from candlemill.functions.numbers import clamp
from candlemill.functions.times import hours_since_epoch
from candlemill.operators.indicators import (
    Indicator,
    add_indicators,
    forward_fill,
    rate_of_change,
)
from candlemill.operators.keyed import KeyedFrame
from candlemill.operators.series import Series
from candlemill.sources.quotes import MACRO_SERIES


def compute_quote_returns(quotes: DataFrame) -> DataFrame:
    """Compute each quote's ``quote_return`` and ``next_ts``, dropping each ticker's first quote."""
    series = Series.of(
        KeyedFrame.of(quotes.select("ticker", "ts", "close_price"), ["ticker"])
    )
    next_ts = Indicator(windows=lambda w: {"next_ts": lead("ts").over(w)}, after=1)
    returns = add_indicators(series, rate_of_change("quote_return"), next_ts).rows()
    return returns.select("ticker", "ts", "next_ts", "quote_return").dropna(
        subset="quote_return"
    )


def pivot_returns_by_time(quotes: DataFrame) -> DataFrame:
    """Pivot returns to one row per timestamp and a ``<prefix>_quoted`` column per macro series."""
    returns = (
        F.max(when(col("ticker") == ticker, col("quote_return"))).alias(
            f"{prefix}_quoted"
        )
        for ticker, prefix in MACRO_SERIES.items()
    )
    return broadcast_if_small(compute_quote_returns(quotes).groupBy("ts").agg(*returns))


def join_exact(bars: Series, macro: DataFrame) -> Series:
    """Left-join :func:`pivot_returns_by_time` on exact timestamp; unmatched quotes are dropped."""
    return bars.transform(lambda rows: rows.join(macro, "ts", "left"))


def forward_filled_returns() -> list[Indicator]:
    """Build ``<prefix>_return`` indicators, forward-filled over closed hours and initially 0."""
    return [
        forward_fill(f"{name}_return", f"{name}_quoted")
        for name in MACRO_SERIES.values()
    ]


def join_as_of(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the timestamp and return of each series' latest quote at or before each bar.

    Each quote is exploded into every hourly bucket in which it is the latest, turning the range
    join into an equi-join on the hour. Bars after the last quote use that quote's bucket.
    """
    returns = checkpoint(compute_quote_returns(quotes))
    last_hour = lit(returns.agg(F.max(hours_since_epoch("ts"))).first()[0]).cast("long")
    hours = sequence(
        hours_since_epoch("ts"), coalesce(hours_since_epoch("next_ts"), last_hour)
    )
    for ticker, prefix in MACRO_SERIES.items():
        ts_column = f"{prefix}_ts"
        return_column = f"{prefix}_return"
        quotes_by_hour = returns.where(col("ticker") == ticker).select(
            explode(hours).alias("_hour"),
            col("ts").alias(ts_column),
            col("next_ts").alias("_until"),
            col("quote_return").alias(return_column),
        )
        is_latest = (
            (least(hours_since_epoch("ts"), last_hour) == col("_hour"))
            & (col(ts_column) <= col("ts"))
            & (col("_until").isNull() | (col("ts") < col("_until")))
        )
        joined = bars.join(broadcast_if_small(quotes_by_hour), is_latest, "left")
        bars = joined.drop("_hour", "_until").fillna(0.0, return_column)
    return bars


def compute_macro_correlations(bars: Series, macro: DataFrame) -> DataFrame:
    """Count and correlate bar and macro returns with equal timestamps, per symbol and ticker."""
    returns = add_indicators(join_exact(bars, macro), rate_of_change("bar_return"))

    def summarize(ticker: str, prefix: str) -> Column:
        is_pair = col("bar_return").isNotNull() & col(f"{prefix}_quoted").isNotNull()
        x, y = (when(is_pair, col(name)) for name in ("bar_return", f"{prefix}_quoted"))
        pair_count = count(x)
        pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        is_defined = (pair_count >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return struct(
            lit(ticker).alias("ticker"),
            pair_count.alias("pair_count"),
            (pair_count / count("*")).alias("match_share"),
            when(is_defined, clamp(pearson, -1.0, 1.0)).alias("correlation"),
        )

    summaries = array(*(summarize(*series) for series in MACRO_SERIES.items())).alias(
        "summaries"
    )
    per_symbol = returns.keyed().transform(
        lambda rows: rows.groupBy("symbol").agg(summaries)
    )
    return per_symbol.rows().select("symbol", inline("summaries"))
