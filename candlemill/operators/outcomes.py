"""Trade signal outcomes: exits, pullback fills, open exposure and win rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from candlemill.execution import checkpoint
from candlemill.functions.decisions import is_long, probability_bin
from candlemill.functions.numbers import nearly_equal
from candlemill.functions.validity import filter_valid_rows, tick_rules
from candlemill.operators.first_touch import first_touch
from candlemill.operators.keyed import KeyedFrame
from candlemill.operators.series import RunningAggregate, Series
from candlemill.operators.ticks import build_tick_series
from candlemill.rules import TradingRules
from candlemill.schemas import BAR_KEY, POSITION

_TRADE_COLUMNS = (
    *BAR_KEY,
    POSITION,
    "prediction",
    "confidence",
    "win_prob",
    "take_profit",
    "stop_loss",
)


def settle_on_bars(trades: DataFrame, bars: Series) -> DataFrame:
    """Add each trade's ``outcome`` and exit from the first later bar to hit its stop or target.

    A bar that hits both levels counts as a stop, since the intrabar order is unknown.
    """
    touches = first_touch(bars, _build_probes(trades, "ts"), "high_price", "low_price")
    outcome = _outcome(col("touch.high_price"), col("touch.low_price"))
    exit_price = when(outcome == "stop", col("stop_loss")).when(
        outcome == "target", col("take_profit")
    )
    return touches.select(
        *_TRADE_COLUMNS,
        outcome.alias("outcome"),
        col("touch.ts").alias("exit_ts"),
        exit_price.alias("exit_price"),
        (col("touch")[POSITION] - col(POSITION)).alias("bars_held"),
    ).drop(POSITION)


def settle_on_ticks(trades: KeyedFrame, ticks: DataFrame) -> DataFrame:
    """Settle each trade on the first tick after its ``run_ts`` that hits its stop or target.

    Trades signalled before their symbol's tick feed starts are excluded.
    """
    valid_ticks = filter_valid_rows(ticks, tick_rules())
    feed_starts = valid_ticks.groupBy("symbol").agg(F.min("ts").alias("feed_start"))
    covered_trades = (
        trades.join(feed_starts).rows().where(col("feed_start") <= col("run_ts"))
    )
    prices = build_tick_series(ticks).keep("price")
    return first_touch(
        prices, _build_probes(covered_trades, "run_ts"), "price", "price"
    ).select(
        *BAR_KEY,
        "prediction",
        _outcome(col("touch.price"), col("touch.price")).alias("outcome"),
        col("touch.tick_id").alias("exit_tick_id"),
        col("touch.ts").alias("exit_ts"),
        col("touch.price").alias("exit_price"),
    )


def pullback_fills(
    trades: DataFrame, bars: Series, horizon: int = TradingRules.horizon
) -> DataFrame:
    """Check whether each trade's pullback entry is filled within the next ``horizon`` bars."""
    signal_columns = [*BAR_KEY, "prediction", "entry_price"]
    fill_candidates = (
        trades.dropna(subset="entry_price")
        .withColumn("waited", explode(sequence(lit(1), lit(horizon))))
        .select(
            *signal_columns, "waited", (col(POSITION) + col("waited")).alias(POSITION)
        )
    )
    bar_prices = bars.rows().select(
        "symbol", POSITION, col("ts").alias("bar_ts"), "high_price", "low_price"
    )
    entry = col("entry_price")
    best_price = when(is_long(), col("low_price")).otherwise(col("high_price"))
    is_filled = nearly_equal(best_price, entry, 1e-9) | (
        (best_price < entry) == is_long()
    )
    fill_state = (
        when(bool_or(is_filled), "filled")
        .when(count("bar_ts") == horizon, "missed")
        .otherwise("pending")
    )
    return (
        fill_candidates.join(bar_prices, ["symbol", POSITION], "left")
        .groupBy(*signal_columns)
        .agg(
            fill_state.alias("fill_state"),
            F.min(when(is_filled, col("bar_ts"))).alias("fill_ts"),
            F.min(when(is_filled, col("waited"))).alias("bars_waited"),
        )
    )


def open_exposure(positions: DataFrame) -> DataFrame:
    """Count open positions and symbols after each timestamp at which a position opens or closes."""

    def build_event(ts_column: str, opened: int) -> Column:
        counts = lit(opened).alias("opened"), lit(1 - opened).alias("closed")
        return struct(col(ts_column).alias("ts"), *counts)

    position_changes = (
        positions.select(
            "symbol", inline(array(build_event("ts", 1), build_event("exit_ts", 0)))
        )
        .dropna(subset="ts")
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("opened").alias("opened_count"), F.sum("closed").alias("closed_count")
        )
    )
    net_change = col("opened_count") - col("closed_count")
    open_count = col("held")
    open_symbol_change = (open_count > 0).cast("int") - (
        open_count - net_change > 0
    ).cast("int")
    timeline = (
        Series.of(checkpoint(position_changes))
        .running(RunningAggregate("held", net_change, "sum"))
        .rows()
        .groupBy(lit("all").alias("book"), "ts")
        .agg(
            F.sum("opened_count").alias("opened_count"),
            F.sum("closed_count").alias("closed_count"),
            F.sum(open_symbol_change).alias("new_symbols"),
        )
    )
    running_totals = Series.of(KeyedFrame.of(checkpoint(timeline), ["book"])).running(
        RunningAggregate("open_positions", net_change, "sum"),
        RunningAggregate("open_symbols", col("new_symbols"), "sum"),
    )
    return running_totals.rows().select(
        "ts",
        "opened_count",
        "closed_count",
        "open_positions",
        "open_symbols",
        (col("open_positions") * TradingRules.trade_size).alias("nominal_exposure"),
    )


def compute_win_rates(outcomes: DataFrame) -> DataFrame:
    """Compute predicted and actual win rates per direction and 5% confidence bin."""
    is_closed = col("outcome") != "open"
    closed_count = count_if(is_closed)
    win_count = count_if(col("outcome") == "target")
    return outcomes.groupBy(
        "prediction", probability_bin("confidence").alias("band")
    ).agg(
        count("*").alias("signal_count"),
        closed_count.alias("closed_count"),
        win_count.alias("win_count"),
        avg(when(is_closed, col("win_prob"))).alias("claimed_win_rate"),
        try_divide(win_count, closed_count).alias("actual_win_rate"),
        avg("bars_held").alias("mean_bars_held"),
    )


def _build_probes(trades: DataFrame, start_ts_column: str) -> DataFrame:
    return trades.select(
        *_TRADE_COLUMNS,
        col(start_ts_column).alias("after"),
        greatest("take_profit", "stop_loss").alias("upper"),
        least("take_profit", "stop_loss").alias("lower"),
    )


def _outcome(high: Column, low: Column) -> Column:
    stop_loss = col("stop_loss")
    is_stopped = when(is_long(), low <= stop_loss).otherwise(high >= stop_loss)
    return when(is_stopped, "stop").when(~is_stopped, "target").otherwise("open")
