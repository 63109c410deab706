"""Data quality reports for bar issues that would otherwise silently affect the indicators."""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, max_by, struct

from candlemill.functions.numbers import relative_change
from candlemill.functions.times import (
    HOUR,
    as_utc,
    hours_since_epoch,
    is_whole_hour,
    micros_between,
)
from candlemill.functions.validity import filter_valid_rows, bar_rules
from candlemill.operators.keyed import KeyedFrame
from candlemill.operators.series import RunningAggregate, Series
from candlemill.schemas import BAR_KEY, OHLCV
from candlemill.sources.candles import candles_by_symbol, is_closed


def has_conflicting_values() -> Column:
    """Return an aggregate that is true if the bars in a group differ in any OHLCV column."""
    return reduce(operator.or_, (F.min(name) != F.max(name) for name in OHLCV))


def build_load_report(history: DataFrame, run_time: datetime) -> DataFrame:
    """Count invalid, superseded and late-arriving rows and anomalous bars per symbol."""
    low = col("low_price")
    high = col("high_price")
    is_consistent = col("open_price").between(low, high) & col("close_price").between(
        low, high
    )
    metrics = {
        "replaced_rows": F.sum(col("loads") - 1),
        "bar_count": count("*"),
        "late_rows": F.sum("late_loads"),
        "revised_bars": count_if("is_revised"),
        "inconsistent_bars": count_if(~col("is_consistent")),
        "off_hour_bars": count_if(~is_whole_hour("ts")),
        "future_bars": count_if(col("ts") >= lit(as_utc(run_time))),
    }

    def summarize(loads: DataFrame) -> DataFrame:
        bars = loads.groupBy(*BAR_KEY).agg(
            count("*").alias("loads"),
            count_if(col("ts") < col("reached")).alias("late_loads"),
            has_conflicting_values().alias("is_revised"),
            max_by(is_consistent, "load_id").alias("is_consistent"),
        )
        return bars.groupBy("symbol").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )

    valid_loads = KeyedFrame.of(history).like(filter_valid_rows(history, bar_rules()))
    ordered_loads = Series.of(valid_loads, ["load_id"]).running(
        RunningAggregate("reached", col("ts"), "max")
    )
    invalid_count = col("raw_rows") - col("replaced_rows") - col("bar_count")
    return (
        history.groupBy("symbol")
        .agg(count("*").alias("raw_rows"))
        .join(ordered_loads.keyed().transform(summarize).rows(), "symbol", "left")
        .fillna(0)
        .select("symbol", "raw_rows", invalid_count.alias("invalid_rows"), *metrics)
    )


def find_gaps(stitched: Series) -> DataFrame:
    """Find pairs of consecutive stitched bars that are more than an hour apart."""
    bar = struct("ts", "close_price", "origin")
    pairs = stitched.windowed(lambda w: {"before": lag(bar).over(w)}, before=1).rows()
    elapsed_hours = hours_since_epoch("ts") - hours_since_epoch("before.ts")
    return pairs.where(micros_between("before.ts", "ts") > HOUR).select(
        "symbol",
        col("before.ts").alias("before_ts"),
        col("ts").alias("after_ts"),
        (elapsed_hours - is_whole_hour("ts").cast("int")).alias("missing_hours"),
        (col("before.origin") != col("origin")).alias("at_seam"),
        relative_change("open_price", "before.close_price").alias("price_jump"),
    )


def candle_revisions(payloads: DataFrame) -> DataFrame:
    """Find candles whose OHLCV values differ from the previously fetched version."""
    order = ["ts", "fetched_at", "fetch_id"]
    candle_versions = candles_by_symbol(payloads)
    candle = struct("ts", "fetch_id", is_closed().alias("is_closed"), *OHLCV)
    pairs = (
        Series.of(candle_versions.latest(order, "candle_no"), order)
        .windowed(lambda w: {"old": lag(candle).over(w)}, before=1)
        .rows()
    )
    has_changed = reduce(
        operator.or_, (col(name) != col("old")[name] for name in OHLCV)
    )
    return pairs.where((col("old.ts") == col("ts")) & has_changed).select(
        *BAR_KEY,
        "fetch_id",
        col("old.fetch_id").alias("previous_fetch_id"),
        col("old.is_closed").alias("was_closed"),
        col("old.close_price").alias("old_close"),
        col("close_price").alias("new_close"),
        col("old.volume").alias("old_volume"),
        col("volume").alias("new_volume"),
    )
