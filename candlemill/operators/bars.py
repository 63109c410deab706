"""Cleaning, merging and resampling of stored price bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from candlemill.functions.times import floor_hours, is_whole_hour
from candlemill.functions.validity import filter_valid_rows, bar_rules
from candlemill.operators.keyed import KeyedFrame, get_latest_per_key, get_top_n_per_key
from candlemill.operators.series import Series
from candlemill.schemas import BAR_KEY, OHLCV

# The number of candles in one live fetch.
FETCH_SIZE = 200


def valid_loads(history: DataFrame, values: Sequence[str] = OHLCV) -> DataFrame:
    """Return the valid history rows, projected to the bar key, ``values`` and ``load_id``."""
    return filter_valid_rows(history, bar_rules()).select(*BAR_KEY, *values, "load_id")


def clean_bars(history: DataFrame, values: Sequence[str] = OHLCV) -> DataFrame:
    """Deduplicate bars by symbol and timestamp, keeping the latest valid load.

    Validation runs first so that an invalid reload can't replace a valid bar.
    """
    return get_latest_per_key(valid_loads(history, values), BAR_KEY, "load_id").drop(
        "load_id"
    )


def build_bar_series(history: DataFrame, values: Sequence[str] = OHLCV) -> Series:
    """Clean bars as :func:`clean_bars` does and order them into series, in a single shuffle."""
    loads = KeyedFrame.of(history).like(valid_loads(history, values))
    return Series.of(
        loads.latest(["ts"], "load_id").transform(lambda df: df.drop("load_id"))
    )


def get_latest_bars(bars: DataFrame, count: int = FETCH_SIZE) -> DataFrame:
    """Return the latest ``count`` bars per symbol; ``recency`` is 1 for the most recent."""
    return get_top_n_per_key(bars, ["symbol"], [desc("ts")], count, "recency")


def resample_bars(bars: DataFrame, intervals: Sequence[int] = (4, 24)) -> DataFrame:
    """Resample hourly bars to each of ``intervals`` (in hours), aligned to UTC midnight."""
    periods = (
        struct(
            lit(hours).alias("interval_hours"), floor_hours("ts", hours).alias("period")
        )
        for hours in intervals
    )
    return (
        bars.select("*", inline(array(*periods)))
        .groupBy("symbol", "interval_hours", "period")
        .agg(
            min_by("open_price", "ts").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "ts").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bar_count"),
            (count_if(is_whole_hour("ts")) == col("interval_hours")).alias(
                "is_complete"
            ),
        )
        .withColumnRenamed("period", "ts")
    )


def classify_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each incoming bar with a ``change_kind``: ``inserted``, ``updated`` or ``same``."""
    existing = stored.select(*BAR_KEY, struct(*OHLCV).alias("before"))
    change_kind = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == struct(*OHLCV), "same")
        .otherwise("updated")
    )
    joined = incoming.join(existing, list(BAR_KEY), "left")
    return joined.select(*BAR_KEY, *OHLCV, change_kind.alias("change_kind"))
