"""Hourly candle aggregation and feed quality checks for tick data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    max_by,
    min_by,
    percentile_approx,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    when,
    xxhash64,
)

from candlemill.functions.numbers import relative_change
from candlemill.functions.times import (
    HOUR,
    SECOND,
    floor_hours,
    hours_since_epoch,
    micros_between,
)
from candlemill.functions.validity import filter_valid_rows, tick_rules
from candlemill.operators.keyed import KeyedFrame
from candlemill.operators.series import Series
from candlemill.schemas import OHLCV

TICK_COLUMNS = ("symbol", "ts", "tick_id", "price", "quantity")
TICK_ORDER = ("ts", "tick_id")
CANDLE_COLUMNS = ("symbol", "ts", *OHLCV, "tick_count")

# Allowed lateness for a trade to be included in its candle.
MAX_DELAY_SECONDS = 7200

# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def deduplicate_ticks(
    ticks: DataFrame,
    key: Sequence[str] = ("symbol",),
    columns: Sequence[str] = TICK_COLUMNS,
) -> KeyedFrame:
    """Drop invalid and duplicate ticks. ``key`` may include ``hour``, the truncated timestamp."""
    valid_ticks = filter_valid_rows(ticks, tick_rules()).withColumn(
        "hour", floor_hours("ts")
    )
    return KeyedFrame.of(
        valid_ticks.select(*dict.fromkeys([*key, *columns])), key
    ).latest(TICK_ORDER)


def build_tick_series(ticks: DataFrame) -> Series:
    """Return each symbol's valid, deduplicated ticks in trade order."""
    return Series.of(deduplicate_ticks(ticks), TICK_ORDER)


def candle_aggregates() -> list[Column]:
    """Return the aggregate expressions that build a candle from deduplicated ticks."""
    sort_key = struct(*TICK_ORDER)
    return [
        min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", sort_key).alias("close_price"),
        F.sum("quantity").alias("volume"),
        count("*").alias("tick_count"),
    ]


def build_hourly_candles(ticks: DataFrame) -> DataFrame:
    """Build one candle for each symbol and UTC hour that has trades."""
    return deduplicate_ticks(ticks, ["symbol", "hour"]).transform(_candles).rows()


def build_hourly_candle_series(ticks: DataFrame) -> Series:
    """Return the rows of :func:`build_hourly_candles` as ordered series, using a single shuffle."""
    return Series.of(deduplicate_ticks(ticks).transform(_candles))


def reconcile(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each hour's ticks with the matching bar on price range, close and volume."""
    price = col("price")
    is_out_of_range = (price < col("low_price")) | (price > col("high_price"))
    last_price = max_by("price", struct(*TICK_ORDER))

    def compare(df: DataFrame) -> DataFrame:
        return df.groupBy("symbol", "hour").agg(
            count("*").alias("tick_count"),
            F.max("close_price").isNotNull().alias("has_bar"),
            F.sum(is_out_of_range.cast("int")).alias("ticks_outside"),
            relative_change(last_price, F.max("close_price")).alias("close_gap"),
            try_divide(F.sum("quantity"), F.max("volume")).alias("volume_share"),
        )

    hourly_bars = bars.select("symbol", col("ts").alias("hour"), *OHLCV)
    joined = deduplicate_ticks(ticks, ["symbol", "hour"]).join(hourly_bars, "left")
    return joined.transform(compare).rows().withColumnRenamed("hour", "ts")


def profile_arrival_delays(ticks: DataFrame) -> DataFrame:
    """Summarize arrival delays in seconds per symbol; the three quantiles are approximate."""
    delay = micros_between("ts", "received_at") / SECOND
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(delay, [pct / 100 for pct in percentiles])

    def summarize(df: DataFrame) -> DataFrame:
        return df.groupBy("symbol").agg(
            count("*").alias("tick_count"),
            count_if(delay > MAX_DELAY_SECONDS).alias("too_late_count"),
            *(quantiles[i].alias(f"p{pct}_delay") for i, pct in enumerate(percentiles)),
            F.max(delay).alias("max_delay"),
        )

    return (
        deduplicate_ticks(ticks, columns=[*TICK_ORDER, "received_at"])
        .transform(summarize)
        .rows()
    )


def estimate_feed_coverage(ticks: DataFrame) -> DataFrame:
    """Estimate distinct trades and symbols per hour, and distinct symbols over a rolling 24 hours.

    Only the HyperLogLog sketches are shuffled. Each hourly symbol sketch is then merged into the
    24 rolling windows that contain it.
    """
    hourly_stats = (
        filter_valid_rows(ticks, tick_rules())
        .groupBy(hours_since_epoch("ts").alias("hour"))
        .agg(
            count("*").alias("rows"),
            _estimate_distinct_count(hll_sketch_agg("tick_id", _SKETCH_BITS)).alias(
                "trades"
            ),
            # Hash first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
        )
    )

    def get_current_hour_value(value: Column) -> Column:
        return F.max(when(col("age") == 0, value))

    return (
        hourly_stats.withColumn("age", explode(sequence(lit(0), lit(23))))
        .groupBy(
            timestamp_micros((col("hour") + col("age")) * HOUR).alias("hour_start")
        )
        .agg(
            get_current_hour_value(col("rows")).alias("delivered_rows"),
            get_current_hour_value(col("trades")).alias("trade_estimate"),
            get_current_hour_value(_estimate_distinct_count("symbols")).alias(
                "symbol_estimate"
            ),
            _estimate_distinct_count(hll_union_agg("symbols")).alias(
                "symbol_estimate_24h"
            ),
        )
        .where(col("delivered_rows").isNotNull())
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's cardinality. The self-union makes the result independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _candles(ticks: DataFrame) -> DataFrame:
    with_hour = (
        ticks.withColumn("hour", floor_hours("ts"))
        if "hour" not in ticks.columns
        else ticks
    )
    return (
        with_hour.groupBy("symbol", "hour")
        .agg(*candle_aggregates())
        .toDF(*CANDLE_COLUMNS)
    )
