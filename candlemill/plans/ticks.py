"""Jobs that process the tick feed (individual trades)."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import ticks
from candlemill.operators.features import EMA_SPANS, get_latest_with_indicators
from candlemill.operators.indicators import (
    add_indicators,
    atr,
    ema,
    fibonacci,
    obv,
    rate_of_change,
)
from candlemill.operators.stitch import stitch
from candlemill.schemas import BAR_KEY
from candlemill.sources.inputs import read_input


def hourly_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate raw ticks into hourly OHLCV candles."""
    return ticks.build_hourly_candles(read_input(spark, input_dir, "ticks"))


def tick_market_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each market's latest return, volatility and Fibonacci distance from raw ticks."""
    candles = ticks.build_hourly_candle_series(read_input(spark, input_dir, "ticks"))
    return get_latest_with_indicators(
        candles, rate_of_change("return_1h"), atr(), fibonacci()
    ).select(
        *BAR_KEY,
        "bar_count",
        "close_price",
        "return_1h",
        "atr_pct",
        "dist_to_golden_pocket"
    )


def tick_level_indicators(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the EMAs and on-balance volume for each tick."""
    series = ticks.build_tick_series(read_input(spark, input_dir, "ticks"))
    emas = (ema(span, "price") for span in EMA_SPANS)
    indicators_df = add_indicators(series, *emas, obv("price", "quantity")).rows()
    return indicators_df.select(
        "tick_id", *BAR_KEY, "ema_9", "ema_21", "ema_200", "obv"
    )


def tick_bar_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the tick feed against the stitched candles for each hour."""
    history = read_input(spark, input_dir, "bar_history")
    bars = stitch(history, read_input(spark, input_dir, "candle_payloads"))
    return ticks.reconcile(read_input(spark, input_dir, "ticks"), bars.rows())


def approx_tick_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile tick arrival delays per market to help choose the candle watermark."""
    return ticks.profile_arrival_delays(read_input(spark, input_dir, "ticks"))


def approx_feed_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate hourly market and tick counts to detect feed outages."""
    return ticks.estimate_feed_coverage(read_input(spark, input_dir, "ticks"))
