"""Streaming jobs that process all available input files and then stop.

Rerunning a job with the same ``output_dir`` resumes it and processes only new files. To run
continuously, start the classes in :mod:`candlemill.streaming` with a different trigger.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.models.direction import ModelStore
from candlemill.models.settings import BoostingSettings
from candlemill.operators.bars import clean_bars
from candlemill.plans.common import load_bars, load_macro
from candlemill.rules import TradingRules
from candlemill.schemas import SIGNAL_PRICE_COLUMNS
from candlemill.sources.inputs import read_input, stream_input
from candlemill.sources.tables import OutputFolder
from candlemill.streaming.batches import await_queries
from candlemill.streaming.candles import ClosedCandles, StitchedBars
from candlemill.streaming.features import FeatureFeed
from candlemill.streaming.outcomes import ForecastOutcomes
from candlemill.streaming.signals import DecisionLog, RefittedSignals, ScoredSignals
from candlemill.streaming.ticks import HourlyBars, OpenCandles


def stream_hourly_bars(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the tick stream into hourly candles, each emitted once (two-hour watermark)."""
    job = HourlyBars(OutputFolder(spark, output_dir))
    await_queries(job.start(stream_input(spark, input_dir, "ticks")))
    return job.read()


def stream_open_candles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each market's in-progress candle from the tick stream."""
    job = OpenCandles(OutputFolder(spark, output_dir))
    await_queries(job.start(stream_input(spark, input_dir, "ticks")))
    return job.read()


def stream_stitch(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each fetch into a bar table, replacing the bars from its first candle onward."""
    history = read_input(spark, input_dir, "bar_history")
    job = StitchedBars(OutputFolder(spark, output_dir), lambda: clean_bars(history))
    await_queries(job.start(stream_input(spark, input_dir, "candle_payloads")))
    return job.read()


def stream_closed_candles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate overlapping fetches, appending each closed candle to a feed exactly once."""
    job = ClosedCandles(OutputFolder(spark, output_dir))
    await_queries(job.start(stream_input(spark, input_dir, "candle_payloads")))
    return job.read()


def stream_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Compute features incrementally for each new bar, using compact per-market state."""
    job = FeatureFeed(
        OutputFolder(spark, output_dir), load_macro(spark, input_dir, run_time)
    )
    await_queries(job.start_from_loads(stream_input(spark, input_dir, "bar_history")))
    return job.read()


def stream_tick_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Aggregate raw ticks into finalized hourly candles, then compute their features."""
    output = OutputFolder(spark, output_dir)
    feature_feed = FeatureFeed(output, load_macro(spark, input_dir, run_time))
    ticks = stream_input(spark, input_dir, "ticks")
    await_queries(HourlyBars(output).start(ticks, then=feature_feed.apply_bars))
    return feature_feed.read()


def stream_decision_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Derive a decision from each incoming forecast and append it to a durable log exactly once."""
    output = OutputFolder(spark, output_dir)
    job = DecisionLog(
        output, lambda: load_bars(spark, input_dir, SIGNAL_PRICE_COLUMNS), rules
    )
    await_queries(job.start(stream_input(spark, input_dir, "forecasts")))
    return job.read()


def stream_forecast_outcomes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the forecast and bar streams and label each forecast as correct or incorrect."""
    job = ForecastOutcomes(OutputFolder(spark, output_dir))
    forecasts = stream_input(spark, input_dir, "forecasts")
    await_queries(job.start(forecasts, stream_input(spark, input_dir, "bar_history")))
    return job.read()


def stream_signals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime | None = None,
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Score each new bar with the model saved in ``output_dir`` and log the resulting signal."""
    output = OutputFolder(spark, output_dir)
    model = ModelStore(output).load()
    job = ScoredSignals(output, load_macro(spark, input_dir, run_time), model, rules)
    await_queries(job.start(stream_input(spark, input_dir, "bar_history")))
    return job.read()


def stream_refit_signals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Stitch incoming fetches, retrain and replace the model, and publish the latest signals.

    Returns the signals from the last run, with the same columns as the hourly run.
    """
    output = OutputFolder(spark, output_dir)
    job = RefittedSignals(
        output, lambda name: read_input(spark, input_dir, name), settings, rules
    )
    await_queries(job.start(stream_input(spark, input_dir, "candle_payloads")))
    return job.read()
