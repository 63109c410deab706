"""Shared job helpers that load series, features and signals from an input directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.execution import checkpoint, run_concurrently
from candlemill.operators.bars import build_bar_series
from candlemill.operators.features import add_features
from candlemill.operators.indicators import Indicator, atr, latest_row_flag
from candlemill.operators.keyed import KeyedFrame
from candlemill.operators.macro import pivot_returns_by_time
from candlemill.operators.series import Series
from candlemill.operators.signals import decide_forecasts, build_trades
from candlemill.operators.stitch import build_stitched_series
from candlemill.operators.training import TrainingSet
from candlemill.rules import TradingRules
from candlemill.schemas import INDICATORS, OHLCV, SIGNAL_PRICE_COLUMNS
from candlemill.settings import resolve_run_time
from candlemill.sources.candles import (
    get_failed_fetches,
    get_latest_fetches,
    get_rejected_candles,
)
from candlemill.sources.history_csv import (
    history_bars,
    parse_history_files,
    rejected_lines,
)
from candlemill.sources.inputs import read_input
from candlemill.sources.quotes import macro_quotes, get_rejected_quotes
from candlemill.sources.tables import OutputFolder


def load_bars(
    spark: SparkSession, input_dir: str, value_columns: Sequence[str] = OHLCV
) -> Series:
    """Load and clean the stored bar history."""
    return build_bar_series(read_input(spark, input_dir, "bar_history"), value_columns)


def load_closes(spark: SparkSession, input_dir: str) -> Series:
    """Load the cleaned bar history with the close price as its only value column."""
    return load_bars(spark, input_dir, ["close_price"])


def load_stitched(
    spark: SparkSession, input_dir: str, value_columns: Sequence[str] = OHLCV
) -> Series:
    """Load the bar history stitched with each market's latest fetch."""
    history = read_input(spark, input_dir, "bar_history")
    payloads = read_input(spark, input_dir, "candle_payloads")
    return build_stitched_series(history, payloads, value_columns)


def load_quotes(
    spark: SparkSession, input_dir: str, run_time: datetime | None
) -> DataFrame:
    """Load the cleaned macro quotes for a run at ``run_time``."""
    return macro_quotes(
        read_input(spark, input_dir, "macro_quotes"), resolve_run_time(spark, run_time)
    )


def load_macro(
    spark: SparkSession, input_dir: str, run_time: datetime | None
) -> DataFrame:
    """Load the lookup table of macro returns, keyed by timestamp."""
    return pivot_returns_by_time(load_quotes(spark, input_dir, run_time))


def load_feature_inputs(
    spark: SparkSession, input_dir: str, run_time: datetime | None
) -> tuple[Series, DataFrame]:
    """Load the stitched series and the macro lookup table concurrently."""
    return run_concurrently(
        spark,
        lambda: load_stitched(spark, input_dir),
        lambda: load_macro(spark, input_dir, run_time),
    )


def load_training_set(
    spark: SparkSession,
    input_dir: str,
    run_time: datetime | None,
    rules: TradingRules = TradingRules(),
) -> TrainingSet:
    """Build the labelled train/test features and their scaler from the stitched series."""
    return TrainingSet.build(*load_feature_inputs(spark, input_dir, run_time), rules)


def load_features(
    spark: SparkSession, input_dir: str, run_time: datetime | None
) -> KeyedFrame:
    """Compute unscaled features of the stitched series for scoring, in model input order."""
    features = add_features(
        *load_feature_inputs(spark, input_dir, run_time), latest_row_flag()
    )
    return features.keep(*SIGNAL_PRICE_COLUMNS, *INDICATORS, "is_newest").keyed()


def load_signals(
    spark: SparkSession, input_dir: str, rules: TradingRules, *indicators: Indicator
) -> DataFrame:
    """Derive signals from the input forecasts, adding any extra ``indicators`` for their bars."""
    bars = load_bars(spark, input_dir, SIGNAL_PRICE_COLUMNS)
    return decide_forecasts(
        read_input(spark, input_dir, "forecasts"), bars, rules, *indicators
    ).rows()


def load_trades(
    spark: SparkSession, input_dir: str, rules: TradingRules = TradingRules()
) -> tuple[KeyedFrame, Series]:
    """Return the long and short trades from the input forecasts, and the underlying bars."""
    bars = load_bars(spark, input_dir, SIGNAL_PRICE_COLUMNS)
    signals = decide_forecasts(
        read_input(spark, input_dir, "forecasts"), bars, rules, atr()
    )
    return signals.transform(lambda df: build_trades(df, rules)), bars


def ingest_history_files(files: DataFrame, output: OutputFolder) -> DataFrame:
    """Parse whole history files, quarantine invalid lines, and write and return the bars."""
    lines = checkpoint(parse_history_files(files))
    return output.replace_tables(
        history_bars=history_bars(lines), quarantined_lines=rejected_lines(lines)
    )["history_bars"]


def quarantine_live_inputs(input_dir: str, output: OutputFolder) -> None:
    """Quarantine failures and rejected candles from the latest fetches, and rejected quotes."""
    spark = output.spark
    latest_fetches = checkpoint(
        get_latest_fetches(read_input(spark, input_dir, "candle_payloads"))
    )
    output.replace_tables(
        quarantined_fetches=get_failed_fetches(latest_fetches),
        quarantined_candles=get_rejected_candles(latest_fetches),
        quarantined_quotes=get_rejected_quotes(
            read_input(spark, input_dir, "macro_quotes")
        ),
    )
