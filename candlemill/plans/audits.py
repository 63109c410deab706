"""Input data quality reports and training data profiles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import macro, profiles, quality, stitch
from candlemill.operators.bars import clean_bars
from candlemill.operators.features import add_features
from candlemill.operators.signal_log import audit_rules, run_cadence
from candlemill.operators.training import is_train
from candlemill.plans.common import (
    load_closes,
    load_feature_inputs,
    load_macro,
    load_stitched,
    load_training_set,
)
from candlemill.rules import TradingRules
from candlemill.settings import resolve_run_time
from candlemill.sources.inputs import read_input


def bar_quality_report(
    spark: SparkSession, input_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Count each market's invalid, replaced, late and implausible history rows."""
    history = read_input(spark, input_dir, "bar_history")
    return quality.build_load_report(history, resolve_run_time(spark, run_time))


def bar_gap_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the gaps in each stitched series; indicators are silently computed across them."""
    return quality.find_gaps(
        load_stitched(spark, input_dir, ["open_price", "close_price"])
    )


def stitch_audit(
    spark: SparkSession, input_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report bars kept, replaced and dropped by stitching, and flag markets with stale data."""
    history = read_input(spark, input_dir, "bar_history")
    payloads = read_input(spark, input_dir, "candle_payloads")
    return stitch.audit_stitch(history, payloads, resolve_run_time(spark, run_time))


def candle_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find candles that changed between fetches, distinguishing restated from still-open ones."""
    return quality.candle_revisions(read_input(spark, input_dir, "candle_payloads"))


def run_cadence_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how regularly the hourly job ran for each market, based on the signal log."""
    return run_cadence(read_input(spark, input_dir, "signal_log"))


def trading_rule_audit(
    spark: SparkSession, input_dir: str, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Replay the signal log against history to report no-trade reasons and rule violations."""
    log, history = (
        read_input(spark, input_dir, name) for name in ("signal_log", "bar_history")
    )
    return audit_rules(log, history, rules.gate)


def label_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly label balance per market, including "down" labels caused by flat prices."""
    return profiles.label_balance(load_closes(spark, input_dir))


def hourly_liquidity_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each market's volume and price range by hour of day."""
    return profiles.compute_hourly_liquidity(
        clean_bars(read_input(spark, input_dir, "bar_history"))
    )


def trend_regimes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the periods in which the trend filter allows only longs, only shorts, or both."""
    return profiles.trend_regimes(load_closes(spark, input_dir))


def macro_correlation(
    spark: SparkSession, input_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report how often each market's bars match a macro quote, and how their returns correlate."""
    return macro.compute_macro_correlations(
        load_closes(spark, input_dir), load_macro(spark, input_dir, run_time)
    )


def feature_drift(
    spark: SparkSession, input_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Measure feature drift between each market's training and test periods."""
    return profiles.compute_feature_drift(load_training_set(spark, input_dir, run_time))


def feature_correlations(
    spark: SparkSession, input_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Correlate features with each other and the label to find redundant or uninformative ones."""
    scaled_df = load_training_set(spark, input_dir, run_time).scaled()
    return profiles.compute_feature_correlations(scaled_df.where(is_train()))


def approx_feature_quantiles(
    spark: SparkSession, input_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Compute approximate feature quantiles over all bars to detect outliers and bad inputs."""
    features = add_features(*load_feature_inputs(spark, input_dir, run_time))
    return profiles.compute_feature_quantiles(features.rows())
