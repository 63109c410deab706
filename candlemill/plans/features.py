"""Jobs that build and maintain the feature table and the training set."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from candlemill.execution import run_concurrently
from candlemill.operators.features import (
    add_features,
    compute_feature_changes,
    get_latest_with_indicators,
    replay_fetches,
    stored_columns,
)
from candlemill.operators.indicators import atr, ema, forward_label
from candlemill.operators.training import (
    is_complete,
    unpivot_scaler,
    compute_split_bounds,
)
from candlemill.plans.common import (
    load_bars,
    load_feature_inputs,
    load_macro,
    load_stitched,
    load_training_set,
)
from candlemill.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    FEATURES,
    INDICATORS,
    SIGNAL_PRICE_COLUMNS,
)
from candlemill.sources.candles import decode_candles, get_latest_fetches
from candlemill.sources.inputs import read_input
from candlemill.sources.tables import OutputFolder


def feature_table_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the 15 features, ATR and trend EMA for every stitched bar of every market.

    Invalid bars, candles and quotes are excluded; the ingest jobs quarantine them with a reason.
    """
    features = add_features(*load_feature_inputs(spark, input_dir, run_time)).rows()
    table = OutputFolder(spark, output_dir).table("features", BAR_KEY)
    return table.replace(features.select(*stored_columns())).select(
        *BAR_COLUMNS, *INDICATORS
    )


def feature_table_increment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge each market's latest fetch into the feature table and return the changes.

    If the table does not exist, it is first initialized from the stored history only.
    """
    macro = load_macro(spark, input_dir, run_time)
    table = OutputFolder(spark, output_dir).table("features", BAR_KEY)
    table.start_as(
        lambda: add_features(load_bars(spark, input_dir), macro)
        .rows()
        .select(*stored_columns())
    )
    candles = decode_candles(
        get_latest_fetches(read_input(spark, input_dir, "candle_payloads"))
    )
    changes = compute_feature_changes(table.read(), candles, macro)
    applied_changes = table.upsert(changes, deleted=col("change_kind") == "delete")
    return applied_changes.select(*BAR_KEY, "change_kind", "close_price", *INDICATORS)


def latest_bar_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each market's latest stitched bar with the inputs for a trading decision."""
    latest = get_latest_with_indicators(
        load_stitched(spark, input_dir, SIGNAL_PRICE_COLUMNS), atr(), ema(200)
    )
    return latest.select(
        *BAR_KEY, "origin", *SIGNAL_PRICE_COLUMNS, "atr_14", "ema_200", "bar_count"
    )


def point_in_time_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct the latest bar and its indicators as of each past run's fetch."""
    payloads = read_input(spark, input_dir, "candle_payloads")
    return replay_fetches(load_bars(spark, input_dir), payloads)


def feature_matrix(
    spark: SparkSession, input_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Return each complete bar's unscaled feature array and label, for training other models."""
    labelled = add_features(
        *load_feature_inputs(spark, input_dir, run_time), forward_label()
    )
    complete_rows = labelled.rows().where(is_complete())
    return complete_rows.select(*BAR_KEY, array(*FEATURES).alias("features"), "target")


def chrono_split_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each market's usable row count and chronological 85/15 split boundaries."""
    return compute_split_bounds(load_stitched(spark, input_dir, ["close_price"]))


def scaler_statistics(
    spark: SparkSession, input_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Compute each feature's mean and standard deviation per market, from training rows only."""
    return unpivot_scaler(load_training_set(spark, input_dir, run_time).scaler)


def training_set_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the labelled, standardized train and test sets, and the scaler for later scoring.

    The sets are the ``split=train`` and ``split=test`` partitions of the ``training_set`` table.
    """
    output = OutputFolder(spark, output_dir)
    training_set = load_training_set(spark, input_dir, run_time)
    training_df, _ = run_concurrently(
        spark,
        lambda: output.table("training_set").replace_partitioned(
            training_set.scaled(), "split"
        ),
        lambda: output.table("scaler").replace(training_set.scaler),
    )
    return training_df
