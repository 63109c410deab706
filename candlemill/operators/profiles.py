"""Data profiling for the bars, labels and features used in model training."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    inline,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lag,
    lead,
    least,
    lit,
    posexplode,
    spark_partition_id,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    when,
)

from candlemill.execution import checkpoint, create_local_dataframe
from candlemill.functions.decisions import trend_side
from candlemill.functions.numbers import clamp, relative_change
from candlemill.functions.times import hour_of_day, utc_date
from candlemill.operators.indicators import add_indicators, ema, forward_label
from candlemill.operators.series import RunningAggregate, Series
from candlemill.operators.training import TrainingSet, is_train
from candlemill.schemas import FEATURES, POSITION

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# A KLL sketch (Karnin, Lang and Liberty, 2016) of this size has a rank error below 0.1%.
_SKETCH_SIZE = 4096
_SKETCHES_PER_MERGE = 256

# Threshold for a down move, symmetric with the label's 0.1% threshold for an up move.
_LABEL_FALL_RATIO = 0.999

# Scaled values within this tolerance are treated as equal.
_SCALED_NOISE_TOLERANCE = 1e-6


def label_balance(bars: Series) -> DataFrame:
    """Count the up, flat and down labelled bars per symbol and UTC month."""
    labelled = (
        add_indicators(bars, forward_label()).rows().dropna(subset="future_close")
    )
    row_count = count("*")
    up_count = F.sum("target")
    down_count = count_if(col("future_close") < col("close_price") * _LABEL_FALL_RATIO)
    return labelled.groupBy(
        "symbol", trunc(utc_date("ts"), "month").alias("month_start")
    ).agg(
        row_count.alias("labelled_rows"),
        up_count.alias("up_rows"),
        (row_count - up_count - down_count).alias("flat_rows"),
        down_count.alias("down_rows"),
        (up_count / row_count).alias("up_share"),
    )


def compute_hourly_liquidity(bars: DataFrame) -> DataFrame:
    """Compute volume and relative price range per symbol and UTC hour of day."""
    relative_range = F.abs(col("high_price") - col("low_price")) / col("close_price")
    hourly_stats = bars.groupBy("symbol", hour_of_day("ts").alias("hour_of_day")).agg(
        count("*").alias("bar_count"),
        F.sum("volume").alias("volume"),
        avg(relative_range).alias("mean_range"),
    )
    total_volume = F.sum("volume").over(Window.partitionBy("symbol"))
    return hourly_stats.select(
        "symbol",
        "hour_of_day",
        "bar_count",
        (col("volume") / col("bar_count")).alias("mean_volume"),
        try_divide("volume", total_volume).alias("volume_share"),
        "mean_range",
    )


def trend_regimes(bars: Series) -> DataFrame:
    """Find runs of consecutive bars that close on the same side of the 200-bar EMA."""
    side = col("side")
    first_bar = when(col("opens_run"), struct("ts", "close_price", POSITION))
    regime_bars = (
        add_indicators(bars, ema(200))
        .keep("close_price", trend_side().alias("side"))
        .settled()
        .windowed(
            lambda w: {
                "opens_run": ~lag(side).over(w).eqNullSafe(side),
                "next_side": lead(side).over(w),
            },
            before=1,
            after=1,
        )
        .running(RunningAggregate("first", first_bar, "last"))
    )
    last_bars = regime_bars.rows().where(~col("next_side").eqNullSafe(side))
    return last_bars.select(
        "symbol",
        col("first.ts").alias("start_ts"),
        col("ts").alias("end_ts"),
        "side",
        (col(POSITION) - col("first")[POSITION] + 1).alias("bar_count"),
        relative_change("close_price", "first.close_price").alias("regime_return"),
        col("next_side").isNull().alias("is_current"),
    )


def compute_feature_drift(training: TrainingSet) -> DataFrame:
    """Measure the drift of scaled test rows from the train rows, per symbol and feature."""
    scaled = training.scaled()
    train_ranges = (
        scaled.where(is_train())
        .groupBy("symbol")
        .agg(
            array(*(F.min(name) - _SCALED_NOISE_TOLERANCE for name in FEATURES)).alias(
                "lowest"
            ),
            array(*(F.max(name) + _SCALED_NOISE_TOLERANCE for name in FEATURES)).alias(
                "highest"
            ),
        )
    )
    test_rows = training.bars.like(scaled.where(~is_train())).join(train_ranges).rows()
    feature_values = test_rows.withColumns(
        {"feature_name": lit(list(FEATURES)), "value": array(*FEATURES)}
    ).select("symbol", inline(arrays_zip("feature_name", "value", "lowest", "highest")))
    is_in_range = col("value").between(col("lowest"), col("highest"))
    return feature_values.groupBy("symbol", "feature_name").agg(
        count("*").alias("test_rows"),
        avg("value").alias("mean_shift"),
        stddev_pop("value").alias("spread_ratio"),
        count_if(~is_in_range).alias("outside_rows"),
    )


def compute_feature_correlations(train_rows: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the scaled features and the label.

    Scaled values are centred, so single-pass sums of products are numerically stable.
    """
    names = sorted([*FEATURES, "target"])
    x = col("x")
    moments = (
        train_rows.select(*names, posexplode(array(*names)).alias("index_a", "x"))
        .groupBy("index_a")
        .agg(
            count("*").alias("row_count"),
            avg(x).alias("mean_a"),
            stddev_pop(x).alias("deviation_a"),
            array(*(F.sum(x * col(name)) for name in names)).alias("products"),
        )
        .transform(checkpoint)
    )
    moments_b = moments.select("index_a", "mean_a", "deviation_a")
    pairs = create_local_dataframe(
        train_rows.sparkSession,
        [(a, b, names[a], names[b]) for a, b in combinations(range(len(names)), 2)],
        "index_a int, index_b int, name_a string, name_b string",
    )
    mean_product = get("products", "index_b") / col("row_count")
    covariance = mean_product - col("mean_a") * col("mean_b")
    pearson = try_divide(covariance, col("deviation_a") * col("deviation_b"))
    has_variance = least("deviation_a", "deviation_b") >= _SCALED_NOISE_TOLERANCE
    return (
        pairs.join(moments, "index_a", "left")
        .join(moments_b.toDF("index_b", "mean_b", "deviation_b"), "index_b", "left")
        .select(
            "name_a",
            "name_b",
            coalesce("row_count", lit(0)).alias("row_count"),
            when(has_variance, clamp(pearson, -1.0, 1.0)).alias("correlation"),
        )
    )


def compute_feature_quantiles(features: DataFrame) -> DataFrame:
    """Compute approximate quantiles and exact null counts for each feature in a single pass.

    Partial sketches are merged in two stages so that no single task has to merge all of them.
    """
    schema = "feature_name string, value_count bigint, null_count bigint, sketch binary"
    profiles = (
        struct(
            lit(name),
            count(name),
            count_if(isnull(name)),
            kll_sketch_agg_double(name, _SKETCH_SIZE),
        ).cast(f"struct<{schema}>")
        for name in FEATURES
    )
    partial_profiles = (
        features.withColumn("tasks", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("tasks")
        .agg(array(*profiles).alias("profiles"))
        .select(inline("profiles"))
    )
    # Placeholder rows keep every feature in the result even if the input is empty.
    placeholders = create_local_dataframe(
        features.sparkSession, [(name, 0, 0, None) for name in FEATURES], schema
    )
    probabilities = lit([percent / 100 for percent in QUANTILE_PERCENTS])
    sketch = kll_merge_agg_double("sketch", _SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(sketch, probabilities)
    return (
        partial_profiles.union(placeholders)
        .groupBy("feature_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("null_count").alias("null_count"),
            when(F.sum("value_count") > 0, estimates).alias("estimates"),
        )
        .select("*", posexplode(lit(list(QUANTILE_PERCENTS))).alias("at", "pct"))
        .withColumn("estimate", get("estimates", "at"))
        .select("feature_name", "pct", "value_count", "null_count", "estimate")
    )
