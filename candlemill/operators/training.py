"""Labelled training data, split chronologically and standardized per symbol."""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    lag,
    lit,
    stddev_pop,
    struct,
    when,
)

from candlemill.execution import (
    broadcast_if_small,
    broadcast_stored_if_small,
    materialize,
)
from candlemill.operators.features import add_features
from candlemill.operators.indicators import (
    Indicator,
    add_indicators,
    fibonacci,
    forward_label,
    latest_row_flag,
)
from candlemill.operators.keyed import KeyedFrame
from candlemill.operators.series import RunningAggregate, Series
from candlemill.rules import TradingRules
from candlemill.schemas import (
    BAR_KEY,
    FEATURES,
    INDICATORS,
    POSITION,
    SIGNAL_PRICE_COLUMNS,
)

TRAIN_FRACTION = 0.85

# A standard deviation below this is rounding noise, which dividing by it would only amplify.
_MIN_STDDEV = 1e-12


@dataclass(frozen=True)
class TrainingSet:
    """Unscaled features, label and ``split`` for every bar, plus a scaler fit on the training rows.

    Bars missing a feature or label are kept with a null ``split`` so that they can still be scored.
    """

    bars: KeyedFrame
    scaler: DataFrame

    @classmethod
    def build(
        cls,
        bars: Series,
        macro: DataFrame,
        rules: TradingRules = TradingRules(),
        *extra_indicators: Indicator,
    ) -> TrainingSet:
        """Compute and materialize the features and ``extra_indicators``, then fit the scaler."""
        label = forward_label(rules.horizon, rules.rise)
        extra_cols = (
            name for indicator in extra_indicators for name in indicator.outputs
        )
        labelled = add_features(
            bars, macro, label, latest_row_flag(), *extra_indicators
        ).keep(
            *SIGNAL_PRICE_COLUMNS,
            *INDICATORS,
            "future_ts",
            "target",
            "is_newest",
            *extra_cols,
        )
        split_bars = _materialize_and_split(labelled)
        return cls(
            split_bars, materialize(fit_scaler(split_bars.where(is_train()).rows()))
        )

    def complete(self) -> KeyedFrame:
        """Return the bars that have all features and a label."""
        return self.bars.where(col("split").isNotNull())

    def scaled(self) -> DataFrame:
        """Return complete rows with standardized features, for symbols that have training rows."""
        scaled_df = standardize(self.complete(), self.scaler)
        return scaled_df.select(*BAR_KEY, "split", *FEATURES, "target")

    def overflows(self) -> DataFrame:
        """Return the bars whose features overflow when scaled, with the affected feature names."""
        names = array_compact(
            array(*(when(_overflows(name), name) for name in FEATURES))
        )
        joined = self.bars.join(broadcast_stored_if_small(self.scaler)).rows()
        overflowed = joined.where(reduce(operator.or_, map(_overflows, FEATURES)))
        return overflowed.select(*BAR_KEY, names.alias("features"))


def is_train() -> Column:
    """Check whether a row is in the training split."""
    return col("split") == "train"


def has_features() -> Column:
    """Check whether all of a row's features are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in FEATURES))


def is_complete() -> Column:
    """Check whether a row has all features and a known label."""
    return has_features() & col("future_ts").isNotNull()


def split_by_time(
    series: Series, is_usable: Column, train_fraction: float = TRAIN_FRACTION
) -> KeyedFrame:
    """Add ``split``: ``train`` for a series' first ``train_fraction`` of usable rows, then ``test``."""
    numbered = series.running(
        RunningAggregate("_usable_no", is_usable.cast("int"), "sum")
    ).keyed()
    is_train_row = col("_usable_no") <= floor(col("_usable_rows") * train_fraction)
    split = when(is_usable, when(is_train_row, "train").otherwise("test"))
    return numbered.with_totals({"_usable_rows": count_if(is_usable)}).transform(
        lambda df: df.withColumn("split", split).drop(
            "_usable_no", "_usable_rows", POSITION
        )
    )


def compute_split_bounds(bars: Series) -> DataFrame:
    """Return train/test row counts and time ranges per symbol, without computing features.

    All features are defined once the longest window is full and the close price has changed.
    """
    has_price_changed = Indicator(
        windows=lambda w: {"moved": col("close_price") != lag("close_price").over(w)},
        before=1,
        running=(RunningAggregate("has_moved", col("moved"), "max"),),
    )
    is_warmed_up = col(POSITION) >= fibonacci().before
    is_usable = is_warmed_up & col("has_moved") & col("future_ts").isNotNull()
    train_ts = when(is_train(), col("ts"))
    test_ts = when(~is_train(), col("ts"))

    def summarize(df: DataFrame) -> DataFrame:
        return df.groupBy("symbol").agg(
            count("*").alias("bar_count"),
            count("split").alias("complete_rows"),
            count(train_ts).alias("train_rows"),
            count(test_ts).alias("test_rows"),
            F.min(train_ts).alias("train_start"),
            F.max(train_ts).alias("train_end"),
            F.min(test_ts).alias("test_start"),
            F.max(test_ts).alias("test_end"),
        )

    split_bars = split_by_time(
        add_indicators(bars, has_price_changed, forward_label()).settled(), is_usable
    )
    return split_bars.transform(summarize).rows()


def fit_scaler(train_df: DataFrame) -> DataFrame:
    """Compute ``<feature>_mean`` and ``<feature>_deviation`` (population stddev) per symbol."""

    # One more aggregate per feature would exceed Spark's whole-stage codegen field limit.
    def build_feature_stats(name: str) -> list[Column]:
        stddev = stddev_pop(name)
        mean = when(stddev == 0, F.min(name)).otherwise(avg(name))
        divisor = when(stddev < _MIN_STDDEV, 1.0).otherwise(stddev)
        return [mean.alias(f"{name}_mean"), divisor.alias(f"{name}_deviation")]

    return train_df.groupBy("symbol").agg(
        count("*").alias("train_rows"),
        F.max("ts").alias("train_end"),
        *(stat for name in FEATURES for stat in build_feature_stats(name)),
    )


def standardize(bars: KeyedFrame, scaler: DataFrame) -> DataFrame:
    """Standardize the features using per-symbol statistics, and add each symbol's ``train_end``.

    Symbols without statistics are dropped. Values that overflow are set to 0 (the mean) so that
    extreme prices in one market can't fail the fit for all the others; the fit reports these rows.
    """
    scaled = {
        name: when(_overflows(name), 0.0).otherwise(_z_score(name)) for name in FEATURES
    }
    joined = bars.join(broadcast_stored_if_small(scaler)).rows().withColumns(scaled)
    return joined.select(*bars.small.columns, "train_end")


def unpivot_scaler(scaler: DataFrame) -> DataFrame:
    """Unpivot the scaler to one row per symbol and feature."""
    feature_structs = (
        struct(
            lit(index).alias("feature_index"),
            lit(name).alias("feature_name"),
            "train_rows",
            col(f"{name}_mean").alias("mean_value"),
            col(f"{name}_deviation").alias("deviation"),
        )
        for index, name in enumerate(FEATURES)
    )
    return scaler.select("symbol", inline(array(*feature_structs)))


def _materialize_and_split(labelled: Series) -> KeyedFrame:
    """Materialize the bars without repartitioning; only their keys are shuffled for the split."""
    is_usable = col("_is_usable")
    train_end = col("_train_end")
    flagged = labelled.transform(lambda df: df.withColumn("_is_usable", is_complete()))
    materialized = (
        flagged.keyed().transform(lambda df: df.drop(POSITION)).materialized()
    )
    usable_keys = Series.of(
        materialized.where(is_usable).transform(lambda df: df.select(*BAR_KEY))
    )
    train_df = split_by_time(usable_keys, lit(True)).where(is_train()).rows()
    cutoffs = broadcast_if_small(
        train_df.groupBy("symbol").agg(F.max("ts").alias("_train_end"))
    )
    split = when(is_usable, when(col("ts") <= train_end, "train").otherwise("test"))
    return materialized.join(cutoffs, "left").transform(
        lambda df: df.withColumn("split", split).drop("_is_usable", "_train_end")
    )


def _z_score(name: str) -> Column:
    return (col(name) - col(f"{name}_mean")) / col(f"{name}_deviation")


def _overflows(name: str) -> Column:
    return F.abs(_z_score(name)) >= math.inf
