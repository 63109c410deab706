"""Validation rules for raw rows, keyed by rejection reason."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from candlemill.functions.numbers import is_non_negative, is_positive
from candlemill.schemas import PRICE_COLUMNS

ValidationRules = Mapping[str, Column]


def bar_rules() -> ValidationRules:
    """Require a timestamp, finite positive OHLC prices and a finite non-negative volume."""
    return {
        "bad_time": col("ts").isNotNull(),
        **{f"bad_{name}": is_positive(name) for name in PRICE_COLUMNS},
        "bad_volume": is_non_negative("volume"),
    }


def tick_rules() -> ValidationRules:
    """Require a timestamp and a finite positive price and quantity."""
    return {
        "bad_time": col("ts").isNotNull(),
        "bad_price": is_positive("price"),
        "bad_quantity": is_positive("quantity"),
    }


def forecast_rules() -> ValidationRules:
    """Require both forecast probabilities to be in [0, 1]."""
    return {f"bad_{name}": col(name).between(0, 1) for name in ("p_up", "p_down")}


def filter_valid_rows(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.where(reduce(operator.and_, rules.values()))


def filter_invalid_rows(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return the rows that fail validation, with the first failed rule as ``reason``."""
    return df.withColumn("reason", first_failed_rule(rules)).where(
        col("reason").isNotNull()
    )


def first_failed_rule(rules: ValidationRules) -> Column:
    """Return the name of the first rule that evaluates to false or null; null if all pass."""
    return coalesce(
        *(when(is_valid, None).otherwise(name) for name, is_valid in rules.items())
    )
