"""Validation, parsing and formatting of doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_number,
    greatest,
    lit,
    nanvl,
    replace,
    try_divide,
    when,
)

_NUMBER_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"

# Spark orders NaN above infinity, so each upper bound below also rejects NaN. Plain comparisons
# can be pushed down into a Parquet scan, unlike isnan().


def is_finite(col_name: str) -> Column:
    """Return whether the column is neither NaN nor infinite; nulls propagate."""
    return (col(col_name) > -math.inf) & (col(col_name) < math.inf)


def is_positive(col_name: str) -> Column:
    """Return whether the column is finite and positive; nulls propagate."""
    return (col(col_name) > 0) & (col(col_name) < math.inf)


def is_non_negative(col_name: str) -> Column:
    """Return whether the column is finite and non-negative; nulls propagate."""
    return (col(col_name) >= 0) & (col(col_name) < math.inf)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def nearly_equal(left: Column, right: Column, rel_tol: float) -> Column:
    """Return whether two values differ by at most ``rel_tol`` times the larger magnitude."""
    return F.abs(left - right) <= greatest(F.abs(left), F.abs(right)) * rel_tol


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1``, or null if ``old`` is null or zero."""
    return try_divide(new, old) - 1


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``; nulls propagate."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation; other text is null, even if castable like ``1d``."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def format_fixed_point(value: Column, scale: int) -> Column:
    """Format ``value`` with ``scale`` decimal places, rounding its exact value half to even.

    ``format_string`` would round the shortest decimal representation, and print 2.675 as 2.68.
    """

    def format_without_commas(number: Column) -> Column:
        return replace(format_number(number, scale), lit(","))

    # Only 17 digits are ever printed, so round the low-order digits of a large number separately.
    remainder = value % 2
    rounded = (value - remainder).try_cast("long") + format_without_commas(
        remainder
    ).try_cast(f"decimal(18,{scale})")
    is_large = F.abs(value).between(1e12, 9e18)
    return when(is_large, rounded.cast("string")).otherwise(
        format_without_commas(value)
    )


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage with one decimal place, as used in alerts and the log."""
    return format_number(fraction * 100, 1)
