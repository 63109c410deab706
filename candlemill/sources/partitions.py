"""Time-based partitioning schemes and their partition pruning filters."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_date
from pyspark.sql.types import DateType, LongType, StructField

from candlemill.functions.times import hours_since_epoch, utc_date

UTC_DAY, EPOCH_HOUR = "utc_day", "epoch_hour"


class Partitioning(ABC):
    """A scheme that derives the partition column ``field`` from the timestamp column ``time``."""

    field: StructField
    stored_number: str

    def __init__(self, time_column: str = "ts"):
        self.time = time_column

    @abstractmethod
    def value(self) -> Column:
        """Return the expression for a row's partition value."""

    @abstractmethod
    def number(self, timestamp: Column | str) -> Column:
        """Return the index of the partition containing ``timestamp``, counted from the epoch."""

    def holding(self, rows: DataFrame) -> Column:
        """Build a filter for the partitions of ``rows``; a late row adds only its own partition."""
        return self.spanning(rows, self.number(self.time), self.number(self.time))

    def spanning(self, rows: DataFrame, first: Column, last: Column) -> Column:
        """Build a filter for partition indexes between any row's ``first`` and ``last``, inclusive.

        Collects at most one row per partition to the driver.
        """
        ranges = rows.where(first <= last).groupBy(first).agg(F.max(last))
        merged_ranges = []
        for start, end in sorted(ranges.collect()):
            if merged_ranges and start <= merged_ranges[-1][1] + 1:
                merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
            else:
                merged_ranges.append([start, end])
        predicates = (
            f"{self.stored_number} >= {lo} AND {self.stored_number} <= {hi}"
            for lo, hi in merged_ranges
        )
        return expr(" OR ".join(predicates) or "false")


class DailyPartitioning(Partitioning):
    """Daily partitions, such as ``utc_day=2025-03-14``, for data retained indefinitely."""

    field = StructField(UTC_DAY, DateType())
    stored_number = f"unix_date({UTC_DAY})"

    def value(self) -> Column:
        return utc_date(self.time)

    def number(self, timestamp: Column | str) -> Column:
        return unix_date(utc_date(timestamp))


class HourlyPartitioning(Partitioning):
    """Hourly partitions, such as ``epoch_hour=483864``, for short-lived data."""

    field = StructField(EPOCH_HOUR, LongType())
    stored_number = EPOCH_HOUR

    def value(self) -> Column:
        return hours_since_epoch(self.time)

    def number(self, timestamp: Column | str) -> Column:
        return hours_since_epoch(timestamp)
