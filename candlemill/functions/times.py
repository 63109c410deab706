"""Timestamp arithmetic, parsing and formatting.

Everything operates on epoch microseconds, because Spark's calendar functions use the session
time zone while bars are aligned to UTC.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    to_utc_timestamp,
    trim,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Logs and alerts show India Standard Time (Asia/Kolkata) on a 12-hour clock.
LOG_ZONE = "+05:30"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_INSTANT_PATTERN = rf"\A{_DATE_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
_TIME_LABEL_PATTERN = rf"\A{_DATE_PATTERN} (?:0[1-9]|1[0-2]):[0-5]\d [AP]M\z"


def as_utc(dt: datetime) -> datetime:
    """Return ``dt`` as a timezone-aware datetime, treating a naive one as UTC."""
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def floor_hours(ts: Column | str, hours: int = 1) -> Column:
    """Floor ``ts`` to the start of its ``hours``-hour interval, aligned to UTC midnight."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(hours * HOUR)))


def is_whole_hour(ts: Column | str) -> Column:
    """Return whether ``ts`` falls exactly on a UTC hour boundary."""
    return unix_micros(ts) % HOUR == 0


def hours_since_epoch(ts: Column | str) -> Column:
    """Return the number of hours from the Unix epoch to ``ts``, rounded down."""
    return floor(unix_seconds(ts) / (HOUR // SECOND))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, 0 to 23."""
    return pmod(hours_since_epoch(ts), lit(24)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(floor(hours_since_epoch(ts) / 24).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def parse_instant(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional ``T``, ``Z`` or signed ``hh:mm`` offset.

    Timestamps without an offset are treated as UTC. Other formats and invalid dates return null.
    """
    text = trim(text)
    wall_clock = concat(text.substr(1, 19), lit("Z")).try_cast("timestamp")
    minutes = text.substr(21, 2).try_cast("long") * 60 + text.substr(24, 2).try_cast(
        "long"
    )
    sign = text.substr(20, 1)
    offset = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    instant = timestamp_micros(unix_micros(wall_clock) - offset * MINUTE)
    return when(text.rlike(_INSTANT_PATTERN), instant)


def format_time_label(ts: Column | str, tz: str = LOG_ZONE) -> Column:
    """``ts`` as 12-hour text in ``zone``, such as ``2025-03-14 12:15 AM``."""
    local_ts = from_utc_timestamp(ts, tz)
    hour = hour_of_day(local_ts)
    minute = floor(pmod(unix_micros(local_ts), lit(HOUR)) / MINUTE)
    return concat(
        utc_date(local_ts).cast("string"),
        lit(" "),
        lpad(((hour + 11) % 12 + 1).cast("string"), 2, "0"),
        lit(":"),
        lpad(minute.cast("string"), 2, "0"),
        when(hour < 12, " AM").otherwise(" PM"),
    )


def parse_time_label(label: Column, tz: str = LOG_ZONE) -> Column:
    """Parse a :func:`format_time_label` string into a timestamp; null for any other text."""
    wall_clock = try_to_timestamp(concat(label, lit(" Z")), lit("yyyy-MM-dd hh:mm a X"))
    return when(label.rlike(_TIME_LABEL_PATTERN), to_utc_timestamp(wall_clock, tz))
