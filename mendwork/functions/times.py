"""Arithmetic on `timestamp_ntz` values that is independent of the session time zone.

`timestamp_diff`, `date_format` and `date_trunc` are avoided because they convert through the
session time zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from mendwork.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def time_literal(value: date | datetime | None) -> Column:
    """Create a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return F.lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def add_days(timestamp: ColumnOrName, days: Column | int) -> Column:
    """Add days to a timestamp, preserving the time of day."""
    return F.timestamp_add("DAY", F.lit(days), timestamp)


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end` as a decimal, so sums are exact in any order."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_HOUR


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional 24-hour days from `start` to `end`."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    seconds = (as_column(timestamp) - time_literal(date.min)).cast("long")
    return F.floor(seconds / width.total_seconds())


def format_seconds(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like '2024-01-31 18:05:09', truncating fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)
