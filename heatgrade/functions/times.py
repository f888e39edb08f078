"""Wall-clock timestamp arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def start_of_day(day: date | Column) -> Column:
    """Return the timestamp at 00:00 on `day`."""
    return F.lit(day).cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp_col), "month")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Return seconds from `start` to `end` as a microsecond-exact decimal that is safe to sum."""
    start, end = (
        F.col(column) if isinstance(column, str) else column for column in (start, end)
    )
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp_col: str) -> Column:
    """Return seconds since 1970-01-01 00:00 in wall-clock time."""
    return seconds_between(start_of_day(date(1970, 1, 1)), timestamp_col)


def seconds_to_hours(seconds: Column) -> Column:
    """Convert seconds to fractional hours."""
    return seconds.cast("double") / SECONDS_PER_HOUR


def seconds_to_days(seconds: Column) -> Column:
    """Convert seconds to fractional days."""
    return seconds.cast("double") / SECONDS_PER_DAY
