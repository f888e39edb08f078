"""Date and number formatting for report documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_date(time: Column) -> Column:
    """Format as YYYY-MM-DD."""
    return time.cast("date").cast("string")


def format_datetime(time: Column) -> Column:
    """Format wall-clock time as YYYY-MM-DD HH:MM:SS, regardless of the session time zone."""
    return F.substring_index(time.cast("timestamp_ntz").cast("string"), ".", 1)


def format_fixed(number: Column, scale: int) -> Column:
    """Format a decimal with exactly `scale` decimal places, rounding half to even."""
    return F.bround(number, scale).cast(f"decimal(38,{scale})").cast("string")


def format_grouped(number: Column, scale: int = 0) -> Column:
    """Format a number with commas as thousands separators, rounding half to even."""
    return F.format_number(number, scale)
