"""Column expressions for timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(timestamp_col: str) -> Column:
    """Return the date of a timestamp column."""
    return F.col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Return the month of a timestamp column, formatted as ``YYYY-MM``."""
    return F.date_format(day_of(timestamp_col), "yyyy-MM")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    seconds = (end - start).cast("decimal(24,6)")
    return seconds.cast("double") / 3600
