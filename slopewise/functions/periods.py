"""Truncate timezone-naive timestamps to calendar periods, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(timestamp_col: str) -> Column:
    return F.trunc(F.to_date(timestamp_col), "month")


def week_start(timestamp_col: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(F.to_date(timestamp_col), "week")
