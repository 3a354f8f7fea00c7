"""Format scores as human-readable strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a value with fixed decimals and no thousands separators, keeping any minus sign.

    The exact binary value is rounded half to even. ``format_string`` would round the decimal
    representation half up, turning 0.25 into 0.3.
    """
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", value, F.lit(pattern))


def format_percentage(fraction: Column) -> Column:
    return F.concat(format_fixed_point(fraction * 100, 0), F.lit("%"))
