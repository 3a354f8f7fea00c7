"""Round DataFrame columns for published output."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from slopewise.functions.numeric import round_half_even

PUBLISHED_DECIMALS = 3


def round_float_columns(df: DataFrame, decimals: int = PUBLISHED_DECIMALS) -> DataFrame:
    """Apply half-even rounding to all floating-point columns, leaving other columns unchanged."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {name: round_half_even(name, decimals) for name in float_columns}
    )
