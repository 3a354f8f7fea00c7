"""Levels of categorical columns: non-null, non-empty values, compared exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slopewise.functions.sql_text import array, quote
from slopewise.sources.tables import require_columns


def level_sql(name: str) -> str:
    """Build SQL that casts the column to string and replaces empty strings with null."""
    return f"nullif(string({quote(name)}), '')"


def unpivot_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns into ``position, level`` rows, dropping null and empty values."""
    require_columns(df, columns)
    unpivoted_df = df.selectExpr(
        f"posexplode({array(map(level_sql, columns))}) AS (position, level)"
    )
    return unpivoted_df.filter("level IS NOT NULL")
