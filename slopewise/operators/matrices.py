"""Feature matrices stored as a single array column without feature names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.sql_text import quote


def has_width(array_col: str, width: int) -> Column:
    """Check the array length. The check is null-safe, so its negation selects all other rows."""
    return F.expr(f"array_size({quote(array_col)}) <=> {width:d}")


def is_complete(array_col: str, width: int) -> Column:
    """Check that the array has ``width`` elements, all of them finite."""
    values = quote(array_col)
    # array_contains returns null, not false, for an array that contains a null.
    return has_width(array_col, width) & F.expr(
        f"NOT array_contains({values}, double('-inf')) AND array_max({values}) < double('inf')"
    )


def expand_array_column(
    df: DataFrame, array_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Replace the array with one column per element, dropping rows with the wrong array length."""
    element_exprs = [
        f"{quote(array_col)}[{index}] AS {quote(name)}"
        for index, name in enumerate(output_cols)
    ]
    select_exprs = [
        expression
        for name in df.columns
        for expression in (element_exprs if name == array_col else [quote(name)])
    ]
    return df.filter(has_width(array_col, len(output_cols))).selectExpr(*select_exprs)
