"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.sql_text import quote

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_UPPERCASE_LETTERS = [
    c for c in map(chr, range(0x590)) if c.lower() != c and len(c.lower()) == 1
]


def column(name: str) -> Column:
    """Reference a column by name, quoting it to allow special characters."""
    return F.col(quote(name))


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def find_all(text: Column, pattern: str = WORD) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def count_matches(text: Column, pattern: str = WORD) -> Column:
    return F.size(find_all(text, pattern)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_case(text: Column) -> Column:
    """Lowercase the Latin, Greek, Cyrillic and Armenian scripts.

    Avoids Spark's ``lower``, which takes many seconds to load its Unicode tables on each executor.
    """
    return F.translate(
        text, "".join(_UPPERCASE_LETTERS), "".join(map(str.lower, _UPPERCASE_LETTERS))
    )


def null_safe_key(value: Column) -> Column:
    """Build a null-safe join key that sorts by code point, with nulls last."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("~"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` uses it inside a higher-order array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into top-level columns, replacing any with the same names.

    The struct is wrapped in ``explode`` so a downstream filter on one field does not recompute it.
    """
    temp_name = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
