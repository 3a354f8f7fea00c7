"""Helpers for building safely escaped Spark SQL fragments.

Passing an expression over many columns to Spark as one string takes a single JVM call, whereas
the ``Column`` API makes several per operator.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from numbers import Integral


def quote(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def number(value: float | None) -> str:
    """Format ``value`` as a BIGINT or DOUBLE literal without losing precision."""
    if value is None:
        return "double(NULL)"
    if isinstance(value, Integral):
        return f"({value}L)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Format a string literal, also escaping braces to prevent Spark's ``${name}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def struct(fields: Mapping[str, str]) -> str:
    return f"struct({', '.join(f'{value} AS {quote(name)}' for name, value in fields.items())})"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` call that emits one row per mapping of column names to expressions.

    With aggregate expressions, this summarises many columns in one wide aggregation and unpivots
    the result afterwards, so the input rows are never exploded.
    """
    return f"inline({array(map(struct, rows))})"
