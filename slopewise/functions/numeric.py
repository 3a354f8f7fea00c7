"""Numeric expressions that treat null, NaN and infinity as missing values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from slopewise.functions.sql_text import number, quote


def is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double({quote(name)})) < double('inf')"


def finite_sql(name: str) -> str:
    return f"if({is_finite_sql(name)}, {quote(name)}, NULL)"


def is_finite(*names: str) -> Column:
    """Return true where all the named columns are finite, and false or null otherwise."""
    return F.expr(" AND ".join(is_finite_sql(name) for name in names))


def finite(name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.expr(finite_sql(name))


def finite_columns(names: Iterable[str]) -> list[Column]:
    """Apply :func:`finite` to each column, preserving its name."""
    return [F.expr(f"{finite_sql(name)} AS {quote(name)}") for name in names]


def count_missing(names: Iterable[str]) -> Column:
    """Count the null, NaN and infinite values per row across the named columns."""
    return F.expr(
        " + ".join(["0L", *(f"if({is_finite_sql(name)}, 0, 1)" for name in names)])
    )


def round_half_even(name: str, decimals: int) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even and scaling back.

    This matches NumPy, whereas Spark's ``round`` and ``bround`` use the decimal representation
    and differ on ties. Values too large to scale have no fractional part and are left unchanged.
    """
    value, scale = quote(name), number(10.0**decimals)
    return F.expr(
        f"if(abs({value} * {scale}) < double('inf'), rint({value} * {scale}) / {scale},"
        f" {finite_sql(name)})"
    )


def ratio(numerator: str, denominator: str, offset: float = 0.0) -> Column:
    """Return ``numerator / (denominator + offset)``, or null on division by zero."""
    return F.expr(
        f"try_divide({quote(numerator)}, {quote(denominator)} + {number(float(offset))})"
    )


def equal_width_bin(value: str, low: str, high: str, n_bins: int) -> Column:
    """Return a value's zero-based bin index in ``[low, high]``, or 0 if the bounds are equal."""
    value = quote(value)
    low = quote(low)
    high = quote(high)
    return F.expr(
        f"if({high} = {low}, 0L,"
        f" least(floor(({n_bins} * ({value} - {low})) / ({high} - {low})), {n_bins - 1}))"
    )
