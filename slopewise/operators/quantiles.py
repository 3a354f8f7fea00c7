"""Exact order statistics in two table scans, without sorting or shuffling the values.

The first scan builds a histogram with narrow log-scale bins (cells), so the value range need not be
known. The second scan reads only the cells that contain a target rank. If those cells are still too
large, their rows are cached and subdivided in further passes. Only per-cell aggregates leave the
executors, and their number is independent of the table size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Hashable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from slopewise.execution import cached
from slopewise.functions.numeric import finite_sql
from slopewise.functions.sql_text import array, number, quote, quote_all

CELLS_PER_E_FOLD = 256
CELLS_PER_BRACKET = 2048
# Brackets with at most this many values are counted by distinct value, which ends the search.
MAX_LISTED_VALUES = 32_768

_LOG_CELL = f"coalesce(4 * floor(ln(abs(double(value))) * {CELLS_PER_E_FOLD}) + if(value < 0, 1, 2), 0)"

# Maps a column's value count to the zero-based ranks to compute.
RankSelector = Callable[[int], Iterable[int]]


@dataclass
class OrderStatistics:
    """A column's finite value count and its values at selected zero-based ranks."""

    count: int
    at_rank: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float | None:
        """Interpolate linearly at sorted position ``probability * (count - 1)``."""
        if not self.count:
            return None
        position = probability * (self.count - 1)
        lower = self.at_rank[math.floor(position)]
        upper = self.at_rank[math.ceil(position)]
        weight = position - math.floor(position)
        return float(lower) if lower == upper else lower * (1 - weight) + upper * weight


def quantile_ranks(probabilities: Sequence[float]) -> RankSelector:
    """Return a selector for the ranks required by :meth:`OrderStatistics.quantile`."""
    return lambda count: {
        round_fn(probability * (count - 1))
        for probability in probabilities
        for round_fn in (math.floor, math.ceil)
    }


def compute_quantiles(
    table: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float | None]]:
    """Compute interpolated quantiles of each column's finite values, or ``None`` if it has none.

    Results are exact by default. A positive ``rank_error`` allows ranks to be off by that fraction
    of the value count, which skips the final passes.
    """
    stats = compute_order_statistics(
        table, columns, quantile_ranks(probabilities), rank_error
    )
    return {name: [stats[name].quantile(p) for p in probabilities] for name in columns}


def compute_order_statistics(
    table: DataFrame,
    columns: Sequence[str],
    select_ranks: RankSelector,
    rank_error: float = 0.0,
) -> dict[str, OrderStatistics]:
    """Compute each column's values at the ranks given by ``select_ranks(count)``.

    If all columns have integer types, values keep their full 64-bit precision.
    """
    return compute_subset_order_statistics(
        table, columns, select_ranks, "0", {"all": [0]}, rank_error
    )["all"]


def compute_subset_order_statistics(
    table: DataFrame,
    columns: Sequence[str],
    select_ranks: RankSelector,
    part: str,
    subsets: Mapping[Hashable, Collection[int]],
    rank_error: float = 0.0,
) -> dict[Hashable, dict[str, OrderStatistics]]:
    """Compute order statistics for overlapping row subsets using shared scans.

    The SQL expression ``part`` assigns each row to one of a few numbered parts, such as folds, and
    each subset is a union of parts. See also :func:`compute_order_statistics`.
    """
    all_integral = all(
        isinstance(table.schema[name].dataType, IntegralType) for name in columns
    )
    sql_type = "bigint" if all_integral else "double"
    cast_exprs = (f"{sql_type}({name}) AS {name}" for name in quote_all(columns))
    values_df = table.selectExpr(f"{part} AS _part", *cast_exprs)
    histogram = _count_cells(
        values_df, [finite_sql(name) for name in columns], _LOG_CELL
    )

    stats = {subset: {} for subset in subsets}
    searches = []
    for (subset, parts), (series, name) in product(subsets.items(), enumerate(columns)):
        count = pc.sum(_filter_cells(histogram, series, parts)["n"]).as_py() or 0
        result = stats[subset][name] = OrderStatistics(count)
        tolerance = math.floor(rank_error * (count - 1))
        target_ranks = [rank for rank in select_ranks(count) if 0 <= rank < count]
        searches += [
            _RankSearch(result, name, parts, rank, tolerance, series, rank)
            for rank in target_ranks
        ]

    if brackets := _narrow_searches(searches, histogram):
        pending_columns = quote_all(
            dict.fromkeys(bracket.column for bracket in brackets)
        )
        candidates_df = values_df.filter(_in_any_bracket_sql(brackets)).select(
            "_part", *pending_columns
        )
        skip_cache = rank_error or all(bracket.is_small for bracket in brackets)
        with nullcontext() if skip_cache else cached(candidates_df):
            while brackets:
                brackets = _narrow_searches(
                    searches, _count_in_brackets(candidates_df, brackets)
                )
    return stats


class _Bracket(NamedTuple):
    """A closed interval of a column's values that is known to contain a target rank."""

    column: str
    low: float
    high: float
    is_small: bool

    def holds(self) -> str:
        column_sql = quote(self.column)
        return f"{column_sql} >= {number(self.low)} AND {column_sql} <= {number(self.high)}"


@dataclass
class _RankSearch:
    """Search state for a ``rank``, located at ``offset`` in a ``series`` of the last histogram."""

    result: OrderStatistics
    column: str
    parts: Collection[int]
    rank: int
    slack: int
    series: int
    offset: int

    def narrow(self, histogram: pa.Table) -> _Bracket | None:
        """Record the value if ``histogram`` determines it; otherwise return the next bracket."""
        merged = (
            _filter_cells(histogram, self.series, self.parts)
            .group_by("cell", use_threads=False)
            .aggregate([("n", "sum"), ("low", "min"), ("high", "max")])
            .sort_by("low_min")
        )
        cumulative_counts = np.cumsum(merged["n_sum"].to_numpy())
        index = int(np.searchsorted(cumulative_counts, self.offset, side="right"))
        cell, count, low, high = (
            merged[name][index].as_py()
            for name in ("cell", "n_sum", "low_min", "high_max")
        )
        self.offset -= int(cumulative_counts[index]) - count
        if low == high or self.offset <= self.slack:
            self.result.at_rank[self.rank] = low
            return None
        if count - 1 - self.offset <= self.slack:
            self.result.at_rank[self.rank] = high
            return None
        in_cell = (pc.field("series") == self.series) & (pc.field("cell") == cell)
        is_small = pc.sum(histogram.filter(in_cell)["n"]).as_py() <= MAX_LISTED_VALUES
        return _Bracket(self.column, low, high, is_small)


def _narrow_searches(
    searches: Iterable[_RankSearch], histogram: pa.Table
) -> list[_Bracket]:
    """Advance the unresolved searches. Each distinct bracket becomes a series in the next pass."""
    series_by_bracket: dict[_Bracket, int] = {}
    for search in searches:
        if search.rank not in search.result.at_rank and (
            bracket := search.narrow(histogram)
        ):
            search.series = series_by_bracket.setdefault(
                bracket, len(series_by_bracket)
            )
    return list(series_by_bracket)


def _filter_cells(histogram: pa.Table, series: int, parts: Collection[int]) -> pa.Table:
    return histogram.filter(
        (pc.field("series") == series) & pc.field("_part").isin(list(parts))
    )


def _in_any_bracket_sql(brackets: Sequence[_Bracket]) -> str:
    return " OR ".join(bracket.holds() for bracket in brackets)


def _count_in_brackets(df: DataFrame, brackets: Sequence[_Bracket]) -> pa.Table:
    """Count rows by distinct value in small brackets and by equal-width cell in the others."""
    value_exprs = [
        f"if({bracket.holds()}, {quote(bracket.column)}, NULL)" for bracket in brackets
    ]
    low = array(number(bracket.low) for bracket in brackets)
    width = array(number(bracket.high - bracket.low) for bracket in brackets)
    is_small = array(str(bracket.is_small) for bracket in brackets)
    cell_expr = (
        f"if({is_small}[series], value,"
        f" floor((value - {low}[series]) / {width}[series] * {CELLS_PER_BRACKET}))"
    )
    return _count_cells(
        df.filter(_in_any_bracket_sql(brackets)), value_exprs, cell_expr
    )


def _count_cells(df: DataFrame, value_exprs: Sequence[str], cell: str) -> pa.Table:
    return (
        df.selectExpr("_part", f"posexplode({array(value_exprs)}) AS (series, value)")
        .filter("value IS NOT NULL")
        .groupBy("series", "_part", F.expr(f"{cell} AS cell"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .toArrow()
    )
