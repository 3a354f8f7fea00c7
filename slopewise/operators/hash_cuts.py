"""Search for the MD5 cutoff that selects an exact fraction of rows, without a global sort.

Digests are uniformly distributed, so the cutoff is known in advance to within about
``1 / sqrt(n)``. Digests outside this margin are clamped to its bounds and aggregate into two
counts. One scan finds the cutoff for up to roughly ten million rows; larger inputs are first
scanned by digest prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.sql_text import array, quote, text
from slopewise.operators.arrow import to_matrix

# Approximate limit on the histogram buckets collected per seed in one scan.
MAX_CELLS = 20_000
# Search margin multiplied by sqrt(n); covers at least five standard deviations of the cutoff.
MARGIN = 2.5
# A digest's lead is the integer value of its hex prefix; this prefix length fits in a SMALLINT.
LEAD_DIGITS = 3

_DIGEST_DIGITS = 32
_AFTER_ALL_DIGITS = "g"


def digest(key: str, seed: int) -> str:
    """Build SQL for the hexadecimal MD5 digest of ``<seed>:<key>``."""
    return f"md5('{seed:d}:' || {quote(key)})"


def digest_with_seed_expr(key: str, seed: str) -> str:
    """Build SQL like :func:`digest`, with the seed given as a SQL expression."""
    return f"md5({seed} || ':' || {quote(key)})"


def lead(value: str) -> str:
    """Build SQL for the integer value of a digest's prefix. Null keys sort last."""
    decimal_prefix = f"conv(left({value}, {LEAD_DIGITS}), 16, 10)"
    return f"coalesce(smallint({decimal_prefix}), {16**LEAD_DIGITS}S)"


def digest_threshold(fraction: float) -> str:
    """Return the hex string below which the given fraction of all possible digests sorts."""
    return f"{int(max(fraction, 0) * 16**8):08x}" if fraction < 1 else _AFTER_ALL_DIGITS


def validate_fraction(fraction: float) -> float:
    if not 0 < fraction < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {fraction}.")
    return fraction


class HashCutoff(NamedTuple):
    """The highest digest in the selected fraction, with partial sums for the rows above it."""

    digest: str
    sums_above: Sequence[Sequence[float]] = ()


class _DigestRange(NamedTuple):
    low: str
    high: str

    def clamp(self, value: str) -> str:
        return f"greatest(least({value}, {text(self.high)}), {text(self.low)})"


def plan_searches(max_rows: int, fraction: float) -> list[Search]:
    """Plan a narrow search and a full fallback for rare misses, loose bounds or key skew."""
    margins = MARGIN / math.sqrt(max(max_rows, 1)), 1.0
    return [Search(max_rows, validate_fraction(fraction), margin) for margin in margins]


def plan_tight_searches(n_rows: int, fraction: float) -> list[Search]:
    """Like :func:`plan_searches`, with a tighter margin for an exact or nearly exact row count.

    The margin still covers five standard deviations, which shrink as the fraction moves from 0.5.
    """
    narrow, full = plan_searches(n_rows, fraction)
    return [
        replace(
            narrow, margin=narrow.margin * 2 * math.sqrt(fraction * (1 - fraction))
        ),
        full,
    ]


@dataclass(frozen=True)
class Search:
    max_rows: int
    share: float
    margin: float

    def stand_in(self, value: str, prefix_expr: str) -> str:
        """Build SQL that computes the digest only if its prefix may fall within the margin."""
        low, high = self._window()
        min_prefix = lead(text(low))
        max_prefix = lead(text(min(high, "f" * LEAD_DIGITS)))
        return (
            f"CASE WHEN {prefix_expr} > {max_prefix} THEN {text(high)}"
            f" WHEN {prefix_expr} < {min_prefix} THEN {text(low)} ELSE {value} END"
        )

    def run(
        self, df: DataFrame, digests: Sequence[str], sums: Sequence[str] = ()
    ) -> list[HashCutoff]:
        """Return each digest expression's cutoff, or an empty list if any is outside the margin."""
        digest_ranges = [self._window()] * len(digests)
        for prefix_length in self._prefix_lengths():
            counts = _count_by_prefix(df, digests, digest_ranges, prefix_length, sums)
            histograms = [
                counts.filter(pc.field("draw") == index)
                for index in range(len(digests))
            ]
            n_rows = pc.sum(histograms[0]["n"]).as_py()
            if not n_rows:
                return [HashCutoff("")] * len(digests)
            rank = math.ceil(Fraction(str(self.share)) * n_rows)
            cutoffs = [
                _find_cutoff_at_rank(histogram.sort_by("cell"), rank)
                for histogram in histograms
            ]
            if any(len(cutoff.digest) < prefix_length for cutoff in cutoffs):
                return []
            digest_ranges = [
                _DigestRange(cutoff.digest, cutoff.digest + _AFTER_ALL_DIGITS)
                for cutoff in cutoffs
            ]
        return cutoffs

    def _window(self) -> _DigestRange:
        return _DigestRange(
            digest_threshold(self.share - self.margin),
            digest_threshold(self.share + self.margin),
        )

    def _prefix_lengths(self) -> Iterator[int]:
        span = min(2 * self.margin, 1.0)
        while span * self.max_rows > MAX_CELLS:
            prefix_length = int(math.log(MAX_CELLS / span, 16))
            yield prefix_length
            span = 16.0**-prefix_length
        yield _DIGEST_DIGITS


def _count_by_prefix(
    df: DataFrame,
    digests: Sequence[str],
    digest_ranges: Sequence[_DigestRange],
    prefix_length: int,
    sums: Sequence[str],
) -> pa.Table:
    """Count rows per digest prefix. Rows above the range are counted for the first digest only."""
    clamped = array(
        bounds.clamp(value) for bounds, value in zip(digest_ranges, digests)
    )
    is_last_scan = prefix_length == _DIGEST_DIGITS
    bucket_expr = "_digest" if is_last_scan else f"left(_digest, {prefix_length})"
    agg_exprs = ["count(*) AS n"]
    if sums and is_last_scan:
        agg_exprs.append(f"{array(sums)} AS sums")
    return (
        df.selectExpr("*", f"posexplode({clamped}) AS (_draw, _digest)")
        .filter(
            f"_draw = 0 OR _digest != {array(text(bounds.high) for bounds in digest_ranges)}[_draw]"
        )
        .groupBy(F.expr("_draw AS draw"), F.expr(f"{bucket_expr} AS cell"))
        .agg(*map(F.expr, agg_exprs))
        .toArrow()
    )


def _find_cutoff_at_rank(histogram: pa.Table, rank: int) -> HashCutoff:
    """Return the cutoff for the bucket containing the 1-based rank; an empty digest if none does."""
    index = int(np.searchsorted(np.cumsum(histogram["n"].to_numpy()), rank))
    if index == histogram.num_rows:
        return HashCutoff("")
    buckets_above = histogram.slice(index + 1)
    has_sums = "sums" in histogram.column_names and buckets_above.num_rows
    return HashCutoff(
        histogram["cell"][index].as_py(),
        to_matrix([buckets_above["sums"]]).T if has_sums else (),
    )
