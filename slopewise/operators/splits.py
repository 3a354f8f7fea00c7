"""Reproducible train/test splits and cross-validation folds.

Assignment is a function of the row's key, so it does not depend on partitioning, row order or
task retries. Exact sizes come from computing the cutoffs first; the rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import batched
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType

from slopewise.errors import NotEnoughRowsError
from slopewise.execution import cached, spread
from slopewise.functions.sql_text import array, number, quote, text
from slopewise.operators import hash_cuts
from slopewise.operators.moments import Moments
from slopewise.operators.ordering import with_row_index
from slopewise.operators.quantiles import (
    OrderStatistics,
    RankSelector,
    compute_order_statistics,
)

SEED = 42
TEST_SIZE = 0.2
N_FOLDS = 5
SEEDS = range(20)
SEEDS_PER_BLOCK = 7

# Training-set moments, keyed by the columns requested for a fit and then by split number.
MomentsCache = dict[tuple[str, ...], dict[int, Moments]]


@dataclass(frozen=True)
class Split:
    """A single train/test split. For ``train_sums``, see :func:`exact_split`."""

    rows: DataFrame
    is_test: Column
    train_sums: Sequence[Sequence[float]] = ()

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~self.is_test)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(self.is_test)

    def labelled(self) -> DataFrame:
        """Return all rows with a ``split`` column set to 'train' or 'test'."""
        return self.rows.withColumn(
            "split", F.when(self.is_test, "test").otherwise("train")
        )


@dataclass(frozen=True)
class Folds:
    """Cross-validation folds defined by a ``fold`` column; each fold is the test set once."""

    label: ClassVar[str] = "fold"
    rows: DataFrame
    numbers: Sequence[int]
    moments: MomentsCache = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def split(self, fold: int) -> Split:
        return Split(self.rows, F.col(self.label) == fold)

    def held_out(self) -> DataFrame:
        """Return the test rows of every split, labelled by split."""
        return self.rows

    def training_parts(self) -> tuple[DataFrame, dict[int, list[int]]]:
        """Return the labelled rows and the labels that make up each split's training set."""
        return self.rows, {
            fold: [n for n in self.numbers if n != fold] for fold in self.numbers
        }


@dataclass(frozen=True)
class RepeatedSplits:
    """Independent splits of the same rows, one per seed, with the interface of :class:`Folds`.

    ``leads`` maps each seed to the name of its digest prefix column, and ``cuts`` maps it to the
    highest digest in its test set.
    """

    label: ClassVar[str] = "random_state"
    rows: DataFrame
    key: str
    leads: dict[int, str]
    cuts: dict[int, str]
    moments: MomentsCache = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def numbers(self) -> Sequence[int]:
        return list(self.cuts)

    def split(self, seed: int) -> Split:
        return Split(self.rows, F.expr(self._is_test(seed)))

    def held_out(self) -> DataFrame:
        cutoffs = [text(cutoff) for cutoff in self.cuts.values()]
        seed, cutoff, cutoff_prefix = (
            f"{array(seed_exprs)}[_index]"
            for seed_exprs in (
                map(number, self.numbers),
                cutoffs,
                map(hash_cuts.lead, cutoffs),
            )
        )
        explode_expr = f"posexplode({array(self.leads.values())}) AS (_index, _lead)"
        digest = hash_cuts.digest_with_seed_expr(self.key, seed)
        test_df = self.rows.selectExpr("*", explode_expr).filter(
            _digest_at_most_sql(digest, "_lead", cutoff, cutoff_prefix)
        )
        return test_df.selectExpr("* EXCEPT (_index, _lead)", f"{seed} AS {self.label}")

    def training_parts(self) -> tuple[DataFrame, dict[int, list[int]]]:
        """Return the labelled rows and the labels that make up each split's training set.

        Each label encodes a test-membership bitmask for a block of seeds, so a row is duplicated
        only once per block.
        """
        n_masks = 2**SEEDS_PER_BLOCK
        label_exprs, train_labels = [], {}
        for index, seeds in enumerate(batched(self.numbers, SEEDS_PER_BLOCK)):
            offset, bits = index * n_masks, {
                seed: 2**bit for bit, seed in enumerate(seeds)
            }
            bit_exprs = (
                f"if({self._is_test(seed)}, {bits[seed]}, 0)" for seed in seeds
            )
            label_exprs.append(" + ".join([str(offset), *bit_exprs]))
            for seed in seeds:
                train_labels[seed] = [
                    offset + mask for mask in range(n_masks) if not mask & bits[seed]
                ]
        return self._labelled(label_exprs), train_labels

    def _is_test(self, seed: int) -> str:
        digest = hash_cuts.digest(self.key, seed)
        cutoff = text(self.cuts[seed])
        return _digest_at_most_sql(
            digest, self.leads[seed], cutoff, hash_cuts.lead(cutoff)
        )

    def _labelled(self, label_exprs: Iterable[str]) -> DataFrame:
        return self.rows.selectExpr(
            "*", f"explode({array(label_exprs)}) AS {self.label}"
        )


Resampling = Folds | RepeatedSplits


def approximate_split(
    rows: DataFrame, key: str, seed: int = SEED, test_size: float = TEST_SIZE
) -> Split:
    """Assign approximately ``test_size`` of the keys to the test set.

    No scan is needed, and adding rows never changes existing assignments.
    """
    cutoff = hash_cuts.digest_threshold(hash_cuts.validate_fraction(test_size))
    return Split(rows, F.expr(f"{hash_cuts.digest(key, seed)} < {text(cutoff)}"))


def exact_split(
    rows: DataFrame,
    key: str,
    seed: int = SEED,
    test_size: float = TEST_SIZE,
    max_rows: int | None = None,
    sums: Sequence[str] = (),
) -> Split:
    """Hold out the ``ceil(test_size * n)`` rows with the lowest MD5 of ``<seed>:<key>``.

    Keys must not be null. Rows that share a key stay together, even if that enlarges the test set.
    Passing a tight upper bound as ``max_rows`` avoids a row count. The additive SQL aggregates in
    ``sums`` are computed during the cutoff search and returned as partial sums of the training set.
    """
    digest = hash_cuts.digest(key, seed)
    for search in hash_cuts.plan_searches(
        rows.count() if max_rows is None else max_rows, test_size
    ):
        if cutoffs := search.run(rows, [digest], sums):
            return Split(
                rows,
                F.expr(f"{digest} <= {text(cutoffs[0].digest)}"),
                cutoffs[0].sums_above,
            )
    raise ValueError(f"The key {key!r} must not be null.")


@contextmanager
def repeated_splits(
    rows: DataFrame,
    key: str,
    seeds: Sequence[int] = SEEDS,
    test_size: float = TEST_SIZE,
    max_rows: int | None = None,
) -> Iterator[RepeatedSplits]:
    """Compute an :func:`exact_split` for each seed with a single scan of ``rows``.

    Hashing dominates the cost, so digest prefixes are cached with the rows for the ``with`` block.
    The prefix determines the assignment of nearly every row; only rows near a cutoff are rehashed.
    """
    digests = {seed: hash_cuts.digest(key, seed) for seed in seeds}
    prefix_cols = {seed: f"_draw_{index}" for index, seed in enumerate(digests)}
    prefix_exprs = [
        f"{hash_cuts.lead(digests[s])} AS {prefix_cols[s]}" for s in prefix_cols
    ]
    with cached(spread(rows).selectExpr("*", *prefix_exprs)) as hashed_df:
        n_rows = hashed_df.count() if max_rows is None else max_rows
        for search in hash_cuts.plan_tight_searches(n_rows, test_size):
            proxy_exprs = [
                f"{search.stand_in(digests[s], prefix_cols[s])} AS {prefix_cols[s]}"
                for s in prefix_cols
            ]
            if cutoffs := search.run(
                hashed_df.selectExpr(*proxy_exprs), list(prefix_cols.values())
            ):
                cutoff_by_seed = {
                    seed: cutoff.digest for seed, cutoff in zip(prefix_cols, cutoffs)
                }
                yield RepeatedSplits(hashed_df, key, prefix_cols, cutoff_by_seed)
                return
    raise ValueError(f"The key {key!r} must not be null.")


def contiguous_folds(rows: DataFrame, order_by: str, n_folds: int = N_FOLDS) -> Folds:
    """Assign contiguous folds ordered by a unique key; the first ``n mod k`` get one extra row."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")

    def get_start_ranks(count: int) -> list[int]:
        fold_size, remainder = divmod(count, n_folds)
        return [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]

    key_type = rows.schema[order_by].dataType
    if isinstance(key_type, (IntegralType, DoubleType)):
        stats = compute_order_statistics(rows, [order_by], get_start_ranks)[order_by]
    else:
        stats = _compute_key_order_statistics(rows, order_by, get_start_ranks)
    if stats.count < n_folds:
        raise NotEnoughRowsError(f"Cannot cut {n_folds} folds from {stats.count} rows.")
    start_keys = [
        F.lit(stats.at_rank[rank]).cast(key_type)
        for rank in get_start_ranks(stats.count)
    ]
    fold = sum(
        ((F.col(quote(order_by)) >= start).cast("int") for start in start_keys),
        F.expr("1L"),
    )
    return Folds(rows.withColumn(Folds.label, fold), range(1, n_folds + 1))


def assign_grouped_folds(
    rows: DataFrame, group: str, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> Folds:
    """Hash each group to a single fold; rows with a null ``group`` are hashed by ``key``."""
    hash_key = f"coalesce('group:' || {quote(group)}, 'row:' || {quote(key)})"
    fold = F.expr(f"1 + pmod(xxhash64({number(seed)}, {hash_key}), {n_folds})")
    return Folds(rows.withColumn(Folds.label, fold), range(1, n_folds + 1))


def _digest_at_most_sql(
    digest: str, prefix: str, cutoff: str, cutoff_prefix: str
) -> str:
    """Build SQL for ``digest <= cutoff`` that computes the digest only when the prefixes match."""
    return f"if({prefix} = {cutoff_prefix}, {digest} <= {cutoff}, {prefix} < {cutoff_prefix})"


def _compute_key_order_statistics(
    rows: DataFrame, key: str, select_ranks: RankSelector
) -> OrderStatistics:
    """Return order statistics of non-numeric keys as strings. This requires sorting the keys."""
    keys_df = rows.selectExpr(f"{quote(key)} AS value")
    count = keys_df.count()
    selected_df = with_row_index(keys_df, "rank", ["value"]).filter(
        F.col("rank").isin(*select_ranks(count))
    )
    return OrderStatistics(
        count, dict(selected_df.selectExpr("rank", "string(value)").collect())
    )
