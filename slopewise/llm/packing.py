"""Bin-pack pieces into as few training sequences as possible and report the optimality gap.

Pieces are assigned to partitions of bounded size, each packed with best-fit decreasing. A
partition whose sequence count equals its lower bound is provably optimal. The remaining partitions
are merged in small groups and repacked, and the new packing is kept only if it uses fewer
sequences. Packing uses only the lengths; tokens and other columns are joined back at the end.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.execution import SizedTable, checkpoint, measure, written
from slopewise.llm.bins import best_fit_decreasing, lower_bound
from slopewise.llm.expressions import column, unique_column_name
from slopewise.llm.word_arrays import lengths_to_offsets
from slopewise.operators.joins import join_lookup
from slopewise.operators.ordering import with_row_index

log = logging.getLogger(__name__)

PARTITIONS_PER_EXCHANGE = 8

_ADDED_COLUMNS = ("sequence_id", "offset", "partition", "gap")
_COLUMNS = ("row", "rank", "length", *_ADDED_COLUMNS)
_SCHEMA = ", ".join(f"`{name}` BIGINT" for name in _COLUMNS)


def pack(
    pieces: DataFrame,
    capacity: int,
    length: str = "length",
    order_by: Sequence[str] = (),
    partition_pieces: int = 8192,
    max_exchanges: int = 3,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``; pieces in a sequence are contiguous.

    Also adds ``partition`` and ``gap``, the partition's sequence count minus its lower bound (0
    means optimal). Existing columns with these names are replaced and others pass through.
    Repacking stops when fewer than two partitions have a gap, when a round saves no sequences, or
    after ``max_exchanges`` rounds.

    With ``order_by``, pieces are range-partitioned, neighbouring partitions are repacked together,
    and sequence ids ascend in that order. Otherwise pieces are assigned at random, which packs best.

    Each row is a separate piece, including duplicates, and empty input gives empty output. Rows
    whose length is null or outside 1 to ``capacity`` get nulls in the added columns.
    """
    row_id_col = unique_column_name(pieces, "row")
    materialized = written(
        pieces.drop(*_ADDED_COLUMNS).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    n_pieces = max(materialized.count(), 1)
    n_partitions = math.ceil(n_pieces / partition_pieces)
    sort_keys = {f"key_{index}": column(name) for index, name in enumerate(order_by)}
    projection = {
        "row": F.col(row_id_col),
        "length": column(length).cast("bigint"),
        **sort_keys,
    }
    items = materialized.select(
        *(expr.alias(name) for name, expr in projection.items())
    )
    if sort_keys:
        ranked = with_row_index(items, "rank", [*sort_keys, "row"]).drop(*sort_keys)
        partition = F.expr(f"rank DIV {math.ceil(n_pieces / n_partitions)}")
    else:
        ranked = items.withColumn("rank", F.col("row"))
        partition = F.pmod(F.xxhash64("row"), n_partitions)
    partitioned = ranked.filter(F.col("length").between(1, capacity)).withColumns(
        {"partition": partition, "sequence_id": F.col("rank")}
    )
    packed = checkpoint(
        _repack_groups(partitioned.withColumn("group", F.col("partition")), capacity)
    )

    prev_n_sequences = math.inf
    for iteration in range(max_exchanges):
        partitions = packed.groupBy("partition", "gap").agg(
            F.expr("count_if(`offset` = 0) AS n")
        )
        n_sequences, n_with_gap = partitions.agg(
            F.sum("n"), F.count_if(F.col("gap") > 0)
        ).first()
        log.info(
            "%s sequences; %d of %d partitions have a gap.",
            n_sequences,
            n_with_gap,
            n_partitions,
        )
        if n_with_gap < 2 or n_sequences == prev_n_sequences:
            break
        prev_n_sequences = n_sequences
        groups = _group_partitions(
            partitions.filter("gap > 0"), n_with_gap, is_staggered=iteration % 2 == 1
        )
        repacked = _repack_groups(
            join_lookup(packed, groups, ["partition"], "inner"), capacity
        )
        packed = checkpoint(packed.filter("gap = 0").unionByName(repacked))
    assignments = measure(
        packed.select(F.col("row").alias(row_id_col), *_ADDED_COLUMNS)
    )
    return join_lookup(materialized, assignments, [row_id_col]).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its pieces' ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _group_partitions(
    partitions: DataFrame, n_partitions: int, is_staggered: bool
) -> SizedTable:
    """Group neighbouring partitions; ``is_staggered`` shifts the boundaries by half a group."""
    ranked = with_row_index(
        partitions, "rank", ["partition"], max_group_rows=n_partitions
    )
    shift = is_staggered * PARTITIONS_PER_EXCHANGE // 2
    group_expr = f"(rank + {shift}) DIV {PARTITIONS_PER_EXCHANGE} AS group"
    groups = ranked.selectExpr("partition", group_expr)
    return SizedTable.of_numbers(groups, n_partitions)


def _repack_groups(items: DataFrame, capacity: int) -> DataFrame:
    return items.groupBy("group").applyInArrow(
        lambda group: _repack_group(group, capacity), _SCHEMA
    )


def _repack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Repack a group's pieces and assign whole sequences round-robin to its partitions."""
    group = group.sort_by("rank")
    row_ids, ranks, lengths = (
        group[name].to_numpy() for name in ("row", "rank", "length")
    )
    bins = np.unique(group["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = min(bins, best_fit_decreasing(lengths, capacity), key=np.max)
    bins = min(bins, _repack_partial_bins(bins, lengths, capacity), key=np.max)

    order = np.argsort(bins, kind="stable")
    bin_starts = lengths_to_offsets(np.bincount(bins))
    group_offsets = lengths_to_offsets(lengths[order])
    row_ids, ranks, lengths, bins = (
        row_ids[order],
        ranks[order],
        lengths[order],
        bins[order],
    )
    partitions = np.unique(group["partition"].to_numpy())
    partition_indices = bins % len(partitions)
    gaps = [
        len(bin_starts[index :: len(partitions)])
        - lower_bound(lengths[partition_indices == index], capacity)
        for index in range(len(partitions))
    ]
    sequence_ids = ranks[bin_starts][bins]
    offsets = group_offsets - group_offsets[bin_starts][bins]
    added_columns = (
        sequence_ids,
        offsets,
        partitions[partition_indices],
        np.take(gaps, partition_indices),
    )
    return pa.table([row_ids, ranks, lengths, *added_columns], _COLUMNS)


def _repack_partial_bins(
    bins: np.ndarray, lengths: np.ndarray, capacity: int
) -> np.ndarray:
    in_partial_bin = (np.bincount(bins, lengths) < capacity)[bins]
    new_bins = bins.copy()
    new_bins[in_partial_bin] = len(bins) + best_fit_decreasing(
        lengths[in_partial_bin], capacity
    )
    return np.unique(new_bins, return_inverse=True)[1]
