"""Exact near-duplicate detection for embeddings, using tiled comparisons along principal axes.

Unit vectors are projected onto their principal axes, sorted by the first component and split into
blocks. Each vector is compared only with the blocks within the search radius on that axis. Within
a tile (a pair of blocks), dot products are accumulated from the leading dimensions. The remainder
is bounded by the product of the two suffix norms, so most vectors are pruned in a few dimensions.

The axes affect only performance, never the result. If vectors are uniformly distributed over all
directions, every block is within the search radius and the number of tiles grows quadratically.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.execution import checkpoint, shuffle_partitions, written
from slopewise.llm import links
from slopewise.llm.expressions import column
from slopewise.operators.ordering import with_row_index

BLOCK_VALUES = 1 << 19
MIN_BLOCK_ROWS = 2048
STRIP_ROWS = 512
FIRST_DIMENSIONS = 16
N_SLABS = 4096
# Bounds are computed in single precision; this tolerance far exceeds the rounding error.
MARGIN = 1e-3


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Link all rows whose cosine similarity, in double precision, is at least ``threshold``.

    Returns each row's integer key, ``n_links``, ``component_id`` (the smallest key in its connected
    component) and ``kept`` (whether the key equals ``component_id``). A row has no links if its key
    is null, or if its vector is null, empty, zero or contains a null or non-finite value. Vectors
    of different lengths are never linked. Duplicate rows link to each other, and rows with the same
    key share a component. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1.")
    rows = vectors.select(
        column(key).cast("bigint").alias("id"), column(vector).alias("vector")
    )
    rows = rows.withColumn(
        "digest", F.when(_is_valid_embedding(), links.content_digest(F.col("vector")))
    )
    deduped = links.deduplicate_by_digest(rows)

    width_counts = deduped.groupBy(F.size("vector").alias("width")).count()
    width, n_rows = width_counts.agg(F.max_by("width", "count"), F.sum("count")).first()
    axes = _compute_principal_axes(deduped, width or 1)
    tiles = links.replicate_to_tiles(
        _assign_blocks(deduped, axes, n_rows or 0, threshold)
    )
    # Tiles are compute-heavy for their size, so their partitions must not be coalesced by size.
    tiles = tiles.repartition(shuffle_partitions(vectors.sparkSession), "low", "high")
    link_counts = tiles.groupBy("low", "high").applyInArrow(
        lambda tile: _compare_tile(tile, axes, threshold), links.LINK_COUNTS_SCHEMA
    )
    return links.summarise_links(rows, deduped, written(link_counts)).select(
        F.col("id").alias(key),
        "n_links",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("vector", lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    return F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)


def _unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of L2-normalized vectors for each vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(rows), length)
        )
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rotate(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto ``axes``, or return them unchanged if the dimensions do not match."""
    return unit_vectors @ axes if unit_vectors.shape[1] == len(axes) else unit_vectors


def _compute_principal_axes(deduped: DataFrame, width: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' covariance as columns, largest variance first."""

    def compute_partial_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            for _, unit_vectors in _unit_vectors(batch["vector"]):
                padded = np.pad(unit_vectors, ((0, 0), (0, 1)), constant_values=1)
                total += padded.T @ padded
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    same_width = deduped.select("vector").filter(F.size("vector") == width)
    sums = (
        same_width.mapInArrow(compute_partial_moments, "cell BIGINT, total DOUBLE")
        .groupBy("cell")
        .sum("total")
    )
    cells, totals = (values.to_numpy() for values in sums.toArrow().columns)
    moments = np.bincount(cells, totals, (width + 1) ** 2).reshape(width + 1, -1)
    moments = moments / max(moments[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.ascontiguousarray(np.linalg.eigh(covariance).eigenvectors[:, ::-1])


def _assign_blocks(
    deduped: DataFrame, axes: np.ndarray, n_rows: int, threshold: float
) -> DataFrame:
    """Add each vector's ``block`` on the first axis and ``partners``, the blocks in its radius."""

    def add_projection(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projection = np.zeros(batch.num_rows)
            for rows, unit_vectors in _unit_vectors(batch["vector"]):
                projection[rows] = _rotate(unit_vectors, axes[:, :1])[:, 0]
            yield batch.append_column("lead", pa.array(projection))

    def bucketize(projection: Column) -> Column:
        clamped = F.greatest(
            F.lit(0), F.least(F.floor((projection + 1) / 2 * N_SLABS), F.lit(N_SLABS))
        )
        return clamped.cast("int")

    n_cores = deduped.sparkSession.sparkContext.defaultParallelism
    max_rows_for_parallelism = math.ceil((n_rows + 1) / math.sqrt(2 * n_cores))
    block_rows = min(
        max(BLOCK_VALUES // len(axes), MIN_BLOCK_ROWS), max_rows_for_parallelism
    )
    projected = checkpoint(
        deduped.mapInArrow(
            add_projection, deduped.withColumn("lead", F.lit(0.0)).schema
        )
    )
    ranked = with_row_index(projected, "rank", ["lead", "id"])
    blocked = checkpoint(ranked.withColumn("block", F.expr(f"rank DIV {block_rows}")))

    min_blocks = np.full(N_SLABS + 1, n_rows)
    max_blocks = np.zeros(N_SLABS + 1, int)
    block_ranges = blocked.groupBy(bucketize(F.col("lead"))).agg(
        F.min("block"), F.max("block")
    )
    for bucket, low, high in block_ranges.collect():
        min_blocks[bucket], max_blocks[bucket] = low, high
    lower_bounds, upper_bounds = (
        F.from_json(F.lit(json.dumps(blocks.tolist())), "array<bigint>")
        for blocks in (
            np.minimum.accumulate(min_blocks[::-1])[::-1],
            np.maximum.accumulate(max_blocks),
        )
    )
    projection = F.col("lead")
    radius = math.sqrt(2 - 2 * threshold) + MARGIN
    partners = F.sequence(
        lower_bounds[bucketize(projection - radius)],
        upper_bounds[bucketize(projection + radius)],
    )
    return blocked.withColumn("partners", partners).drop("rank", "lead")


class _VectorChunk:
    """A few hundred rotated unit vectors, split by dimension into stages that double in width."""

    def __init__(
        self, rows: np.ndarray, unit_vectors: np.ndarray, axes: np.ndarray
    ) -> None:
        self.rows, self.units = rows, unit_vectors
        rotated = _rotate(unit_vectors, axes).astype(np.float32)
        boundaries = [0, FIRST_DIMENSIONS]
        while boundaries[-1] < unit_vectors.shape[1]:
            boundaries.append(2 * boundaries[-1])
        # Append the suffix norm, so one matrix product gives the stage's partial dot product plus
        # an upper bound on the remainder.
        self.stages = [
            np.column_stack(
                [rotated[:, start:stop], np.linalg.norm(rotated[:, stop:], axis=1)]
            )
            for start, stop in pairwise(boundaries)
        ]

    def pairs_with(
        self, other: _VectorChunk, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        left_idx = np.arange(len(self.rows))
        right_idx = np.arange(len(other.rows))
        partial_dot = np.float32(0)
        for left_stage, right_stage in zip(self.stages, other.stages):
            upper_bound = left_stage[left_idx] @ right_stage[right_idx].T
            upper_bound += partial_dot
            is_candidate = upper_bound >= threshold - MARGIN
            left_mask = is_candidate.any(axis=1)
            right_mask = is_candidate.any(axis=0)
            left_idx = left_idx[left_mask]
            right_idx = right_idx[right_mask]
            if not len(left_idx):
                break
            residual = np.outer(left_stage[left_idx, -1], right_stage[right_idx, -1])
            partial_dot = upper_bound[np.ix_(left_mask, right_mask)] - residual
        left, right = np.nonzero(
            self.units[left_idx] @ other.units[right_idx].T >= threshold
        )
        return self.rows[left_idx[left]], other.rows[right_idx[right]]


def _compare_tile(tile: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    link_counter = links.LinkCounter(tile)
    *sides, is_diagonal = links.get_tile_block_indices(tile)
    for rows, unit_vectors in _unit_vectors(tile["vector"].combine_chunks()):
        low_chunks, high_chunks = (
            _split_into_chunks(rows, unit_vectors, side, axes) for side in sides
        )
        for index, low_chunk in enumerate(low_chunks):
            for high_chunk in high_chunks[index if is_diagonal else 0 :]:
                left, right = low_chunk.pairs_with(high_chunk, threshold)
                pair_filter = left < right if is_diagonal else slice(None)
                link_counter.add(left[pair_filter], right[pair_filter])
    return link_counter.to_table()


def _split_into_chunks(
    rows: np.ndarray, unit_vectors: np.ndarray, side: np.ndarray, axes: np.ndarray
) -> list[_VectorChunk]:
    indices = np.flatnonzero(np.isin(rows, side))
    chunk_indices = (
        indices[start : start + STRIP_ROWS]
        for start in range(0, len(indices), STRIP_ROWS)
    )
    return [_VectorChunk(rows[idx], unit_vectors[idx], axes) for idx in chunk_indices]
