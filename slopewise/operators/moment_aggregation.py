"""Distributed aggregation of rows into :class:`~slopewise.operators.moments.Moments`.

Narrow tables are summed in the JVM, which is fastest but suffers catastrophic cancellation when a
column is nearly constant or collinear. When that is detected, or the table is wide, the data is
centred per partition in NumPy instead. Either way, only partial aggregates are shuffled. All
column values must be finite.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain, combinations_with_replacement, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from slopewise.execution import task_block_id
from slopewise.functions.sql_text import array, quote
from slopewise.operators.arrow import read_next_chunk, to_matrix
from slopewise.operators.moments import Moments, merge_moments

# Above this many columns, the sums no longer fit in one code-generated aggregation loop.
MAX_SUMMED_COLUMNS = 12
# Power sums are used only if every direction retains this fraction of its uncentred magnitude.
MIN_SURVIVING_SHARE = 1e-5
# A task flushes its partial aggregates once it has buffered this many groups.
MAX_OPEN_GROUPS = 10_000
# Input bytes buffered per key seen, just enough to amortise the overhead of a NumPy call.
CHUNK_BYTES_PER_KEY = 16 << 10
# Initial chunk size, used before any keys have been seen.
FIRST_CHUNK_BYTES = 1 << 20

# Splits a record batch into (grouping key, value matrix) pairs.
BatchSplitter = Callable[[pa.RecordBatch], Iterable[tuple[Hashable, np.ndarray]]]


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of all rows. An array column is treated as one column per element."""
    return merge_moments(moments_by(df, columns, None).values())


def moments_by(
    df: DataFrame,
    columns: Sequence[str],
    key: str | None,
    key_groups: Mapping[Hashable, Sequence[Hashable]] | None = None,
) -> dict[Hashable, Moments]:
    """Compute moments per value of a low-cardinality key, or per named group in ``key_groups``."""

    def group_partials(partials: dict) -> dict[Hashable, list]:
        members = (
            {value: [value] for value in partials} if key_groups is None else key_groups
        )
        return {
            name: [partials[value] for value in members[name] if value in partials]
            for name in members
        }

    if sum_exprs := build_power_sum_exprs(df, columns):
        grouped = df.groupBy(quote(key)) if key else df.groupBy()
        sum_rows = grouped.agg(F.expr(f"{array(sum_exprs)} AS sums")).collect()
        partials = {
            row[0] if key else 0: row.sums for row in sum_rows if row.sums[0] > 0
        }
        group_moments = {
            name: moments_from_power_sums(members)
            for name, members in group_partials(partials).items()
        }
        if all(moments is not None for moments in group_moments.values()):
            return group_moments
    partials = dict(unpack(compute_moments_by_key(df, columns, key).toArrow()))
    return {
        name: merge_moments(members)
        for name, members in group_partials(partials).items()
    }


def compute_centred_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Like :func:`compute_moments`, for data where power sums are known to be unsuitable."""
    return merge_moments(
        moments
        for _, moments in unpack(compute_moments_by_key(df, columns, None).toArrow())
    )


def build_power_sum_exprs(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Build SQL aggregates for count, sums and sums of products; none for wide or array input."""
    has_arrays = any(
        isinstance(df.schema[name].dataType, ArrayType) for name in columns
    )
    if has_arrays or len(columns) > MAX_SUMMED_COLUMNS:
        return []
    values = [f"double({quote(name)})" for name in columns]
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(values, 2)]
    return ["double(count(*))", *(f"sum({term})" for term in values + products)]


def moments_from_power_sums(partial_sums: Sequence[Sequence[float]]) -> Moments | None:
    """Combine :func:`build_power_sum_exprs` results into moments; None if numerically unstable."""
    if not len(partial_sums):
        return Moments.empty()
    # The sums form the upper triangle of the Gram matrix of a constant 1 and the columns.
    packed = np.sum(partial_sums, axis=0)
    size = math.isqrt(2 * len(packed))
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = gram.T[np.triu_indices(size)] = packed
    count = gram[0, 0]
    mean = gram[0, 1:] / gram[0, 0]
    norms = np.sqrt(np.diag(gram)[1:])
    if not (np.isfinite(gram).all() and norms.all()):
        return None
    scatter = gram[1:, 1:] - count * np.outer(mean, mean)
    min_eigenvalue = np.linalg.eigvalsh(scatter / np.outer(norms, norms)).min()
    return (
        Moments(int(count), mean, scatter)
        if min_eigenvalue >= MIN_SURVIVING_SHARE
        else None
    )


def compute_moments_by_key(
    df: DataFrame, columns: Sequence[str], key: str | None
) -> DataFrame:
    """Aggregate into columns ``key, n_rows, mean, scatter`` for a key of any cardinality."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[Hashable, np.ndarray]]:
        keys = batch.column(0).dictionary_encode(null_encoding="encode")
        codes = keys.indices.to_numpy()
        values = to_matrix(batch.columns[1:])
        if len(keys.dictionary) > 1:
            values = values.take(np.argsort(codes, kind="stable"), axis=1)
        end_offsets = np.cumsum(np.bincount(codes))
        return zip(
            keys.dictionary.to_pylist(), np.split(values, end_offsets[:-1], axis=1)
        )

    def cast_to_double(name: str) -> str:
        is_array = isinstance(df.schema[name].dataType, ArrayType)
        return f"CAST({quote(name)} AS {'ARRAY<DOUBLE>' if is_array else 'DOUBLE'})"

    value_exprs = [
        f"{cast_to_double(name)} AS x{index}" for index, name in enumerate(columns)
    ]
    keyed_df = df.selectExpr(f"{quote(key) if key else 0} AS key", *value_exprs)
    return _aggregate_moments(keyed_df, keyed_df.schema["key"].dataType, split_by_key)


def merge_by_key(moments_df: DataFrame, *salt_cols: str) -> DataFrame:
    """Merge the rows of a moments table that share ``key``, streaming through each group.

    With ``salt_cols``, a key's rows are spread across partitions and merged only within each.
    """
    key_type = moments_df.schema["key"].dataType
    arrow_key_type = to_arrow_type(key_type)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(chain.from_iterable(map(unpack, batches)), key=itemgetter(0))
        merged = (
            (key, merge_moments(moments for _, moments in group))
            for key, group in groups
        )
        for chunk in batched(merged, MAX_OPEN_GROUPS):
            yield _to_record_batch(dict(chunk), arrow_key_type)

    sorted_df = moments_df.repartition("key", *salt_cols).sortWithinPartitions("key")
    return sorted_df.mapInArrow(merge_partition, _schema(key_type))


def unpack(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[Hashable, Moments]]:
    """Yield a ``(key, moments)`` pair for each row of a moments table."""
    columns = (table[name] for name in ("key", "n_rows", "mean", "scatter"))
    for key, count, mean, scatter in zip(*columns):
        flat_arrays = mean.values.to_numpy(), scatter.values.to_numpy()
        yield key.as_py(), Moments.from_flat(count.as_py(), *flat_arrays)


def _aggregate_moments(
    df: DataFrame, key_type: DataType, split_batch: BatchSplitter
) -> DataFrame:
    arrow_key_type = to_arrow_type(key_type)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials: dict[Hashable, Moments] = {}
        chunk_bytes = FIRST_CHUNK_BYTES
        while chunk := read_next_chunk(batches, chunk_bytes):
            chunk_bytes = 0
            for key, values in split_batch(chunk):
                partials[key] = partials.get(key, Moments.empty()) + Moments.of(values)
                chunk_bytes += CHUNK_BYTES_PER_KEY
            if len(partials) >= MAX_OPEN_GROUPS:
                yield _to_record_batch(partials, arrow_key_type)
                partials = {}
        if partials:
            yield _to_record_batch(partials, arrow_key_type)

    partition_moments_df = df.mapInArrow(aggregate_partition, _schema(key_type))
    block_moments_df = merge_by_key(
        partition_moments_df.withColumn("block", task_block_id()), "block"
    )
    return merge_by_key(block_moments_df)


def _schema(key_type: DataType) -> StructType:
    moment_fields = StructType.fromDDL(
        "n_rows BIGINT, mean ARRAY<DOUBLE>, scatter ARRAY<DOUBLE>"
    )
    return StructType([*StructType().add("key", key_type), *moment_fields])


def _to_record_batch(
    moments_by_key: Mapping[Hashable, Moments], key_type: pa.DataType
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": pa.array(list(moments_by_key), key_type),
            "n_rows": [moments.count for moments in moments_by_key.values()],
            "mean": [moments.mean for moments in moments_by_key.values()],
            "scatter": [moments.scatter.ravel() for moments in moments_by_key.values()],
        }
    )
