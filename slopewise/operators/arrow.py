"""Helpers for coalescing Arrow batches and converting them to NumPy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 16 << 20


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce Spark's small batches into non-empty batches of about :data:`CHUNK_BYTES`."""
    batches = iter(batches)
    while chunk := read_next_chunk(batches, CHUNK_BYTES):
        yield chunk


def read_next_chunk(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> pa.RecordBatch | None:
    """Concatenate batches until ``target_bytes`` or :data:`CHUNK_BYTES`; None if exhausted."""
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min(target_bytes, CHUNK_BYTES):
            break
    return pa.concat_batches(buffer) if buffer else None


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Build a matrix with one row per numeric column, or per position in a list column.

    Lists within a column must have equal length. Nulls become NaN.
    """
    blocks = []
    for column in columns:
        values = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if pa.types.is_nested(values.type):
            values = values.flatten()
        blocks.append(values.to_numpy(zero_copy_only=False).reshape(len(column), -1).T)
    return np.ascontiguousarray(np.vstack(blocks), dtype=float)
