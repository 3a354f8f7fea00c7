"""Order-preserving dictionary encoding of subtree data. Codes are compact and need no re-sorting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np


class DictionaryColumn(NamedTuple):
    """A dictionary-encoded column: sorted ``distinct`` values and ``codes`` that index them."""

    distinct: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> DictionaryColumn:
        distinct, codes = np.unique(values, return_inverse=True)
        return cls(distinct, codes.astype(np.min_scalar_type(len(distinct))))

    def at(self, indices: np.ndarray) -> np.ndarray:
        return self.distinct[self.codes[indices]]


def encode(blocks: Iterable[np.ndarray]) -> list[DictionaryColumn]:
    """Dictionary-encode each matrix row across consecutive blocks, loading one block at a time."""
    column_chunks = list(
        zip(*([DictionaryColumn.of(row) for row in block] for block in blocks))
    )
    return [_concat_encoded(column_chunks.pop(0)) for _ in range(len(column_chunks))]


def _concat_encoded(chunks: Sequence[DictionaryColumn]) -> DictionaryColumn:
    distinct, merged_codes = DictionaryColumn.of(
        np.concatenate([chunk.distinct for chunk in chunks])
    )
    code_maps = np.split(
        merged_codes, np.cumsum([len(chunk.distinct) for chunk in chunks])
    )
    codes = [code_map[chunk.codes] for code_map, chunk in zip(code_maps, chunks)]
    return DictionaryColumn(distinct, np.concatenate(codes))
