"""Word shingling, MinHash signatures and exact Jaccard similarity for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from slopewise.llm.word_arrays import hash_strings, split_words, lengths_to_offsets

# An odd multiplier with good bit mixing: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MAX_MATRIX_CELLS = 1 << 22


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word shingles, flattened in text order, and the count per text.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = split_words(texts)
    # Zero-pad each text so that a short text still forms one full shingle.
    padding = shingle_size - 1
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * padding, np.uint64)
    positions = np.arange(len(words.codes)) + words.owners * padding
    padded[positions] = hash_strings(words.vocabulary)[words.codes]
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(shingle_size):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    counts = np.maximum(words.per_text - padding, np.minimum(words.per_text, 1))
    ends = lengths_to_offsets(words.per_text + padding) + counts
    return hashes[positions[positions < ends[words.owners]]], counts


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    shingles, counts = hash_shingles(texts, shingle_size)
    return [
        np.unique(text_shingles)
        for text_shingles in np.split(shingles, np.cumsum(counts))[:-1]
    ]


def compute_minhashes(
    shingles: np.ndarray, counts: np.ndarray, n_hashes: int, seed: int
) -> np.ndarray:
    """Compute each text's MinHash signature from ``n_hashes`` random permutations.

    The minimum values are rehashed to mix their bits. A text without shingles gets all zeros.
    """
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=n_hashes, dtype=np.uint32)
        | 1
    )
    values = (shingles >> 32).astype(np.uint32)
    starts = lengths_to_offsets(counts)[counts > 0]
    minhashes = np.empty((n_hashes, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for multiplier, row in zip(multipliers, minhashes):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(counts), n_hashes), np.uint64)
    signatures[counts > 0] = minhashes.T
    return signatures * HASH_MULTIPLIER


def jaccard_matrix(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Compute exact Jaccard similarities between the texts at indices ``left`` and ``right``."""
    shingles, counts = hash_shingles(texts, shingle_size)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_indices = np.repeat(np.arange(len(texts)), counts)[order]
    is_first = np.r_[True, shingles[1:] != shingles[:-1]]
    is_distinct = is_first | np.r_[True, text_indices[1:] != text_indices[:-1]]
    text_indices = text_indices[is_distinct]
    is_first = is_first[is_distinct]
    set_sizes = np.bincount(text_indices, minlength=len(texts))

    # Only shingles shared by two or more texts need a column in the incidence matrix.
    is_shared = ~(is_first & np.r_[is_first[1:], True])
    text_indices = text_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(left), len(right)))
    chunk_size = max(MAX_MATRIX_CELLS // len(texts), 1)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(texts), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
