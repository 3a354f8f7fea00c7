"""Build the labeller's feature vector for each block: tag path, structure and hashed words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from slopewise.llm.webpages.blocks import REGION_BITS, TAG_BITS, Block
from slopewise.llm.word_arrays import hash_strings, split_words

WORD_BUCKETS = 128


def vectorize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a feature matrix with one row per block, in page order.

    The last :data:`WORD_BUCKETS` columns are the hashed word features.
    """
    blocks = [block for page in pages for block in page]
    page_chars = [sum(len(block.text) for block in page) for page in pages]
    structural = _structural_features(
        blocks, np.repeat(page_chars, [len(page) for page in pages])
    )
    return np.hstack(
        [*_tag_path_features(blocks), structural, _hashed_word_features(blocks)],
        dtype=np.float32,
    )


def _tag_path_features(blocks: Sequence[Block]) -> list[np.ndarray]:
    """Multi-hot encode each block's tag, enclosing tags, nearest region and enclosing regions."""
    elements = (block.element for block in blocks)
    bitmasks = np.array(
        [
            (TAG_BITS.get(e.tag, 0), e.tags, e.nearest_region, e.regions)
            for e in elements
        ]
    )
    widths = (len(TAG_BITS), len(TAG_BITS), len(REGION_BITS), len(REGION_BITS))
    return [
        (bits[:, None] >> np.arange(width) & 1) > 0
        for bits, width in zip(bitmasks.T, widths)
    ]


def _structural_features(blocks: Sequence[Block], page_chars: np.ndarray) -> np.ndarray:
    """Encode length and link density for each block and two ancestors, plus its depth changes."""
    block_stats = np.array(
        [(len(b.text), b.link_share, b.text[-1] in ".!?", *b[3:]) for b in blocks]
    )
    n_chars, link_density, ends_sentence, n_closed, n_opened = block_stats.T
    columns = [np.log1p(np.minimum(n_chars, 2000)) / 3 - 1, link_density, ends_sentence]
    columns += [
        delta > threshold for delta in (n_closed, n_opened) for threshold in range(4)
    ]
    ancestors = [block.element for block in blocks]
    for _ in range(2):
        ancestors = [element.parent or element for element in ancestors]
        ancestor_stats = [(e.n_chars, e.n_link_chars, e.n_blocks) for e in ancestors]
        total_chars, link_chars, n_blocks = np.transpose(ancestor_stats)
        columns += [
            total_chars / page_chars,
            link_chars / total_chars,
            np.log(np.minimum(n_blocks, 50)) / 2 - 1,
        ]
    return np.column_stack(columns)


def _hashed_word_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return each block's normalized term frequency per hash bucket."""
    words = split_words(pa.array([block.text for block in blocks], pa.large_string()))
    buckets = (hash_strings(words.vocabulary) % WORD_BUCKETS).astype(np.intp)[
        words.codes
    ]
    flat_idx = words.owners * WORD_BUCKETS + buckets
    counts = np.bincount(flat_idx, minlength=len(blocks) * WORD_BUCKETS)
    return (
        counts.reshape(len(blocks), WORD_BUCKETS)
        / np.maximum(words.per_text, 1)[:, None]
    )
