"""Find guaranteed matches in large near-duplicate groups without pairwise comparisons.

Let C be any set of shingles, and let a text with n shingles have k of them in C. Two texts then
share at least k1 + k2 - |C| shingles, so they reach Jaccard similarity t if each satisfies
(1 + t)(k - |C| / 2) > t n. The texts in a group that meet this bound form its *core*, in which
every pair is a match (a link).

C is the group's centre: the shingles present in most texts of one sampled block. The choice of C
affects only performance, never the result, since every text outside the core is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.execution import SizedTable, measure, written
from slopewise.llm.shingles import shingle_sets
from slopewise.llm.word_arrays import slice_text_batches
from slopewise.operators.joins import join_lookup

# Texts this close to the bound are compared exactly, so rounding cannot cause a false match.
MIN_MARGIN = 1e-6


def find_large_groups(members_df: DataFrame) -> SizedTable:
    """Return each ``group`` whose total ``load`` exceeds one block, with its ``n_blocks``."""
    block_counts_df = members_df.groupBy("group").agg(
        F.ceil(F.sum("load")).alias("n_blocks")
    )
    return measure(block_counts_df.filter("n_blocks > 1"))


def count_core_links(
    members_df: DataFrame, texts_df: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return the core texts of large groups with their in-core link count and the core's ``root``.

    Both inputs are keyed by ``digest``: ``members_df`` provides ``group`` and ``load``, and
    ``texts_df`` provides ``id``, ``text`` and ``n_copies``.
    """
    large_members_df = join_lookup(
        members_df.select("digest", "group"),
        find_large_groups(members_df),
        ["group"],
        "inner",
    )
    candidates_df = written(
        join_lookup(texts_df, measure(large_members_df), ["digest"], "inner")
    )
    core_schema = candidates_df.select("id", "digest", "n_copies", "group").schema

    def is_in_core(shingles: np.ndarray, centre: np.ndarray) -> bool:
        overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
        return (1 + threshold) * (overlap - len(centre) / 2) - threshold * len(
            shingles
        ) > MIN_MARGIN

    def filter_core_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            centres = (
                np.frombuffer(centre, np.uint64)
                for centre in batch["centre"].to_pylist()
            )
            core_mask = map(
                is_in_core, shingle_sets(batch["text"], shingle_size), centres
            )
            yield batch.select(core_schema.names).filter(
                pa.array(core_mask, pa.bool_())
            )

    with_centre_df = join_lookup(
        candidates_df,
        _compute_group_centres(candidates_df, shingle_size),
        ["group"],
        "inner",
    )
    core_df = written(with_centre_df.mapInArrow(filter_core_texts, core_schema))
    totals_df = core_df.groupBy("group").agg(
        F.sum("n_copies").alias("total"), F.min("id").alias("root")
    )
    return join_lookup(core_df, measure(totals_df), ["group"]).selectExpr(
        "id", "digest", "total - n_copies AS n_links", "root"
    )


def _compute_group_centres(candidates_df: DataFrame, shingle_size: int) -> SizedTable:
    def compute_centre(block: pa.Table) -> pa.Table:
        all_shingles = np.concatenate(
            shingle_sets(block["text"].combine_chunks(), shingle_size)
        )
        shingles, doc_counts = np.unique(all_shingles, return_counts=True)
        centre = shingles[2 * doc_counts > block.num_rows]
        return pa.table({"group": block["group"][:1], "centre": [centre.tobytes()]})

    sample_df = candidates_df.filter("pmod(xxhash64(digest), n_blocks) = 0").select(
        "group", "text"
    )
    return measure(
        sample_df.groupBy("group").applyInArrow(
            compute_centre, "group BIGINT, centre BINARY"
        )
    )
