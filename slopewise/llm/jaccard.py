"""Jaccard similarity self-join of documents on their word shingles, using an LSH forest.

Each distinct text has a path of MinHash labels in every tree. A tree is stored as sorted paths, so
texts with a common prefix are adjacent. The search starts with texts that share a full path and
computes their exact similarity. Those similarities give a recall estimate for the current prefix
length, and the prefix is shortened until the estimate meets the target recall.

Candidate pairs are never materialized. Candidates are grouped, groups are split into blocks of
bounded size, and blocks whose groups share a prefix are compared by matrix multiplication. The
closest duplicates in a large group skip this step: :mod:`~slopewise.llm.cores` proves their links
in linear time.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.execution import checkpoint, measure, spread, written
from slopewise.llm import cores, links
from slopewise.llm.expressions import WORD, column, unique_column_name
from slopewise.llm.shingles import jaccard_matrix, compute_minhashes, hash_shingles
from slopewise.llm.word_arrays import to_list_array, slice_text_batches
from slopewise.operators.joins import join_lookup

log = logging.getLogger(__name__)

BLOCK_SHINGLES = 1 << 17
BLOCK_TEXTS = 1024


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity criteria and index parameters for the LSH forest."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99999
    n_trees: int = 32
    depth: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.recall(self.threshold, 1) < self.target_recall
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], with enough trees for the recall."
            )

    @property
    def label_bits(self) -> int:
        return 63 // self.depth

    @property
    def shortest_prefix(self) -> int:
        """The prefix length that meets the target recall even if every link is at the threshold."""
        lengths = range(1, self.depth + 1)
        return max(
            n for n in lengths if self.recall(self.threshold, n) >= self.target_recall
        )

    def recall(self, similarity: float | np.ndarray, prefix: int) -> float | np.ndarray:
        """Return the probability that two texts share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix) ** self.n_trees


def cluster_near_duplicates(
    docs: DataFrame,
    forest: LshForestConfig = LshForestConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link documents whose Jaccard similarity meets the threshold, and cluster them by those links.

    Returns each row's integer key, ``class_id`` (the smallest key in its connected component),
    ``n_links`` (the number of other rows linked directly, including exact duplicates) and ``kept``
    (whether the key equals ``class_id``). Text is split on ASCII whitespace with ASCII letters
    lowercased, and a text shorter than a shingle counts as one shingle. Rows with no words or a
    null key have no links. Duplicate rows link to each other, and linked rows with the same key
    share a cluster. Other columns are ignored, and empty input produces empty output.
    """
    return _build_clusters(docs, forest, key, text).select(
        F.col("id").alias(key), F.col("component").alias("class_id"), "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForestConfig = LshForestConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks as kept, with all their columns.

    Rows with the same key and text are deduplicated. A row without links is always retained, even
    if it shares its key with a duplicate.
    """
    id_col, digest_col, n_kept_col = (
        unique_column_name(docs, name) for name in ("id", "digest", "n_kept")
    )
    kept_counts = measure(
        _build_clusters(docs, forest, key, text)
        .filter("n_links > 0")
        .groupBy(F.col("id").alias(id_col), F.col("digest").alias(digest_col))
        .agg(F.count_if("kept").alias(n_kept_col))
        .filter(F.col(n_kept_col) != 1)
    )
    join_keys = {
        id_col: column(key).cast("bigint"),
        digest_col: links.content_digest(column(text)),
    }
    joined = join_lookup(docs.withColumns(join_keys), kept_counts, [*join_keys])
    deduped = joined.filter(F.col(n_kept_col).isNull())
    if kept_counts.table.filter(F.col(n_kept_col) > 1).count():
        deduped = deduped.union(
            joined.filter(F.col(n_kept_col) > 1).dropDuplicates([*join_keys])
        )
    return deduped.drop(*join_keys, n_kept_col)


def _build_clusters(
    docs: DataFrame, forest: LshForestConfig, key: str, text: str
) -> DataFrame:
    texts = docs.select(
        column(key).cast("bigint").alias("id"), column(text).alias("text")
    )
    texts = texts.withColumn("digest", links.content_digest(F.col("text")))
    is_valid = F.col("id").isNotNull() & F.col("text").rlike(WORD)
    validated = texts.withColumn("digest", F.when(is_valid, F.col("digest")))
    signatures = written(_with_lsh_paths(spread(validated), forest))
    deduped = links.deduplicate_by_digest(signatures)
    trie_entries = written(_find_shared_prefix_entries(deduped, forest))
    # This is the only rescan of the corpus; it fetches the candidate texts for all prefix lengths.
    candidate_keys = deduped.select("id", "digest", "n_copies", _leaf_id()).join(
        trie_entries, "leaf", "semi"
    )
    candidate_texts = join_lookup(
        texts, measure(candidate_keys.drop("leaf")), ["id", "digest"], "inner"
    )
    candidates = written(candidate_texts.distinct())
    leaves = candidates.select("digest", _leaf_id())

    for prefix in range(forest.depth, forest.shortest_prefix - 1, -1):
        members = written(
            _group_candidates(trie_entries, forest, prefix)
            .join(leaves, "leaf")
            .drop("leaf")
        )
        core_link_counts = cores.count_core_links(
            members, candidates, forest.threshold, forest.shingle_words
        )
        tiles = _replicate_candidates_to_tiles(
            candidates, _plan_comparisons(members, core_link_counts)
        )
        tile_link_counts = written(_verified(tiles, forest, prefix))
        recall = _estimate_recall(tile_link_counts, forest, prefix)
        log.info(
            "Prefixes of %d labels reach an estimated recall of %.7f.", prefix, recall
        )
        if recall >= forest.target_recall:
            break
    link_counts = core_link_counts.union(
        tile_link_counts.select(core_link_counts.columns)
    )
    clusters = links.summarise_links(signatures, deduped, link_counts)
    return clusters.withColumn("kept", F.col("id").eqNullSafe(F.col("component")))


def _with_lsh_paths(texts: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Replace each text with one bit-packed path per tree, with the first label in the high bits."""
    shifts = (forest.label_bits * np.arange(forest.depth)[::-1]).astype(np.uint64)

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, counts = hash_shingles(batch["text"], forest.shingle_words)
            minhashes = compute_minhashes(
                shingles, counts, forest.n_trees * forest.depth, forest.seed
            )
            labels = (minhashes >> (64 - forest.label_bits)).reshape(-1, forest.depth)
            paths = (labels << shifts).sum(axis=1).astype(np.int64)
            output_batch = batch.select(["id", "digest"]).append_column(
                "n_shingles", pa.array(counts)
            )
            yield output_batch.append_column(
                "paths", to_list_array(paths, [forest.n_trees] * len(counts))
            )

    return texts.mapInArrow(
        compute_signatures,
        "id BIGINT, digest BINARY, n_shingles BIGINT, paths ARRAY<BIGINT>",
    )


def _leaf_id() -> Column:
    """Hash the digest to a compact leaf ID, as row IDs may repeat. Collisions only add candidates."""
    return F.xxhash64("digest").alias("leaf")


def _find_shared_prefix_entries(
    deduped: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Return the trie entries that share a long enough prefix, with its length as ``matched``.

    In sorted order, an entry's longest common prefix is with an adjacent entry. The first and last
    entries of a batch cannot be compared with both neighbours, so they are kept as full matches.
    """

    def filter_by_common_prefix(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            paths = batch["path"].to_numpy()
            diff_bits = paths[1:] ^ paths[:-1]
            prefix_lengths = sum(
                diff_bits >> forest.label_bits * n == 0 for n in range(forest.depth)
            )
            longest_prefix = np.maximum(
                np.r_[forest.depth, prefix_lengths], np.r_[prefix_lengths, forest.depth]
            )
            output_batch = batch.append_column("matched", pa.array(longest_prefix))
            yield output_batch.filter(longest_prefix >= forest.shortest_prefix)

    entries = deduped.select(
        _leaf_id(), "n_shingles", F.posexplode("paths").alias("tree", "path")
    )
    sorted_entries = entries.repartitionByRange(
        "tree", "path", "leaf"
    ).sortWithinPartitions("tree", "path")
    schema = "leaf BIGINT, n_shingles BIGINT, tree INT, path BIGINT, matched BIGINT"
    return sorted_entries.mapInArrow(filter_by_common_prefix, schema)


def _group_candidates(
    trie_entries: DataFrame, forest: LshForestConfig, prefix: int
) -> DataFrame:
    """Return each candidate ``leaf`` with its ``group``, shared ``nodes`` and block ``load``.

    A text's group is the smallest leaf ID in any of its nodes, which co-locates near-duplicates.
    """
    shift = forest.label_bits * (forest.depth - prefix)
    node = F.xxhash64("tree", F.shiftright("path", shift)).alias("node")
    entries = trie_entries.filter(F.col("matched") >= prefix).select(
        "leaf", "n_shingles", node
    )
    nodes = entries.groupBy("node").agg(
        F.min("leaf").alias("first"), F.count("*").alias("n_texts")
    )
    shared_entries = join_lookup(
        entries, measure(nodes.filter("n_texts > 1")), ["node"], "inner"
    )
    return shared_entries.groupBy("leaf").agg(
        F.min("first").alias("group"),
        F.greatest(F.max("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_TEXTS)).alias(
            "load"
        ),
        F.collect_set("node").alias("nodes"),
    )


def _plan_comparisons(members: DataFrame, core_link_counts: DataFrame) -> DataFrame:
    """Return the ``block`` and target groups (``meets``) of each text that still needs comparing.

    Each core becomes a separate group. Only core groups skip the within-group comparison.
    """
    flagged = members.join(
        core_link_counts.select("digest", F.lit(True).alias("is_core")),
        "digest",
        "left",
    )
    regrouped = checkpoint(flagged.withColumn("group", F.xxhash64("group", "is_core")))
    with_block_counts = join_lookup(
        regrouped, cores.find_large_groups(regrouped), ["group"]
    ).fillna(1, ["n_blocks"])
    node_members = with_block_counts.select(
        "digest",
        "is_core",
        F.xxhash64("group", F.pmod(F.xxhash64("digest"), "n_blocks")).alias("block"),
        F.struct("group", "n_blocks").alias("home"),
        F.explode("nodes").alias("node"),
    )
    groups_by_node = node_members.groupBy("node").agg(
        F.collect_set("home").alias("homes")
    )
    joined = join_lookup(
        node_members, measure(groups_by_node.filter("size(homes) > 1")), ["node"]
    )
    other_groups = F.array_except(F.flatten(F.collect_list("homes")), F.array("home"))
    target_groups = F.when(F.col("is_core"), other_groups).otherwise(
        F.array_append(other_groups, F.col("home"))
    )
    comparison_plan = joined.groupBy("digest", "is_core", "block", "home").agg(
        target_groups.alias("meets")
    )
    return comparison_plan.filter("size(meets) > 0").select("digest", "block", "meets")


def _replicate_candidates_to_tiles(
    candidates: DataFrame, comparison_plan: DataFrame
) -> DataFrame:
    joined = join_lookup(candidates, measure(comparison_plan), ["digest"], "inner")
    partners_expr = "transform(sequence(0L, n_blocks - 1), salt -> xxhash64(group, salt)) AS partners"
    per_group = joined.select("*", F.inline("meets"))
    return links.replicate_to_tiles(
        per_group.selectExpr(*candidates.columns, "block", partners_expr)
    )


def _verified(tiles: DataFrame, forest: LshForestConfig, prefix: int) -> DataFrame:
    """Count the links in each tile using exact Jaccard similarity.

    ``n_expected`` weights each link by the inverse of its detection probability.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        low, high, is_diagonal = links.get_tile_block_indices(tile)
        similarity = jaccard_matrix(
            tile["text"].combine_chunks(), low, high, forest.shingle_words
        )
        is_link = similarity >= forest.threshold
        left, right = np.nonzero(np.triu(is_link, 1) if is_diagonal else is_link)
        link_counter = links.LinkCounter(tile)
        link_counter.add(low[left], high[right])
        weights = 1 / forest.recall(similarity[left, right], prefix)
        return link_counter.to_table(
            n_found=np.bincount(low[left], minlength=tile.num_rows),
            n_expected=np.bincount(low[left], weights, tile.num_rows).astype(float),
        )

    schema = f"{links.LINK_COUNTS_SCHEMA}, n_found BIGINT, n_expected DOUBLE"
    return tiles.groupBy("low", "high").applyInArrow(verify_tile, schema)


def _estimate_recall(
    link_counts: DataFrame, forest: LshForestConfig, prefix: int
) -> float:
    """Estimate recall as the ratio of found links to expected links.

    A pseudocount of one link at the threshold prevents stopping early when few links are found.
    Core links are excluded because their volume would mask missed links elsewhere.
    """
    n_found, n_expected = link_counts.agg(F.sum("n_found"), F.sum("n_expected")).first()
    return ((n_found or 0) + 1) / (
        (n_expected or 0) + 1 / forest.recall(forest.threshold, prefix)
    )
