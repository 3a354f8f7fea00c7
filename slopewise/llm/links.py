"""Aggregate per-tile similarity links into link counts and connected components.

Both similarity operators first remove exact duplicates, then compare the remaining rows in tiles
of bounded size. Each pair belongs to one tile. Instead of pairs, a tile emits each row's link count
and the smallest id in its tile-local component, so output size stays linear for dense clusters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.execution import measure, written
from slopewise.operators.joins import join_lookup

LINK_COUNTS_SCHEMA = "id BIGINT, digest BINARY, n_links BIGINT, root BIGINT"


class LinkCounter:
    """Track link counts and components for a tile with ``id``, ``digest`` and ``n_copies`` columns."""

    def __init__(self, tile: pa.Table) -> None:
        self._tile = tile
        self._n_copies = tile["n_copies"].to_numpy()
        self._n_links = np.zeros(tile.num_rows, np.int64)
        self._leader = np.arange(tile.num_rows)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between pairs of row indices. Each pair must be passed only once."""
        np.add.at(self._n_links, left, self._n_copies[right])
        np.add.at(self._n_links, right, self._n_copies[left])
        parent = self._leader
        while (is_disjoint := parent[left] != parent[right]).any():
            left = parent[left[is_disjoint]]
            right = parent[right[is_disjoint]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent != parent[parent]).any():
                parent[:] = parent[parent]

    def to_table(self, **extra_columns: np.ndarray) -> pa.Table:
        """Return the linked rows as :data:`LINK_COUNTS_SCHEMA`, followed by ``extra_columns``."""
        ids = self._tile["id"].to_numpy()
        min_ids = ids.copy()
        np.minimum.at(min_ids, self._leader, ids)
        columns = {"id": ids, "digest": self._tile["digest"], "n_links": self._n_links}
        table = pa.table({**columns, "root": min_ids[self._leader], **extra_columns})
        return table.filter(self._n_links > 0)


def content_digest(content: Column) -> Column:
    """Compute a 128-bit hash for exact deduplication of texts or vectors."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), content)), 16, "0") for salt in range(2)
    )
    return F.unhex(F.concat(*hex_hashes))


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Materialize one row per non-null ``digest``, with its smallest ``id`` and ``n_copies``."""
    group_cols = [name for name in df.columns if name != "id"]
    grouped = df.filter("digest IS NOT NULL").groupBy(*group_cols)
    return written(grouped.agg(F.min("id").alias("id"), F.count("*").alias("n_copies")))


def replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row to the ``(low, high)`` tiles that pair its ``block`` with its ``partners``."""
    tile_keys = {
        "low": F.least("block", "partners"),
        "high": F.greatest("block", "partners"),
    }
    return (
        df.withColumn("partners", F.explode("partners"))
        .withColumns(tile_keys)
        .drop("partners")
    )


def get_tile_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of a tile's two blocks, and whether they are the same block."""
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    return np.flatnonzero(block == low), np.flatnonzero(block == high), low == high


def summarise_links(
    df: DataFrame, deduplicated: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Return each row's ``id``, ``digest``, ``n_links`` (including duplicates) and ``component``."""
    duplicate_counts = deduplicated.filter("n_copies > 1").selectExpr(
        "id", "digest", "n_copies - 1"
    )
    totals = (
        link_counts.select("id", "digest", "n_links")
        .union(duplicate_counts)
        .groupBy("id", "digest")
        .agg(F.sum("n_links").alias("n_links"))
    )
    linked = totals.join(
        connected_components(link_counts.select("id", "root")), "id", "left"
    )
    by_digest = linked.select(
        "digest", "n_links", F.coalesce("root", "id").alias("root")
    )
    return join_lookup(
        df.select("id", "digest"), measure(by_digest), ["digest"]
    ).select(
        "id",
        "digest",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "id").alias("component"),
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``id`` in an edge list to ``root``, the smallest id in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in a
    roughly logarithmic number of iterations and never collect a node's adjacency list.
    """
    endpoints = links.toDF("a", "b").filter("a != b")
    edges = written(
        endpoints.selectExpr("greatest(a, b) AS id", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(edges):
        edges = written(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's smallest parent, if any. ``root`` may be heavily skewed."""
    roots = edges.select(F.col("root").alias("id")).distinct()
    root_parents = (
        edges.groupBy("id").agg(F.min("root").alias("lowest")).join(roots, "id", "semi")
    )
    joined = join_lookup(
        edges, measure(root_parents.withColumnRenamed("id", "root")), ["root"]
    )
    return written(joined.selectExpr("id", "coalesce(lowest, root) AS root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """For each id with multiple roots, connect the id and its larger roots to the smallest root."""
    root_bounds = edges.groupBy("id").agg(
        F.min("root").alias("lowest"), F.max("root").alias("highest")
    )
    joined = join_lookup(
        edges, measure(root_bounds.filter("lowest < highest").drop("highest")), ["id"]
    )
    edge_exprs = ("if(root > lowest, root, id) AS id", "coalesce(lowest, root) AS root")
    return joined.selectExpr(*edge_exprs).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "inline(array(struct(id, 1 AS up), struct(root AS id, 0 AS up)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("up").alias("n_up"), F.count("*").alias("n_edges")
    )
    return degrees.filter("n_up > 0 AND n_edges > 1").count() == 0
