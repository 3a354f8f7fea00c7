"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.execution import SizedTable, checkpoint, measure
from slopewise.functions.sql_text import quote_all

HOT_KEYS = 4096

_KEY_HASH = "_key_hash"


def join_lookup(
    df: DataFrame, lookup: SizedTable, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner join ``df`` to a lookup table with one or a few rows per key.

    A small lookup is broadcast. For a large one, only the rows for the :data:`HOT_KEYS` most
    frequent keys are broadcast. The other keys, each at most ``1 / HOT_KEYS`` of the rows, are
    shuffled. If the hot-key rows are also too large, they fall back to Spark's adaptive skew join.
    """
    on = list(on)
    if lookup.fits_broadcast:
        return df.join(F.broadcast(lookup.table), on, how)
    key_hash = F.xxhash64(*quote_all(on))
    key_counts_df = df.groupBy(key_hash.alias(_KEY_HASH)).count()
    hot_keys_df = checkpoint(
        key_counts_df.orderBy(F.desc("count")).limit(HOT_KEYS).select(_KEY_HASH)
    )

    def join_hot_keys(source_df: DataFrame, join_type: str) -> DataFrame:
        return source_df.join(
            F.broadcast(hot_keys_df), key_hash == F.col(_KEY_HASH), join_type
        )

    hot_lookup = measure(join_hot_keys(lookup.table, "semi"))
    strategy = "broadcast" if hot_lookup.fits_broadcast else "merge"
    hot_joined_df = join_hot_keys(df, "semi").join(
        hot_lookup.table.hint(strategy), on, how
    )
    return hot_joined_df.unionByName(
        join_hot_keys(df, "anti").join(lookup.table.hint("merge"), on, how)
    )


def outer_join_blocks(
    blocks: Mapping[str, DataFrame], key: str, found_in: str
) -> DataFrame:
    """Full outer join blocks of columns that each have one row per key.

    Column ``found_in`` lists the names of the blocks in which the key occurs.
    """
    marker_cols = {name: f"_block_{index}" for index, name in enumerate(blocks)}
    marked_dfs = [
        block_df.withColumn(marker_cols[name], F.lit(name))
        for name, block_df in blocks.items()
    ]
    joined_df = reduce(lambda left, right: left.join(right, key, "full"), marked_dfs)
    block_names = F.array_compact(F.array(*marker_cols.values()))
    return joined_df.withColumn(found_in, block_names).drop(*marker_cols.values())
