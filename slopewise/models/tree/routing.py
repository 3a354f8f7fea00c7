"""Route rows through the trunk and partition them by subtree.

A routed row holds its features in the array ``_x`` and its current node ID in ``_node``. The root
is node 1, and node k has children 2k and 2k + 1.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from slopewise.execution import SizedTable, checkpoint, shuffle_partitions
from slopewise.functions.sql_text import array, number, quote
from slopewise.operators.joins import join_lookup

# Beyond this depth, node IDs overflow 64 bits, so the trunk identifies nodes by hash.
MAX_NUMBERED_DEPTH = 62
# Number of top levels whose splits are few enough to inline in a single expression.
TOP_LEVELS = 4
TASKS_PER_GROUP = 4
MAX_TASKS_PER_PARTITION = 32


def build_root_exprs(features: Sequence[str]) -> list[str]:
    """Return SQL expressions that build the feature array and assign each row to the root."""
    return [
        f"{array(f'double({quote(name)})' for name in features)} AS _x",
        "1L AS _node",
    ]


def route_top_levels(
    df: DataFrame,
    splits: Mapping[int, Row],
    updates: Mapping[str, Callable[[int], float | None]],
) -> DataFrame:
    """Route rows from the root through the ``splits`` of the first :data:`TOP_LEVELS` levels.

    ``updates`` maps additional columns to functions that compute their value from the new node ID.
    """
    terminal_nodes = []

    def build_routing_expr(node: int) -> str:
        if node not in splits:
            terminal_nodes.append(node)
            return number(node)
        condition = f"_x[{splits[node].feature}] > {number(splits[node].threshold)}"
        return f"if({condition}, {build_routing_expr(2 * node + 1)}, {build_routing_expr(2 * node)})"

    def build_lookup_expr(value_fn: Callable[[int], float | None]) -> str:
        values = (
            number(value_fn(n)) if n in terminal_nodes else "NULL"
            for n in range(max(terminal_nodes) + 1)
        )
        return f"{array(values)}[int(_node)]"

    routed_df = df.withColumn("_node", F.expr(build_routing_expr(1)))
    return routed_df.withColumns(
        {name: F.expr(build_lookup_expr(fn)) for name, fn in updates.items()}
    )


def route_to_children(
    df: DataFrame, level: SizedTable, depth: int, updates: Mapping[str, str]
) -> DataFrame:
    """Route each row whose node is split at this level to the matching child.

    ``updates`` maps columns to SQL expressions. These can reference ``_goes_right`` and the level's
    columns prefixed with an underscore, all of which are null for rows whose node is not split.
    """
    if not level.fits_broadcast:
        # A non-broadcast lookup scans its input three times, which would compound across levels.
        df = checkpoint(df)
    splits = level.table.toDF(*(f"_{name}" for name in level.table.columns))
    if depth < MAX_NUMBERED_DEPTH:
        child_expr = "2 * _node + if(_goes_right, 1, 0)"
    else:
        child_expr = "xxhash64(_node, if(_goes_right, 1, 0)) | shiftleft(1L, 63)"
    updates = {**updates, "_node": f"nvl2(_feature, {child_expr}, _node)"}
    return (
        join_lookup(df, replace(level, table=splits), ["_node"])
        .withColumn("_goes_right", F.expr("get(_x, _feature) > _threshold"))
        .withColumns({name: F.expr(expr) for name, expr in updates.items()})
        .selectExpr(df.columns)
    )


def spread_groups(table: DataFrame, keys: list[str], n_groups: int) -> DataFrame:
    """Repartition by ``keys`` into enough partitions that groups rarely share a task.

    Otherwise Spark would coalesce partitions by byte size, ignoring each group's compute cost.
    """
    max_partitions = MAX_TASKS_PER_PARTITION * shuffle_partitions(table.sparkSession)
    return table.repartition(min(TASKS_PER_GROUP * n_groups, max_partitions), *keys)
