"""Regression tree training: grow the trunk (upper levels), then all subtrees in parallel."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from slopewise.errors import NotEnoughRowsError
from slopewise.execution import SizedTable, cached, checkpoint, settled, written
from slopewise.functions.numeric import is_finite
from slopewise.functions.sql_text import number, quote, quote_all
from slopewise.ml_stage import Stage, param
from slopewise.models.tree import branches, routing, trunk
from slopewise.models.tree.model import TreeModel
from slopewise.sources.tables import require_columns

# A subtree is limited to this many cores' share of the points. That limit, multiplied by the
# number of features, is clamped between MIN_BRANCH_VALUES and MAX_BRANCH_VALUES.
CORES_PER_BRANCH = 3
MIN_CORES = 8
MIN_BRANCH_VALUES = 20_000
MAX_BRANCH_VALUES = 10_000_000
LEVELS_PER_CHECKPOINT = 8


class RegressionTree(Stage, Estimator, HasInputCols, HasLabelCol, HasPredictionCol):
    """Regression tree grown until each node is pure, has constant features or is at ``maxDepth``.

    Each node splits at the best midpoint between adjacent feature values, with ties broken by
    :mod:`~slopewise.models.tree.ties`. The same rows therefore produce the same tree regardless of
    row order, cluster or ``branchPoints``.
    """

    maxDepth = param(
        "maxDepth", "depth of the deepest leaves; None grows the tree in full"
    )
    seed = param(
        "seed", "varies which of equally good features wins; None takes the first"
    )
    branchPoints = param(
        "branchPoints", "most points in one branch; None chooses by the cores"
    )
    defaults = {
        "maxDepth": None,
        "seed": None,
        "branchPoints": None,
        "predictionCol": "predicted",
    }

    def _fit(self, dataset: DataFrame) -> TreeModel:
        with cached(self._points(dataset)) as points:
            n_points, mean = points.selectExpr(
                "count(*)", "sum(total) / sum(weight)"
            ).first()
            if not n_points:
                raise NotEnoughRowsError(
                    "There are no complete training rows to grow a tree on."
                )
            max_points = self["branchPoints"] or self._default_branch_points(
                dataset, n_points
            )
            levels, routed_points = self._grow_trunk(points, n_points, mean, max_points)
            n_subtrees = 1 + sum(level.n_rows for level in levels)
            subtrees = checkpoint(
                self._grow_branches(routed_points, max_points, n_subtrees)
            )
        model = TreeModel(
            inputCols=self["inputCols"], predictionCol=self["predictionCol"]
        )
        return model.with_nodes(levels, subtrees)

    def _points(self, dataset: DataFrame) -> DataFrame:
        """Aggregate rows with identical features into one point so duplicates can't bloat a node."""
        columns = [*self["inputCols"], self["labelCol"]]
        require_columns(dataset, columns)
        target = f"double({quote(self['labelCol'])})"
        agg_exprs = (
            "count(*) AS weight",
            f"sum({target}) AS total",
            f"min({target}) AS least",
            f"max({target}) AS most",
        )
        return (
            dataset.filter(is_finite(*columns))
            .groupBy(quote_all(self["inputCols"]))
            .agg(F.struct(*map(F.expr, agg_exprs)).alias("_sums"))
            .selectExpr(*routing.build_root_exprs(self["inputCols"]), "_sums.*")
        )

    def _default_branch_points(self, dataset: DataFrame, n_points: int) -> int:
        n_features = len(self["inputCols"])
        n_cores = max(dataset.sparkSession.sparkContext.defaultParallelism, MIN_CORES)
        n_values = max(
            n_points * n_features * CORES_PER_BRANCH // n_cores, MIN_BRANCH_VALUES
        )
        return max(min(n_values, MAX_BRANCH_VALUES) // n_features, 1)

    def _grow_trunk(
        self, points: DataFrame, n_points: int, mean: float, max_points: int
    ) -> tuple[list[SizedTable], DataFrame]:
        """Return the trunk's splits by level, and the points with their last node, depth and size."""
        df = root_df = points.selectExpr(
            "*",
            "0L AS _depth",
            f"{number(n_points)} AS _size",
            f"{number(mean)} AS _centre",
        )
        edges = trunk.bin_edges(points, n_points) if n_points > max_points else []
        levels = []
        top = {}
        finished_dfs = []
        max_node_size = n_points
        while max_node_size > max_points and (depth := len(levels)) != self["maxDepth"]:
            needs_split = F.expr(f"_size > {max_points} AND _depth = {depth}")
            is_top = depth < routing.TOP_LEVELS
            if not is_top and depth % LEVELS_PER_CHECKPOINT == 0:
                # Keep few nodes per task so its histograms stay much smaller than its input.
                salt = F.expr(f"pmod(xxhash64(_x), ceil(_size / {max_points}))")
                df = checkpoint(df.repartition("_node", salt))
                finished_dfs.append(df.filter(~needs_split))
                df = df.filter(needs_split)
            materialize = settled if is_top else written
            splits = materialize(
                trunk.find_best_splits(
                    df.filter(needs_split), edges, depth, self["seed"], materialize
                )
            )
            n_splits, max_node_size = splits.selectExpr(
                "count(*)", "coalesce(max(greatest(left_points, right_points)), 0)"
            ).first()
            if not n_splits:
                break
            levels.append(SizedTable.of_numbers(splits, n_splits))
            if is_top:
                top |= {split.node: split for split in splits.collect()}
                df = _route_top_levels(root_df, top)
            else:
                df = _route_to_children(df, levels[-1], depth)
        return levels, reduce(DataFrame.unionByName, finished_dfs, df).drop("_centre")

    def _grow_branches(
        self, points: DataFrame, max_points: int, n_subtrees: int
    ) -> DataFrame:
        """Grow the subtrees below the trunk. Oversized nodes or those at ``maxDepth`` become leaves."""
        leaf_aggs = (
            "array(0D) AS _x",
            "sum(weight) AS weight",
            "sum(total) AS total",
            "min(least) AS least",
            "max(most) AS most",
        )
        max_depth, seed = self["maxDepth"], self["seed"]
        is_leaf = (F.col("_size") > max_points) | F.col("_depth").eqNullSafe(max_depth)
        leaves = (
            points.filter(is_leaf)
            .groupBy("_node", "_depth")
            .agg(*map(F.expr, leaf_aggs))
        )
        subtree_points = points.filter(~is_leaf).drop("_size").unionByName(leaves)

        def grow_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return branches.grow_subtree_batches(batches, max_depth, seed)

        by_node = routing.spread_groups(subtree_points, ["_node"], n_subtrees).groupBy(
            "_node"
        )
        return by_node.applyInArrow(grow_subtree, branches.LEVEL_SCHEMA)


def _route_top_levels(root_df: DataFrame, top: Mapping[int, Row]) -> DataFrame:
    def get_child_stat(stat: str, node: int) -> float:
        return top[node // 2][f"{'right' if node % 2 else 'left'}_{stat}"]

    updates = {
        "_size": partial(get_child_stat, "points"),
        "_centre": partial(get_child_stat, "mean"),
        "_depth": lambda node: node.bit_length() - 1,
    }
    return routing.route_top_levels(root_df, top, updates)


def _route_to_children(df: DataFrame, level: SizedTable, depth: int) -> DataFrame:
    updates = {
        "_size": "coalesce(if(_goes_right, _right_points, _left_points), _size)",
        "_centre": "coalesce(if(_goes_right, _right_mean, _left_mean), _centre)",
        "_depth": f"nvl2(_feature, {depth + 1}, _depth)",
    }
    return routing.route_to_children(df, level, depth, updates)
