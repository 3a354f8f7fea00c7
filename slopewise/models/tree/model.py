"""Fitted regression tree model: rule inspection, scoring and persistence."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from slopewise.execution import SizedTable, checkpoint
from slopewise.functions.numeric import is_finite
from slopewise.functions.sql_text import array, quote_all, text
from slopewise.ml_stage import Stage
from slopewise.models.tree import branches, routing
from slopewise.operators.arrow import to_matrix
from slopewise.operators.joins import join_lookup
from slopewise.sources import paths
from slopewise.sources.tables import require_columns

# Bounds on the number of rows scored per task. The limit increases with table size.
MIN_SHARD_ROWS = 50_000
MAX_SHARE_ROWS = 1_000_000
MIN_SHARDS = 16

_NODE_COLUMNS = ("node", "n_rows", "mean_target", "feature", "threshold", "gain")
_SHARD_KEYS = ["_node", "_share"]


class TreeModel(Stage, Model, HasInputCols, HasPredictionCol):
    """A fitted tree. Predicts the leaf's training mean, or null for rows with a missing feature."""

    trunk: Sequence[SizedTable]
    branches: DataFrame

    def with_nodes(
        self, trunk_levels: Sequence[SizedTable], subtree_levels: DataFrame
    ) -> TreeModel:
        self.trunk, self.branches = trunk_levels, subtree_levels
        return self

    def nodes(self) -> DataFrame:
        """Return one row per node. The root is 1; node k routes ``feature <= threshold`` to 2k."""
        subtree_nodes = self.branches.select(
            "depth", F.inline(F.arrays_zip(*_NODE_COLUMNS))
        )
        trunk_nodes = (
            level.table.select(F.lit(depth), *_NODE_COLUMNS)
            for depth, level in enumerate(self.trunk)
        )
        return reduce(DataFrame.union, trunk_nodes, subtree_nodes).selectExpr(
            f"if(depth <= {routing.MAX_NUMBERED_DEPTH}, node, NULL) AS node",
            "depth",
            "n_rows",
            "mean_target",
            f"get({array(map(text, self['inputCols']))}, int(feature)) AS feature",
            "threshold",
            "gain",
        )

    def importances(self) -> list[float]:
        """Return each feature's fraction of the total squared error reduction."""
        gains = dict(
            self.nodes().filter("gain > 0").groupBy("feature").sum("gain").collect()
        )
        total = sum(gains.values())
        return [
            gains.get(name, 0.0) / total if total else 0.0 for name in self["inputCols"]
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predict_at_depths(dataset, {self["predictionCol"]: None})

    def predict_at_depths(
        self, dataset: DataFrame, depths: Mapping[str, int | None]
    ) -> DataFrame:
        """Add a prediction column for each entry in ``depths``, truncating the tree at that depth.

        Every column of ``dataset`` is shuffled once, so select only the required columns first.
        """
        require_columns(dataset, self["inputCols"], "The table to score")
        passthrough_cols = [name for name in dataset.columns if name not in depths]
        # Spark's grouped Arrow functions fail on column names with dots, so use positional aliases.
        aliases = {
            name: f"c{position}"
            for position, name in enumerate([*passthrough_cols, *depths])
        }
        scored_df = self._predict(
            dataset.selectExpr(quote_all(passthrough_cols)).toDF(
                *(aliases[name] for name in passthrough_cols)
            ),
            [aliases[name] for name in self["inputCols"]],
            {aliases[name]: depth for name, depth in depths.items()},
        )
        return scored_df.selectExpr(*aliases.values()).toDF(*aliases)

    def _predict(
        self, df: DataFrame, features: list[str], depths: dict[str, int | None]
    ) -> DataFrame:
        null_predictions = (f"double(NULL) AS {name}" for name in depths)
        df = df.selectExpr("*", *null_predictions, *routing.build_root_exprs(features))
        df = _route_top_levels(df, self.trunk[: routing.TOP_LEVELS], depths)
        for depth, level in enumerate(
            self.trunk[routing.TOP_LEVELS :], routing.TOP_LEVELS
        ):
            predictions_at_depth = {
                name: "_mean_target" for name in depths if depths[name] == depth
            }
            df = routing.route_to_children(df, level, depth, predictions_at_depth)
        df = df.drop("_x")
        columns = df.columns

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _score_batches(batches, features, depths):
                yield batch.select(columns)

        rules = self.branches.selectExpr(
            "root AS _node",
            "depth",
            "part",
            "mean_target",
            "CAST(feature AS ARRAY<INT>) AS feature",
            "array_compact(threshold) AS threshold",
        )
        sharded_df = _shard_rows_with_rules(df, rules, has_trunk=bool(self.trunk))
        scored_df = sharded_df.mapInArrow(
            score_partition, sharded_df.select(columns).schema
        )
        is_complete = is_finite(*features)
        return scored_df.withColumns(
            {name: F.when(is_complete, F.col(name)) for name in depths}
        )

    def write_tables(self, model_dir: str) -> None:
        self.branches.write.parquet(paths.join(model_dir, "branches"))
        for depth, level in enumerate(self.trunk):
            level.table.write.parquet(paths.join(model_dir, "trunk", str(depth)))

    def read_tables(self, spark: SparkSession, model_dir: str) -> None:
        read_parquet = spark.read.parquet
        trunk_dir = paths.join(model_dir, "trunk")
        depths = range(len(paths.children(spark, trunk_dir)))
        tables = [read_parquet(paths.join(trunk_dir, str(depth))) for depth in depths]
        levels = [SizedTable.of_numbers(table, table.count()) for table in tables]
        # The explicit schema fills ``part`` with null for trees saved without that column.
        subtrees = spark.read.schema(branches.LEVEL_SCHEMA).parquet(
            paths.join(model_dir, "branches")
        )
        self.with_nodes(levels, subtrees)


def _route_top_levels(
    df: DataFrame, levels: Sequence[SizedTable], depths: Mapping[str, int | None]
) -> DataFrame:
    if not levels:
        return df
    splits_df = reduce(DataFrame.union, (level.table for level in levels))
    splits = {split.node: split for split in splits_df.collect()}

    def get_ancestor_mean(depth: int | None, node: int) -> float | None:
        n_levels_up = 0 if depth is None else node.bit_length() - 1 - depth
        return splits[node >> n_levels_up].mean_target if n_levels_up > 0 else None

    updates = {
        name: partial(get_ancestor_mean, depth) for name, depth in depths.items()
    }
    return routing.route_top_levels(df, splits, updates)


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    features: list[str],
    depths: Mapping[str, int | None],
) -> Iterator[pa.RecordBatch]:
    """Score batches from :func:`_shard_rows_with_rules`, keeping one subtree's rules in memory."""
    for (*_, is_rules), group in groupby(
        _split_at_shard_boundaries(batches), key=itemgetter(0)
    ):
        group_batches = map(itemgetter(1), group)
        if is_rules:
            # Release the previous subtree before building the next one.
            rules = None
            rules = branches.SubtreeRules.of(group_batches)
            continue
        for batch in group_batches:
            values = to_matrix(batch.select(features).columns)
            for name, depth in depths.items():
                predictions = pc.coalesce(batch[name], rules.predict(values, depth))
                batch = batch.set_column(
                    batch.column_names.index(name), name, predictions
                )
            yield batch


def _split_at_shard_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Slice the batches wherever a shard's rules or data rows begin."""
    for batch in filter(len, batches):
        keys = np.column_stack(
            [*batch.select(_SHARD_KEYS).columns, batch["depth"].is_valid()]
        )
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *starts, len(batch)]):
            yield keys[start].tolist(), batch[start:end]


def _shard_rows_with_rules(
    df: DataFrame, rules: DataFrame, has_trunk: bool
) -> DataFrame:
    """Split each subtree's rows into size-bounded shards, each preceded by a copy of its rules."""
    node_counts = checkpoint(df.groupBy("_node").count())
    n_nodes, n_rows = node_counts.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    shard_size = min(max(n_rows // MIN_SHARDS, MIN_SHARD_ROWS), MAX_SHARE_ROWS)
    shard_counts = node_counts.selectExpr(
        "_node", f"ceil(count / {shard_size}) AS _n_shares"
    )
    n_shards = max(n_nodes + n_rows // shard_size, 1)

    def assign_shards(table: DataFrame, shard_expr: str) -> DataFrame:
        if has_trunk:
            joined_df = join_lookup(
                table, SizedTable.of_numbers(shard_counts, n_nodes), ["_node"], "inner"
            )
        else:
            joined_df = table.withColumn("_n_shares", F.lit(n_shards))
        return joined_df.selectExpr("* EXCEPT (_n_shares)", f"{shard_expr} AS _share")

    # Include the partition ID in the hash so that even duplicate rows are spread across shards.
    hashable_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    hash_expr = f"xxhash64(spark_partition_id(), {', '.join(hashable_cols)})"
    # Spark is slow to write long runs of null arrays to Arrow, so give the data rows empty arrays.
    empty_rules = (
        f"array() AS {name}" for name in ("mean_target", "feature", "threshold")
    )
    sharded_df = assign_shards(
        df.selectExpr("*", *empty_rules), f"pmod({hash_expr}, _n_shares)"
    ).unionByName(
        assign_shards(rules, "explode(sequence(0L, _n_shares - 1))"),
        allowMissingColumns=True,
    )
    partitioned_df = routing.spread_groups(sharded_df, _SHARD_KEYS, n_shards)
    return partitioned_df.sortWithinPartitions(
        *_SHARD_KEYS, F.asc_nulls_last("depth"), "part"
    )
