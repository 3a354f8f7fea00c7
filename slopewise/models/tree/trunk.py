"""Distributed, level-wise split finding for tree nodes that are too large for one task.

A *point* is a feature vector ``_x`` in a ``_node``, with the count (``weight``), sum (``total``),
minimum (``least``) and maximum (``most``) of its rows' targets; ``_centre`` is the node's mean
target. As in PLANET (Panda et al., 2009), points are aggregated into histograms. These are only
used to prune bins that cannot contain the best split; a second scan evaluates every threshold in
the remaining bins.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from slopewise.execution import SizedTable, checkpoint, measure
from slopewise.models.tree import ties
from slopewise.operators import ordering
from slopewise.operators.arrow import to_matrix
from slopewise.operators.joins import join_lookup
from slopewise.operators.ordering import Running, with_running_totals, with_bucket_index

BIN_BITS = 6
N_BINS = 2**BIN_BITS
EDGE_SAMPLE_POINTS = 10_000

_NODE = ("_node", "_centre", "node_weight", "node_total", "node_points", "node_range")
_SUMS = ("sum(weight) AS weight", "sum(total) AS total", "count(*) AS points")
_EXTREMES = (
    "min(value) AS low",
    "max(value) AS high",
    "min(least) AS least",
    "max(most) AS most",
)


def bin_edges(points: DataFrame, n_points: int) -> list[float]:
    """Return each feature's lower quantile bin edges. Sampling affects runtime, never the tree."""
    sample_modulus = max(n_points // EDGE_SAMPLE_POINTS, 1)
    sample = (
        points.filter(f"pmod(xxhash64(_x), {sample_modulus}) = 0")
        .select("_x")
        .toArrow()
    )
    edges = np.quantile(to_matrix(sample.columns), np.arange(N_BINS) / N_BINS, axis=1)
    return edges.T.ravel().tolist()


def find_best_splits(
    points: DataFrame,
    edges: list[float],
    depth: int,
    seed: int | None,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the best split for each splittable node. ``keep`` materializes the histogram."""
    exploded_df = points.selectExpr(
        "* EXCEPT (_x, total)",
        "total - weight * _centre AS total",
        "posexplode(_x) AS (feature, value)",
    )
    binned_df = with_bucket_index(
        exploded_df,
        "bin",
        F.col("value"),
        edges,
        DoubleType(),
        BIN_BITS,
        F.col("feature"),
    )
    histogram = keep(
        _flag_candidate_bins(_with_gain(_build_histogram(binned_df), N_BINS))
    )
    tied_splits = _refine_histogram(binned_df, histogram).filter(
        F.col("gain") >= _min_tied_gain(F.col("best_gain"))
    )

    n_features = len(edges) // N_BINS
    rank = ties.feature_rank(
        F.col("feature"), n_features, F.col("node_weight"), depth, seed
    )
    midpoint = "below / 2 + low / 2"
    threshold = F.expr(f"if({midpoint} < low, {midpoint}, below) AS threshold")
    left_cols = ("left_points", "left_weight", "left_total")
    split = F.struct(rank.alias("rank"), threshold, "feature", "gain", *left_cols)
    return (
        tied_splits.groupBy(*_NODE)
        .agg(F.min(split).alias("cut"))
        .selectExpr(
            "_node AS node",
            "node_weight AS n_rows",
            "_centre + node_total / node_weight AS mean_target",
            "cut.feature",
            "cut.threshold",
            "cut.gain",
            "cut.left_points",
            "node_points - cut.left_points AS right_points",
            "_centre + cut.left_total / cut.left_weight AS left_mean",
            "_centre + (node_total - cut.left_total) / (node_weight - cut.left_weight)"
            " AS right_mean",
        )
    )


def _build_histogram(binned_df: DataFrame) -> DataFrame:
    """Aggregate to one row per node, feature and non-empty bin, and add the node totals."""
    node_window = "OVER (PARTITION BY _node)"
    return (
        binned_df.groupBy("_node", "bin")
        .agg(*map(F.expr, _SUMS + _EXTREMES), F.max("_centre").alias("_centre"))
        .repartition("_node")
        .withColumn("feature", F.shiftright("bin", BIN_BITS))
        .selectExpr(
            "*",
            *(
                f"sum(if(feature = 0, {name}, 0)) {node_window} AS node_{name}"
                for name in ("weight", "total", "points")
            ),
            f"max(most) {node_window} - min(least) {node_window} AS node_range",
        )
    )


def _with_gain(bins: DataFrame, max_bins: int) -> DataFrame:
    """Add the gain of splitting just before each bin; null for the first bin and in pure nodes."""
    left_aggs = {
        f"left_{name}": Running(F.sum, F.col(name))
        for name in ("weight", "total", "points")
    }
    left_aggs["below"] = Running(F.max, F.col("high"))
    cumulative_df = with_running_totals(
        bins, left_aggs, ["low"], ["_node", "feature"], max_bins
    )
    gain = _gain_sql("left_weight", "left_total")
    return cumulative_df.withColumn("gain", F.expr(f"if(node_range = 0, NULL, {gain})"))


def _gain_sql(weight: str, total: str) -> str:
    """Return SQL for a split's squared error reduction, given the left child's weight and total."""
    left_weight = f"double({weight})"
    right_weight = f"double(node_weight - ({weight}))"
    left_residual = f"({total} - node_total * {left_weight} / node_weight)"
    return f"try_divide({left_residual} * {left_residual} * node_weight, {left_weight} * {right_weight})"


def _min_tied_gain(best_gain: Column) -> Column:
    return ties.min_tied_gain(best_gain, F.col("node_weight"), F.col("node_range"))


def _flag_candidate_bins(histogram: DataFrame) -> DataFrame:
    """Set ``is_promising`` on bins that could contain a split at least as good as the best so far.

    For any ordering of a bin's targets, its cumulative sums lie within the parallelogram formed by
    placing either all minimum or all maximum targets first. The gain is convex in those sums, so
    the corners give an upper bound. Bound-based bin pruning follows SPIES (Jin and Agrawal, 2003).
    """
    n_at_max = (
        "coalesce(try_divide(total - weight * (least - _centre), most - least), 0)"
    )
    n_at_min = f"(weight - {n_at_max})"
    corner_offsets = (
        (n_at_max, f"{n_at_max} * (most - _centre)"),
        (n_at_min, f"{n_at_min} * (least - _centre)"),
        ("weight", "total"),
    )
    corner_gains = [
        _gain_sql(
            f"coalesce(left_weight, 0) + {weight}", f"coalesce(left_total, 0) + {total}"
        )
        for weight, total in corner_offsets
    ]
    upper_bound = F.expr(f"greatest(0, gain, {', '.join(corner_gains)}) * (1 + 1e-9)")
    min_gain = _min_tied_gain(
        F.coalesce(F.max("gain").over(Window.partitionBy("_node")), F.lit(0))
    )
    is_candidate = F.expr("low < high AND node_range > 0") & (upper_bound >= min_gain)
    return histogram.withColumn("is_promising", is_candidate)


def _refine_histogram(binned_df: DataFrame, histogram: DataFrame) -> DataFrame:
    """Expand candidate bins to one row per distinct value, recompute gains and add ``best_gain``."""
    n_candidates, max_bins = histogram.selectExpr(
        "count_if(is_promising)", "sum(if(is_promising, points, 1))"
    ).first()
    candidate_bins = SizedTable.of_numbers(
        histogram.filter("is_promising").select(*_NODE, "bin"), n_candidates
    )
    value_bins = (
        join_lookup(
            binned_df.drop("_centre"), candidate_bins, ["_node", "bin"], "inner"
        )
        .groupBy(*_NODE, "feature", F.expr("value AS low"))
        .agg(*map(F.expr, _SUMS))
        .withColumn("high", F.col("low"))
    )
    bins = (
        histogram.filter("NOT is_promising")
        .select(value_bins.columns)
        .union(value_bins)
    )
    if max_bins <= ordering.ONE_TASK_ROWS:
        best_gain = F.max("gain").over(Window.partitionBy("_node"))
        return _with_gain(bins.repartition("_node"), max_bins).withColumn(
            "best_gain", best_gain
        )
    sized_bins = measure(bins)
    scored_bins = checkpoint(_with_gain(sized_bins.table, sized_bins.n_rows))
    best_gains = scored_bins.groupBy("_node").agg(F.max("gain").alias("best_gain"))
    return join_lookup(scored_bins, measure(best_gains), ["_node"])
