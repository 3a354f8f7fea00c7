"""Peak memory of a Python task stays low regardless of how many rows it processes."""

import tracemalloc
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from slopewise.models.tree import RegressionTree, branches, model, routing
from slopewise.operators import moment_aggregation
from slopewise.operators.moments import Moments
from tests import brute_force
from tests.support import assert_same_rows, make_dataframe

BATCH_ROWS, N_BATCHES, WIDTH = 10_000, 20, 10
FEATURE_BYTES = BATCH_ROWS * N_BATCHES * WIDTH * 8


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def features(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(BATCH_ROWS, WIDTH)).round(2)


def points(seed: int) -> pa.RecordBatch:
    x = features(seed)
    y = (x[:, 3] > 0) + 0.1 * (x[:, 7] > 1)
    ones = np.ones(BATCH_ROWS, int)
    node_columns = {"_node": ones, "_depth": 0 * ones}
    target_stats = {"weight": ones, "total": y, "least": y, "most": y}
    vectors = pa.FixedSizeListArray.from_arrays(x.ravel(), WIDTH)
    return pa.record_batch({"_x": vectors} | node_columns | target_stats)


def test_grow_subtree_peak_memory_is_below_input_size(monkeypatch):
    monkeypatch.setattr(branches, "CACHED_POINTS", 1000)
    table = pa.Table.from_batches(map(points, range(N_BATCHES)))

    def grow() -> None:
        split_features = (
            branches.grow_subtree(table, None, None)["feature"]
            .combine_chunks()
            .flatten()
        )
        assert split_features.to_pylist() == [3, 7, 7, None, None, None, None]

    assert measure_peak_bytes(grow) < FEATURE_BYTES


@pytest.mark.parametrize("seed", [None, 42])
def test_chunk_size_does_not_change_subtree(monkeypatch, seed):
    table = pa.table(points(0)[:1500]).drop_columns(
        ["weight", "total", "least", "most"]
    )
    weight = np.arange(1500) % 3 + 1
    y = features(1)[:1500, 0].round(1)
    for name, values in {
        "weight": weight,
        "total": weight * y,
        "least": y,
        "most": y,
    }.items():
        table = table.append_column(name, pa.array(values))
    unchunked = branches.grow_subtree(table, None, seed)
    monkeypatch.setattr(branches, "CACHED_POINTS", 3)
    chunked = branches.grow_subtree(table, None, seed)
    for name in ("node", "n_rows", "mean_target", "feature", "threshold", "gain"):
        actual, expected = (
            subtree[name].combine_chunks().flatten() for subtree in (chunked, unchunked)
        )
        assert actual.to_pylist() == pytest.approx(expected.to_pylist())


def test_points_in_max_depth_leaves_are_not_sent_to_python(spark, monkeypatch):
    sent_row_counts = []
    spread_groups = routing.spread_groups

    def spy_spread_groups(df, *args):
        sent_row_counts.append(df.count())
        return spread_groups(df, *args)

    monkeypatch.setattr(routing, "spread_groups", spy_spread_groups)
    x = np.arange(100.0)
    tree = RegressionTree(inputCols=["x"], labelCol="y", maxDepth=1, branchPoints=60)
    nodes_df = (
        tree.fit(make_dataframe(spark, zip(x, x), "x DOUBLE, y DOUBLE"))
        .nodes()
        .drop("gain")
    )
    assert_same_rows(
        nodes_df, brute_force.tree_rules(brute_force.tree(x[:, None], x, 1), ["x"])
    )
    assert sent_row_counts == [2]


def test_rows_are_scored_one_batch_at_a_time():
    feature_names = [f"x{index}" for index in range(WIDTH)]
    subtree = branches.grow_subtree(pa.table(points(0)), None, None)
    rules = subtree.append_column("_node", subtree["root"]).append_column(
        "_share", subtree["root"]
    )

    def make_batch(seed: int) -> pa.RecordBatch:
        key_columns = dict.fromkeys(["_node", "_share"], np.ones(BATCH_ROWS, int))
        null_columns = dict.fromkeys(
            ["depth", "predicted"], pa.nulls(BATCH_ROWS, pa.float64())
        )
        return pa.record_batch(
            dict(zip(feature_names, features(seed).T)) | key_columns | null_columns
        )

    def score() -> None:
        batches = chain(rules.to_batches(1), map(make_batch, range(N_BATCHES)))
        scored_batches = model._score_batches(
            batches, feature_names, {"predicted": None}
        )
        for seed, batch in zip(range(N_BATCHES), scored_batches, strict=True):
            assert np.allclose(batch["predicted"], points(seed)["total"])

    assert measure_peak_bytes(score) < FEATURE_BYTES / 2


def test_full_tree_scoring_avoids_cogroup(job_run):
    assert "FlatMapCoGroupsInArrow" not in job_run("full_tree_predictions").steps


def test_workflow_scoring_avoids_cogroup(job_run):
    assert "FlatMapCoGroupsInArrow" not in job_run("end_to_end_workflow").steps


def test_low_cardinality_moments_are_aggregated_one_batch_at_a_time(spark, monkeypatch):
    input_df = make_dataframe(spark, [(0, 0.0)], "site BIGINT, x DOUBLE")
    map_funcs = []
    map_in_arrow = type(input_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        map_funcs.append(func)
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(input_df), "mapInArrow", spy_map_in_arrow)
    moment_aggregation.compute_moments_by_key(input_df, ["x"] * WIDTH, "site")
    x = np.vstack([features(seed) for seed in range(N_BATCHES)])
    table = pa.table(
        [np.arange(len(x)) % 3, *x.T], [str(index) for index in range(WIDTH + 1)]
    )
    output_batches = []
    peak_bytes = measure_peak_bytes(
        lambda: output_batches.extend(map_funcs[0](iter(table.to_batches(BATCH_ROWS))))
    )
    moments_by_site = dict(
        moment_aggregation.unpack(pa.Table.from_batches(output_batches))
    )
    for site in range(3):
        assert moments_by_site[site].scatter == pytest.approx(
            Moments.of(x[site::3].T).scatter
        )
    assert peak_bytes < FEATURE_BYTES / 3
