import numpy as np
import pyarrow.compute as pc
import pytest

from slopewise.errors import NotEnoughRowsError
from slopewise.ml_stage import load_model, save_model
from slopewise.models.tree import RegressionTree, TreeModel, estimator, routing, trunk
from slopewise.plans.inputs import load_patient_study
from slopewise.plans.training import full_tree_predictions
from slopewise.sources.tables import TARGET
from tests import brute_force
from tests.support import (
    NAN,
    assert_same_rows,
    make_dataframe,
    load,
    to_row_tuples,
    write_table,
)

FEATURES = ["a", "b", "mirror", "flat"]


def make_training_df(spark, x, y):
    schema = ", ".join(["id BIGINT", *(f"{name} DOUBLE" for name in [*FEATURES, "y"])])
    return make_dataframe(spark, zip(range(len(y)), *x.T, y), schema)


def fit_tree(df, **params) -> TreeModel:
    return RegressionTree(inputCols=FEATURES, labelCol="y", **params).fit(df)


def collect_predictions(scored_df, column="predicted") -> list:
    return [value for _, value in sorted(to_row_tuples(scored_df.select("id", column)))]


@pytest.fixture(scope="module")
def sample():
    """Return data where a third of the rows have identical features and two features always tie."""
    rng = np.random.default_rng(6)
    a = rng.normal(size=600)
    b = rng.integers(-2, 3, 600).astype(float)
    a[:200], b[:200] = 0.25, 1
    y = np.round(40 * np.sin(2 * a) + 9 * b + rng.normal(0, 10, 600))
    return np.column_stack([a, b, -a, np.ones(600)]), y


def test_subtree_matches_exhaustive_search(spark, sample, monkeypatch):
    monkeypatch.setattr("slopewise.models.tree.branches.CACHED_POINTS", 100)
    nodes_df = fit_tree(make_training_df(spark, *sample)).nodes().drop("gain")
    assert_same_rows(
        nodes_df, brute_force.tree_rules(brute_force.tree(*sample, None), FEATURES)
    )


def test_trunk_matches_exhaustive_search(spark, sample, monkeypatch, tmp_path):
    monkeypatch.setattr(estimator, "LEVELS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(routing, "TOP_LEVELS", 2)
    monkeypatch.setattr("slopewise.models.tree.model.MAX_SHARE_ROWS", 50)
    x, y = sample
    expected = brute_force.tree(x, y, 3)
    model = fit_tree(make_training_df(spark, x, y), maxDepth=3, branchPoints=60)
    assert len(model.trunk) == 3
    deepest_level_plan = model.trunk[-1].table._jdf.queryExecution().optimizedPlan()
    assert (
        deepest_level_plan.stats().sizeInBytes() < 2**20
    ), "size estimates must not compound by level"
    assert_same_rows(
        model.nodes().drop("gain"), brute_force.tree_rules(expected, FEATURES)
    )

    save_model(model, str(tmp_path / "tree"))
    loaded_model = load_model(spark, TreeModel, str(tmp_path / "tree"))
    depths = {"root": 0, "middle": 2, "whole": None}
    scored_df = loaded_model.predict_at_depths(
        make_training_df(spark, x * 1.01, y), depths
    ).select("id", *depths)
    expected_by_depth = [
        brute_force.predict_tree(expected, x * 1.01, d) for d in depths.values()
    ]
    assert_same_rows(scored_df, zip(range(len(y)), *expected_by_depth))


def test_trunk_grows_fully_beyond_max_numbered_depth(spark, sample, monkeypatch):
    monkeypatch.setattr(routing, "TOP_LEVELS", 1)
    monkeypatch.setattr(routing, "MAX_NUMBERED_DEPTH", 1)
    x, y = sample
    train_df = make_training_df(spark, x, y)
    model = fit_tree(train_df, branchPoints=150, seed=42)
    assert len(model.trunk) > 1
    expected = [y[:200].mean()] * 200 + list(y[200:])
    assert collect_predictions(model.transform(train_df)) == pytest.approx(expected)
    importances = model.importances()
    assert sum(importances) == pytest.approx(1) and importances[3] == 0
    assert importances[0] + importances[2] > importances[1] > 0


def test_trunk_too_large_to_broadcast(spark, sample, as_if_huge, monkeypatch):
    monkeypatch.setattr(routing, "TOP_LEVELS", 0)
    x, y = sample
    train_df = make_training_df(spark, x, y)
    model = fit_tree(train_df, maxDepth=2, branchPoints=200)
    expected = brute_force.predict_tree(brute_force.tree(x, y, 2), x)
    assert collect_predictions(model.transform(train_df)) == pytest.approx(expected)


def test_branch_points_threshold_does_not_change_tree(spark, sample):
    train_df = make_training_df(spark, sample[0], sample[1] / 10 + 1000)
    expected_df, *actual_dfs = (
        fit_tree(train_df, branchPoints=n, seed=42).nodes() for n in (1000, 300, 130)
    )
    for actual_df in actual_dfs:
        assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("branch_points", [1000, 1])
@pytest.mark.parametrize("n_rows", [80, 200])
def test_ties_with_fractional_targets_are_broken_by_column_order(
    spark, data_root, tmp_path, n_rows, branch_points
):
    patient_subset = load(data_root / "sf0.001", "patient_records").slice(0, n_rows)
    records = brute_force.Records(
        write_table(tmp_path, "patient_records", patient_subset)
    )
    x = records.x[records.train]
    y = records.y[records.train] / 10
    feature_names = [f"x{index}" for index in range(x.shape[1])]
    train_df = make_dataframe(
        spark,
        zip(*x.T, y),
        ", ".join(f"{name} DOUBLE" for name in [*feature_names, "y"]),
    )
    tree = RegressionTree(
        inputCols=feature_names, labelCol="y", maxDepth=4, branchPoints=branch_points
    )
    expected = brute_force.tree_rules(brute_force.tree(x, y, 4), feature_names)
    assert_same_rows(tree.fit(train_df).nodes().drop("gain"), expected)


def test_row_order_does_not_change_tree_with_fractional_targets(
    spark, data_root, tmp_path
):
    records = load(data_root / "sf0.001", "patient_records")
    records = records.drop_columns(TARGET).append_column(
        TARGET, pc.divide(records[TARGET], 10)
    )
    shuffled = records.take(np.random.default_rng(1).permutation(len(records)))
    input_dirs = (
        write_table(tmp_path / name, "patient_records", table)
        for name, table in zip("ab", [records, shuffled])
    )
    assert_same_rows(
        *(full_tree_predictions(spark, input_dir) for input_dir in input_dirs)
    )


def test_training_on_medium_table_uses_multiple_tasks(spark, data_root):
    tree = load_patient_study(spark, str(data_root / "sf0.01")).fit_tree(maxDepth=3)
    assert tree.branches.select("root").distinct().count() > 2


def test_node_within_single_bin_is_split_exactly(spark, sample, monkeypatch):
    monkeypatch.setattr(trunk, "bin_edges", lambda *_: [1e9] * 4 * trunk.N_BINS)
    nodes_df = (
        fit_tree(make_training_df(spark, *sample), maxDepth=1, branchPoints=10)
        .nodes()
        .drop("gain")
    )
    assert_same_rows(
        nodes_df, brute_force.tree_rules(brute_force.tree(*sample, 1), FEATURES)
    )


def test_constant_target_produces_single_leaf(spark, sample):
    x, y = sample[0].copy(), np.full(600, 0.1)
    model = fit_tree(make_training_df(spark, x, y), branchPoints=10)
    assert model.importances() == [0] * 4
    x[1, 0] = NAN
    assert collect_predictions(
        model.transform(make_training_df(spark, x[:3], y[:3]))
    ) == [0.1, None, 0.1]


def test_zero_gain_split_between_adjacent_doubles(spark):
    low, high = 1 + 2**-52, 1 + 2**-51
    x = np.array([[a, b, 0, 0] for a in (low, high) for b in (low, high)])
    train_df = make_training_df(spark, x, np.array([0.0, 1.0, 1.0, 0.0]))
    assert collect_predictions(fit_tree(train_df).transform(train_df)) == [0, 1, 1, 0]


def test_deep_tree_handles_node_id_overflow(spark):
    x = np.arange(100.0)[:, None] * [1, 0, 0, 0]
    y = 4.0 ** np.arange(100)
    train_df = make_training_df(spark, x, y)
    model = fit_tree(train_df)
    assert model.nodes().filter("depth > 62 AND node IS NULL").count() > 0
    assert collect_predictions(model.transform(train_df)) == y.tolist()


def test_empty_training_set_raises(spark, sample):
    with pytest.raises(NotEnoughRowsError):
        fit_tree(make_training_df(spark, *sample).filter("id < 0"))
