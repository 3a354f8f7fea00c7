"""Tests model jobs that have no SQL equivalent against NumPy references and invariants."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from slopewise.catalog import JOBS
from slopewise.models.linear import LinearRegression
from slopewise.sources.tables import FEATURES, TARGET
from tests import brute_force
from tests.brute_force import is_finite, line, predict_linear, mae, r2, standardize
from tests.support import assert_same_rows, load, to_row_tuples


@pytest.fixture(scope="module")
def records(made_up):
    return brute_force.Records(made_up)


@pytest.fixture(scope="module")
def best_tree(records):
    return brute_force.tree(records.x[records.train], records.y[records.train], 12)


@pytest.fixture
def run(spark, made_up):
    return lambda name, **options: JOBS[name](spark, made_up, **options).collect()


def columns(rows: list[dict], *names: str) -> list[np.ndarray]:
    return [np.array([row[name] for row in rows]) for name in names]


def test_model_variants_are_ranked_by_mae(run, records):
    x = records.x
    y = records.y
    train = records.train
    test = records.test
    x_scaled = x / x[train].std(axis=0)
    rows = {row.model: row for row in run("compare_model_variants")}
    for model, predicted in {
        "linear_regression_baseline": predict_linear(x, y, train),
        "scaled_linear_regression": predict_linear(x_scaled, y, train),
        "ridge_regression": predict_linear(x_scaled, y, train, alpha=1),
    }.items():
        expected = mae(y[test], predicted[test]), r2(y[test], predicted[test])
        assert (rows[model].mae, rows[model].r2) == pytest.approx(expected, rel=1e-9)
    assert 0 < rows["decision_tree"].mae < mae(y[test], y[train].mean())
    errors = [row.mae for row in sorted(rows.values(), key=lambda row: row.mae_rank)]
    assert errors == sorted(errors)
    assert {row.test_rows for row in rows.values()} == {test.sum()}


def test_full_tree_predicts_mean_target_per_training_feature_vector(run, records):
    rows = {row.record_id: row for row in run("full_tree_predictions")}
    predicted = np.array([rows[record_id].predicted for record_id in records.ids])
    assert [
        rows[record_id].split == "test" for record_id in records.ids
    ] == records.test.tolist()
    _, group_ids = np.unique(records.x[records.train], axis=0, return_inverse=True)
    means = np.bincount(group_ids, records.y[records.train]) / np.bincount(group_ids)
    assert predicted[records.train] == pytest.approx(means[group_ids])
    assert set(predicted[records.test]) <= set(predicted[records.train])


def test_top_splits_match_exhaustive_search(run, best_tree):
    expected = [
        rule if rule[1] < 4 else (*rule[:4], None, None)
        for rule in brute_force.tree_rules(best_tree, FEATURES)
        if rule[1] <= 4
    ]
    assert_same_rows(run("tree_top_splits"), expected)


def test_train_test_gap_by_depth_matches_reference_tree(run, records, best_tree):
    rows = run("tree_depth_gap")
    assert sorted(row.max_depth for row in rows) == [0, 2, 4, 6, 8, 10, 12]
    for row in rows:
        predicted = brute_force.predict_tree(best_tree, records.x, row.max_depth)
        train_r2 = r2(records.y[records.train], predicted[records.train])
        test_r2 = r2(records.y[records.test], predicted[records.test])
        assert (row.train_rows, row.test_rows) == (
            records.train.sum(),
            records.test.sum(),
        )
        assert row.train_r2 == pytest.approx(train_r2, abs=1e-3)
        assert row.test_r2 == pytest.approx(test_r2, abs=0.1)
        assert row.r2_gap == pytest.approx(row.train_r2 - row.test_r2)


def test_feature_interpretation_and_claims_use_baseline_coefficients(run, records):
    x = records.x[records.train]
    y = records.y[records.train]
    _, coefficients = line(x, y)
    rows = run("interpret_model_features")
    assert [row.coefficient for row in rows] == pytest.approx(coefficients)
    assert sum(row.importance for row in rows) == pytest.approx(1)
    for rank_col, values in {
        "coefficient_rank": abs(coefficients),
        "standardized_rank": abs(coefficients) * x.std(axis=0),
        "importance_rank": np.array([row.importance for row in rows]),
    }.items():
        assert [row[rank_col] for row in rows] == [
            (values > value).sum() for value in values
        ]

    verdicts = {
        "descriptive": "yes",
        "model_based": "yes",
        "model_based_association": "yes_with_scope_limits",
        "causal": "no",
        "intervention_effect": "no",
    }
    claims = run("claim_review")
    expected = [
        (
            feature,
            strength,
            verdict,
            coefficient,
            "higher" if coefficient > 0 else "lower",
        )
        for feature, coefficient in zip(FEATURES, coefficients.tolist())
        for strength, verdict in verdicts.items()
    ]
    assert_same_rows([row[:5] for row in claims], expected)
    assert all(row.feature in row.claim and row.reason for row in claims)


def test_forward_selection_is_greedy(run, records):
    y = records.y
    train = records.train
    test = records.test
    selected, expected = [], []
    for step in range(1, 11):
        candidates = [i for i in range(10) if i not in selected]
        residuals = {
            i: y - predict_linear(records.x[:, [*selected, i]], y, train)
            for i in candidates
        }
        mse, best_index = min(
            (float((residuals[i][train] ** 2).mean()), i) for i in candidates
        )
        selected.append(best_index)
        expected.append(
            (step, FEATURES[best_index], mse, mae(residuals[best_index][test], 0))
        )
    assert_same_rows(run("forward_feature_selection"), expected)


def test_leave_one_site_out_matches_reference(run, records):
    (sites,) = columns(records.rows, "site_id")
    expected = []
    for site in set(sites) - {None}:
        test_mask = sites == site
        observed = records.y[test_mask]
        predicted = predict_linear(records.x, records.y, ~test_mask)[test_mask]
        metrics = (
            mae(observed, predicted),
            r2(observed, predicted),
            (observed - predicted).mean(),
        )
        expected.append((site, (~test_mask).sum(), test_mask.sum(), *metrics))
    assert_same_rows(run("leave_one_site_out"), expected)


def test_cross_validation_uses_patient_grouped_folds(run, records):
    fold_by_record_id = {
        row.record_id: row.fold for row in run("patient_grouped_folds")
    }
    expected = []
    for fold in range(1, 6):
        test_mask = np.array(
            [fold_by_record_id[record_id] == fold for record_id in records.ids]
        )
        pair = (
            records.y[test_mask],
            predict_linear(records.x, records.y, ~test_mask)[test_mask],
        )
        expected.append(
            (fold, (~test_mask).sum(), test_mask.sum(), mae(*pair), r2(*pair))
        )
    assert_same_rows(run("cross_validate_by_patient"), expected)


def test_custom_model_is_evaluated_with_holdout_repeated_splits_and_kfold(run, records):
    estimator = LinearRegression(inputCols=["bmi"], labelCol=TARGET)
    rows = run(
        "evaluate_custom_model", estimator=estimator, scores=["mae"], seeds=[7, 42]
    )
    assert Counter(row.method for row in rows) == {
        "holdout": 1,
        "repeated_split": 2,
        "fold": 5,
    }
    predicted = predict_linear(records.x[:, [2]], records.y, records.train)
    bmi_only_mae = mae(records.y[records.test], predicted[records.test])
    assert [row.mae for row in rows if row.split == 42] == pytest.approx(
        [bmi_only_mae] * 2
    )

    (holdout,) = [
        row
        for row in run("evaluate_custom_model", seeds=[0])
        if row.method == "holdout"
    ]
    x_with_interaction = np.column_stack([records.x, records.x[:, 2] * records.x[:, 8]])
    predicted = predict_linear(x_with_interaction, records.y, records.train)
    assert holdout.mae == pytest.approx(
        mae(records.y[records.test], predicted[records.test])
    )


def test_custom_model_uses_default_split_counts(job_run):
    methods = job_run("evaluate_custom_model").result["method"].to_pylist()
    assert Counter(methods) == {"holdout": 1, "repeated_split": 20, "fold": 5}


def test_ridge_with_fewer_samples_than_features(run, made_up):
    panels = [
        (*marker_levels, target)
        for _, marker_levels, target in to_row_tuples(load(made_up, "assay_panels"))
        if marker_levels
        and len(marker_levels) == 120
        and all(map(is_finite, [*marker_levels, target]))
    ]
    _, coefficients = line(
        standardize(np.array(panels)[:, :-1]), np.array(panels)[:, -1], alpha=1
    )
    rows = run("wide_panel_ridge")
    assert_same_rows(
        rows,
        [
            (i, coefficient, len(panels))
            for i, coefficient in enumerate(coefficients.tolist())
        ],
    )
    assert sum(row.coefficient == 0 for row in rows) == 1


def test_fit_with_collinear_city_indicators(run, made_up):
    people = [p for p in load(made_up, "people").to_pylist() if p["age"] and p["city"]]
    valid_rows = [p for p in people if None not in (p["income"], p["purchased"])]
    age, income, city, purchased = columns(
        valid_rows, "age", "income", "city", "purchased"
    )
    cities = sorted(set(city))
    city_indicators = city[:, None] == cities
    x = np.column_stack(
        [standardize(age), standardize(income), income / age, city_indicators]
    )
    intercept, coefficients = line(x, purchased)
    terms = ["intercept", "age_scaled", "income_scaled", "income_per_age"]
    terms += [f"city_{name}" for name in cities]
    assert_same_rows(
        run("collinear_indicator_fit"), zip(terms, [intercept, *coefficients.tolist()])
    )


def test_ridge_with_high_cardinality_postcodes(run, made_up):
    valid_rows = [
        p
        for p in load(made_up, "people").to_pylist()
        if None not in (p["age"], p["income"])
    ]
    age, income, city, postcode = columns(
        valid_rows, "age", "income", "city", "postcode"
    )
    cities, postcodes = (
        sorted(set(values) - {None, ""}) for values in (city, postcode)
    )
    postcode_indicators = postcode[:, None] == postcodes
    x = np.column_stack(
        [postcode_indicators, city[:, None] == cities, standardize(age)]
    )
    intercept, coefficients = line(x, income, alpha=1)
    expected = zip(
        postcodes, postcode_indicators.sum(axis=0), (intercept + coefficients).tolist()
    )
    assert_same_rows(run("many_level_ridge"), expected)


def area_under_curve(labels: np.ndarray, scores: np.ndarray) -> float:
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


@pytest.mark.parametrize("scale", [None, "sf0.001", "sf0.01"])
def test_purchase_classifier_against_brier_and_auc_baselines(
    spark, made_up, data_root, scale
):
    data_dir = str(data_root / scale) if scale else made_up
    splits = {True: [], False: []}
    for person in load(data_dir, "people").to_pylist():
        if person["purchased"] in (0, 1):
            digest = hashlib.md5(f"42:{person['person_id']}".encode()).hexdigest()
            splits[digest < "33333333"].append(person)
    test, train = splits[True], splits[False]
    rows = JOBS["purchase_classifier"](spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(p["person_id"], p["purchased"]) for p in test]
    )

    labels, probabilities = columns(rows, "purchased", "probability")
    base_rate = np.mean([person["purchased"] for person in train])
    assert ((labels - probabilities) ** 2).mean() < ((labels - base_rate) ** 2).mean()
    median_income = np.median([p["income"] for p in train if p["income"] is not None])
    incomes = np.array(
        [median_income if p["income"] is None else p["income"] for p in test]
    )
    income_auc = area_under_curve(*columns(test, "purchased"), incomes)
    assert area_under_curve(labels, probabilities) > income_auc - len(test) ** -0.5
