"""Check job results against reference implementations in Python and NumPy, independent of SQL."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from operator import itemgetter

import numpy as np
import pytest

from slopewise.sources.tables import FEATURES, MEASURES, TARGET
from tests.brute_force import (
    Records,
    get_holdout_keys,
    is_finite,
    line,
    predict_linear,
    mae,
    r2,
)
from tests.support import assert_same_rows, load


class JobInputs:
    """Deduplicated input rows, baseline predictions and logged predictions joined to outcomes."""

    def __init__(self, data_dir):
        def load_distinct(name: str) -> list[dict]:
            return list(
                {str(row): row for row in load(data_dir, name).to_pylist()}.values()
            )

        self.all_records = load_distinct("patient_records")
        self.requests = load_distinct("score_requests")
        self.sites = {row["site_id"]: row for row in load_distinct("sites")}
        self.log = [
            row
            for row in load_distinct("prediction_log")
            if is_finite(row["predicted"])
        ]
        outcome_rows = [
            row for row in load_distinct("outcomes") if is_finite(row["observed"])
        ]
        outcome_rows.sort(key=lambda row: (row["reported_at"], row["observed"]))
        self.outcomes = {row["request_id"]: row for row in outcome_rows}
        self.pairs = [
            row | self.outcomes[row["request_id"]]
            for row in self.log
            if row["request_id"] in self.outcomes
        ]
        self.records = records = Records(data_dir)
        splits = np.where(records.test, "test", "train").tolist()
        predicted = predict_linear(records.x, records.y, records.train)
        self.scored = [
            row | {"split": split, "observed": row[TARGET], "predicted": value}
            for row, split, value in zip(records.rows, splits, predicted)
        ]


def group_rows(rows, key_fn) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def values(rows, column: str) -> np.ndarray:
    return np.array([row[column] for row in rows if is_finite(row[column])])


def compute_residuals(pairs) -> np.ndarray:
    return values(pairs, "observed") - values(pairs, "predicted")


def folds(ids) -> list[np.ndarray]:
    return [np.isin(ids, fold_ids) for fold_ids in np.array_split(sorted(ids), 5)]


def month(timestamp):
    return timestamp.date().replace(day=1)


def compute_holdout_scores(x, y, train, test) -> tuple:
    predicted = predict_linear(x, y, train)[test]
    return mae(y[test], predicted), r2(y[test], predicted)


def get_bin_index(value: float, low: float, high: float, n_bins: int) -> int:
    return (
        0
        if low == high
        else min(math.floor(n_bins * (value - low) / (high - low)), n_bins - 1)
    )


def compute_prediction_grid(pairs, group_col: str):
    axes = ("observed", "predicted")
    for name, rows in group_rows(pairs, lambda row: row[group_col]).items():
        axis_values = [row[axis] for row in rows for axis in axes]
        low, high = min(axis_values), max(axis_values)
        cells = group_rows(
            rows,
            lambda row: tuple(get_bin_index(row[axis], low, high, 20) for axis in axes),
        )
        for cell, cell_rows in cells.items():
            yield name, *cell, len(cell_rows), abs(
                compute_residuals(cell_rows)
            ).mean(), low, high


def compute_residual_bands(pairs, group_col: str):
    for name, rows in group_rows(pairs, lambda row: row[group_col]).items():
        low, high = np.quantile(values(rows, "predicted"), [0, 1])
        by_band = group_rows(
            rows, lambda row: get_bin_index(row["predicted"], low, high, 10)
        )
        for band, band_rows in by_band.items():
            errors = compute_residuals(band_rows)
            yield name, band, len(band_rows), errors.mean(), errors.std(), abs(
                errors
            ).mean()


def observed_vs_predicted_grid(given):
    return compute_prediction_grid(given.pairs, "model_name")


def prediction_grid(given):
    return compute_prediction_grid(given.scored, "split")


def residual_profile(given):
    return compute_residual_bands(given.pairs, "model_name")


def residual_bands(given):
    return compute_residual_bands(given.scored, "split")


def feature_drift(given):
    for start, requests in group_rows(
        given.requests, lambda row: month(row["requested_at"])
    ).items():
        for name in FEATURES:
            current, baseline = values(requests, name), values(given.all_records, name)
            ks_stat = max(
                abs((current <= x).mean() - (baseline <= x).mean())
                for x in {*current, *baseline}
            )
            yield start, name, len(current), current.mean(), baseline.mean(), ks_stat


def paired_model_comparison(given):
    paired_errors = defaultdict(list)
    pairs_with_site = [row for row in given.pairs if row["site_id"] is not None]
    for (_, site), rows in group_rows(
        pairs_with_site, itemgetter("request_id", "site_id")
    ).items():
        for a, b in combinations(sorted(rows, key=lambda row: row["model_name"]), 2):
            paired_errors[a["model_name"], b["model_name"], site].append(
                abs(compute_residuals([a, b]))
            )
    for key, rows in paired_errors.items():
        a, b = np.transpose(rows)
        yield *key, len(rows), a.mean(), b.mean(), (a < b).sum(), (b < a).sum()


def threshold_tradeoffs(given):
    for name, rows in group_rows(given.pairs, lambda row: row["model_name"]).items():
        is_positive, sweep = values(rows, "observed") > 200, []
        for threshold in range(300, 99, -10):
            is_flagged = values(rows, "predicted") > threshold
            tn, fn, fp, tp = np.bincount(
                2 * is_flagged + is_positive, minlength=4
            ).tolist()
            rates = [
                hits / (hits + misses) if hits + misses else None
                for hits, misses in ((tp, fn), (tn, fp))
            ]
            sweep.append((name, threshold, tp, fp, fn, tn, *rates, fp + 4 * fn))
        min_cost_row = min(sweep, key=lambda row: row[-1])
        yield from ((*row, row is min_cost_row) for row in sweep)


def review_budget_list(given):
    groups = group_rows(
        given.log,
        lambda row: (row["model_name"], row["site_id"], month(row["scored_at"])),
    )
    for (name, site, start), rows in groups.items():
        budget = given.sites.get(site, {}).get("review_budget") or 0
        rows.sort(key=lambda row: (-row["predicted"], row["request_id"]))
        for priority, row in zip(range(1, budget + 1), rows):
            yield name, row["request_id"], site, start, priority, row["predicted"]


def segment_error_review(given):
    dimensions = {
        "sex": lambda row: math.floor(row["sex"]),
        "age": lambda row: 10 * math.floor(row["age"] / 10),
        "outcome": lambda row: 50 * math.floor(row[TARGET] / 50),
        "site": lambda row: row["site_id"],
        "site_kind": lambda row: given.sites.get(row["site_id"], {}).get("site_kind"),
    }
    test_rows = [row for row in given.scored if row["split"] == "test"]
    for dimension, segment_fn in dimensions.items():
        for segment, rows in group_rows(test_rows, segment_fn).items():
            label = "unknown" if segment is None else str(segment)
            errors = compute_residuals(rows)
            yield dimension, label, len(rows), abs(errors).mean(), errors.mean(), abs(
                errors
            ).max()


def prediction_intervals(given):
    splits = group_rows(given.scored, lambda row: row["split"])
    for row in splits["test"]:
        low, high = row["predicted"] + np.quantile(
            compute_residuals(splits["train"]), [0.05, 0.95]
        )
        yield row["record_id"], row[TARGET], row["predicted"], low, high, low <= row[
            TARGET
        ] <= high


def imputed_cross_validation(given):
    rows = [row for row in given.all_records if is_finite(row[TARGET])]
    x = np.array([[row[name] for name in FEATURES] for row in rows], float)
    x[~np.isfinite(x)] = np.nan
    for fold, test in enumerate(folds([row["record_id"] for row in rows]), 1):
        imputed = np.where(np.isnan(x), np.nanmedian(x[~test], axis=0), x)
        scores = compute_holdout_scores(imputed, values(rows, TARGET), ~test, test)
        yield fold, test.sum(), np.isnan(x[test]).sum(), *scores


def ridge_alpha_search(given):
    def compute_mae(x, y, test, alpha):
        return mae(
            y[test], predict_linear(x / x[~test].std(axis=0), y, ~test, alpha)[test]
        )

    records = given.records
    x = records.x[records.train]
    y = records.y[records.train]
    inner_folds = folds(np.array(records.ids)[records.train])
    mae_by_alpha = {
        10**n: np.mean([compute_mae(x, y, test, 10**n) for test in inner_folds])
        for n in range(6)
    }
    for alpha, cv_mae in mae_by_alpha.items():
        is_chosen = cv_mae == min(mae_by_alpha.values())
        test_mae = (
            compute_mae(records.x, records.y, records.test, alpha)
            if is_chosen
            else None
        )
        yield alpha, cv_mae, is_chosen, test_mae


def feature_ablation(given):
    records = given.records
    for dropped in ("none", *FEATURES):
        x = records.x[:, np.array(FEATURES) != dropped]
        yield dropped, *compute_holdout_scores(
            x, records.y, records.train, records.test
        )


def monthly_retrain_backtest(given):
    records = given.records
    months = np.array([row["measured_at"] for row in records.rows], "datetime64[M]")
    for start in np.unique(months[~np.isnat(months)]):
        train, test = months < start, months == start
        if train.sum() >= 100:
            scores = compute_holdout_scores(records.x, records.y, train, test)
            yield start.item(), train.sum(), test.sum(), *scores


def fold_stability(given):
    records = given.records
    by_fold = [
        compute_holdout_scores(records.x, records.y, ~test, test)
        for test in folds(records.ids)
    ]
    for metric, scores, get_worst in zip(
        ("mae", "r2"), np.transpose(by_fold), (max, min)
    ):
        for fold, score in enumerate(scores, 1):
            mean = scores.mean()
            yield metric, fold, score, mean, scores.std(), score - mean, score == get_worst(
                scores
            )


def fold_balance(given):
    for fold, in_fold in enumerate(folds(given.records.ids), 1):
        for name in MEASURES:
            column = values(given.records.rows, name)
            fold_mean = column[in_fold].mean()
            rest_mean = column[~in_fold].mean()
            yield fold, name, in_fold.sum(), fold_mean, rest_mean, (
                fold_mean - rest_mean
            ) / column.std()


def coefficient_stability(given):
    records = given.records
    train_masks = (
        ~np.isin(records.ids, list(get_holdout_keys(records.ids, seed)))
        for seed in range(20)
    )
    slopes = np.array(
        [
            line(records.x[train], records.y[train])[1] * records.x[train].std(axis=0)
            for train in train_masks
        ]
    )
    top_counts = (np.argsort(-abs(slopes)).argsort() < 3).sum(axis=0)
    for name, coefs, n_top in zip(FEATURES, slopes.T, top_counts):
        yield name, coefs.mean(), coefs.std(ddof=1), coefs.min(), coefs.max(), (
            coefs > 0
        ).sum(), n_top


def split_leakage_audit(given):
    splits = group_rows(given.scored, lambda row: row["split"])
    for leakage_type, key_cols in (
        ("patient", ["patient_id"]),
        ("measurements", MEASURES),
    ):
        train_keys, test_keys = (
            [tuple(map(row.get, key_cols)) for row in splits[split]]
            for split in ("train", "test")
        )
        n_leaked = sum(key in train_keys and None not in key for key in test_keys)
        yield leakage_type, len(test_keys), n_leaked, n_leaked / len(test_keys)


def training_range_review(given):
    for name, train_values in zip(FEATURES, given.records.x[given.records.train].T):
        current = values(given.requests, name)
        low = train_values.min()
        high = train_values.max()
        yield name, low, high, len(current), (current < low).sum(), (
            current > high
        ).sum()


def stream_scoring(given):
    records = given.records
    intercept, slopes = line(records.x[records.train], records.y[records.train])
    for row in given.requests:
        x = [row[name] for name in FEATURES]
        predicted = intercept + slopes @ x if all(map(is_finite, x)) else None
        yield row["request_id"], row[
            "requested_at"
        ], predicted, predicted and predicted > 200


def stream_outcome_upsert(given):
    return [
        (key, row["reported_at"], row["observed"])
        for key, row in given.outcomes.items()
    ]


def stream_error_monitor(given):
    by_day = group_rows(
        given.pairs, lambda row: (row["model_name"], row["scored_at"].date())
    )
    for key, rows in by_day.items():
        metric_args = values(rows, "observed"), values(rows, "predicted")
        yield *key, len(rows), *map(np.mean, metric_args), mae(*metric_args), r2(
            *metric_args
        )


def stream_feature_drift(given):
    def get_week_start(row):
        return row["requested_at"].date() - timedelta(row["requested_at"].weekday())

    for name in FEATURES:
        baseline = values(given.all_records, name)
        for start, rows in group_rows(given.requests, get_week_start).items():
            current = values(rows, name)
            mean = current.mean() if len(current) else None
            shift = (mean - baseline.mean()) / baseline.std() if len(current) else None
            yield start, name, len(current), len(rows) - len(current), mean, shift


def stream_review_load(given):
    windowed_rows = [
        row | {"day": row["scored_at"].date() - timedelta(n)}
        for row in given.log
        for n in range(7)
    ]
    for key, rows in group_rows(
        windowed_rows, lambda row: (row["model_name"], row["day"])
    ).items():
        is_flagged = values(rows, "predicted") > 200
        yield *key, len(rows), is_flagged.sum(), is_flagged.mean()


def stream_model_refresh(given):
    intercept, slopes = line(given.records.x, given.records.y)
    for term, coefficient in zip(["intercept", *FEATURES], [intercept, *slopes]):
        yield term, coefficient, len(given.records.y)


EXPECTATIONS = (
    observed_vs_predicted_grid,
    prediction_grid,
    residual_profile,
    residual_bands,
    feature_drift,
    paired_model_comparison,
    threshold_tradeoffs,
    review_budget_list,
    segment_error_review,
    prediction_intervals,
    imputed_cross_validation,
    ridge_alpha_search,
    feature_ablation,
    monthly_retrain_backtest,
    fold_stability,
    fold_balance,
    coefficient_stability,
    split_leakage_audit,
    training_range_review,
    stream_scoring,
    stream_outcome_upsert,
    stream_error_monitor,
    stream_feature_drift,
    stream_review_load,
    stream_model_refresh,
)


@pytest.fixture(scope="module")
def given(tables):
    return JobInputs(tables)


@pytest.mark.parametrize("expectation", EXPECTATIONS)
def test_job_matches_python_reference(job_run, given, expectation):
    expected = list(expectation(given))
    assert expected
    assert_same_rows(job_run(expectation.__name__).result, expected, tolerance=1e-7)
