"""Generate small synthetic tables with edge-case rows, independent of the shared test data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from slopewise.sources.tables import FEATURES, TARGET
from tests.support import INF, NAN

CITIES = ["Aa", "aa", "Aa ", "B, b", 'C "c"', "D`d", "é", "é", "𠮷", ""]
MALFORMED_ARRAYS = [None, [], [1.0] * 9, [1.0] * 121]


def generate_tables(n_rows: int) -> dict[str, pa.Table]:
    rng = np.random.default_rng(11)
    prediction_log, outcomes = _generate_log_and_outcomes(rng, n_rows)
    return {
        "patient_records": _generate_patient_records(rng, n_rows),
        "people": _generate_people(rng, n_rows),
        "cohort_matrix": _build_matrix_table(
            "row_id", "feature_values", *_generate_measurements(rng, 200)
        ),
        "assay_panels": _build_matrix_table(
            "sample_id", "marker_levels", *_generate_panels(rng, 60)
        ),
        "prediction_log": prediction_log,
        "outcomes": outcomes,
    }


def _generate_timestamps(rng, n_rows: int) -> np.ndarray:
    return np.datetime64("2025-01-01", "us") + rng.integers(0, 9000, n_rows).astype(
        "m8[h]"
    )


def _generate_measurements(rng, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    z = rng.normal(size=(n_rows, 10))
    z[:, 5] += 3 * z[:, 4]
    x = np.round(z * [12, 1, 4, 9, 30, 9, 12, 1, 0.5, 10] + 50, 1)
    x[:, 1] = 1 + (z[:, 1] > 0)
    signal = z @ [3, -5, 30, 12, -8, 2, -6, 0, 20, 1] + 8 * z[:, 2] * z[:, 8]
    return x, np.round(150 + signal + rng.normal(0, 15, n_rows))


def _generate_patient_records(rng, n_rows: int) -> pa.Table:
    x, y = _generate_measurements(rng, n_rows)
    x[-30:] = x[:30]
    return pa.table(
        {
            "record_id": 3 * np.arange(n_rows),
            "patient_id": rng.integers(0, n_rows // 2, n_rows),
            "site_id": rng.zipf(1.7, n_rows),
            "measured_at": _generate_timestamps(rng, n_rows),
            **dict(zip(FEATURES, x.T)),
            TARGET: y,
        }
    )


def _generate_people(rng, n_rows: int) -> pa.Table:
    wealth = rng.normal(size=n_rows)
    income = np.exp(10.5 + wealth / 2).astype(int)
    income[:4] = 0, -500, 10**7, 1
    return pa.table(
        {
            "person_id": [f"P{i}" for i in rng.integers(0, 10 * n_rows, n_rows)],
            "age": rng.choice([-1, 0, *range(18, 90)], n_rows),
            "income": income,
            "city": rng.choice(CITIES, n_rows).tolist(),
            "purchased": (1.5 * wealth > rng.logistic(size=n_rows)).astype(int),
            "postcode": [f"{code % 400:05d}" for code in rng.zipf(1.2, n_rows)],
            "remarks": rng.choice(
                [None, "", " ", 'two\r\n"lines", \\'], n_rows
            ).tolist(),
        }
    )


def _generate_panels(rng, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    x = rng.normal(5, 1, (n_rows, 120))
    x[:, 7], x[:, 9] = 0.1, x[:, 8]
    return x, np.round(20 * x[:, 8] + rng.normal(0, 5, n_rows))


def _build_matrix_table(
    id_column: str, features_column: str, x: np.ndarray, y: np.ndarray
) -> pa.Table:
    feature_arrays = x.tolist()
    feature_arrays[: len(MALFORMED_ARRAYS)] = MALFORMED_ARRAYS
    feature_arrays[-1][0], feature_arrays[-2][3], feature_arrays[-3][-1] = (
        None,
        NAN,
        -INF,
    )
    return pa.table(
        {id_column: np.arange(len(y)), features_column: feature_arrays, TARGET: y}
    )


def _generate_log_and_outcomes(rng, n_rows: int) -> tuple[pa.Table, pa.Table]:
    ground_truth = rng.normal(150, 50, n_rows)
    request_ids_by_model = {
        "steady": np.arange(n_rows),
        "Steady": np.arange(50),
        "once": np.arange(1),
    }
    request_ids = np.concatenate(list(request_ids_by_model.values()))
    prediction_log = {
        "request_id": request_ids,
        "model_name": [name for name, ids in request_ids_by_model.items() for _ in ids],
        "site_id": request_ids % 5,
        "scored_at": _generate_timestamps(rng, len(request_ids)),
        "predicted": ground_truth[request_ids]
        + rng.standard_t(3, len(request_ids)) * 10,
    }
    reported_ids = rng.integers(0, n_rows, 2 * n_rows)
    outcomes = {
        "request_id": reported_ids,
        "reported_at": _generate_timestamps(rng, len(reported_ids)),
        "observed": np.round(
            ground_truth[reported_ids] + rng.normal(size=len(reported_ids))
        ),
    }
    return pa.table(prediction_log), pa.table(outcomes)
