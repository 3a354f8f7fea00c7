"""Compare jobs with their reference SQL on synthetic tables made up mostly of ties and edge cases."""

import random
from datetime import datetime

import pytest

from slopewise.catalog import JOBS
from slopewise.sources.tables import STREAM_SCHEMAS
from tests.support import (
    INF,
    NAN,
    make_arrow_table,
    assert_matches_sql,
    get_job_sql,
    write_table,
)

IDS = [-(2**63), *range(-20, 20), 2**63 - 1]
SITES = [None, -1, 0, 1, 99]
MODELS = ["", "m", "M", "m ", "Ｚ", "𠮷"]
TEXTS = [
    None,
    "",
    " ",
    "0",
    "00",
    "a",
    "A",
    "null",
    "${env:HOME}",
    "a.b",
    "Ｚ",
    "𠮷",
    "x\ny",
]
NUMBERS = [None, NAN, INF, -INF, 0.0, -0.0, -7.5, 100.0, 200.0, 200.0, 300.0]
TIMES = [
    datetime(1969, 12, 28, 23, 59, 59, 999999),
    datetime(1969, 12, 29),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)

    def sample_values(*choices) -> list:
        return [rng.choice(values) for values in choices]

    predictions = [
        (i, m, *sample_values(SITES[:3], TIMES, NUMBERS)) for i in IDS for m in MODELS
    ]
    requests = [
        (i, *sample_values(SITES, TIMES, TIMES, *[NUMBERS] * 9, [None])) for i in IDS
    ]
    records = [
        (i, *sample_values(IDS, SITES, TIMES, [5.0], [NAN], *[NUMBERS] * 9))
        for i in IDS
    ]
    rows_by_source = {
        "patient_records": records,
        "score_requests": rng.choices(requests, k=80),
        "prediction_log": rng.choices(predictions, k=400),
        "outcomes": [sample_values(IDS, TIMES, NUMBERS) for _ in range(150)],
    }
    tables = {
        name: make_arrow_table(rows, STREAM_SCHEMAS[name])
        for name, rows in rows_by_source.items()
    }
    budgets = [(-1, 2), (0, -3), (1, None)]
    tables["sites"] = make_arrow_table(budgets, "site_id BIGINT, review_budget BIGINT")
    ages = [None, -1, 0, 1, 30]
    incomes = [None, -1, 0, 1, 2**53]
    tables["people"] = make_arrow_table(
        [
            sample_values(TEXTS[1:], ages, incomes, TEXTS, [None, 0, 1], TEXTS, TEXTS)
            for _ in range(40)
        ],
        "person_id STRING, age BIGINT, income BIGINT, city STRING, purchased BIGINT,"
        " postcode STRING, remarks STRING",
    )
    input_dir = tmp_path_factory.mktemp("ties")
    for name, table in tables.items():
        write_table(input_dir, name, table)
    return str(input_dir)


@pytest.mark.parametrize(
    "name",
    [
        "export_people_csv",
        "build_feature_table",
        "one_hot_encode",
        "impute_median",
        "describe_numeric",
        "feature_correlation",
        "rank_rows",
        "train_test_split",
        "kfold_assign",
        "concat_feature_blocks",
        "observed_vs_predicted_grid",
        "paired_model_comparison",
        "threshold_tradeoffs",
        "review_budget_list",
        "feature_drift",
        "stream_error_monitor",
        "stream_feature_drift",
        "stream_review_load",
    ],
)
def test_job_matches_reference_sql(spark, folder, name):
    assert_matches_sql(JOBS[name](spark, folder), folder, get_job_sql(name))
