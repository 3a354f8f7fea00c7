"""Tests for job output files, error handling, the end-to-end workflow and the CLI."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from slopewise.__main__ import main
from slopewise.catalog import JOBS
from slopewise.errors import MissingColumnError, MissingInputError, SlopewiseError
from slopewise.execution import get_checkpoint_dir
from slopewise.ml_stage import load_model
from slopewise.models.linear import LinearModel
from slopewise.plans.workflow import STAGES, end_to_end_workflow
from slopewise.sources.csv_folders import read_csv
from slopewise.sources.tables import TARGET, read_table
from slopewise.sources.workspace import OUTPUT_SETTING
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    load,
    to_row_tuples,
    write_table,
)


def report(output_dir: Path, name: str) -> list[list[str]]:
    (file,) = (output_dir / "reports" / name).glob("*.csv")
    return list(csv.reader(file.read_text().splitlines()))


@pytest.fixture(scope="module")
def finished(spark, made_up, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("workflow")
    return output_dir, end_to_end_workflow(spark, made_up, str(output_dir)).collect()


def test_workflow_summary_reports_stage_row_counts_and_mae(made_up, finished):
    matrix = to_row_tuples(load(made_up, "cohort_matrix"))
    cohort = [row for row in matrix if row[1] and len(row[1]) == 10]
    valid_rows = [
        row for row in cohort if all(map(brute_force.is_finite, [*row[1], row[2]]))
    ]
    ids, x, y = map(np.array, zip(*valid_rows))
    test_mask = np.isin(ids, list(brute_force.get_holdout_keys(ids)))
    mae = round(
        brute_force.mae(
            y[test_mask], brute_force.predict_linear(x, y, ~test_mask)[test_mask]
        ),
        3,
    )
    n_people = len(load(made_up, "people"))
    n_test = test_mask.sum()
    row_counts = [
        n_people,
        n_people,
        len(cohort),
        n_test,
        20,
        5,
        n_test,
        4,
        5,
        10,
        50,
        1,
        1,
    ]
    stages_with_mae = ("train_baseline_model", "results_digest", "case_study")
    expected = [
        (stage_number, name, n_rows, mae if name in stages_with_mae else None)
        for stage_number, (name, n_rows) in enumerate(
            zip(STAGES, row_counts, strict=True), start=1
        )
    ]
    assert_same_rows(finished[1], expected)


@pytest.mark.parametrize(
    "name, header, ordered_by, descending",
    [
        ("baseline_coefficients", "feature,coefficient", 1, True),
        ("model_comparison", "model,mae,r2", 1, False),
        ("coefficient_ranking", "feature,coefficient,absolute_coefficient", 2, True),
        ("tree_importance", "feature,importance", 1, True),
        ("case_coefficients", "feature,coefficient", 1, False),
        ("linear_folds", "cv_fold,r2", 0, False),
        ("scaled_folds", "fold,mae,r2", 0, False),
        ("repeated_split_scores", "random_state,mae,r2,train_rows,test_rows", 0, False),
    ],
)
def test_small_reports_are_single_sorted_files(
    finished, name, header, ordered_by, descending
):
    columns, *rows = report(finished[0], name)
    values = [float(row[ordered_by]) for row in rows]
    assert (",".join(columns), values) == (header, sorted(values, reverse=descending))


@pytest.mark.parametrize(
    "name",
    [
        "baseline_metrics",
        "repeated_split_summary",
        "linear_fold_summary",
        "case_summary",
    ],
)
def test_published_scores_are_rounded_to_three_decimals(finished, name):
    values = [float(row[1]) for row in report(finished[0], name)[1:]]
    assert values == [round(value, 3) for value in values]


@pytest.mark.parametrize("name", ["baseline_grid", "residual_bands", "case_grid"])
def test_chart_data_covers_all_test_rows(finished, name):
    columns, *rows = report(finished[0], name)
    counts, errors = np.array(rows, float).T[
        [columns.index("n_pairs"), columns.index("mae")]
    ]
    (baseline,) = (row for row in finished[1] if row.stage == "train_baseline_model")
    assert len(rows) > 3 and counts.sum() == baseline.n_rows
    assert np.average(errors, weights=counts) == pytest.approx(baseline.mae, abs=1e-3)


@pytest.mark.parametrize(
    "stage, name", [(0, "people"), (1, "model_ready_people"), (2, "cohort")]
)
def test_published_tables_include_shape_metadata(finished, stage, name):
    table_dir = finished[0] / "data" / name
    with max(table_dir.glob("part-*"), key=lambda path: path.stat().st_size).open(
        newline=""
    ) as file:
        header = next(csv.reader(file))
    expected = {
        "n_rows": finished[1][stage].n_rows,
        "n_columns": len(header),
        "columns": header,
    }
    assert json.loads((table_dir / "_shape.json").read_text()) == expected


def test_feature_table_one_hot_encodes_high_cardinality_city(spark, tmp_path):
    n_cities = 20_500
    rows = [(str(n), 30, n, f"{n:05d}", 1) for n in range(n_cities)]
    schema = (
        "person_id STRING, age BIGINT, income BIGINT, city STRING, purchased BIGINT"
    )
    input_dir = write_table(tmp_path, "people", make_arrow_table(rows, schema))
    stages = list(STAGES)[:2]
    summary_df = end_to_end_workflow(
        spark, input_dir, str(tmp_path / "out"), only=stages
    )
    assert [row.n_rows for row in summary_df.collect()] == [n_cities] * 2
    with max((tmp_path / "out/data/model_ready_people").glob("part-*")).open() as file:
        person = next(csv.DictReader(file))
    nonzero_city_columns = [
        name
        for name, value in person.items()
        if name.startswith("city_") and value != "0"
    ]
    assert len(person) == n_cities + 5 and nonzero_city_columns == [
        f"city_{int(person['person_id']):05d}"
    ]


def test_review_list_and_summary_are_written_to_configured_output_dir(
    spark, tables, tmp_path
):
    spark.conf.set(OUTPUT_SETTING, str(tmp_path))
    try:
        flagged_rows = JOBS["decision_review_flags"](spark, tables).collect()
    finally:
        spark.conf.unset(OUTPUT_SETTING)
    files = (tmp_path / "reports/review_list").glob("*.csv")
    written_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert sorted(int(row["request_id"]) for row in written_rows) == sorted(
        r.request_id for r in flagged_rows
    )
    summary = dict(zip(*report(tmp_path, "decision_summary")))
    assert (float(summary["threshold"]), int(summary["n_flagged"])) == (
        200,
        len(flagged_rows),
    )
    assert int(summary["n_sites"]) == len(
        {row.site_id for row in flagged_rows} - {None}
    )
    assert float(summary["highest_predicted"]) == max(
        row.predicted for row in flagged_rows
    )


def test_selected_stages_rerun_from_saved_outputs(spark, finished, tmp_path):
    output_dir, summary_rows = finished
    selected_stages = ["build_feature_table", "residual_report", "results_digest"]
    rerun_df = end_to_end_workflow(
        spark, str(tmp_path), str(output_dir), only=selected_stages
    )
    assert rerun_df.collect() == [
        row for row in summary_rows if row.stage in selected_stages
    ]


def test_missing_upstream_output_aborts_run_and_names_stage(spark, made_up, tmp_path):
    with pytest.raises(MissingInputError, match="save_cohort_dataset"):
        end_to_end_workflow(
            spark, made_up, str(tmp_path), only=["claim_review", "results_digest"]
        )
    assert not (tmp_path / "reports").exists()


def test_results_digest_tolerates_missing_reports(spark, made_up, tmp_path):
    summary_df = end_to_end_workflow(
        spark, made_up, str(tmp_path), only=["results_digest"]
    )
    assert to_row_tuples(summary_df) == [(12, "results_digest", 1, None)]


def test_saved_baseline_model_reproduces_written_predictions(spark, made_up, tmp_path):
    JOBS["train_baseline_model"](spark, made_up, str(tmp_path))
    written_df = read_csv(spark, f"{tmp_path}/reports/baseline_predictions")
    model = load_model(spark, LinearModel, f"{tmp_path}/models/baseline")
    test_df = read_table(spark, made_up, "patient_records").join(
        written_df, "record_id", "semi"
    )
    rescored_df = model.transform(test_df).select("record_id", "predicted")
    assert_same_rows(
        rescored_df, written_df.select("record_id", "predicted"), tolerance=0
    )


@pytest.mark.parametrize("name", JOBS)
def test_missing_input_raises_clear_error(spark, tmp_path, name):
    with pytest.raises(MissingInputError, match="Input not found"):
        JOBS[name](spark, str(tmp_path))


def test_missing_target_column_raises_clear_error(spark, made_up, tmp_path):
    write_table(
        tmp_path,
        "patient_records",
        load(made_up, "patient_records").drop_columns(TARGET),
    )
    with pytest.raises(MissingColumnError, match=TARGET):
        JOBS["case_study"](spark, str(tmp_path))


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SlopewiseError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_command_line(spark, made_up, tmp_path, capsys):
    assert main(["head_rows", made_up, "--save", str(tmp_path / "head")]) == 0
    assert spark.read.parquet(str(tmp_path / "head")).count() == 5
    assert main(["head_rows", str(tmp_path)]) == 1
    assert "patient_records.parquet" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["head_rows", made_up, "--output-dir", str(tmp_path)])
