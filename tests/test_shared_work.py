"""Workflow stages reuse splits and fitted models, and write the same reports as standalone runs."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from slopewise.evaluation import scores
from slopewise.evaluation.study import Study
from slopewise.features.roles import ColumnRoles
from slopewise.models.tree import RegressionTree
from slopewise.operators import splits
from slopewise.plans import workflow
from slopewise.plans.workflow import STAGES, end_to_end_workflow
from slopewise.sources.csv_folders import read_csv
from tests.support import (
    NAN,
    make_arrow_table,
    assert_same_rows,
    to_row_tuples,
    write_table,
)

MATRIX_SCHEMA = (
    "row_id BIGINT, feature_values ARRAY<DOUBLE>, disease_progression DOUBLE"
)
# Stages that reuse an earlier stage's results, mapped to the reports that depend on those results.
REUSED_RESULTS_BY_JOB = {
    "residual_report": ["residuals"],
    "cross_validate_scaled": ["scaled_folds"],
    "interpret_model_features": ["tree_importance"],
    "case_study": ["case_folds", "case_summary", "case_grid"],
}


def count_calls(patch, target, name: str, calls: Counter) -> None:
    original = getattr(target, name)

    def wrapper(*args):
        calls[name] += 1
        return original(*args)

    patch.setattr(target, name, wrapper)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Run the modelling stages on a synthetic cohort with duplicate IDs and incomplete rows."""
    rng = np.random.default_rng(0)
    rows = [(n % 280, rng.normal(size=10).tolist(), rng.normal()) for n in range(300)]
    rows += [
        (300, None, 1.0),
        (301, [], 1.0),
        (302, [NAN] * 10, 1.0),
        (303, [1.0] * 10, None),
    ]
    base_dir = tmp_path_factory.mktemp("shared")
    calls = Counter()
    input_dir = write_table(
        base_dir, "cohort_matrix", make_arrow_table(rows, MATRIX_SCHEMA)
    )
    output_dir = str(base_dir / "out")
    selected_stages = [
        name for name in list(STAGES)[2:] if name != "repeated_split_evaluation"
    ]
    with pytest.MonkeyPatch.context() as patch:
        count_calls(patch, splits, "exact_split", calls)
        count_calls(patch, splits, "contiguous_folds", calls)
        count_calls(patch, scores, "moments_by", calls)
        count_calls(patch, scores, "score_each", calls)
        count_calls(patch, RegressionTree, "_fit", calls)
        end_to_end_workflow(spark, input_dir, output_dir, only=selected_stages)
    return SimpleNamespace(tables=input_dir, out=output_dir, calls=calls)


def test_workflow_computes_splits_moments_and_tree_once(run):
    called_once = dict.fromkeys(
        ["exact_split", "contiguous_folds", "moments_by", "_fit"], 1
    )
    # The folds are scored twice: once for the unscaled model and once for the scaled model.
    assert run.calls == {**called_once, "score_each": 2}


@pytest.mark.parametrize("stage", REUSED_RESULTS_BY_JOB)
def test_standalone_stage_writes_same_reports(spark, run, stage):
    def read_reports() -> list:
        return [
            to_row_tuples(read_csv(spark, f"{run.out}/reports/{name}"))
            for name in REUSED_RESULTS_BY_JOB[stage]
        ]

    workflow_reports = read_reports()
    end_to_end_workflow(spark, run.tables, run.out, only=[stage])
    for actual, expected in zip(read_reports(), workflow_reports):
        assert_same_rows(actual, expected)


def test_published_row_count_updates_on_overwrite_without_rereading(
    spark, tmp_path, monkeypatch
):
    calls = Counter()
    count_calls(monkeypatch, workflow, "read_csv", calls)
    for n_rows in (3, 0):
        write_table(
            tmp_path,
            "cohort_matrix",
            make_arrow_table([(None, [1.0] * 10, None)] * n_rows, MATRIX_SCHEMA),
        )
        summary_df = end_to_end_workflow(
            spark, str(tmp_path), str(tmp_path / "out"), only=["save_cohort_dataset"]
        )
        assert summary_df.first().n_rows == n_rows
    assert not calls


def test_study_does_not_reuse_results_across_different_params(spark):
    df = spark.range(60).selectExpr(
        "id", "sin(id) AS a", "cos(id) AS b", "sin(id) + id AS y"
    )
    study = Study(df, ColumnRoles("id", ("a", "b"), "y"))
    param_sets = [{}, {"alpha": 50.0}, {"features": ["a"]}]
    assert len({study.fold_scores(**params).first().mae for params in param_sets}) == 3
    assert study.fit_tree(maxDepth=1) is not study.fit_tree(maxDepth=2)
