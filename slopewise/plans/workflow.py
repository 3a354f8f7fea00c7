"""End-to-end workflow from raw tables to final reports. Stages exchange data through files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.errors import MissingInputError
from slopewise.evaluation.study import Study
from slopewise.execution import cached, run_concurrently, create_local_table
from slopewise.features.roles import ColumnRoles
from slopewise.operators import saved_reports
from slopewise.plans import stages
from slopewise.sources import paths
from slopewise.sources.csv_folders import read_csv, read_shape, write_csv
from slopewise.sources.tables import TARGET, read_table
from slopewise.sources.workspace import Workspace

log = logging.getLogger(__name__)


class _StageInputs(ExitStack):
    """Loads stage inputs: raw tables and the outputs of upstream stages."""

    def __init__(self, data_dir: str, workspace: Workspace):
        super().__init__()
        self.spark = workspace.spark
        self.data_dir = data_dir
        self.workspace = workspace
        self._study: Study | None = None

    def people(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "people")

    def matrix(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "cohort_matrix")

    def exported_people(self) -> DataFrame:
        return self._handed_over("people", made_by="export_people_csv")

    def study(self) -> Study:
        """Return the run's shared study, so the saved cohort is parsed, split and fitted once.

        Reuse is safe: its state depends only on the cohort files, which no later stage modifies.
        """
        if self._study is None:
            cohort_df = self._handed_over("cohort", made_by="save_cohort_dataset")
            self.enter_context(cached(cohort_df))
            self._study = Study(
                cohort_df, ColumnRoles.infer(cohort_df, "row_id", TARGET)
            )
        return self._study

    def baseline_reports(self) -> DataFrame:
        """Read the baseline reports as raw text, plus a placeholder row in case both are absent."""
        report_names = {
            saved_reports.METRICS: "baseline_metrics",
            saved_reports.COEFFICIENTS: "baseline_coefficients",
        }
        reports_df = create_local_table(
            self.spark, [("", "")], "report_kind STRING, csv_text STRING"
        )
        for kind, name in report_names.items():
            if paths.is_committed(self.spark, folder := self.workspace.report(name)):
                text_df = self.spark.read.text(folder, wholetext=True)
                reports_df = reports_df.union(text_df.select(F.lit(kind), "value"))
        return reports_df.withColumn("run_id", F.expr("1L"))

    def report(self, name: str) -> DataFrame:
        return read_csv(self.spark, self.workspace.report(name))

    def scaled_predictions(self) -> DataFrame:
        study = self.study()
        return study.tested(study.fit_linear(standardize=True))

    def _handed_over(self, name: str, made_by: str) -> DataFrame:
        folder = self.workspace.data(name)
        if not paths.is_committed(self.spark, folder):
            raise MissingInputError(
                f"Input not found: {folder}. Run the stage {made_by} first."
            )
        return read_csv(self.spark, folder)


class _Stage(NamedTuple):
    reads: Callable[[_StageInputs], DataFrame | Study]
    run: Callable[[Any, Workspace], DataFrame]
    main_output: str


STAGES = {
    "export_people_csv": _Stage(
        _StageInputs.people, stages.export_people, "data/people"
    ),
    "build_feature_table": _Stage(
        _StageInputs.exported_people, stages.feature_table, "data/model_ready_people"
    ),
    "save_cohort_dataset": _Stage(
        _StageInputs.matrix, stages.cohort_dataset, "data/cohort"
    ),
    "train_baseline_model": _Stage(
        _StageInputs.study, stages.baseline, "reports/baseline_predictions"
    ),
    "repeated_split_evaluation": _Stage(
        _StageInputs.study, stages.repeated_splits, "reports/repeated_split_scores"
    ),
    "cross_validate_linear": _Stage(
        _StageInputs.study, stages.linear_folds, "reports/linear_folds"
    ),
    "residual_report": _Stage(
        _StageInputs.study, stages.residuals, "reports/residuals"
    ),
    "compare_model_variants": _Stage(
        _StageInputs.study, stages.model_comparison, "reports/model_comparison"
    ),
    "cross_validate_scaled": _Stage(
        _StageInputs.study, stages.scaled_folds, "reports/scaled_folds"
    ),
    "interpret_model_features": _Stage(
        _StageInputs.study, stages.feature_influence, "reports/coefficient_ranking"
    ),
    "claim_review": _Stage(_StageInputs.study, stages.claims, "reports/claim_review"),
    "results_digest": _Stage(
        _StageInputs.baseline_reports,
        stages.communication_summary,
        "reports/communication_summary",
    ),
    "case_study": _Stage(
        _StageInputs.study, stages.case_summary, "reports/case_summary"
    ),
}

# Stages that also write chart data: stage name -> (report name, builder function).
_CHARTS: dict[str, tuple[str, Callable[[_StageInputs], DataFrame]]] = {
    "train_baseline_model": (
        "baseline_grid",
        lambda inputs: stages.build_prediction_grid(
            inputs.report("baseline_predictions")
        ),
    ),
    "residual_report": (
        "residual_bands",
        lambda inputs: stages.build_residual_bands(inputs.report("residuals")),
    ),
    "case_study": (
        "case_grid",
        lambda inputs: stages.build_prediction_grid(inputs.scaled_predictions()),
    ),
}

# Stages that report a test MAE: stage name -> (report name, SQL aggregate that extracts it).
_STATED_MAE = {
    "train_baseline_model": (
        "baseline_metrics",
        "max(value) FILTER (WHERE metric = 'MAE')",
    ),
    "results_digest": ("communication_summary", "max(mae)"),
    "case_study": ("case_summary", "max(test_mae)"),
}


def end_to_end_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Run all stages in order, or just those named in ``only``, stopping at the first failure.

    Returns one row per stage with its main output's row count and its reported test MAE, both
    read back from its files. Outputs are overwritten, so an interrupted run is safe to rerun.
    """
    if unknown := [name for name in only or () if name not in STAGES]:
        raise ValueError(f"Unknown stages {unknown}; choose from {list(STAGES)}.")
    workspace = Workspace(spark, output_dir)
    selected = [name for name in STAGES if only is None or name in only]
    with _StageInputs(data_dir, workspace) as inputs:
        for name in selected:
            log.info("Running stage %s", name)
            STAGES[name].run(STAGES[name].reads(inputs), workspace)
            if name in _CHARTS:
                report_name, build_chart_data = _CHARTS[name]
                write_csv(build_chart_data(inputs), workspace.report(report_name))
    summaries = run_concurrently(
        spark, [partial(_summarise_stage_output, workspace, name) for name in selected]
    )
    return create_local_table(
        spark, summaries, "stage_no BIGINT, stage STRING, n_rows BIGINT, mae DOUBLE"
    )


def _summarise_stage_output(
    workspace: Workspace, name: str
) -> tuple[int, str, int, float | None]:
    spark, mae = workspace.spark, None
    output_path = paths.join(workspace.root, STAGES[name].main_output)
    # Published tables already have a stored row count, so avoid counting them again.
    shape = read_shape(spark, output_path)
    n_rows = shape["n_rows"] if shape else read_csv(spark, output_path).count()
    if name in _STATED_MAE:
        report_name, mae_expr = _STATED_MAE[name]
        (mae,) = (
            read_csv(spark, workspace.report(report_name)).selectExpr(mae_expr).first()
        )
    return list(STAGES).index(name) + 1, name, n_rows, mae
