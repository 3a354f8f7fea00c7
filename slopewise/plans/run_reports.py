"""Jobs that aggregate the reports saved by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.operators import saved_reports
from slopewise.plans import stages
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace


def results_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each run by its MAE, R-squared and top three features."""
    return stages.communication_summary(
        _reports(spark, data_dir), Workspace(spark, output_dir)
    )


def stack_metric_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the metrics of all runs, whether saved in long or wide format, into one table."""
    return saved_reports.stack_metrics(_reports(spark, data_dir))


def feature_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each feature ranks among the strongest, highest or lowest across runs."""
    return saved_reports.count_feature_votes(_reports(spark, data_dir))


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "report_files", "run_id", "report_kind", "csv_text"
    )
