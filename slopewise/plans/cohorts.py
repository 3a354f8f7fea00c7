"""Ingestion jobs for cohorts delivered as CSV files or as a raw feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.execution import cached
from slopewise.operators import deliveries
from slopewise.plans import stages
from slopewise.sources.tables import (
    FEATURES,
    MEASURES,
    TARGET,
    read_table,
    replace_table,
)
from slopewise.sources.workspace import Workspace


def save_cohort_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand the feature matrix into named columns and save it with the target as a dataset."""
    matrix = read_table(
        spark, data_dir, "cohort_matrix", "row_id", "feature_values", TARGET
    )
    return stages.cohort_dataset(matrix, Workspace(spark, output_dir))


def validate_cohort_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each cohort file's header contains the target and feature columns."""
    return deliveries.check_headers(
        _read_cohort_lines(spark, data_dir), FEATURES, TARGET
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each cohort file."""
    return deliveries.infer_types(_read_cohort_lines(spark, data_dir))


def ingest_cohort_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load cohort files into one typed table and quarantine invalid lines with their raw text."""
    workspace = Workspace(spark, output_dir)
    with cached(
        deliveries.parse_lines(_read_cohort_lines(spark, data_dir), MEASURES)
    ) as parsed_df:
        valid_df = parsed_df.filter("status = 'ok'").drop("status", "line_text")
        invalid_df = parsed_df.filter("status != 'ok'").drop(*MEASURES)
        typed_df = replace_table(valid_df, workspace.data("delivered_cohorts"))
        quarantined_df = replace_table(
            invalid_df, workspace.quarantine("delivered_cohorts")
        )
    accepted_df = typed_df.withColumn("status", F.lit("ok"))
    lines_df = accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
    return lines_df.select("file_id", "line_no", "status", *MEASURES)


def _read_cohort_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "cohort_lines", "file_id", "line_no", "line_text"
    )
