"""Input table readers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.evaluation.study import Study
from slopewise.features.roles import ColumnRoles
from slopewise.operators.outcomes import get_labelled_predictions
from slopewise.sources.tables import FEATURES, MEASURES, TARGET, read_table


def read_people_for_modelling(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "people", "person_id", "age", "income", "city", "purchased"
    )


def load_patient_study(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> Study:
    """Load the complete patient records as a study, with any extra columns needed for grouping."""
    records = read_table(
        spark, data_dir, "patient_records", "record_id", *extra_columns, *MEASURES
    )
    return Study(records, ColumnRoles("record_id", FEATURES, TARGET))


def read_raw_requests(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read all scoring requests with their features; redelivered requests are exact duplicates."""
    return read_table(
        spark, data_dir, "score_requests", "request_id", *extra_columns, *FEATURES
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request, partitioned for a join on ``request_id``.

    Only columns used downstream are shuffled, so scoring first reduces the shuffle size.
    """
    return requests.dropDuplicates(["request_id"])


def read_distinct_requests(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return deduplicate_requests(read_raw_requests(spark, data_dir, *extra_columns))


def read_prediction_log(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(
        spark,
        data_dir,
        "prediction_log",
        "request_id",
        "model_name",
        *extra_columns,
        "predicted",
    )


def read_outcome_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "outcomes", "request_id", "reported_at", "observed"
    )


def read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each logged model's finite predictions, joined to the latest valid outcomes."""
    return get_labelled_predictions(
        read_prediction_log(spark, data_dir), read_outcome_reports(spark, data_dir)
    )
