"""Joins between logged predictions and late-arriving outcomes, including corrections.

Both feeds contain duplicates. Each is partially aggregated before the shuffle, so a request that
is delivered many times costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.numeric import finite, is_finite

# Keep the latest report per request, breaking ties by the largest observed value.
REPORT_PRECEDENCE = ("reported_at", "observed")


def latest_report() -> Column:
    """Build an aggregate that selects the latest report as a struct of :data:`REPORT_PRECEDENCE`."""
    return F.max(F.struct(*REPORT_PRECEDENCE))


def current_outcomes(reports_df: DataFrame) -> DataFrame:
    """Return the latest finite report per request. Missing values never overwrite earlier ones."""
    return (
        reports_df.filter(is_finite("observed"))
        .groupBy("request_id")
        .agg(latest_report().alias("report"))
        .select("request_id", "report.*")
    )


def with_outcome(df: DataFrame, reports_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to its current ``observed`` value. Assumes only a few rows per request."""
    # Both sides grow with the data, so Spark must not broadcast either based on a size estimate.
    outcomes_df = current_outcomes(reports_df).drop("reported_at").hint("merge")
    return df.join(outcomes_df, "request_id", how)


def align_with_outcomes(log_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Left join deduplicated predictions to their outcomes; either value is null if unknown."""
    predictions_df = log_df.withColumn("predicted", finite("predicted")).distinct()
    return with_outcome(predictions_df, reports_df, "left")


def get_labelled_predictions(log_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Inner join deduplicated finite predictions to their ``observed`` outcomes."""
    return with_outcome(log_df.filter(is_finite("predicted")).distinct(), reports_df)
