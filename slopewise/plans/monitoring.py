"""Jobs that evaluate deployed models from their prediction logs and monitor feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.evaluation import decisions, diagnostics
from slopewise.evaluation.head_to_head import compare_models_pairwise
from slopewise.evaluation.score_tables import to_long
from slopewise.evaluation.scores import score
from slopewise.execution import cached, checkpoint
from slopewise.functions.numeric import is_finite
from slopewise.functions.periods import month_start
from slopewise.operators import outcomes
from slopewise.operators.drift import compute_ks_distances
from slopewise.plans.inputs import (
    read_distinct_requests,
    read_labelled_predictions,
    read_prediction_log,
    read_outcome_reports,
)
from slopewise.sources.tables import FEATURES, read_table, replace_table
from slopewise.sources.workspace import Workspace

SWEPT_THRESHOLDS = range(100, 301, 10)
SCATTER_POINTS = 200


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to its observed outcome and compute the absolute error."""
    aligned = outcomes.align_with_outcomes(
        read_prediction_log(spark, data_dir), read_outcome_reports(spark, data_dir)
    )
    error_expr = "abs(observed - predicted) AS absolute_error"
    return aligned.selectExpr(
        "request_id", "model_name", "observed", "predicted", error_expr
    )


def logged_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged model against the outcomes and return the metrics in long format."""
    scores = score(
        read_labelled_predictions(spark, data_dir), ["model_name"], count_as="n_pairs"
    )
    long_scores = to_long(scores, keep=["model_name", "n_pairs"])
    return long_scores.select("model_name", "metric", "value", "n_pairs")


def observed_vs_predicted_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bin each model's labelled predictions into a grid for an observed-versus-predicted chart."""
    with cached(
        read_labelled_predictions(spark, data_dir).drop("request_id")
    ) as predictions:
        grid = diagnostics.prediction_grid(predictions, "model_name")
        return replace_table(grid, Workspace(spark, output_dir).data("prediction_grid"))


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and spread of each model's residuals per prediction band."""
    with cached(
        read_labelled_predictions(spark, data_dir).drop("request_id")
    ) as predictions:
        return checkpoint(diagnostics.residual_bands(predictions, "model_name"))


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each model's prediction errors."""
    return diagnostics.compute_error_quantiles(
        read_labelled_predictions(spark, data_dir), "model_name"
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a small, unbiased, deterministic sample of each model's predictions for plotting."""
    predictions = read_labelled_predictions(spark, data_dir)
    return diagnostics.sample_pairs(
        predictions, "model_name", "request_id", SCATTER_POINTS
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of logged models per site, on the requests that both scored."""
    prediction_log = read_prediction_log(spark, data_dir, "site_id")
    predictions = outcomes.get_labelled_predictions(
        prediction_log, read_outcome_reports(spark, data_dir)
    )
    return compare_models_pairwise(predictions, "model_name", "request_id", "site_id")


def threshold_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of false negatives and false positives over a range of review thresholds."""
    return decisions.compute_threshold_costs(
        read_labelled_predictions(spark, data_dir), "model_name", SWEPT_THRESHOLDS
    )


def review_budget_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest predictions per model, site and month, up to the site's review budget."""
    prediction_log = read_prediction_log(
        spark, data_dir, "site_id", "scored_at"
    ).filter(is_finite("predicted"))
    monthly = (
        prediction_log.withColumn("month_start", month_start("scored_at"))
        .drop("scored_at")
        .distinct()
    )
    budgets = read_table(spark, data_dir, "sites", "site_id", "review_budget")
    selected = decisions.select_within_budget(
        monthly, budgets, "site_id", "request_id", per=["model_name", "month_start"]
    )
    return selected.select(
        "model_name", "request_id", "site_id", "month_start", "priority", "predicted"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature KS distances between each month's requests and the patient records."""
    reference = read_table(spark, data_dir, "patient_records", *FEATURES)
    requests = read_distinct_requests(spark, data_dir, "requested_at")
    monthly = requests.select(
        month_start("requested_at").alias("month_start"), *FEATURES
    )
    ks_distances = compute_ks_distances(reference, monthly, "month_start", FEATURES)
    return ks_distances.withColumnRenamed("mean", "month_mean")
