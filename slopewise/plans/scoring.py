"""Batch inference jobs that apply fitted models to scoring requests."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.evaluation.decisions import REVIEW_THRESHOLD, is_flagged
from slopewise.evaluation.interpretation import get_top_contributions
from slopewise.evaluation.limits import count_outside_training_range
from slopewise.evaluation.scores import score
from slopewise.features.imputation import MedianImputer
from slopewise.functions.numeric import is_finite
from slopewise.functions.periods import month_start
from slopewise.ml_stage import load_model, save_model
from slopewise.models.linear import LinearModel, LinearRegression
from slopewise.operators.outcomes import with_outcome
from slopewise.plans.inputs import (
    read_raw_requests,
    read_distinct_requests,
    deduplicate_requests,
    read_outcome_reports,
    load_patient_study,
)
from slopewise.plans.training import RIDGE_ALPHA
from slopewise.sources.csv_folders import replace_csv
from slopewise.sources.tables import FEATURES, MEASURES, TARGET, read_table
from slopewise.sources.workspace import Workspace


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the baseline model, reload it and score every request with the reloaded model."""
    path = Workspace(spark, output_dir).model("baseline")
    save_model(load_patient_study(spark, data_dir).fit_linear(), path)
    scored = load_model(spark, LinearModel, path).transform(
        read_raw_requests(spark, data_dir)
    )
    return deduplicate_requests(scored.select("request_id", "predicted"))


def score_with_saved_preprocessing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a median imputation, scaling and ridge pipeline and score every request with it.

    Imputation allows requests with missing features to be scored too.
    """
    records = read_table(spark, data_dir, "patient_records", *MEASURES).filter(
        is_finite(TARGET)
    )
    features = list(FEATURES)
    stages = [
        MedianImputer(inputCols=features, fallback=0.0),
        LinearRegression(
            inputCols=features, labelCol=TARGET, standardize=True, alpha=RIDGE_ALPHA
        ),
    ]
    path = Workspace(spark, output_dir).model("imputed_ridge")
    save_model(Pipeline(stages=stages).fit(records), path)
    scored = load_model(spark, PipelineModel, path).transform(
        read_raw_requests(spark, data_dir)
    )
    return deduplicate_requests(scored.select("request_id", "n_filled", "predicted"))


def decision_review_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Flag requests for manual review when their prediction exceeds the threshold."""
    workspace = Workspace(spark, output_dir)
    model = load_patient_study(spark, data_dir).fit_linear()
    scored = model.transform(
        read_raw_requests(spark, data_dir, "site_id", "requested_at")
    )
    above_threshold = deduplicate_requests(
        scored.filter(is_flagged(threshold)).drop(*FEATURES)
    )
    flagged = replace_csv(above_threshold, workspace.report("review_list"))
    summary = flagged.agg(
        F.lit(threshold).alias("threshold"),
        F.count("*").alias("n_flagged"),
        F.count_distinct("site_id").alias("n_sites"),
        F.max("predicted").alias("highest_predicted"),
        F.lit(model["trainMse"] ** 0.5).alias("training_rmse"),
        F.lit("A flag asks for a closer look; it decides no treatment.").alias(
            "intended_use"
        ),
    )
    workspace.write_reports(decision_summary=summary)
    return flagged


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's three largest feature contributions relative to the mean."""
    model = load_patient_study(spark, data_dir).fit_linear()
    return get_top_contributions(
        model, read_distinct_requests(spark, data_dir), "request_id"
    )


def training_range_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests outside each feature's training range, where the model extrapolates."""
    train = load_patient_study(spark, data_dir).holdout.train
    return count_outside_training_range(
        train, read_distinct_requests(spark, data_dir), FEATURES
    )


def external_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline model per month on requests with a known outcome."""
    model = load_patient_study(spark, data_dir).fit_linear()
    complete_requests = read_raw_requests(spark, data_dir, "requested_at").filter(
        is_finite(*FEATURES)
    )
    month = month_start("requested_at").alias("month_start")
    scored = deduplicate_requests(
        model.transform(complete_requests).select("request_id", month, "predicted")
    )
    labelled = with_outcome(scored, read_outcome_reports(spark, data_dir))
    return score(labelled, ["month_start"], ["mae", "r2", "bias"], "n_cases")
