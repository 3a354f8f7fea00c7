"""Model validation jobs that measure out-of-sample performance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.evaluation import by_group, diagnostics, score_tables, selection
from slopewise.evaluation.scores import evaluate, evaluate_holdout, with_predictions
from slopewise.execution import cached, checkpoint, run_concurrently, measure, settled
from slopewise.features.imputation import ImputedFolds
from slopewise.functions.metrics import Scores
from slopewise.functions.numeric import is_finite
from slopewise.functions.periods import month_start
from slopewise.models.linear import LinearRegression
from slopewise.operators.joins import join_lookup
from slopewise.operators.splits import (
    SEEDS,
    contiguous_folds,
    assign_grouped_folds,
    approximate_split,
)
from slopewise.plans import stages
from slopewise.plans.inputs import load_patient_study
from slopewise.sources.tables import FEATURES, MEASURES, TARGET, read_table
from slopewise.sources.workspace import Workspace

TREE_DEPTHS = range(0, 13, 2)
INTERVAL_TAILS = (0.05, 0.95)
MIN_BACKTEST_HISTORY = 100


def repeated_split_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the linear model on twenty 80/20 splits to measure its sensitivity to the split."""
    return stages.repeated_splits(
        load_patient_study(spark, data_dir), Workspace(spark, output_dir)
    )


def repeated_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the linear model's scores across twenty splits."""
    return score_tables.describe_scores(
        load_patient_study(spark, data_dir).repeated_scores()
    )


def cross_validate_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the linear model's R-squared on five unshuffled folds, with summary statistics."""
    return stages.linear_folds(
        load_patient_study(spark, data_dir), Workspace(spark, output_dir)
    )


def cross_validate_scaled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate scaling and regression together so test folds do not leak into the scaler."""
    return stages.scaled_folds(
        load_patient_study(spark, data_dir), Workspace(spark, output_dir)
    )


def cross_validate_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the linear model with each patient's records kept in one fold."""
    study = load_patient_study(spark, data_dir, "patient_id")
    return evaluate(
        study.linear(),
        assign_grouped_folds(study.rows, "patient_id", "record_id"),
        TARGET,
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, min and max of the scaled model's five-fold scores."""
    return score_tables.summarise_scores(
        load_patient_study(spark, data_dir).fold_scores(standardize=True)
    )


def fold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's deviation from the mean score and flag the worst fold."""
    return score_tables.compute_score_stability(
        load_patient_study(spark, data_dir).fold_scores(), "fold"
    )


def imputed_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate with missing features imputed from each fold's training medians."""
    records_df = read_table(spark, data_dir, "patient_records", "record_id", *MEASURES)
    labelled_df = records_df.filter(is_finite(TARGET))
    folds = ImputedFolds.learn(contiguous_folds(labelled_df, "record_id"), FEATURES)
    estimator = LinearRegression(inputCols=list(FEATURES), labelCol=TARGET)
    scores = [F.sum("n_filled").alias("n_filled"), "mae", "r2"]
    return evaluate(estimator, folds, TARGET, scores).drop("train_rows")


def evaluate_custom_model(
    spark: SparkSession,
    data_dir: str,
    estimator: Estimator | None = None,
    scores: Scores = ("mae", "rmse", "r2"),
    seeds: Sequence[int] = SEEDS,
) -> DataFrame:
    """Evaluate any ``pyspark.ml`` estimator by holdout, repeated splits and cross-validation.

    Defaults to a linear model with one interaction term. The ``split`` column is the seed or fold.
    """
    if estimator is None:
        interaction = SQLTransformer(
            statement="SELECT *, bmi * s5 AS bmi_by_s5 FROM __THIS__"
        )
        regressor = LinearRegression(
            inputCols=[*FEATURES, "bmi_by_s5"], labelCol=TARGET
        )
        estimator = Pipeline(stages=[interaction, regressor])
    return load_patient_study(spark, data_dir).all_scores(estimator, scores, seeds)


def residual_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the baseline model's residual for every test row."""
    return stages.residuals(
        load_patient_study(spark, data_dir), Workspace(spark, output_dir)
    )


def prediction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid data for the baseline's observed-versus-predicted chart, by split."""
    return diagnostics.prediction_grid(
        _get_baseline_predictions(spark, data_dir), "split"
    )


def residual_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the baseline's residuals by prediction to reveal nonlinearity or heteroscedasticity."""
    return diagnostics.residual_bands(
        _get_baseline_predictions(spark, data_dir), "split"
    )


def segment_error_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the baseline's test error by sex, age band, outcome range, site and site kind."""
    study = load_patient_study(spark, data_dir, "site_id")
    measure_sites = partial(
        measure, read_table(spark, data_dir, "sites", "site_id", "site_kind")
    )
    model, sites = run_concurrently(spark, [study.fit_linear, measure_sites])
    dimensions = {
        "sex": F.expr("floor(sex)"),
        "age": F.expr("10 * floor(age / 10)"),
        "outcome": F.expr("50 * floor(observed / 50)"),
        "site": F.col("site_id"),
        "site_kind": F.col("site_kind"),
    }
    predictions_df = join_lookup(study.tested(model), sites, ["site_id"])
    errors_df = checkpoint(
        diagnostics.compute_segment_errors(predictions_df, dimensions)
    )
    Workspace(spark, output_dir).write_reports(segment_errors=errors_df)
    return errors_df


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 90% prediction intervals from training residuals and check their test coverage."""
    study = load_patient_study(spark, data_dir)
    model = study.fit_linear()
    calibration_df = with_predictions(model, study.holdout.train, TARGET)
    predictions_df = study.tested(model).select("record_id", "observed", "predicted")
    return diagnostics.with_prediction_intervals(
        predictions_df, calibration_df, INTERVAL_TAILS
    )


def tree_depth_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test scores at increasing tree depths to show overfitting."""
    return selection.evaluate_tree_depths(
        load_patient_study(spark, data_dir), TREE_DEPTHS
    )


def leave_one_site_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each site in turn to measure how well the model generalizes to unseen sites."""
    study = load_patient_study(spark, data_dir, "site_id")
    scores = ["mae", "r2", "bias"]
    return by_group.leave_one_group_out(study.linear(), study.rows, "site_id", scores)


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining: evaluate each month with a model fitted on all earlier data."""
    study = load_patient_study(spark, data_dir, "measured_at")
    records_df = study.rows.withColumn("month_start", month_start("measured_at"))
    return by_group.backtest(
        study.linear(), records_df, "month_start", MIN_BACKTEST_HISTORY
    )


def order_revenue_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well an order's line count, quantity and discount predict its revenue."""
    amount_cols = ("l_quantity", "l_extendedprice", "l_discount")
    line_items_df = read_table(spark, data_dir, "lineitem", "l_orderkey", *amount_cols)
    valid_df = line_items_df.filter(is_finite(*amount_cols))
    orders_df = valid_df.groupBy("l_orderkey").agg(
        F.count("*").alias("n_lines"),
        F.sum("l_quantity").alias("quantity"),
        F.avg("l_discount").alias("discount"),
        F.expr("sum(l_extendedprice * (1 - l_discount)) AS revenue"),
    )
    estimator = LinearRegression(
        inputCols=["n_lines", "quantity", "discount"], labelCol="revenue"
    )
    with cached(orders_df):
        split = approximate_split(orders_df, "l_orderkey")
        return settled(evaluate_holdout(estimator, split, "revenue"))


def _get_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    study = load_patient_study(spark, data_dir)
    return with_predictions(study.fit_linear(), study.holdout.labelled(), TARGET)
