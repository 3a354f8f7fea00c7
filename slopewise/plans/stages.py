"""Stages of the modelling workflow that write output files.

Each stage takes a DataFrame or a study as input, so it can run either as a standalone job or as
part of :mod:`slopewise.plans.workflow`. Existing outputs are overwritten.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.evaluation import diagnostics, interpretation, score_tables
from slopewise.evaluation.scores import fit_per_split, score
from slopewise.evaluation.selection import compare_variants
from slopewise.evaluation.study import Study
from slopewise.execution import run_concurrently, create_local_table, settled, spread
from slopewise.features.encoding import Vocabulary
from slopewise.features.scaling import StandardScaler
from slopewise.functions.numeric import finite_columns, ratio
from slopewise.functions.sql_text import array, number, quote
from slopewise.ml_stage import save_model
from slopewise.operators import saved_reports
from slopewise.operators.matrices import has_width, expand_array_column
from slopewise.operators.rounding import round_float_columns
from slopewise.sources.csv_folders import (
    publish_csv,
    read_csv,
    replace_csv,
    write_shape,
    write_indicator_csv,
)
from slopewise.sources.tables import FEATURES, MEASURES, replace_table
from slopewise.sources.workspace import Workspace


def export_people(people: DataFrame, workspace: Workspace) -> DataFrame:
    """Write ``data/people`` and return the data read back from it."""
    return publish_csv(people, workspace.data("people"))


def feature_table(people: DataFrame, workspace: Workspace) -> DataFrame:
    """Write ``data/model_ready_people`` with a column per city.

    The result spells those columns as the digits of ``city_flags``, so that its schema is fixed.
    """
    fit_tasks = [
        partial(StandardScaler(inputCols=["age", "income"]).fit, people),
        partial(Vocabulary.learn, people, ["city"]),
    ]
    scaler, (city_vocab,) = run_concurrently(workspace.spark, fit_tasks)
    derived_columns = {
        "income_per_age": ratio("income", "age"),
        "target_purchased": F.col("purchased"),
    }

    def build_features(df: DataFrame) -> DataFrame:
        features = city_vocab.with_code(scaler.transform(df), "slot").withColumns(
            derived_columns
        )
        return features.select(
            "person_id", *scaler.output_columns, "slot", *derived_columns
        )

    encoded = build_features(people)
    path = workspace.data("model_ready_people")
    indicator_names = city_vocab.indicator_names(beside=encoded.columns)
    write_indicator_csv(build_features(spread(people)), "slot", indicator_names, path)
    write_shape(read_csv(workspace.spark, path), path)
    return encoded.withColumn("slot", city_vocab.flags("slot")).withColumnRenamed(
        "slot", "city_flags"
    )


def cohort_dataset(matrix: DataFrame, workspace: Workspace) -> DataFrame:
    """Write ``data/cohort`` and quarantine rows with the wrong number of features.

    Quarantined rows are written unchanged to ``quarantine/cohort``.
    """
    expanded = expand_array_column(matrix, "feature_values", FEATURES)
    cohort = expanded.select("row_id", *finite_columns(MEASURES))
    invalid_rows = matrix.filter(~has_width("feature_values", len(FEATURES)))
    write_tasks = [
        partial(publish_csv, cohort, workspace.data("cohort")),
        partial(replace_table, invalid_rows, workspace.quarantine("cohort")),
    ]
    saved_cohort, _ = run_concurrently(workspace.spark, write_tasks)
    return saved_cohort


def baseline(study: Study, workspace: Workspace) -> DataFrame:
    """Save ``models/baseline`` and report its test predictions, metrics and coefficients."""
    model = study.fit_linear()
    error_expr = "abs(observed - predicted) AS absolute_error"
    predictions = study.tested(model).selectExpr(
        quote(study.roles.key), "observed", "predicted", error_expr
    )
    write_tasks = [
        partial(replace_csv, predictions, workspace.report("baseline_predictions")),
        partial(save_model, model, workspace.model("baseline")),
    ]
    saved_predictions, _ = run_concurrently(study.spark, write_tasks)

    scores = score(saved_predictions).first()
    split_sizes = model["trainRows"], scores.test_rows
    metrics = create_local_table(
        study.spark,
        [("MAE", scores.mae, *split_sizes), ("R-squared", scores.r2, *split_sizes)],
        "metric STRING, value DOUBLE, train_rows BIGINT, test_rows BIGINT",
    )
    coefficients = interpretation.coefficients(study.spark, model).select(
        "feature", "coefficient"
    )
    workspace.write_reports(
        baseline_metrics=round_float_columns(metrics.select("metric", "value")),
        baseline_coefficients=coefficients.orderBy(F.desc("coefficient")),
    )
    return metrics


def repeated_splits(study: Study, workspace: Workspace) -> DataFrame:
    """Report the scores of each repeated split, and their distribution."""
    scores = study.repeated_scores().select(
        "random_state", "mae", "r2", "train_rows", "test_rows"
    )
    workspace.write_reports(
        repeated_split_scores=round_float_columns(scores),
        repeated_split_summary=round_float_columns(
            score_tables.describe_scores(scores)
        ),
    )
    return scores


def linear_folds(study: Study, workspace: Workspace) -> DataFrame:
    """Report the unscaled linear model's R-squared per fold, with summary statistics."""
    scores = study.fold_scores()
    labels = {stat: f"{stat}_r2" for stat in ("mean", "std", "min", "max")}
    summary = score_tables.to_long(
        score_tables.summarise_scores(scores, ["r2"]), labels
    )
    workspace.write_reports(
        linear_folds=round_float_columns(scores.selectExpr("fold AS cv_fold", "r2")),
        linear_fold_summary=round_float_columns(summary),
    )
    return scores.selectExpr("'fold_' || fold AS metric", "r2 AS value").union(summary)


def residuals(study: Study, workspace: Workspace) -> DataFrame:
    """Report each test row's residual, which is positive where the baseline underpredicts."""
    test_residuals = study.tested(study.fit_linear()).selectExpr(
        quote(study.roles.key),
        "observed",
        "predicted",
        "observed - predicted AS residual",
        "abs(observed - predicted) AS absolute_residual",
    )
    return replace_csv(test_residuals, workspace.report("residuals"))


def build_prediction_grid(predictions: DataFrame) -> DataFrame:
    """Return the grid cells for a single model's observed-versus-predicted chart."""
    grid = diagnostics.prediction_grid(predictions, model=None)
    return settled(grid).orderBy("observed_bin", "predicted_bin")


def build_residual_bands(predictions: DataFrame) -> DataFrame:
    """Return the bands for a single model's residual chart."""
    bands = diagnostics.residual_bands(predictions, model=None)
    return settled(bands).orderBy("band")


def model_comparison(study: Study, workspace: Workspace) -> DataFrame:
    """Report the model variants, ranked from best to worst."""
    ranking = compare_variants(study)
    workspace.write_reports(model_comparison=ranking.select("model", "mae", "r2"))
    return ranking


def scaled_folds(study: Study, workspace: Workspace, shown: str = "bmi") -> DataFrame:
    """Report the scaled model's scores per fold.

    The result also includes each fold's scaling mean and standard deviation for feature ``shown``.
    """
    models = fit_per_split(study.linear(standardize=True), study.folds)
    scores = study.fold_scores(standardize=True)
    workspace.write_reports(
        scaled_folds=scores.select("fold", "mae", "r2"),
        scaled_fold_summary=score_tables.summarise_scores(scores).select(
            "metric", "mean", "std"
        ),
    )
    feature_index = study.roles.features.index(shown)
    means = array(number(model["means"][feature_index]) for model in models.values())
    stds = array(number(model["stds"][feature_index]) for model in models.values())
    scaling_exprs = (
        f"{means}[fold - 1] AS {shown}_mean",
        f"{stds}[fold - 1] AS {shown}_std",
    )
    return scores.selectExpr("fold", "test_rows", "mae", "r2", *scaling_exprs)


def feature_influence(study: Study, workspace: Workspace) -> DataFrame:
    """Report the features ranked by absolute coefficient and by tree feature importance."""
    importances = study.fit_tree().importances()
    rankings = interpretation.compare_feature_importance(
        study.spark, study.fit_linear(), importances
    )
    by_coefficient = rankings.orderBy("coefficient_rank")
    by_importance = rankings.orderBy("importance_rank")
    workspace.write_reports(
        coefficient_ranking=by_coefficient.select(
            "feature", "coefficient", "absolute_coefficient"
        ),
        tree_importance=by_importance.select("feature", "importance"),
    )
    return rankings


def claims(study: Study, workspace: Workspace) -> DataFrame:
    """Report which claims about the features the baseline supports."""
    evaluated_claims = interpretation.evaluate_feature_claims(
        study.spark, study.fit_linear(), study.roles.target
    )
    workspace.write_reports(claim_review=evaluated_claims)
    return evaluated_claims


def communication_summary(reports: DataFrame, workspace: Workspace) -> DataFrame:
    """Report each run's digest. The CSV also includes a text summary that omits missing values."""
    summary_text = F.expr(
        """concat_ws(' ',
            'The model accounts for ' || r2_text || ' of the variation in the outcome.',
            'A prediction is off by ' || mae_text || ' on average.',
            'It leans most on ' || top_features || ', which shows association and not cause.')"""
    )
    summary = saved_reports.digest(reports).withColumn("summary", summary_text)
    return replace_csv(summary, workspace.report("communication_summary")).drop(
        "summary"
    )


def case_summary(study: Study, workspace: Workspace) -> DataFrame:
    """Report the scaled model's fold scores, holdout scores, coefficients and a one-row summary."""

    def evaluate_holdout() -> DataFrame:
        return settled(score(study.tested(study.fit_linear(standardize=True))))

    cross_validate = partial(study.fold_scores, standardize=True)
    fold_scores, holdout_scores = run_concurrently(
        study.spark, [cross_validate, evaluate_holdout]
    )
    model = study.fit_linear(standardize=True)

    fold_summary = score_tables.summarise_scores(fold_scores)
    cv_means = {row.metric: row.mean for row in fold_summary.collect()}
    holdout_row = holdout_scores.first()
    highest, lowest = interpretation.get_extreme_coefficients(model)
    summary = create_local_table(
        study.spark,
        [
            (
                cv_means["mae"],
                cv_means["r2"],
                holdout_row.mae,
                holdout_row.r2,
                *highest,
                *lowest,
            )
        ],
        "cv_mae DOUBLE, cv_r2 DOUBLE, test_mae DOUBLE, test_r2 DOUBLE,"
        " strongest_positive STRING, highest_coefficient DOUBLE,"
        " strongest_negative STRING, lowest_coefficient DOUBLE",
    )
    coefficients = interpretation.standardized_coefficients(study.spark, model)
    workspace.write_reports(
        case_folds=fold_scores.select("fold", "mae", "r2"),
        case_fold_summary=fold_summary,
        case_test_metrics=score_tables.to_long(holdout_scores),
        case_coefficients=coefficients.select("feature", "coefficient"),
        case_summary=round_float_columns(summary),
    )
    return summary
