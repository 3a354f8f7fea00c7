"""Jobs that interpret fitted models and check which claims they support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.evaluation import interpretation
from slopewise.evaluation.by_group import fit_per_group
from slopewise.evaluation.scores import fit_per_split
from slopewise.functions.sql_text import array, text
from slopewise.plans import stages
from slopewise.plans.inputs import load_patient_study
from slopewise.sources.workspace import Workspace

RULE_DEPTH = 4
MIN_SITE_ROWS = 30


def case_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate, test and interpret the standardized linear model; return one summary row."""
    return stages.case_summary(
        load_patient_study(spark, data_dir), Workspace(spark, output_dir)
    )


def interpret_model_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank features by linear model coefficient and by importance in a fully grown tree."""
    return stages.feature_influence(
        load_patient_study(spark, data_dir), Workspace(spark, output_dir)
    )


def claim_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate whether the baseline model supports five types of claim about each feature."""
    return stages.claims(
        load_patient_study(spark, data_dir), Workspace(spark, output_dir)
    )


def coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the baseline model's raw and standardized coefficients by magnitude."""
    return interpretation.coefficients(
        spark, load_patient_study(spark, data_dir).fit_linear()
    )


def standardized_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's effect per training standard deviation, which is scale-invariant."""
    model = load_patient_study(spark, data_dir).fit_linear(standardize=True)
    return interpretation.standardized_coefficients(spark, model)


def coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each coefficient's magnitude and sign across twenty splits."""
    study = load_patient_study(spark, data_dir)
    with study.repeats() as splits:
        models = fit_per_split(study.linear(standardize=True), splits)
    return interpretation.compute_slope_stability(spark, models.values())


def tree_top_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression tree's first four levels as rules, using exhaustive split search."""
    tree = load_patient_study(spark, data_dir).fit_tree(maxDepth=RULE_DEPTH, seed=None)
    return tree.nodes().drop("gain")


def per_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standardized linear model for each site with at least ``MIN_SITE_ROWS`` records.

    Because the features are standardized, the intercept equals the site's mean target.
    """
    study = load_patient_study(spark, data_dir, "site_id")
    models = fit_per_group(
        study.linear(standardize=True), study.rows, "site_id", MIN_SITE_ROWS
    )
    coefficients_expr = (
        f"arrays_zip({array(map(text, study.roles.features))}, standardized_slopes)"
    )
    return models.selectExpr(
        "site_id",
        f"inline({coefficients_expr}) AS (feature, coefficient)",
        "mean_target AS intercept",
        "train_rows AS n_rows",
    )
