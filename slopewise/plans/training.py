"""Model training and selection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.errors import NotEnoughRowsError
from slopewise.evaluation import selection
from slopewise.evaluation.scores import with_predictions
from slopewise.execution import create_local_table
from slopewise.features.scaling import StandardScaler
from slopewise.functions.numeric import is_finite, ratio
from slopewise.models import indicators
from slopewise.models.least_squares import solve_slopes
from slopewise.models.propensity import PropensityModel
from slopewise.operators import matrices
from slopewise.operators.moment_aggregation import compute_moments
from slopewise.operators.splits import approximate_split
from slopewise.plans import stages
from slopewise.plans.inputs import load_patient_study, read_people_for_modelling
from slopewise.sources.tables import TARGET, read_table
from slopewise.sources.workspace import Workspace

RIDGE_ALPHA = 1.0
SHOWN_ALPHAS = (1, 100, 10_000)
SEARCHED_ALPHAS = (1, 10, 100, 1_000, 10_000, 100_000)
PANEL_MARKERS = 120


def train_baseline_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit OLS on an 80/20 split and save the model, metrics, predictions and coefficients."""
    return stages.baseline(
        load_patient_study(spark, data_dir), Workspace(spark, output_dir)
    )


def compare_model_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank OLS, standardized OLS, ridge regression and an unpruned tree on the same split."""
    return stages.model_comparison(
        load_patient_study(spark, data_dir), Workspace(spark, output_dir)
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized and raw ridge coefficients at increasing alphas to show shrinkage."""
    study = load_patient_study(spark, data_dir)
    rows = []
    for alpha in SHOWN_ALPHAS:
        model = study.fit_linear(alpha=alpha, standardize=True)
        coefficients = zip(
            model["inputCols"], model.standardized_slopes(), model["slopes"]
        )
        rows += [(alpha, *entry) for entry in coefficients]
    schema = "alpha BIGINT, feature STRING, coefficient DOUBLE, raw_coefficient DOUBLE"
    return create_local_table(spark, rows, schema)


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the ridge alpha by cross-validation and evaluate only the best model on the holdout."""
    results_df = selection.search_alpha(
        load_patient_study(spark, data_dir), SEARCHED_ALPHAS
    )
    return results_df.withColumn("alpha", F.col("alpha").cast("bigint"))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on the same holdout with each feature dropped in turn."""
    return selection.ablate_features(load_patient_study(spark, data_dir))


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection to find a small feature set that still performs well."""
    return selection.select_forward(load_patient_study(spark, data_dir))


def full_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unpruned regression tree and return its predictions for the train and test sets."""
    study = load_patient_study(spark, data_dir)
    predictions_df = with_predictions(
        study.fit_tree(), study.holdout.labelled(), TARGET
    )
    return predictions_df.select("record_id", "split", "observed", "predicted")


def wide_panel_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression on the standardized markers of the assay panels."""
    panels_df = read_table(spark, data_dir, "assay_panels", "marker_levels", TARGET)
    is_complete = matrices.is_complete("marker_levels", PANEL_MARKERS) & is_finite(
        TARGET
    )
    moments = compute_moments(panels_df.filter(is_complete), ["marker_levels", TARGET])
    if not moments.count:
        raise NotEnoughRowsError("There are no complete panels to fit a model on.")
    coefficients = (
        solve_slopes(moments, RIDGE_ALPHA, standardize=True) * moments.std[:-1]
    )
    rows = [(marker, coef, moments.count) for marker, coef in enumerate(coefficients)]
    return create_local_table(
        spark, rows, "marker BIGINT, coefficient DOUBLE, n_rows BIGINT"
    )


def collinear_indicator_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress purchases on the engineered features, one-hot encoding city with no level dropped."""
    people_df = read_people_for_modelling(spark, data_dir)
    valid_df = people_df.filter(
        is_finite("income", "purchased") & F.expr("age != 0 AND city != ''")
    )
    scaler = StandardScaler(inputCols=["age", "income"]).fit(valid_df)
    features_df = scaler.transform(valid_df).withColumn(
        "income_per_age", ratio("income", "age")
    )
    numeric_cols = [*scaler.output_columns, "income_per_age"]
    return indicators.fit_least_squares(
        features_df, numeric_cols, "city", "purchased"
    ).terms()


def many_level_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income per postcode with ridge regression, controlling for age and city."""
    people_df = read_table(
        spark, data_dir, "people", "age", "income", "city", "postcode"
    )
    valid_df = people_df.filter(is_finite("age", "income"))
    scaled_df = StandardScaler(inputCols=["age"]).fit(valid_df).transform(valid_df)
    params = {"inputCols": ["age_scaled"], "categoryCols": ["city", "postcode"]}
    model = indicators.IndicatorRidge(
        **params, labelCol="income", alpha=RIDGE_ALPHA
    ).fit(scaled_df)
    return model.levels.filter("category = 'postcode'").select(
        F.col("level").alias("postcode"),
        "n_rows",
        (F.col("coefficient") + model["intercept"]).alias("level_income"),
    )


def purchase_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probability from age, income and city for people in the test set.

    Non-positive ages and incomes are placeholders and are treated as missing.
    """
    people_df = read_people_for_modelling(spark, data_dir)
    labelled_df = people_df.filter("purchased IN (0, 1)").selectExpr(
        "person_id",
        "purchased",
        "city",
        "ln(age) AS log_age",
        "ln(income) AS log_income",
    )
    split = approximate_split(labelled_df, "person_id")
    model = PropensityModel.fit(
        split.train, ["log_age", "log_income"], "city", "purchased"
    )
    return model.transform(split.test).select("person_id", "purchased", "probability")
