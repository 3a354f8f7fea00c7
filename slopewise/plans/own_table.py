"""Jobs that fit a model on any CSV or Parquet table and score other tables with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slopewise.evaluation.scores import score
from slopewise.evaluation.study import Study
from slopewise.execution import cached, settled
from slopewise.features.roles import ColumnRoles
from slopewise.functions.sql_text import quote
from slopewise.ml_stage import load_model, save_model
from slopewise.models.indicators import IndicatorModel, IndicatorRidge
from slopewise.plans import stages
from slopewise.sources import paths
from slopewise.sources.csv_folders import read_csv, replace_csv
from slopewise.sources.workspace import Workspace

MODEL_NAME = "table_model"


def fit_table(
    spark: SparkSession,
    path: str,
    key: str,
    target: str,
    categories: Sequence[str] = (),
    ignore: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a ridge model on numeric and categorical columns, and report test metrics.

    String and boolean columns are treated as categorical, as are the columns listed in
    ``categories``, such as numeric codes.
    """
    workspace = Workspace(spark, output_dir)
    df = _read_input(spark, path, as_text=categories)
    with cached(df):
        study = Study(df, ColumnRoles.infer(df, key, target, ignore, categories))
        model = IndicatorRidge.of(study.roles).fit(study.holdout.train)
        save_model(model, workspace.model(MODEL_NAME))
        predictions = study.tested(model).select(quote(key), "observed", "predicted")
        predictions = replace_csv(predictions, workspace.report("table_predictions"))
    scores = settled(score(predictions))
    workspace.write_reports(
        table_metrics=scores,
        table_coefficients=model.terms(),
        table_grid=stages.build_prediction_grid(predictions),
        table_bands=stages.build_residual_bands(predictions),
    )
    return scores


def score_table(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Add predictions to a table using the model that ``fit_table`` saved in ``output_dir``."""
    model = load_model(
        spark, IndicatorModel, Workspace(spark, output_dir).model(MODEL_NAME)
    )
    return model.transform(_read_input(spark, path, as_text=model["categoryCols"]))


def _read_input(spark: SparkSession, path: str, as_text: Sequence[str]) -> DataFrame:
    """Read ``path`` as Parquet if it ends in ``.parquet``, otherwise as CSV with a header."""
    paths.require_exists(spark, path)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    # Read booleans as strings too, so that category levels match between fitting and scoring.
    fields = (
        f"{quote(name)} {'string' if name in as_text or dtype == 'boolean' else dtype}"
        for name, dtype in read_csv(spark, path).dtypes
    )
    return read_csv(spark, path, ", ".join(fields))
