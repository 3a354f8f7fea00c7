"""Propensity model for a binary label: MLlib logistic regression with per-level offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.errors import NotEnoughRowsError
from slopewise.execution import checkpoint
from slopewise.functions.numeric import finite_sql
from slopewise.functions.sql_text import array, number, quote
from slopewise.ml_stage import param
from slopewise.models.indicators import IndicatorModel
from slopewise.operators.levels import level_sql

# Pseudo-count that shrinks each level towards the base rate.
SMOOTHING_ROWS = 100
# L2 penalty on the standardized coefficients, relative to the summed log loss.
L2_PENALTY = 1.0


class PropensityModel(IndicatorModel):
    """Adds a ``probability`` column for the positive class.

    The log-odds are a linear predictor plus an offset for the row's level. Missing numeric features
    are imputed with the training mean, and missing or unseen levels get no offset.
    """

    fills = param("fills", "training mean of each number")
    defaults = {"predictionCol": "probability"}

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        category_col: str,
        label_col: str,
    ) -> PropensityModel:
        """Fit the logistic regression, then estimate per-level offsets.

        Each offset comes from one damped Newton step, with no minimum level frequency.
        """
        mean_exprs = (
            f"coalesce(avg({finite_sql(name)}), 0D)"
            for name in [label_col, *numeric_cols]
        )
        n_rows, base_rate, *fill_values = train_df.selectExpr(
            "count(*)", *mean_exprs
        ).first()
        if not n_rows:
            raise NotEnoughRowsError(
                "There are no labelled training rows to fit a model on."
            )
        assembled_df = train_df.select(
            array_to_vector(F.expr(array(_filled(numeric_cols, fill_values)))).alias(
                "features"
            ),
            F.col(quote(label_col)).alias("label"),
        )
        lr_model = LogisticRegression(
            family="binomial", regParam=L2_PENALTY / n_rows
        ).fit(assembled_df)
        model = cls(
            inputCols=list(numeric_cols),
            categoryCols=[category_col],
            intercept=lr_model.intercept,
            slopes=lr_model.coefficients.toArray().tolist(),
            fills=fill_values,
        )

        probability = model._prediction(F.lit(0.0))
        residual_sum = F.sum(F.col(quote(label_col)) - probability)
        variance = F.sum(probability * (1 - probability))
        offset = F.try_divide(
            residual_sum, variance + SMOOTHING_ROWS * base_rate * (1 - base_rate)
        )
        by_level = train_df.groupBy(F.expr(f"{level_sql(category_col)} AS level"))
        offsets_df = by_level.agg(
            F.count("*").alias("n_rows"), offset.alias("coefficient")
        )
        levels_df = offsets_df.filter("level IS NOT NULL").select(
            F.lit(category_col).alias("category"), "*"
        )
        return model.with_levels(checkpoint(levels_df))

    def _prediction(self, offset: Column) -> Column:
        return 1 / (
            1 + F.exp(-self._line(_filled(self["inputCols"], self["fills"])) - offset)
        )


def _filled(numeric_cols: Sequence[str], fill_values: Sequence[float]) -> list[str]:
    return [
        f"coalesce({finite_sql(name)}, {number(value)})"
        for name, value in zip(numeric_cols, fill_values)
    ]
