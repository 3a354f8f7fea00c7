"""OLS and ridge regression with optional standardization, solved exactly from one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.errors import NotEnoughRowsError
from slopewise.functions.numeric import is_finite
from slopewise.functions.sql_text import number, quote
from slopewise.ml_stage import Stage, param
from slopewise.models import least_squares
from slopewise.operators.moment_aggregation import compute_moments
from slopewise.operators.moments import Moments
from slopewise.sources.tables import require_columns


class LinearRegression(Stage, Estimator, HasInputCols, HasLabelCol, HasPredictionCol):
    """Least squares with an unpenalized intercept, fitted on rows with finite features and label.

    Collinear features get the minimum-norm slopes. With ``standardize``, scaling is part of the
    model and is learned from the same rows in the same pass, which prevents data leakage.
    """

    alpha = param(
        "alpha", "weight of the summed squared slopes beside the summed squared errors"
    )
    standardize = param(
        "standardize", "whether to scale features to unit population deviation"
    )
    defaults = {"alpha": 0.0, "standardize": False, "predictionCol": "predicted"}

    @property
    def columns(self) -> list[str]:
        """The columns to compute moments for: the features followed by the label."""
        return [*self["inputCols"], self["labelCol"]]

    def _fit(self, dataset: DataFrame) -> LinearModel:
        require_columns(dataset, self.columns)
        return self.fit_moments(
            compute_moments(dataset.filter(is_finite(*self.columns)), self.columns)
        )

    def fit_moments(self, moments: Moments) -> LinearModel:
        """Fit from precomputed moments of :attr:`columns`, without rescanning the data."""
        if not moments.count:
            raise NotEnoughRowsError(
                "There are no complete training rows to fit a model on."
            )
        if self["alpha"] < 0:
            raise ValueError("alpha must not be negative.")
        slopes = least_squares.solve_slopes(moments, self["alpha"], self["standardize"])
        return LinearModel(
            inputCols=self["inputCols"],
            predictionCol=self["predictionCol"],
            intercept=least_squares.intercept(moments, slopes),
            slopes=slopes.tolist(),
            means=moments.mean[:-1].tolist(),
            stds=moments.std[:-1].tolist(),
            trainRows=moments.count,
            trainMse=least_squares.mean_squared_error(moments, slopes),
        )


class LinearModel(Stage, Model, HasInputCols, HasPredictionCol):
    """A fitted linear model. Matches features by name and predicts null if any value is missing."""

    intercept = param("intercept", "prediction where all features are zero")
    slopes = param(
        "slopes", "change of the prediction per original unit of each feature"
    )
    means = param("means", "training mean of each feature")
    stds = param("stds", "training population standard deviation of each feature")
    trainRows = param("trainRows", "number of training rows")
    trainMse = param("trainMse", "mean squared error on the training rows")

    def standardized_slopes(self) -> list[float]:
        """Return the change in prediction per training standard deviation of each feature."""
        return np.multiply(self["slopes"], self["stds"]).tolist()

    def formula(self) -> str:
        """Return the prediction as a SQL expression. Assumes no feature values are missing."""
        slope_exprs = [number(slope) for slope in self["slopes"]]
        return _line(number(self["intercept"]), slope_exprs, self["inputCols"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self["inputCols"], "The table to score")
        prediction = F.when(is_finite(*self["inputCols"]), F.expr(self.formula()))
        return dataset.withColumn(self["predictionCol"], prediction)


def predict_from_joined_model(feature_cols: Sequence[str]) -> Column:
    """Return the prediction for rows joined to their model's ``intercept`` and ``slopes``."""
    return F.expr(
        _line(
            "intercept",
            [f"slopes[{i}]" for i in range(len(feature_cols))],
            feature_cols,
        )
    )


def _line(
    intercept_sql: str, slope_exprs: Sequence[str], feature_cols: Sequence[str]
) -> str:
    terms = [
        f"{slope} * {quote(name)}" for slope, name in zip(slope_exprs, feature_cols)
    ]
    return " + ".join([intercept_sql, *terms])
