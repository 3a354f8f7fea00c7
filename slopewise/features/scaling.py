"""Feature standardization using the mean and population standard deviation.

MLlib's scaler uses the sample standard deviation and requires complete vectors; this one works
on scalar columns and handles missing values per column.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.errors import NotEnoughRowsError
from slopewise.functions.numeric import finite_sql
from slopewise.functions.sql_text import number
from slopewise.ml_stage import Stage, param
from slopewise.operators.moments import Moments
from slopewise.sources.tables import require_columns


class StandardScaler(Stage, Estimator, HasInputCols):
    """Learns each column's mean and standard deviation from the finite values passed to ``fit``."""

    def _fit(self, dataset: DataFrame) -> StandardScalerModel:
        require_columns(dataset, self["inputCols"])
        value_exprs = [f"double({finite_sql(name)})" for name in self["inputCols"]]
        # Detect constant columns with min = max, which is unaffected by rounding in the sums.
        stats = dataset.selectExpr(
            *(
                f"if(min({x}) = max({x}), array(min({x}), 0), array(avg({x}), stddev_pop({x})))"
                for x in value_exprs
            )
        ).first()
        means, stds = map(list, zip(*stats))
        return StandardScalerModel(inputCols=self["inputCols"], means=means, stds=stds)

    def fit_moments(self, moments: Moments) -> StandardScalerModel:
        """Fit from precomputed moments of the input columns, without rescanning the data."""
        if not moments.count:
            raise NotEnoughRowsError(
                "There are no training rows to learn a scaling from."
            )
        means = moments.mean.tolist()
        stds = moments.std.tolist()
        return StandardScalerModel(inputCols=self["inputCols"], means=means, stds=stds)


class StandardScalerModel(Stage, Model, HasInputCols):
    """Adds ``<column>_scaled``. Missing values map to null; constant columns are only centred."""

    means = param("means", "mean of each column")
    stds = param("stds", "population standard deviation of each column")

    @property
    def output_columns(self) -> list[str]:
        return [f"{name}_scaled" for name in self["inputCols"]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self["inputCols"])
        scaled_cols = [
            F.expr(f"({finite_sql(name)} - {number(mean)}) / {number(std or 1.0)}")
            for name, mean, std in zip(self["inputCols"], self["means"], self["stds"])
        ]
        return dataset.withColumns(dict(zip(self.output_columns, scaled_cols)))
