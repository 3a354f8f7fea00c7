"""Median imputation of missing values.

For an even count, MLlib's imputer picks one of the two middle values; this one averages them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.numeric import count_missing, finite_sql
from slopewise.functions.sql_text import array, number
from slopewise.ml_stage import Stage, param
from slopewise.operators.quantiles import (
    compute_subset_order_statistics,
    quantile_ranks,
    compute_quantiles,
)
from slopewise.operators.splits import Folds, Split
from slopewise.sources.tables import require_columns

FILL_COUNT = "n_filled"


class MedianImputer(Stage, Estimator, HasInputCols):
    """Learns each column's median from its finite values in the rows passed to ``fit``."""

    rankError = param(
        "rankError", "share of the values by which a median may be off; 0 is exact"
    )
    fallback = param(
        "fallback", "fill for a column without values; None leaves it missing"
    )
    defaults = {"rankError": 0.0, "fallback": None}

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        require_columns(dataset, self["inputCols"])
        quantiles = compute_quantiles(
            dataset, self["inputCols"], [0.5], self["rankError"]
        )
        medians = [
            self["fallback"] if median is None else median
            for (median,) in quantiles.values()
        ]
        return MedianImputerModel(inputCols=self["inputCols"], medians=medians)


class MedianImputerModel(Stage, Model, HasInputCols):
    """Imputes columns in place, as doubles, and counts imputed values per row in ``n_filled``."""

    medians = param("medians", "fill value of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self["inputCols"])
        medians = dict(zip(self["inputCols"], self["medians"]))
        fillable_cols = [name for name, median in medians.items() if median is not None]
        return _fill_missing(
            dataset,
            {name: number(median) for name, median in medians.items()},
            fillable_cols,
        )


@dataclass(frozen=True)
class ImputedFolds(Folds):
    """Folds where each split's training and test sets are imputed with its training medians."""

    medians: dict[str, list[float]]

    @classmethod
    def learn(cls, folds: Folds, columns: Sequence[str]) -> ImputedFolds:
        """Compute exact training medians for all folds in shared scans, using 0 if undefined."""
        df, train_subsets = folds.training_parts()
        order_stats = compute_subset_order_statistics(
            df, columns, quantile_ranks([0.5]), cls.label, train_subsets
        )
        medians = {
            name: [
                order_stats[fold][name].quantile(0.5) or 0.0 for fold in folds.numbers
            ]
            for name in columns
        }
        return cls(folds.rows, folds.numbers, medians)

    def split(self, fold: int) -> Split:
        return Split(self._filled(self.rows, number(fold)), F.col(self.label) == fold)

    def held_out(self) -> DataFrame:
        return self._filled(self.rows, self.label)

    def training_parts(self) -> tuple[DataFrame, dict[int, list[int]]]:
        other_folds_sql = (
            f"explode(array_remove({array(map(number, self.numbers))}, {self.label}))"
        )
        exploded_df = self.rows.withColumn(self.label, F.expr(other_folds_sql))
        return self._filled(exploded_df, self.label), {
            fold: [fold] for fold in self.numbers
        }

    def _filled(self, df: DataFrame, fold_sql: str) -> DataFrame:
        fill_exprs = {
            name: f"{array(map(number, medians))}[{fold_sql} - 1]"
            for name, medians in self.medians.items()
        }
        return _fill_missing(df, fill_exprs, list(fill_exprs))


def _fill_missing(
    df: DataFrame, fill_exprs: dict[str, str], cols_to_count: Sequence[str]
) -> DataFrame:
    imputed_cols = {
        name: F.expr(f"coalesce(double({finite_sql(name)}), {fill_expr})")
        for name, fill_expr in fill_exprs.items()
    }
    return df.withColumn(FILL_COUNT, count_missing(cols_to_count)).withColumns(
        imputed_cols
    )
