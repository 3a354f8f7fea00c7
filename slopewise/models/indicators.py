"""Linear models with one-hot indicators for categorical features of any cardinality.

The indicators of a categorical feature are mutually exclusive, so their block of the normal
equations is diagonal and can be eliminated level by level. Indicator columns are never
materialized, and the per-level coefficients stay in a DataFrame.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.errors import NotEnoughRowsError
from slopewise.execution import checkpoint, create_local_table, measure
from slopewise.features.encoding import Vocabulary
from slopewise.features.roles import ColumnRoles
from slopewise.functions.numeric import is_finite
from slopewise.functions.sql_text import array, number, quote, quote_all, text
from slopewise.ml_stage import Stage, param
from slopewise.models.least_squares import compute_solution_space
from slopewise.models.sparse_system import solve_sparse
from slopewise.operators.joins import join_lookup
from slopewise.operators.levels import level_sql
from slopewise.operators.moment_aggregation import (
    compute_moments,
    compute_moments_by_key,
)
from slopewise.operators.moments import Moments
from slopewise.sources.tables import require_columns

_LEVEL_SCHEMA = "category STRING, level STRING, n_rows BIGINT, coefficient DOUBLE"


class IndicatorModel(Stage, Model, HasInputCols, HasPredictionCol):
    """A linear model with numeric slopes and one coefficient per categorical level.

    ``levels`` has the columns ``category, level, n_rows, coefficient``. Missing or unseen levels
    contribute 0, and rows with a missing numeric feature get a null prediction.
    """

    categoryCols = param("categoryCols", "columns whose levels have coefficients")
    intercept = param(
        "intercept", "prediction where all numbers are zero and no level is known"
    )
    slopes = param(
        "slopes", "change of the prediction per original unit of each number"
    )
    defaults = {"predictionCol": "predicted"}

    levels: DataFrame

    def with_levels(self, levels_df: DataFrame) -> IndicatorModel:
        self.levels = levels_df
        return self

    def terms(self) -> DataFrame:
        """Return all ``term, coefficient`` rows; level terms are named ``<category>_<level>``."""
        numeric_terms_df = create_local_table(
            self.levels.sparkSession,
            [("intercept", self["intercept"]), *zip(self["inputCols"], self["slopes"])],
            "term STRING, coefficient DOUBLE",
        )
        return numeric_terms_df.union(
            self.levels.selectExpr("category || '_' || level", "coefficient")
        )

    def write_tables(self, path: str) -> None:
        self.levels.write.parquet(path)

    def read_tables(self, spark: SparkSession, path: str) -> None:
        self.levels = spark.read.schema(_LEVEL_SCHEMA).parquet(path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(
            dataset, [*self["inputCols"], *self["categoryCols"]], "The table to score"
        )
        df = dataset.withColumn("_offset", F.lit(0.0))
        for category_col in self["categoryCols"]:
            levels_df = self.levels.filter(F.col("category") == category_col)
            lookup = measure(
                levels_df.selectExpr("level AS _level", "coefficient AS _coefficient")
            )
            keyed_df = df.withColumn("_level", F.expr(level_sql(category_col)))
            joined_df = join_lookup(keyed_df, lookup, ["_level"])
            offset_df = joined_df.withColumn(
                "_offset", F.expr("_offset + coalesce(_coefficient, 0)")
            )
            df = offset_df.drop("_level", "_coefficient")
        prediction = self._prediction(F.col("_offset"))
        return df.withColumn(self["predictionCol"], prediction).drop("_offset")

    def _prediction(self, offset: Column) -> Column:
        is_complete = (
            is_finite(*self["inputCols"]) if self["inputCols"] else F.lit(True)
        )
        return F.when(is_complete, self._line(quote_all(self["inputCols"])) + offset)

    def _line(self, feature_exprs: Sequence[str]) -> Column:
        terms = (
            f"{number(slope)} * {expr}"
            for slope, expr in zip(self["slopes"], feature_exprs)
        )
        return F.expr(" + ".join([number(self["intercept"]), *terms]))


class IndicatorRidge(Stage, Estimator, HasInputCols, HasLabelCol, HasPredictionCol):
    """Ridge regression on standardized numeric features and unscaled categorical indicators.

    Supports any number of categorical columns. Training uses the rows whose numeric features and
    label are finite; categorical values may be missing. The highest-cardinality column is
    eliminated from the normal equations, and only the reduced system is solved.
    """

    categoryCols = param("categoryCols", "columns whose levels get coefficients")
    alpha = param(
        "alpha", "weight of the squared coefficients beside the summed squared errors"
    )
    defaults = {"alpha": 1.0, "predictionCol": "predicted"}

    @classmethod
    def of(cls, roles: ColumnRoles, **params: float) -> IndicatorRidge:
        column_params = {
            "inputCols": list(roles.features),
            "categoryCols": list(roles.categories),
        }
        return cls(**column_params, labelCol=roles.target, **params)

    def _fit(self, dataset: DataFrame) -> IndicatorModel:
        if self["alpha"] <= 0:
            raise ValueError("alpha must be positive.")
        value_cols = [*self["inputCols"], self["labelCol"]]
        category_cols = self["categoryCols"]
        require_columns(dataset, [*value_cols, *category_cols])
        valid_df = dataset.filter(is_finite(*value_cols))
        moments = compute_moments(valid_df, value_cols)
        if not moments.count:
            raise NotEnoughRowsError("There are no complete rows to fit a model on.")
        scales = np.array([*(1 / std if std else 0.0 for std in moments.std[:-1]), 1.0])
        value_exprs = [
            f"(({quote(name)} - {number(mean)}) * {number(scale)})"
            for name, mean, scale in zip(value_cols, moments.mean, scales)
        ]
        equations_df = checkpoint(
            _build_normal_equations(valid_df, value_exprs, category_cols, self["alpha"])
        )
        solution = _solve_schur_complement(equations_df)

        slopes = solution[1 : len(value_cols)] * scales[:-1]
        model = IndicatorModel(
            inputCols=self["inputCols"],
            categoryCols=category_cols,
            predictionCol=self["predictionCol"],
            intercept=float(
                solution[0] + moments.mean[-1] - moments.mean[:-1] @ slopes
            ),
            slopes=slopes.tolist(),
        )
        return model.with_levels(_level_coefficients(equations_df, solution))


def fit_least_squares(
    df: DataFrame, numeric_cols: Sequence[str], category_col: str, label_col: str
) -> IndicatorModel:
    """Fit ordinary least squares with a fixed effect for each level of ``category_col``.

    Every row must be complete and have a level, so the indicators sum to the intercept column.
    Slopes are estimated from within-level variation. Returns the minimum-norm solution, in which
    the level coefficients sum to 0.
    """
    level_moments_df = checkpoint(
        compute_moments_by_key(df, [*numeric_cols, label_col], category_col)
    )
    indices = range(len(numeric_cols) + 1)
    n_rows, mean_of_means, within_scatter, between_scatter = (
        level_moments_df.selectExpr(
            "sum(n_rows)",
            array(f"avg(mean[{i}])" for i in indices),
            array(
                f"sum(scatter[{flat_index}])" for flat_index in range(len(indices) ** 2)
            ),
            array(
                f"covar_pop(mean[{i}], mean[{j}]) * count(*)"
                for i, j in product(indices, indices)
            ),
        ).first()
    )
    if not n_rows:
        raise NotEnoughRowsError("There are no complete rows to fit a model on.")

    # Level coefficients offset slope changes in the null space, so minimize the norm of both.
    slopes, null_space = compute_solution_space(
        Moments.from_flat(n_rows, mean_of_means, within_scatter)
    )
    between_scatter = np.reshape(between_scatter, (len(indices), len(indices)))
    hessian = np.eye(len(numeric_cols)) + between_scatter[:-1, :-1]
    neg_gradient = between_scatter[-1, :-1] - hessian @ slopes
    slopes += null_space @ np.linalg.solve(
        null_space.T @ hessian @ null_space, null_space.T @ neg_gradient
    )

    weights = np.append(-slopes, 1.0)
    intercept = float(weights @ mean_of_means)
    level_intercept_sql = " + ".join(
        f"{number(weight)} * mean[{i}]" for i, weight in enumerate(weights)
    )
    levels_df = level_moments_df.selectExpr(
        f"{text(category_col)} AS category",
        "string(key) AS level",
        "n_rows",
        f"{level_intercept_sql} - {number(intercept)} AS coefficient",
    )
    params = {
        "inputCols": list(numeric_cols),
        "intercept": intercept,
        "slopes": slopes.tolist(),
    }
    return IndicatorModel(categoryCols=[category_col], **params).with_levels(levels_df)


def _build_normal_equations(
    df: DataFrame,
    value_exprs: Sequence[str],
    category_cols: Sequence[str],
    alpha: float,
) -> DataFrame:
    """Build the sparse normal equations, with one row per unknown.

    The output columns are ``category, level, slot, n_rows, diagonal, goal, entries``.
    ``value_exprs`` holds SQL expressions for the numeric features followed by the label. ``slot``
    indexes the intercept, the numeric features and the levels that are not eliminated. ``entries``
    lists the equation's coefficients at those indices, and ``goal`` is its right-hand side.
    """
    # Aggregate one Gram matrix per observed combination of levels. gram[i][j] sums the products of
    # terms i and j (the intercept and numeric features); the last column holds the label products.
    factors = ["1D", *value_exprs]
    n_dense = len(value_exprs)
    gram_sql = array(array(f"sum({a} * {b})" for b in factors) for a in factors[:-1])
    category_by_alias = {
        f"level_{index}": category for index, category in enumerate(category_cols)
    }
    group_keys = [
        F.expr(f"{level_sql(category)} AS {alias}")
        for alias, category in category_by_alias.items()
    ]
    gram_df = checkpoint(df.groupBy(group_keys).agg(F.expr(f"{gram_sql} AS gram")))

    # Each unknown is a (category, level, slot, Gram matrix index) tuple.
    unknowns = [("string(NULL)", "string(NULL)", number(i), i) for i in range(n_dense)]
    sorted_vocabularies = sorted(
        Vocabulary.learn(gram_df, list(category_by_alias)) if category_by_alias else [],
        key=lambda v: v.size,
    )
    slot_offset = n_dense
    for vocabulary in sorted_vocabularies:
        alias, slot = vocabulary.column, "bigint(NULL)"
        if vocabulary is not sorted_vocabularies[-1]:
            gram_df, slot = (
                vocabulary.with_code(gram_df, f"{alias}_code"),
                f"{slot_offset} + {alias}_code",
            )
            slot_offset += vocabulary.size
        unknowns.append((text(category_by_alias[alias]), alias, slot, 0))

    products_sql = array(
        f"struct({category} AS category, {level} AS level, {slot} AS slot, {other_slot} AS other,"
        f" gram[{i}][{j}] AS value, gram[{i}][{i}] AS square, gram[{i}][{n_dense}] AS goal)"
        for (category, level, slot, i), (_, _, other_slot, j) in product(
            unknowns, unknowns
        )
    )
    penalty_sql = f"if(slot <=> 0, 0, {number(float(alpha))})"
    entry_sql = (
        f"struct(other AS slot, value + if(other <=> slot, {penalty_sql}, 0) AS value)"
    )
    return (
        gram_df.selectExpr(f"inline({products_sql})")
        .filter("other IS NOT NULL AND (category IS NULL OR level IS NOT NULL)")
        .groupBy("category", "level", "slot", "other")
        .agg(*(F.sum(name).alias(name) for name in ("value", "square", "goal")))
        .groupBy("category", "level", "slot")
        .agg(
            F.expr("bigint(sum(square) FILTER (WHERE other = 0)) AS n_rows"),
            F.expr(f"sum(square) FILTER (WHERE other = 0) + {penalty_sql} AS diagonal"),
            F.expr("sum(goal) FILTER (WHERE other = 0) AS goal"),
            F.expr(f"collect_list({entry_sql}) AS entries"),
        )
    )


def _solve_schur_complement(equations_df: DataFrame) -> np.ndarray:
    """Solve the Schur complement system, subtracting one outer product per eliminated level."""
    multipliers_sql = (
        "transform(entries, e -> struct(e.slot AS slot, -e.value / diagonal AS value))"
    )
    terms_df = equations_df.selectExpr(
        f"if(slot IS NULL, {multipliers_sql}, array(struct(slot, 1D AS value))) AS left",
        "entries AS right",
    )
    corrections_sql = (
        "transform(entries, e -> struct(e.slot AS slot, -e.value * e.value / diagonal AS diagonal,"
        " -e.value * goal / diagonal AS goal))"
    )
    contributions_df = equations_df.selectExpr(
        f"inline(if(slot IS NULL, {corrections_sql}, array(struct(slot, diagonal, goal))))"
    )
    _, diagonal, rhs = (
        contributions_df.groupBy("slot")
        .sum("diagonal", "goal")
        .toArrow()
        .sort_by("slot")
    )
    return solve_sparse(terms_df, diagonal.to_numpy(), rhs.to_numpy())


def _level_coefficients(equations_df: DataFrame, solution: np.ndarray) -> DataFrame:
    solution_array = F.from_json(F.lit(json.dumps(solution.tolist())), "array<double>")
    dot_product = F.aggregate(
        "entries",
        F.lit(0.0),
        lambda acc, entry: acc + entry.value * solution_array[entry.slot],
    )
    coefficient = F.coalesce(
        solution_array[F.col("slot")], (F.col("goal") - dot_product) / F.col("diagonal")
    )
    levels_df = equations_df.filter("category IS NOT NULL")
    return levels_df.select(
        "category", "level", "n_rows", coefficient.alias("coefficient")
    )
