"""Evaluate models using a holdout set, repeated splits or cross-validation.

Any ``pyspark.ml`` estimator is supported. :class:`LinearRegression` uses a fast path: one scan
computes the moments of every training set, and a second scores every test set.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from functools import partial, reduce

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slopewise.errors import NotEnoughRowsError
from slopewise.execution import (
    CELL_BYTES,
    SizedTable,
    run_concurrently,
    create_local_table,
    settled,
)
from slopewise.functions.metrics import DEFAULT_SCORES, Scores, score_columns
from slopewise.functions.sql_text import array, number, quote, text
from slopewise.models.linear import (
    LinearModel,
    LinearRegression,
    predict_from_joined_model,
)
from slopewise.operators.joins import join_lookup
from slopewise.operators.moment_aggregation import moments_by
from slopewise.operators.splits import Resampling, Split


def with_predictions(model: Transformer, df: DataFrame, target: str) -> DataFrame:
    """Add the ``observed`` and ``predicted`` columns from which all metrics are computed."""
    final_stage = model.stages[-1] if isinstance(model, PipelineModel) else model
    prediction_col = (
        final_stage.getOrDefault("predictionCol")
        if final_stage.hasParam("predictionCol")
        else "prediction"
    )
    return model.transform(df).withColumns(
        {
            "observed": F.expr(f"double({quote(target)})"),
            "predicted": F.expr(quote(prediction_col)),
        }
    )


def score(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    scores: Scores = DEFAULT_SCORES,
    count_as: str = "test_rows",
) -> DataFrame:
    """Compute the row count and metrics for each group."""
    return predictions.groupBy(*group_cols).agg(
        F.expr(f"count(*) AS {count_as}"), *score_columns(scores)
    )


def score_variants(
    df: DataFrame,
    models: Mapping[str, LinearModel],
    target: str,
    model_col: str = "model",
    scores: Scores = DEFAULT_SCORES,
) -> DataFrame:
    """Score several linear models on the same complete rows in a single scan."""
    formulas = array(model.formula() for model in models.values())
    predictions = df.selectExpr(
        f"{quote(target)} AS observed",
        f"posexplode({formulas}) AS ({model_col}, predicted)",
    )
    model_name = F.expr(f"{array(map(text, models))}[{model_col}]")
    return score(predictions, [model_col], scores).withColumn(model_col, model_name)


def score_by_label(
    df: DataFrame,
    models: Mapping[tuple[Hashable, ...], LinearModel],
    key_schema: str,
    estimator: LinearRegression,
    scores: Scores = DEFAULT_SCORES,
) -> DataFrame:
    """Score each model on the rows matching its fold, seed or month in a single scan.

    ``key_schema`` is the DDL schema of the model keys, e.g. ``"fold BIGINT, alpha DOUBLE"``. Its
    first field is the join key and must be a column of ``df``.
    """
    key_cols = StructType.fromDDL(key_schema).names
    model_lookup = create_local_table(
        df.sparkSession,
        [
            (*key, m["trainRows"], m["intercept"], m["slopes"])
            for key, m in models.items()
        ],
        f"{key_schema}, train_rows BIGINT, intercept DOUBLE, slopes ARRAY<DOUBLE>",
    )
    n_bytes = (
        len(models)
        * (len(model_lookup.columns) + len(estimator["inputCols"]))
        * CELL_BYTES
    )
    joined = join_lookup(
        df, SizedTable(model_lookup, len(models), n_bytes), key_cols[:1], "inner"
    )
    return score_joined(joined, [*key_cols, "train_rows"], estimator, scores)


def score_joined(
    joined: DataFrame,
    group_cols: Sequence[str],
    estimator: LinearRegression,
    scores: Scores,
) -> DataFrame:
    """Compute metrics for rows already joined to their model's ``intercept`` and ``slopes``."""
    observed = F.expr(f"double({quote(estimator['labelCol'])})")
    predicted = predict_from_joined_model(estimator["inputCols"])
    return score(
        joined.withColumns({"observed": observed, "predicted": predicted}),
        group_cols,
        scores,
    )


def fit_per_split(
    estimator: LinearRegression, resampling: Resampling
) -> dict[int, LinearModel]:
    """Fit one model per split, using only that split's training set.

    Moments are cached, so fits on the same columns share one scan regardless of scaling or penalty.
    """
    columns = tuple(estimator.columns)
    moments_cache = resampling.moments
    if columns not in moments_cache:
        df, training_sets = resampling.training_parts()
        moments_cache[columns] = moments_by(
            df, columns, resampling.label, training_sets
        )
    return {
        split: estimator.fit_moments(moments)
        for split, moments in moments_cache[columns].items()
    }


def score_each(
    models: Mapping[int, LinearModel],
    estimator: LinearRegression,
    resampling: Resampling,
    scores: Scores = DEFAULT_SCORES,
) -> DataFrame:
    """Score each model from :func:`fit_per_split` on its split's test set."""
    models_by_key = {(split,): model for split, model in models.items()}
    split_col = resampling.label
    metrics_df = score_by_label(
        resampling.held_out(), models_by_key, f"{split_col} BIGINT", estimator, scores
    )
    return settled(metrics_df).orderBy(split_col)


def evaluate_holdout(
    estimator: Estimator,
    split: Split,
    target: str,
    scores: Scores = DEFAULT_SCORES,
    n_rows: int | None = None,
) -> DataFrame:
    """Fit on the training set and return one row of ``train_rows``, ``test_rows`` and test metrics.

    Rows must have no missing values. Pass the total row count as ``n_rows`` to avoid an extra scan.
    """
    n_rows = split.rows.count() if n_rows is None else n_rows
    if not n_rows:
        raise NotEnoughRowsError("There are no rows to fit a model on.")
    metrics_df = score(
        with_predictions(estimator.fit(split.train), split.test, target), scores=scores
    )
    return metrics_df.selectExpr(f"{number(n_rows)} - test_rows AS train_rows", "*")


def evaluate(
    estimator: Estimator,
    resampling: Resampling,
    target: str,
    scores: Scores = DEFAULT_SCORES,
) -> DataFrame:
    """Return one row of counts and metrics per fold or seed, as in :func:`evaluate_holdout`.

    The entire estimator is refitted per split, which prevents train/test leakage in a ``Pipeline``.
    """
    if isinstance(estimator, LinearRegression):
        return score_each(
            fit_per_split(estimator, resampling), estimator, resampling, scores
        )
    n_rows = resampling.rows.count()

    def evaluate_split(split: int) -> DataFrame:
        metrics_df = evaluate_holdout(
            estimator.copy(), resampling.split(split), target, scores, n_rows
        )
        return settled(
            metrics_df.selectExpr(f"{number(split)} AS {resampling.label}", "*")
        )

    actions = [partial(evaluate_split, split) for split in resampling.numbers]
    return reduce(
        DataFrame.unionByName, run_concurrently(resampling.rows.sparkSession, actions)
    )
