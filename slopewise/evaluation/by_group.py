"""Fit one linear model per group (e.g. site or month) from a single scan of the data."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.evaluation.scores import score_by_label, score_joined
from slopewise.execution import measure
from slopewise.functions.metrics import DEFAULT_SCORES, Scores
from slopewise.models import least_squares
from slopewise.models.linear import LinearRegression
from slopewise.operators.joins import join_lookup
from slopewise.operators.moment_aggregation import (
    merge_by_key,
    moments_by,
    compute_moments_by_key,
    unpack,
)
from slopewise.operators.moments import Moments, leave_one_out_moments

MIN_GROUPS_PER_BLOCK = 2048

_MODEL_COLUMNS = (
    "train_rows BIGINT, intercept DOUBLE, slopes ARRAY<DOUBLE>,"
    " mean_target DOUBLE, standardized_slopes ARRAY<DOUBLE>"
)


def fit_per_group(
    estimator: LinearRegression, df: DataFrame, group: str, min_rows: int = 1
) -> DataFrame:
    """Fit a separate model on each non-null group's complete rows and return one row per model.

    Only aggregated moments are shuffled and solved, so no task has to hold a whole group's rows.
    """
    alpha = estimator["alpha"]
    standardize = estimator["standardize"]

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _solve_models(
                batch["key"],
                (group_moments for _, group_moments in unpack(batch)),
                alpha,
                standardize,
            )

    moments = compute_moments_by_key(
        df.filter(F.col(group).isNotNull()), estimator.columns, group
    )
    eligible_groups = moments.filter(f"n_rows >= {min_rows:d}")
    return eligible_groups.mapInArrow(
        fit_partition, _model_schema(moments)
    ).withColumnRenamed("key", group)


def leave_one_group_out(
    estimator: LinearRegression,
    df: DataFrame,
    group: str,
    scores: Scores = DEFAULT_SCORES,
) -> DataFrame:
    """Score each non-null group with a model fitted on all other rows, using two scans in total.

    Groups are hashed into blocks. A group's training moments combine the other groups in its block
    with the totals of all other blocks, so each block only needs about sqrt(n_groups) moments.
    """
    moments = measure(compute_moments_by_key(df, estimator.columns, group))
    n_blocks = max(
        min(moments.n_rows // MIN_GROUPS_PER_BLOCK, math.isqrt(moments.n_rows)), 1
    )
    block_id = F.expr(f"pmod(xxhash64(key), {n_blocks})")
    other_block_moments = {0: Moments.empty()}
    if n_blocks > 1:
        block_totals = dict(
            unpack(merge_by_key(moments.table.withColumn("key", block_id)).toArrow())
        )
        other_block_moments = dict(
            zip(block_totals, leave_one_out_moments(list(block_totals.values())))
        )
    alpha = estimator["alpha"]
    standardize = estimator["standardize"]

    def fit_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        other_group_moments = leave_one_out_moments(
            [group_moments for _, group_moments in unpack(block)]
        )
        train_moments = (
            other_block_moments[key[0].as_py()] + rest for rest in other_group_moments
        )
        return pa.table(
            _solve_models(
                block["key"].combine_chunks(), train_moments, alpha, standardize
            )
        )

    eligible_groups = moments.table.filter(F.lit(moments.n_rows > 1)).withColumn(
        "block", block_id
    )
    models = eligible_groups.groupBy("block").applyInArrow(
        fit_block, _model_schema(moments.table)
    )
    model_lookup = measure(
        models.select(F.col("key").alias(group), "train_rows", "intercept", "slopes")
    )
    joined = join_lookup(df, model_lookup, [group], "inner")
    return score_joined(joined, [group, "train_rows"], estimator, scores)


def backtest(
    estimator: LinearRegression,
    df: DataFrame,
    period_col: str,
    min_train_rows: int,
    scores: Scores = DEFAULT_SCORES,
) -> DataFrame:
    """Score each period with a model fitted on all earlier periods, using two scans in total.

    ``period_col`` is a date column (e.g. month), so the date range bounds the number of models.
    """
    dated_df = df.filter(F.col(period_col).isNotNull())
    models, cumulative_moments = {}, Moments.empty()
    moments_by_period = moments_by(dated_df, estimator.columns, period_col)
    for period_start in sorted(moments_by_period):
        if cumulative_moments.count >= max(min_train_rows, 1):
            models[(period_start,)] = estimator.fit_moments(cumulative_moments)
        cumulative_moments += moments_by_period[period_start]
    return score_by_label(dated_df, models, f"{period_col} DATE", estimator, scores)


def _model_schema(moments: DataFrame) -> str:
    return f"key {moments.schema['key'].dataType.simpleString()}, {_MODEL_COLUMNS}"


def _solve_models(
    keys: pa.Array, train_moments: Iterable[Moments], alpha: float, standardize: bool
) -> pa.RecordBatch:
    models = []
    for moments in train_moments:
        slopes = least_squares.solve_slopes(moments, alpha, standardize)
        models.append(
            {
                "train_rows": moments.count,
                "intercept": least_squares.intercept(moments, slopes),
                "slopes": slopes,
                "mean_target": moments.mean[-1],
                "standardized_slopes": slopes * moments.std[:-1],
            }
        )
    return pa.RecordBatch.from_pylist(models).add_column(0, "key", keys)
