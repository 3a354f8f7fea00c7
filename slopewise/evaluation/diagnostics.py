"""Residual diagnostics and error analysis.

Plotting every row does not scale, so these operators return aggregates or samples to plot instead.
Inputs must have ``observed`` and ``predicted`` columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopewise.evaluation.scores import score
from slopewise.execution import create_local_table, measure
from slopewise.functions.numeric import equal_width_bin
from slopewise.functions.sql_text import array, number
from slopewise.operators.joins import join_lookup
from slopewise.operators.moment_aggregation import moments_by
from slopewise.operators.moments import leave_one_out_moments, merge_moments
from slopewise.operators.ordering import top_n_per_group
from slopewise.operators.quantiles import compute_quantiles
from slopewise.operators.splits import SEED, Folds

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def prediction_grid(
    predictions: DataFrame, model: str | None, n_bins: int = 20
) -> DataFrame:
    """Compute count and MAE per cell of an observed-vs-predicted grid with a shared axis range.

    Scans ``predictions`` twice. If ``model`` is None, all rows are treated as one model's output.
    """
    axes = ["observed", "predicted"]
    group_cols = [model] if model else []
    with_bounds = _with_range(predictions, model, axes)
    bins = {f"{axis}_bin": equal_width_bin(axis, "lo", "hi", n_bins) for axis in axes}
    cells = score(
        with_bounds.withColumns(bins),
        [*group_cols, *bins, "lo", "hi"],
        ["mae"],
        "n_pairs",
    )
    return cells.select(*group_cols, *bins, "n_pairs", "mae", "lo", "hi")


def residual_bands(
    predictions: DataFrame, model: str | None, n_bands: int = 10
) -> DataFrame:
    """Compute residual bias, spread and MAE in equal-width bins of the predicted value.

    Scans ``predictions`` twice. If ``model`` is None, all rows are treated as one model's output.
    """
    with_bounds = _with_range(predictions, model, ["predicted"])
    binned = with_bounds.withColumn(
        "band", equal_width_bin("predicted", "lo", "hi", n_bands)
    )
    group_cols = [model, "band"] if model else ["band"]
    return score(binned, group_cols, ["bias", "spread", "mae"], "n_pairs")


def _with_range(
    predictions: DataFrame, model: str | None, columns: Sequence[str]
) -> DataFrame:
    """Add ``lo`` and ``hi``, each model's minimum and maximum across all ``columns``."""
    mins = F.array(*map(F.min, columns))
    maxes = F.array(*map(F.max, columns))
    bounds = F.array_min(mins).alias("lo"), F.array_max(maxes).alias("hi")
    if model:
        return join_lookup(
            predictions,
            measure(predictions.groupBy(model).agg(*bounds)),
            [model],
            "inner",
        )
    low, high = predictions.agg(*bounds).first()
    return predictions.selectExpr("*", f"{number(low)} AS lo", f"{number(high)} AS hi")


def compute_segment_errors(
    predictions: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute errors by dimension and segment in one aggregation. Null segments become 'unknown'."""
    segment_structs = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.coalesce(segment.cast("string"), F.lit("unknown")).alias("segment"),
        )
        for name, segment in dimensions.items()
    ]
    exploded = predictions.select(
        F.inline(F.array(*segment_structs)), "observed", "predicted"
    )
    return score(
        exploded, ["dimension", "segment"], ["mae", "bias", "worst_error"], "n_rows"
    )


def compute_error_quantiles(
    predictions: DataFrame, model: str, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of each model's absolute errors."""
    abs_error = "abs(observed - predicted)"
    probabilities = array(map(number, ERROR_QUANTILES.values()))
    quantiles_expr = (
        f"percentile_approx({abs_error}, {probabilities}, {round(1 / rank_error)})"
    )
    quantile_cols = [
        F.expr(f"{quantiles_expr}[{i}] AS {name}")
        for i, name in enumerate(ERROR_QUANTILES)
    ]
    return score(predictions, [model], [*quantile_cols, "worst_error"], "n_pairs")


def sample_pairs(
    predictions: DataFrame, model: str, key_col: str, size: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample each model's rows by lowest key hash, numbering the sample in key order."""
    hashed = predictions.withColumn("_draw", F.xxhash64(F.lit(seed), model, key_col))
    sample_no = F.row_number().over(Window.partitionBy(model).orderBy(key_col))
    return top_n_per_group(hashed, "_place", ["_draw", key_col], [model], size).select(
        model,
        sample_no.cast("bigint").alias("sample_no"),
        key_col,
        "observed",
        "predicted",
        F.expr("observed - predicted AS residual"),
    )


def with_prediction_intervals(
    predictions: DataFrame,
    calibration_df: DataFrame,
    quantile_levels: tuple[float, float],
) -> DataFrame:
    """Add prediction intervals based on two exact quantiles of the calibration residuals."""
    residuals = calibration_df.selectExpr("observed - predicted AS residual")
    lower, upper = compute_quantiles(residuals, ["residual"], quantile_levels)[
        "residual"
    ]
    with_bounds = predictions.selectExpr(
        "*",
        f"predicted + {number(lower)} AS lower_bound",
        f"predicted + {number(upper)} AS upper_bound",
    )
    return with_bounds.withColumn(
        "is_covered", F.expr("observed BETWEEN lower_bound AND upper_bound")
    )


def compute_fold_mean_shifts(folds: Folds, columns: Sequence[str]) -> DataFrame:
    """Compare each fold's column means with the other folds', in overall standard deviations."""
    moments_by_fold = moments_by(folds.rows, columns, folds.label)
    stds = merge_moments(moments_by_fold.values()).std
    rows = [
        (
            fold,
            name,
            fold_moments.count,
            mean,
            rest_mean,
            (mean - rest_mean) / std if std else None,
        )
        for (fold, fold_moments), rest in zip(
            moments_by_fold.items(),
            leave_one_out_moments(list(moments_by_fold.values())),
        )
        for name, mean, rest_mean, std in zip(
            columns, fold_moments.mean, rest.mean, stds
        )
    ]
    return create_local_table(
        folds.rows.sparkSession,
        rows,
        "fold BIGINT, column_name STRING, n_rows BIGINT, fold_mean DOUBLE, rest_mean DOUBLE,"
        " shift DOUBLE",
    )
