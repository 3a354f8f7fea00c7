"""Feature drift detection between recent data and the training baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.execution import checkpoint, measure
from slopewise.functions.numeric import is_finite
from slopewise.functions.sql_text import array, quote, text
from slopewise.operators.joins import join_lookup
from slopewise.operators.ordering import Running, with_running_totals


def compute_ks_distances(
    baseline_df: DataFrame,
    recent_df: DataFrame,
    period_col: str,
    features: Sequence[str],
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the baseline per period and feature.

    The difference between the empirical CDFs peaks at, or just below, a value in the period. So
    rows are first counted by value, and cumulative baseline counts are computed once for all periods.
    """
    values = array(f"double({quote(name)})" for name in features)
    combined_df = recent_df.filter(f"{period_col} IS NOT NULL").unionByName(
        baseline_df, allowMissingColumns=True
    )
    counts = measure(
        combined_df.selectExpr(period_col, f"posexplode({values}) AS (feature, value)")
        .filter(is_finite("value"))
        .groupBy("feature", period_col, "value")
        .agg(F.count("*").alias("n"))
    )
    is_baseline = F.col(period_col).isNull()

    # Null periods sort first, so the baseline row for a value precedes every period's row.
    baseline_running_totals = {
        "base_through": Running(F.sum, F.when(is_baseline, F.col("n"))),
        "base_last": Running(F.max, F.when(is_baseline, F.struct("value", "n"))),
    }
    with_baseline_df = with_running_totals(
        counts.table,
        baseline_running_totals,
        ["value", period_col],
        ["feature"],
        counts.n_rows,
    )
    cumulative_df = with_running_totals(
        checkpoint(with_baseline_df.filter(~is_baseline)),
        {"below": Running(F.sum, F.col("n"))},
        ["value"],
        ["feature", period_col],
        counts.n_rows,
    ).fillna(0, ["below", "base_through"])

    totals_df = counts.table.groupBy("feature", period_col).agg(
        F.sum("n").alias("n_values"), F.expr("sum(n * value) / sum(n) AS mean")
    )
    baseline_totals_df = (
        totals_df.filter(is_baseline)
        .drop(period_col)
        .toDF("feature", "n_base", "base_mean")
    )
    totals_lookup = measure(
        totals_df.filter(~is_baseline).join(baseline_totals_df, "feature")
    )
    baseline_count_below = (
        "(base_through - if(base_last.value = value, base_last.n, 0))"
    )
    cdf_diff = (
        f"greatest(abs(below / n_values - {baseline_count_below} / n_base),"
        " abs((below + n) / n_values - base_through / n_base))"
    )
    return (
        join_lookup(cumulative_df, totals_lookup, ["feature", period_col], "inner")
        .groupBy(period_col, "feature", "n_values", "mean", "base_mean")
        .agg(F.expr(f"max({cdf_diff}) AS max_gap"))
        .withColumn("feature", F.expr(f"{array(map(text, features))}[feature]"))
    )
