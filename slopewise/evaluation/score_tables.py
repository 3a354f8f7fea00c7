"""Summary statistics for score tables with one row per fold, seed or model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopewise.functions.metrics import DEFAULT_SCORES
from slopewise.functions.sql_text import quote, inline_rows, text

HIGHER_IS_BETTER = ("r2",)

_STATISTICS = {
    "count": "double(count({}))",
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "min": "min({})",
    "25%": "percentile({}, 0.25)",
    "50%": "percentile({}, 0.5)",
    "75%": "percentile({}, 0.75)",
    "max": "max({})",
}


def to_long(
    scores: DataFrame,
    metrics: Sequence[str] | Mapping[str, str] = DEFAULT_SCORES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot score columns into ``metric, value`` rows. Pass a mapping to relabel the metrics."""
    labels = (
        metrics if isinstance(metrics, Mapping) else {name: name for name in metrics}
    )
    unpivot_expr = inline_rows(
        {"metric": text(label), "value": quote(name)} for name, label in labels.items()
    )
    return scores.selectExpr(unpivot_expr, *keep)


def summarise_scores(
    scores: DataFrame, metrics: Sequence[str] = DEFAULT_SCORES
) -> DataFrame:
    """Compute the unweighted mean, population stddev, min and max of each metric.

    A metric's statistics are null if any of its scores is null.
    """
    statistics = {"mean": "avg", "std": "stddev_pop", "min": "min", "max": "max"}
    agg_exprs = (
        F.expr(f"if(count(value) = count(*), {function}(value), NULL) AS {name}")
        for name, function in statistics.items()
    )
    return to_long(scores, metrics).groupBy("metric").agg(*agg_exprs).orderBy("metric")


def describe_scores(
    scores: DataFrame, metrics: Sequence[str] = DEFAULT_SCORES
) -> DataFrame:
    """Return count, mean, sample stddev, min, quartiles and max as rows, one column per metric."""
    summary_expr = inline_rows(
        {
            "statistic": text(label),
            **{name: template.format(quote(name)) for name in metrics},
        }
        for label, template in _STATISTICS.items()
    )
    return scores.selectExpr(summary_expr)


def compute_score_stability(
    scores: DataFrame, split_col: str, metrics: Sequence[str] = DEFAULT_SCORES
) -> DataFrame:
    """Compute each split's deviation from the metric mean and flag the worst split.

    Ties are broken by ascending ``split_col``.
    """
    long_df = to_long(scores, metrics, [split_col]).filter("value IS NOT NULL")
    metric_window = Window.partitionBy("metric")
    value = F.col("value")
    signed_score = F.when(F.col("metric").isin(*HIGHER_IS_BETTER), value).otherwise(
        -value
    )
    return long_df.select(
        "metric",
        split_col,
        value.alias("score"),
        F.avg(value).over(metric_window).alias("mean_score"),
        F.stddev_pop(value).over(metric_window).alias("std_score"),
        (value - F.avg(value).over(metric_window)).alias("deviation"),
        (
            F.row_number().over(metric_window.orderBy(signed_score, split_col)) == 1
        ).alias("is_worst"),
    )
