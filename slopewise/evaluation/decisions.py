"""Select cases for manual review based on their predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopewise.execution import measure
from slopewise.functions.sql_text import number, inline_rows
from slopewise.operators.joins import join_lookup
from slopewise.operators.ordering import top_n_per_group

# Cases with a progression score above this threshold need review.
REVIEW_THRESHOLD = 200.0
# Cost of a false negative (missed case) relative to a false positive (unnecessary review).
MISS_COST = 4


def is_flagged(threshold: float = REVIEW_THRESHOLD) -> Column:
    """Return whether ``predicted`` strictly exceeds the threshold; null if ``predicted`` is null."""
    return F.expr(f"predicted > {number(threshold)}")


def select_within_budget(
    predictions: DataFrame,
    budgets: DataFrame,
    owner_col: str,
    key_col: str,
    per: Sequence[str],
) -> DataFrame:
    """Select each owner's top ``review_budget`` predictions per group (e.g. period or model).

    ``priority`` starts at 1. Ties are broken by ascending key, so the budget is never exceeded.
    """
    positive_budgets = measure(
        budgets.filter("review_budget > 0").select(owner_col, "review_budget")
    )
    (max_budget,) = positive_budgets.table.agg(F.max("review_budget")).first()
    candidates = join_lookup(predictions, positive_budgets, [owner_col], "inner")
    with_sort_key = candidates.withColumn("_order", -F.col("predicted"))
    ranked = top_n_per_group(
        with_sort_key,
        "priority",
        ["_order", key_col],
        [owner_col, *per],
        max_budget or 1,
    )
    return ranked.filter("priority <= review_budget").drop("_order", "review_budget")


def compute_threshold_costs(
    predictions: DataFrame,
    model_col: str,
    thresholds: Sequence[float],
    positive_threshold: float = REVIEW_THRESHOLD,
    miss_cost: int = MISS_COST,
) -> DataFrame:
    """Compute the confusion matrix and cost for each decision threshold in a single pass.

    ``is_cheapest`` marks the lowest-cost threshold per model. Ties go to the highest threshold.
    """
    counts_expr = inline_rows(
        {
            "threshold": threshold,
            "true_pos": f"count_if(is_positive AND predicted > {threshold})",
            "false_pos": f"count_if(NOT is_positive AND predicted > {threshold})",
            "positives": "count_if(is_positive)",
            "negatives": "count_if(NOT is_positive)",
        }
        for threshold in map(number, thresholds)
    )
    cost_window = Window.partitionBy(model_col).orderBy("cost", F.desc("threshold"))
    return (
        predictions.withColumn(
            "is_positive", F.expr(f"observed > {number(positive_threshold)}")
        )
        .groupBy(model_col)
        .agg(F.expr(counts_expr))
        .selectExpr(
            model_col,
            "threshold",
            "true_pos",
            "false_pos",
            "positives - true_pos AS false_neg",
            "negatives - false_pos AS true_neg",
            "try_divide(true_pos, positives) AS sensitivity",
            "try_divide(negatives - false_pos, negatives) AS specificity",
            f"false_pos + {number(miss_cost)} * (positives - true_pos) AS cost",
        )
        .withColumn("is_cheapest", F.row_number().over(cost_window) == 1)
    )
