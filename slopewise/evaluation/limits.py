"""Checks for train/test leakage and extrapolation, which make test scores less reliable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.numeric import finite_columns
from slopewise.functions.sql_text import number, quote, quote_all, inline_rows, text
from slopewise.operators.splits import Split


def count_train_test_overlap(split: Split, columns: Sequence[str]) -> DataFrame:
    """Count test rows that match a training row on all ``columns``, returning one summary row.

    Train and test rows are counted in one aggregation, so frequent keys cause no join fan-out.
    Nulls never match.
    """
    keys = quote_all(columns)
    key_counts = split.rows.groupBy(keys).agg(
        F.count_if(split.is_test).alias("_tested"), F.count("*").alias("_rows")
    )
    is_in_train = " AND ".join(
        ["_rows > _tested", *(f"{key} IS NOT NULL" for key in keys)]
    )
    totals = key_counts.selectExpr(
        "coalesce(sum(_tested), 0) AS test_rows",
        f"coalesce(sum(_tested) FILTER (WHERE {is_in_train}), 0) AS leaked_rows",
    )
    return totals.withColumn("leaked_share", F.try_divide("leaked_rows", "test_rows"))


def count_outside_training_range(
    train_df: DataFrame, cases_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count the cases outside each feature's training range, where a model must extrapolate."""
    train_bounds = train_df.select(finite_columns(features)).selectExpr(
        *(
            f"array(double(min({column})), double(max({column})))"
            for column in quote_all(features)
        )
    )
    summary_expr = inline_rows(
        {
            "feature": text(name),
            "train_min": number(low),
            "train_max": number(high),
            "n_values": f"count({quote(name)})",
            "n_below": f"count_if({quote(name)} < {number(low)})",
            "n_above": f"count_if({quote(name)} > {number(high)})",
        }
        for name, (low, high) in zip(features, train_bounds.first())
    )
    return cases_df.select(finite_columns(features)).selectExpr(summary_expr)
