"""Pairwise model comparison on the cases scored by both models."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.arrow import coalesce_batches

_TOTAL_COLUMN_TYPES = {
    "n_cases": "BIGINT",
    "error_a": "DOUBLE",
    "error_b": "DOUBLE",
    "wins_a": "BIGINT",
    "wins_b": "BIGINT",
}


def compare_models_pairwise(
    predictions: DataFrame, model_col: str, key_col: str, group_col: str
) -> DataFrame:
    """Compute shared case count, MAE and wins (excluding ties) per model pair and non-null group.

    A self-join would produce a row per model pair for every case. Instead, each case is collected
    into one row with an entry per model, and tasks emit only partial aggregates per group.
    """
    model_error = F.struct(
        F.col(model_col).alias("name"), F.expr("abs(observed - predicted) AS error")
    )
    cases = (
        predictions.filter(F.col(group_col).isNotNull())
        .groupBy(key_col, group_col)
        .agg(F.sort_array(F.collect_list(model_error)).alias("entries"))
        .filter("size(entries) > 1")
        .select(group_col, "entries.name", "entries.error")
    )
    output_types = {
        "model_a": "STRING",
        "model_b": "STRING",
        group_col: cases.schema[group_col].dataType.simpleString(),
        **_TOTAL_COLUMN_TYPES,
    }
    return (
        cases.mapInArrow(
            _aggregate_pairwise_errors,
            ", ".join(f"{name} {dtype}" for name, dtype in output_types.items()),
        )
        .groupBy("model_a", "model_b", group_col)
        .agg(
            F.sum("n_cases").alias("n_cases"),
            (F.sum("error_a") / F.sum("n_cases")).alias("mae_a"),
            (F.sum("error_b") / F.sum("n_cases")).alias("mae_b"),
            F.sum("wins_a").alias("wins_a"),
            F.sum("wins_b").alias("wins_b"),
        )
    )


def _aggregate_pairwise_errors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pair each case's entries at increasing offsets and yield partial sums of errors and wins."""
    for batch in coalesce_batches(batches):
        groups, model_lists, errors = batch.columns
        case_indices = errors.value_parent_indices().to_numpy()
        errors = errors.flatten().to_numpy()
        model_names = model_lists.flatten()
        for offset in count(1):
            idx_a = np.flatnonzero(case_indices[:-offset] == case_indices[offset:])
            if not len(idx_a):
                break
            idx_b = idx_a + offset
            keys = {
                "model_a": model_names.take(idx_a),
                "model_b": model_names.take(idx_b),
                batch.column_names[0]: groups.take(case_indices[idx_a]),
            }
            wins = (errors[idx_a] < errors[idx_b]).astype(int), (
                errors[idx_b] < errors[idx_a]
            ).astype(int)
            values = dict(
                zip(
                    _TOTAL_COLUMN_TYPES,
                    (np.ones_like(idx_a), errors[idx_a], errors[idx_b], *wins),
                )
            )
            grouped = pa.table(keys | values).group_by(list(keys), use_threads=False)
            totals = grouped.aggregate([(name, "sum") for name in values])
            yield from totals.rename_columns([*keys, *values]).to_batches()
