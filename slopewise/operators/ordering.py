"""Row numbers and running totals in sorted order, without sorting a whole group in one task."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from slopewise.execution import shuffle_partitions
from slopewise.functions.sql_text import quote_all

# A group known to be no larger than this is sorted by a single task.
ONE_TASK_ROWS = 250_000
MIN_RANGE_ROWS = 10_000
MAX_RANGES = 1 << 16
RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 20

_KEY = "_key"
_RANGE = "_range"
_IS_ROW = "_is_row"


class Running(NamedTuple):
    """Specification of a running aggregate: ``combine`` is ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[str], Column]
    value: Column


def with_running_totals(
    df: DataFrame,
    aggregates: Mapping[str, Running],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add columns that aggregate over all preceding rows in the group; null for the first row.

    ``order_by`` sorts ascending with nulls first and should have no ties. Rows are partitioned into
    ranges of similar size. Each range starts with an offset row holding the totals of all preceding
    ranges, so one window per range is sufficient. ``df`` is scanned several times.
    Pass ``max_group_rows`` when a bound is known, so small groups can skip range partitioning.
    """
    group_cols = quote_all(group_by)
    order_cols = quote_all(order_by)

    def aggregate_preceding(
        table: DataFrame, partition_cols: list[str], sort_cols: list[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return table.withColumns(
            {name: agg.combine(name).over(window) for name, agg in aggregates.items()}
        )

    values_df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    if max_group_rows is not None and max_group_rows <= ONE_TASK_ROWS:
        return aggregate_preceding(values_df, group_cols, order_cols)

    bucketed_df = _with_range_partition_id(values_df, [*group_cols, *order_cols])
    subtotals_df = bucketed_df.groupBy(*group_cols, _RANGE).agg(
        *(agg.combine(name).alias(name) for name, agg in aggregates.items())
    )
    offsets_df = aggregate_preceding(subtotals_df, group_cols, [_RANGE]).withColumn(
        _IS_ROW, F.lit(False)
    )
    combined_df = bucketed_df.withColumn(_IS_ROW, F.lit(True)).unionByName(
        offsets_df, allowMissingColumns=True
    )
    result_df = aggregate_preceding(
        combined_df, [*group_cols, _RANGE], [_IS_ROW, *order_cols]
    )
    return result_df.filter(_IS_ROW).drop(_RANGE, _IS_ROW)


def with_row_index(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add a 0-based row index within each group, ordered as in :func:`with_running_totals`."""
    running_count = {output_col: Running(F.sum, F.expr("1L"))}
    indexed_df = with_running_totals(
        df, running_count, order_by, group_by, max_group_rows
    )
    return indexed_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)))


def top_n_per_group(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    group_by: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    For a small limit, Spark applies a window group limit before the shuffle, whatever the group size.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= group_limit_threshold:
        window = Window.partitionBy(*quote_all(group_by)).orderBy(*quote_all(order_by))
        ranked_df = df.withColumn(output_col, F.row_number().over(window))
    else:
        ranked_df = with_row_index(df, output_col, order_by, group_by).withColumn(
            output_col, F.col(output_col) + 1
        )
    return ranked_df.filter(F.col(output_col) <= limit).withColumn(
        output_col, F.col(output_col).cast("bigint")
    )


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    key: Column,
    lower_bounds: list,
    key_type: DataType,
    depth: int,
    table: Column | None = None,
) -> DataFrame:
    """Add the index of the last of ``2 ** depth`` ascending ``lower_bounds`` at or below ``key``.

    ``lower_bounds`` holds JSON values and may concatenate several such lists, indexed by ``table``.
    Each binary search step is a separate projection, which keeps it in generated code.
    """
    df = df.withColumn(output_col, F.lit(0) if table is None else table)
    for level in range(depth):
        stride = 2 ** (depth - level)
        midpoints = F.from_json(
            F.lit(json.dumps(lower_bounds[stride // 2 :: stride])), ArrayType(key_type)
        )
        in_upper_half = F.when(midpoints[F.col(output_col)] <= key, 1).otherwise(0)
        df = df.withColumn(output_col, 2 * F.col(output_col) + in_upper_half)
    return df


def _with_range_partition_id(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add a range partition ID that is non-decreasing in the key, using sampled boundaries.

    The ID depends only on the row, so it is deterministic across task retries. The sample affects
    only how balanced the ranges are.
    """
    keyed_df = df.withColumn(_KEY, F.struct(*keys))
    n_rows = df.count()
    max_ranges = min(
        RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_RANGES
    )
    depth = math.ceil(math.log2(max(min(n_rows / MIN_RANGE_ROWS, max_ranges), 2)))
    fraction = min(1.0, SAMPLES_PER_RANGE * 2**depth / max(n_rows, 1))
    bounds_expr = f"transform(sequence(0L, {2**depth - 1}), i -> get(s, int(i * size(s) / {2**depth})))"
    sample_df = (
        keyed_df.select(_KEY)
        .sample(fraction, seed=0)
        .agg(F.sort_array(F.collect_list(_KEY)))
    )
    lower_bounds = json.loads(
        sample_df.toDF("s").selectExpr(f"to_json({bounds_expr})").first()[0]
    )
    return with_bucket_index(
        keyed_df,
        _RANGE,
        F.col(_KEY),
        lower_bounds,
        keyed_df.schema[_KEY].dataType,
        depth,
    ).drop(_KEY)
