"""Data profiling: table shape, distributions, categorical columns and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from slopewise.execution import task_block_id
from slopewise.functions.numeric import finite, finite_columns
from slopewise.functions.sql_text import array, number, quote, inline_rows, struct, text
from slopewise.operators.levels import unpivot_levels
from slopewise.operators.ordering import with_row_index
from slopewise.operators.quantiles import compute_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# A KLL sketch of this size has a normalised rank error of about 0.35%.
SKETCH_SIZE = 800
LEVEL_SHARDS = 64


def shape(df: DataFrame) -> DataFrame:
    """Return one row per column, with the table's dimensions and the count of nulls and NaNs."""

    def is_missing(field: StructField) -> str:
        value = quote(field.name)
        can_be_nan = isinstance(field.dataType, (DoubleType, FloatType))
        return (
            f"{value} IS NULL OR isnan({value})" if can_be_nan else f"{value} IS NULL"
        )

    stats_expr = inline_rows(
        {
            "column_no": number(position),
            "column_name": text(field.name),
            "n_rows": "count(*)",
            "n_columns": number(len(df.schema)),
            "n_missing": f"count_if({is_missing(field)})",
        }
        for position, field in enumerate(df.schema, start=1)
    )
    return df.selectExpr(stats_expr)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of the finite values."""
    quartiles = compute_quantiles(df, columns, list(QUARTILES.values()))
    stats_expr = inline_rows(
        {
            "column_name": text(name),
            "n_values": f"count({quote(name)})",
            "mean": f"avg(double({quote(name)}))",
            "std": f"stddev_samp({quote(name)})",
            "min_value": f"double(min({quote(name)}))",
            **dict(zip(QUARTILES, map(number, quartiles[name]))),
            "max_value": f"double(max({quote(name)}))",
        }
        for name in columns
    )
    return df.select(finite_columns(columns)).selectExpr(stats_expr)


def describe_groups(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Describe each column per group, with quartiles from mergeable sketches of bounded size.

    Sketches are merged in two stages, so that no task receives one from every other task.
    """
    probabilities = array(map(number, QUARTILES.values()))

    def build_partial_stats(name: str) -> str:
        value = f"double({quote(name)})"
        agg_exprs = {
            func: f"{func}({value})" for func in ("count", "sum", "min", "max")
        }
        return struct(
            {**agg_exprs, "sketch": f"kll_sketch_agg_double({value}, {SKETCH_SIZE})"}
        )

    def build_final_stats(name: str) -> dict[str, str]:
        partial = quote(name)
        count = f"sum({partial}.count)"
        sketch = f"kll_merge_agg_double({partial}.sketch, {SKETCH_SIZE})"
        quartiles = f"kll_sketch_get_quantile_double(if({count} > 0, {sketch}, NULL), {probabilities})"
        return {
            "column_name": text(name),
            "n_values": count,
            "mean": f"try_divide(sum({partial}.sum), {count})",
            "min_value": f"min({partial}.min)",
            **{
                label: f"get({quartiles}, {index})"
                for index, label in enumerate(QUARTILES)
            },
            "max_value": f"max({partial}.max)",
        }

    return (
        df.filter(f"{quote(group_col)} IS NOT NULL")
        .select(
            quote(group_col), *finite_columns(columns), task_block_id().alias("_block")
        )
        .groupBy(quote(group_col), "_block")
        .agg(*(F.expr(build_partial_stats(name)).alias(name) for name in columns))
        .groupBy(quote(group_col))
        .agg(F.expr(inline_rows(map(build_final_stats, columns))))
        .filter("n_values > 0")
    )


def compute_group_means(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the mean and count of finite values for each level of a categorical column."""
    return (
        df.filter(f"string({quote(group_col)}) != ''")
        .groupBy(quote(group_col))
        .agg(
            F.avg(finite(value_col)).alias(f"mean_{value_col}"),
            F.count(finite(value_col)).alias("n_values"),
        )
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact value counts and approximate distinct counts (standard error near 0.6%).

    Levels are hashed into disjoint shards with a small HyperLogLog sketch each. The sum of their
    estimates is as accurate as one large sketch, which Spark would store as thousands of columns.
    """
    shard_counts_df = (
        unpivot_levels(df, columns)
        .groupBy("position", F.expr(f"pmod(hash(level), {LEVEL_SHARDS})"))
        .agg(
            F.count("*").alias("n_values"),
            F.approx_count_distinct("level").alias("n_levels"),
        )
    )
    stats_expr = inline_rows(
        {
            "column_name": text(name),
            "n_values": f"coalesce(sum(n_values) FILTER (WHERE position = {position}), 0)",
            "approx_levels": f"coalesce(sum(n_levels) FILTER (WHERE position = {position}), 0)",
        }
        for position, name in enumerate(columns)
    )
    return shard_counts_df.selectExpr(stats_expr)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are finite."""
    pairs = list(combinations(columns, 2))
    left_names, right_names = (array(map(text, names)) for names in zip(*pairs))
    pair_keys_df = df.sparkSession.range(len(pairs), numPartitions=1).selectExpr(
        "int(id) AS key"
    )
    values = [f"double({quote(name)})" for name in columns]
    pairs_expr = inline_rows(
        {"key": str(key), "x": x, "y": y}
        for key, (x, y) in enumerate(combinations(values, 2))
    )
    # Detect constant columns by min and max, as their merged co-moments may not be exactly 0.
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    correlations_df = (
        df.select(finite_columns(columns))
        .selectExpr(pairs_expr)
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("key")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"if({has_variance}, {pearson}, NULL) AS r"),
        )
    )
    return pair_keys_df.join(correlations_df, "key", "left").selectExpr(
        f"{left_names}[key] AS column_a",
        f"{right_names}[key] AS column_b",
        "coalesce(n_rows, 0) AS n_rows",
        "if(abs(r) > 1, sign(r), r) AS correlation",
    )


def rank_descending(
    df: DataFrame, value_col: str, key_col: str, output_col: str
) -> DataFrame:
    """Rank rows from 0 by descending value, with missing values last and ties broken by ``key_col``."""
    sort_key = F.expr(f"coalesce(-double({quote(value_col)}), double('inf'))")
    keyed_df = df.withColumn(value_col, finite(value_col)).withColumn(
        "_order", sort_key
    )
    return with_row_index(keyed_df, output_col, ["_order", key_col]).drop("_order")
