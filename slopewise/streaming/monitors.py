"""Streaming aggregations whose updated rows are upserted into keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopewise.evaluation.decisions import is_flagged
from slopewise.execution import cached
from slopewise.features.scaling import StandardScalerModel
from slopewise.functions.metrics import score_columns
from slopewise.functions.numeric import finite_columns, is_finite
from slopewise.functions.periods import week_start
from slopewise.functions.sql_text import array, number, quote, inline_rows, text
from slopewise.operators.outcomes import latest_report
from slopewise.sources.keyed_table import KeyedTable
from slopewise.streaming.copies import deduplicate_stream

# A cell is one request_id hash bucket of a day's prediction-outcome pairs, partitioned by week.
CELLS_PER_DAY = 64
CELL_WEEK = f"cell DIV {7 * CELLS_PER_DAY}"
# Above this many updated cells, skip the IN filter and recompute their entire weekly partitions.
MAX_LISTED_CELLS = 4096


def compute_weekly_means(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the finite value count, missing value count and mean per week and feature."""
    stats_sql = inline_rows(
        {
            "feature": text(name),
            "n_values": f"count({quote(name)})",
            "n_missing": f"count(*) - count({quote(name)})",
            "week_mean": f"avg({quote(name)})",
        }
        for name in features
    )
    weekly = requests.select(
        "request_id",
        week_start("requested_at").alias("week_start"),
        *finite_columns(features),
    )
    return (
        deduplicate_stream(weekly, ["request_id"])
        .groupBy("week_start")
        .agg(F.expr(stats_sql))
    )


def with_mean_shift(
    weekly_stats: DataFrame, baseline: StandardScalerModel
) -> DataFrame:
    """Add each mean's z-score against ``baseline`` to :func:`compute_weekly_means` output."""
    idx = f"int(array_position({array(map(text, baseline['inputCols']))}, feature)) - 1"
    mean, std = (
        f"get({array(map(number, baseline[name]))}, {idx})"
        for name in ("means", "stds")
    )
    return weekly_stats.withColumn(
        "shift", F.expr(f"try_divide(week_mean - {mean}, {std})")
    )


def review_load(
    prediction_log: DataFrame, threshold: float, window_days: int = 7
) -> DataFrame:
    """Count scored and flagged cases per model over windows that slide by one day."""
    scored = prediction_log.filter(is_finite("predicted")).select(
        "request_id",
        "model_name",
        "scored_at",
        is_flagged(threshold).alias("is_flagged"),
    )
    return (
        deduplicate_stream(scored, ["request_id", "model_name"])
        .groupBy("model_name", F.window("scored_at", f"{window_days:d} days", "1 day"))
        .agg(
            F.count("*").alias("n_scored"), F.count_if("is_flagged").alias("n_flagged")
        )
        .selectExpr(
            "model_name",
            "to_date(window.start) AS window_start",
            "n_scored",
            "n_flagged",
            "n_flagged / n_scored AS flagged_share",
        )
    )


def stream_updated_pairs(prediction_log: DataFrame, reports: DataFrame) -> DataFrame:
    """Emit the current prediction-outcome pairs for each request in a micro-batch (update mode).

    A stream-stream join cannot retract a pair when its outcome is corrected, so both streams are
    unioned into one aggregation. Its state per request is one report and one prediction per model.
    """
    entry = F.struct(
        F.to_date("scored_at").alias("scored_day"), "model_name", "predicted"
    )
    scored = prediction_log.filter(is_finite("predicted")).select(
        "request_id", entry.alias("entry")
    )
    bucket = F.pmod(F.xxhash64("request_id"), CELLS_PER_DAY)
    return (
        scored.unionByName(
            reports.filter(is_finite("observed")), allowMissingColumns=True
        )
        .groupBy("request_id")
        .agg(latest_report().alias("report"), F.collect_set("entry").alias("entries"))
        .selectExpr("request_id", "report.observed", "inline(entries)")
        .filter("observed IS NOT NULL")
        .withColumn("cell", F.unix_date("scored_day") * CELLS_PER_DAY + bucket)
    )


def cell_errors(pairs: DataFrame) -> DataFrame:
    """Compute the partial aggregates per cell and model that :func:`daily_errors` merges."""
    return pairs.groupBy("cell", "model_name", "scored_day").agg(
        F.count("*").alias("n_pairs"),
        F.avg("observed").alias("mean_observed"),
        F.avg("predicted").alias("mean_predicted"),
        F.var_pop("observed").alias("variance"),
        F.min("observed").alias("lowest"),
        F.max("observed").alias("highest"),
        *score_columns(["mae", "mse"]),
    )


def daily_errors(cell_metrics: DataFrame) -> DataFrame:
    day_keys = ["model_name", "scored_day"]
    window = Window.partitionBy(*day_keys)
    daily_mean = F.expr("sum(n_pairs * mean_observed)").over(window) / F.sum(
        "n_pairs"
    ).over(window)
    r2_sql = """
        CASE WHEN sum(n_pairs) < 2 THEN NULL
             WHEN min(lowest) = max(highest) THEN if(max(mse) = 0, 1D, 0D)
             ELSE 1 - try_divide(sum(n_pairs * mse), sum(n_pairs * (variance + apart * apart)))
        END"""
    weighted_means = (
        F.expr(f"sum(n_pairs * {name}) / sum(n_pairs) AS {name}")
        for name in ("mean_observed", "mean_predicted", "mae")
    )
    centred = cell_metrics.withColumn("apart", F.col("mean_observed") - daily_mean)
    return centred.groupBy(day_keys).agg(
        F.sum("n_pairs").alias("n_pairs"), *weighted_means, F.expr(f"{r2_sql} AS r2")
    )


def make_daily_error_updater(
    pairs: KeyedTable, cell_table: KeyedTable, daily_table: KeyedTable
) -> Callable[[DataFrame, int], None]:
    """Build a ``foreachBatch`` function that upserts pairs and updates cell and daily metrics.

    The function consumes :func:`stream_updated_pairs`. Affected cells are recomputed from their
    pairs, because subtracting superseded outcomes from running sums would lose precision.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Stateful micro-batches run without AQE, so the table's rebalance has no effect and
            # every task would write a file per weekly partition. Range partitioning on the full
            # key colocates each week's pairs while still splitting a skewed day evenly.
            updated_weeks = pairs.upsert(
                batch_df.repartitionByRange(*pairs.keys), batch_id
            )
            cells = (
                batch_df.select("cell")
                .distinct()
                .orderBy("cell")
                .take(MAX_LISTED_CELLS + 1)
            )
        if not updated_weeks:
            return
        affected = pairs.read(updated_weeks)
        if len(cells) <= MAX_LISTED_CELLS:
            affected = affected.filter(
                f"cell IN ({', '.join(number(row.cell) for row in cells)})"
            )
        cell_table.upsert(cell_errors(affected), batch_id)
        daily_table.upsert(
            daily_errors(
                cell_table.read().filter(F.expr(CELL_WEEK).isin(updated_weeks))
            ),
            batch_id,
        )

    return process_batch
