"""Streaming jobs. Each processes all available input and returns its current output table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slopewise.evaluation.decisions import REVIEW_THRESHOLD, is_flagged
from slopewise.execution import create_local_table
from slopewise.features.scaling import StandardScaler
from slopewise.ml_stage import is_saved, load_model, save_model
from slopewise.models.linear import LinearModel, LinearRegression
from slopewise.operators.outcomes import REPORT_PRECEDENCE, current_outcomes
from slopewise.plans.inputs import load_patient_study
from slopewise.sources.keyed_table import KeyedTable
from slopewise.sources.tables import FEATURES, TARGET, read_stream, read_table
from slopewise.sources.workspace import Workspace
from slopewise.streaming import monitors
from slopewise.streaming.copies import deduplicate_stream
from slopewise.streaming.refresh import ModelRefresher
from slopewise.streaming.running import run_available_now


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming requests with the saved baseline model, writing one row per request.

    If the output directory has no model, one is trained first and reused across restarts.
    """
    workspace = Workspace(spark, output_dir)
    model_path = workspace.model("baseline")
    output_path = workspace.data("scored_requests")
    if not is_saved(spark, model_path):
        save_model(load_patient_study(spark, data_dir).fit_linear(), model_path)
    model = load_model(spark, LinearModel, model_path)

    scored = model.transform(read_stream(spark, data_dir, "score_requests"))
    predictions = scored.select("request_id", "requested_at", "predicted")
    flagged = deduplicate_stream(predictions, ["request_id"]).withColumn(
        "is_flagged", is_flagged()
    )
    writer = flagged.writeStream.format("parquet").option("path", output_path)
    run_available_now(spark, writer, workspace.progress("scored_requests"))
    return spark.read.schema(flagged.schema).parquet(output_path)


def stream_outcome_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest outcome per request from out-of-order reports and corrections.

    The target table resolves conflicts by report precedence, so the query is stateless.
    """
    workspace = Workspace(spark, output_dir)
    reports = read_stream(spark, data_dir, "outcomes")
    table = KeyedTable(
        spark,
        workspace.data("current_outcomes"),
        reports.schema,
        ["request_id"],
        REPORT_PRECEDENCE,
    )
    writer = reports.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.upsert(current_outcomes(batch_df), batch_id)
    )
    run_available_now(spark, writer, workspace.progress("current_outcomes"))
    return table.read()


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily error metrics per model from predictions and late-arriving outcomes."""
    workspace = Workspace(spark, output_dir)
    updates = monitors.stream_updated_pairs(
        read_stream(spark, data_dir, "prediction_log"),
        read_stream(spark, data_dir, "outcomes"),
    )
    cell_metrics = monitors.cell_errors(updates)
    cell_keys = ["cell", "model_name"]
    daily_metrics = monitors.daily_errors(cell_metrics)
    day_keys = ["scored_day", "model_name"]
    pair_table = KeyedTable(
        spark,
        workspace.data("current_pairs"),
        updates.schema,
        [*cell_keys, "request_id"],
        partition=monitors.CELL_WEEK,
    )
    cell_table = KeyedTable(
        spark, workspace.data("cell_errors"), cell_metrics.schema, cell_keys
    )
    daily_table = KeyedTable(
        spark, workspace.data("daily_errors"), daily_metrics.schema, day_keys
    )
    writer = updates.writeStream.outputMode("update")
    updater = monitors.make_daily_error_updater(pair_table, cell_table, daily_table)
    run_available_now(
        spark, writer.foreachBatch(updater), workspace.progress("daily_errors")
    )
    return daily_table.read()


def stream_feature_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor requests weekly for missing values and mean drift from the training data.

    Only counts and means are stored, so every week is compared with the current patient records.
    """
    records = read_table(spark, data_dir, "patient_records", *FEATURES)
    baseline = StandardScaler(inputCols=list(FEATURES)).fit(records)
    means = monitors.compute_weekly_means(
        read_stream(spark, data_dir, "score_requests"), FEATURES
    )
    keys = ["week_start", "feature"]
    weekly_stats = _upsert_aggregates(
        means, keys, Workspace(spark, output_dir), "weekly_drift"
    )
    return monitors.with_mean_shift(weekly_stats, baseline)


def stream_review_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the cases each model would flag for review over sliding seven-day windows."""
    counts = monitors.review_load(
        read_stream(spark, data_dir, "prediction_log"), REVIEW_THRESHOLD
    )
    keys = ["window_start", "model_name"]
    return _upsert_aggregates(counts, keys, Workspace(spark, output_dir), "review_load")


def stream_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the linear model on all records after each micro-batch and return its coefficients."""
    workspace = Workspace(spark, output_dir)
    estimator = LinearRegression(inputCols=list(FEATURES), labelCol=TARGET)
    refresher = ModelRefresher(spark, workspace.model("refreshed"), estimator)
    writer = read_stream(spark, data_dir, "patient_records").writeStream.foreachBatch(
        refresher.learn
    )
    run_available_now(spark, writer, workspace.progress("refreshed_model"))

    rows = []
    if (model := refresher.latest()) is not None:
        terms = [
            ("intercept", model["intercept"]),
            *zip(model["inputCols"], model["slopes"]),
        ]
        rows = [(term, coefficient, model["trainRows"]) for term, coefficient in terms]
    return create_local_table(
        spark, rows, "term STRING, coefficient DOUBLE, n_rows BIGINT"
    )


def _upsert_aggregates(
    agg_df: DataFrame, keys: Sequence[str], workspace: Workspace, name: str
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a workspace table."""
    table = KeyedTable(workspace.spark, workspace.data(name), agg_df.schema, keys)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    run_available_now(workspace.spark, writer, workspace.progress(name))
    return table.read()
