"""Streaming results are independent of arrival order, batch boundaries, restarts and replays."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from slopewise.sources.keyed_table import KeyedTable
from slopewise.sources.tables import STREAM_SCHEMAS
from slopewise.streaming import jobs, jobs_sql, monitors
from slopewise.streaming.refresh import ModelRefresher
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    load,
    write_table,
)

SOURCES_BY_JOB = {
    "stream_scoring": ["score_requests"],
    "stream_outcome_upsert": ["outcomes"],
    "stream_error_monitor": ["prediction_log", "outcomes"],
    "stream_feature_drift": ["score_requests"],
    "stream_review_load": ["prediction_log"],
    "stream_model_refresh": ["patient_records"],
}


def write_micro_batch(tables, input_dir, sources, batch_index: int) -> None:
    """Append a third of each source's rows as a new file. The rows are already in random order."""
    for source in sources:
        table = load(tables, source)
        write_table(
            input_dir / f"{source}.parquet",
            f"part{batch_index}",
            table.take(list(range(batch_index, len(table), 3))),
        )


def crash_after_call(method):
    def wrapper(*args):
        method(*args)
        raise RuntimeError("made-up failure between a batch's write and its commit")

    return wrapper


@pytest.mark.parametrize("name", SOURCES_BY_JOB)
def test_incremental_runs_match_batch_result_after_crash(
    spark, tables, tmp_path, monkeypatch, name
):
    input_dir = tmp_path / "inbox"
    job = getattr(jobs, name)
    if "patient_records" not in SOURCES_BY_JOB[name]:
        write_table(input_dir, "patient_records", load(tables, "patient_records"))

    def run_micro_batch(batch_index: int):
        write_micro_batch(tables, input_dir, SOURCES_BY_JOB[name], batch_index)
        return job(spark, str(input_dir), str(tmp_path / "out"))

    run_micro_batch(0)
    if name == "stream_scoring":
        run_micro_batch(1)
        # Delete the commit log entry so Spark treats the batch as interrupted and replays it.
        for commit_file in (tmp_path / "out/progress/scored_requests/commits").glob(
            "*1*"
        ):
            commit_file.unlink()
    else:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "upsert", crash_after_call(KeyedTable.upsert))
            patch.setattr(
                ModelRefresher, "learn", crash_after_call(ModelRefresher.learn)
            )
            run_micro_batch(1)
    assert_matches_sql(run_micro_batch(2), input_dir, getattr(jobs_sql, name.upper()))


@pytest.mark.parametrize("name", ["stream_model_refresh", "stream_error_monitor"])
def test_empty_sources_produce_empty_output(spark, tables, tmp_path, name):
    for source in SOURCES_BY_JOB[name]:
        write_table(tmp_path, source, load(tables, source).slice(0, 0))
    assert getattr(jobs, name)(spark, str(tmp_path)).count() == 0


def test_feature_drift_uses_current_baseline_after_restart(spark, tables, tmp_path):
    for batch_index in range(2):
        write_micro_batch(
            tables,
            tmp_path / "inbox",
            ["patient_records", "score_requests"][: 2 - batch_index],
            batch_index,
        )
        drift_df = jobs.stream_feature_drift(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )
    assert_matches_sql(drift_df, tmp_path / "inbox", jobs_sql.STREAM_FEATURE_DRIFT)


def test_outcome_correction_recomputes_only_affected_cells(
    spark, tables, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    recomputations = []
    for source in SOURCES_BY_JOB["stream_error_monitor"]:
        write_table(input_dir / f"{source}.parquet", "all", load(tables, source))
    (n_pairs,) = (
        jobs.stream_error_monitor(spark, str(input_dir), output_dir)
        .groupBy()
        .sum("n_pairs")
        .first()
    )

    def spy_cell_errors(pairs_df, original=monitors.cell_errors):
        if not pairs_df.isStreaming:
            recomputations.append(
                (
                    pairs_df.count(),
                    {Path(file).parent.name for file in pairs_df.inputFiles()},
                )
            )
        return original(pairs_df)

    monkeypatch.setattr(monitors, "cell_errors", spy_cell_errors)
    request_id = load(tables, "prediction_log")["request_id"][0].as_py()
    correction = make_arrow_table(
        [(request_id, datetime(2030, 1, 1), 1.5)], STREAM_SCHEMAS["outcomes"]
    )
    write_table(input_dir / "outcomes.parquet", "correction", correction)
    corrected_df = jobs.stream_error_monitor(spark, str(input_dir), output_dir)
    assert_matches_sql(corrected_df, input_dir, jobs_sql.STREAM_ERROR_MONITOR)
    ((n_recomputed, week_partitions),) = recomputations
    assert n_recomputed < n_pairs / 50 and len(week_partitions) == 1


def test_pairs_table_limits_file_count_and_splits_skewed_day(spark, tmp_path):
    start = datetime(2024, 1, 4)
    n_requests = 4000
    input_dir = tmp_path / "inbox"
    # 20 weeks of synthetic data with duplicates and nulls; half the requests fall on the first day.
    predictions = [
        (
            n,
            "model",
            None,
            start + timedelta(n % 2 * (n % 140)),
            n / 7 if n % 97 else None,
        )
        for n in range(n_requests)
    ]
    outcomes = [(n, start, n % 300 / 3 if n % 89 else None) for n in range(n_requests)]
    for source, rows in (("prediction_log", predictions), ("outcomes", outcomes)):
        write_table(
            input_dir,
            source,
            make_arrow_table(rows + rows[::5], STREAM_SCHEMAS[source]),
        )
    errors_df = jobs.stream_error_monitor(spark, str(input_dir), str(tmp_path / "out"))
    assert_matches_sql(errors_df, input_dir, jobs_sql.STREAM_ERROR_MONITOR)

    files = list((tmp_path / "out/data/current_pairs").rglob("*.parquet"))
    assert len(files) < 20 + int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(pq.read_metadata(file).num_rows for file in files) < n_requests / 4


def test_keyed_table_handles_replays_restarts_and_uncommitted_writes(spark, tmp_path):
    schema = "id INT, v INT"
    batches = {0: [(1, 9), (2, 9), (3, 9)], 1: [(2, 5)], 2: [(3, None), (4, 1)]}
    for batch_id in (0, 1, 1, 2, 2):
        existing_paths = set(tmp_path.rglob("*"))
        table = KeyedTable(spark, str(tmp_path), StructType.fromDDL(schema), ["id"])
        table.upsert(make_dataframe(spark, batches[batch_id], schema), batch_id)
        assert existing_paths <= set(tmp_path.rglob("*"))
    write_table(
        tmp_path / "rows" / "unfinished" / "part=0",
        "rows",
        make_arrow_table([(5, 5)], schema),
    )
    (tmp_path / "commits" / "6.unfinished").write_text("[[0, ")
    assert_same_rows(table.read(), [(1, 9), (2, 5), (3, None), (4, 1)])


def test_keyed_table_storage_stays_bounded_across_upserts(spark, tmp_path):
    def get_stored_bytes() -> int:
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    initial_df = spark.range(0, 6000, numPartitions=1).selectExpr(
        "id", "xxhash64(id) AS v"
    )
    table = KeyedTable(
        spark, str(tmp_path), initial_df.schema, ["id"], partition="id DIV 2000"
    )
    table.upsert(initial_df, 0)
    initial_bytes = get_stored_bytes()
    unchanged_files = table.read([1, 2]).inputFiles()
    for batch_id in range(1, 35):
        updates_df = initial_df.filter("id < 500").selectExpr(
            "id", f"xxhash64(id, {batch_id}) AS v"
        )
        assert table.upsert(updates_df, batch_id) == {0}
        assert get_stored_bytes() < 1.5 * initial_bytes
    assert table.read([1, 2]).inputFiles() == unchanged_files
    assert_same_rows(table.read(), updates_df.union(initial_df.filter("id >= 500")))
