"""Run checkpointed streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from slopewise.execution import is_local, shuffle_partitions

STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Process all available input, resuming from the offsets in the ``checkpoint`` directory."""
    # The state partition count is fixed on the first run, and small partitions are never coalesced.
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = (
        n_cores if is_local(spark) else max(n_cores, shuffle_partitions(spark))
    )
    with _apply_default_settings(
        spark, {**STATE_DEFAULTS, "spark.sql.shuffle.partitions": str(n_partitions)}
    ):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset keys; a query copies the session config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
