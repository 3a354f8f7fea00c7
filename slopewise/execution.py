"""Utilities for persisting, sizing and partitioning intermediate DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DatetimeType,
    NumericType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from slopewise.errors import SlopewiseError
from slopewise.functions.sql_text import quote

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 << 20
# Estimated size of one value in a broadcast table, excluding string data.
CELL_BYTES = 16
MAX_CONCURRENT_ACTIONS = 8
TASKS_PER_BLOCK = 512


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, fall back to a temporary directory, but only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise SlopewiseError(
                f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="slopewise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/slopewise/{uuid.uuid4().hex}"


def written(table: DataFrame) -> DataFrame:
    """Write ``table`` to Parquet and read it back, giving Spark accurate size statistics.

    :func:`checkpoint` keeps the plan's size estimate, and joins multiply estimates. In a loop that
    joins all its earlier results, the estimate's digit count would double on each iteration until
    query planning stalls.
    """
    path = new_scratch_path(table.sparkSession)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with upper bounds on its row count and size in bytes."""

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of_numbers(cls, table: DataFrame, n_rows: int) -> SizedTable:
        """Estimate the size of a table with fixed-width columns from its known row count."""
        return cls(table, n_rows, n_rows * len(table.columns) * CELL_BYTES)

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES


def measure(table: DataFrame) -> SizedTable:
    """Checkpoint ``table`` and estimate its size so that later steps can choose a plan."""
    checkpointed_df = checkpoint(table)
    row_size_sql = " + ".join(_field_size_sql(field) for field in table.schema)
    n_rows, n_bytes = checkpointed_df.selectExpr(
        "count(*)", f"sum({row_size_sql})"
    ).first()
    return SizedTable(checkpointed_df, n_rows, n_bytes or 0)


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (NumericType, BooleanType, DatetimeType)):
        return f"{CELL_BYTES}L"
    return f"{CELL_BYTES}L + coalesce(octet_length(string({quote(field.name)})), 0)"


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist ``table`` for the duration of a ``with`` block, unless it is already persisted."""
    if table.storageLevel != StorageLevel.NONE:
        yield table
        return
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_block_id() -> Column:
    """Return an ID per block of partitions, as an extra key to pre-merge large aggregates."""
    return F.expr(f"spark_partition_id() DIV {TASKS_PER_BLOCK}")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work.

    Inputs that already have enough partitions are unchanged, so only small ones are shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame of parameters or scores without Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def settled(scores: DataFrame) -> DataFrame:
    """Materialize a small result on the driver and return it as a single-partition DataFrame.

    Use only when parameters determine the result's size, such as one row per fold.
    """
    return scores.sparkSession.createDataFrame(
        scores.toArrow(), scores.schema
    ).coalesce(1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
