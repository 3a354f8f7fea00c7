"""Readers for input tables at ``<data_dir>/<name>.parquet`` (a single file or a directory)."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from slopewise.errors import MissingColumnError
from slopewise.functions.sql_text import quote_all
from slopewise.sources import paths

# Feature columns, in schema order, and the regression target.
FEATURES = ("age", "sex", "bmi", "bp", "s1", "s2", "s3", "s4", "s5", "s6")
TARGET = "disease_progression"
MEASURES = (*FEATURES, TARGET)

_FEATURE_TYPES = ", ".join(f"{name} DOUBLE" for name in FEATURES)

STREAM_SCHEMAS = {
    "patient_records": (
        "record_id BIGINT, patient_id BIGINT, site_id BIGINT, measured_at TIMESTAMP_NTZ,"
        f" {_FEATURE_TYPES}, {TARGET} DOUBLE"
    ),
    "score_requests": (
        "request_id BIGINT, site_id BIGINT, requested_at TIMESTAMP_NTZ,"
        f" received_at TIMESTAMP_NTZ, {_FEATURE_TYPES}"
    ),
    "prediction_log": (
        "request_id BIGINT, model_name STRING, site_id BIGINT, scored_at TIMESTAMP_NTZ,"
        " predicted DOUBLE"
    ),
    "outcomes": "request_id BIGINT, reported_at TIMESTAMP_NTZ, observed DOUBLE",
}


def require_columns(
    table: DataFrame, columns: Iterable[str], label: str = "The table"
) -> None:
    """Fail fast with ``MissingColumnError`` if ``table`` is missing any of ``columns``."""
    available = table.columns
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingColumnError(
            f"{label} lacks the columns {missing}; it has {available}."
        )


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a Parquet table, validating and selecting ``columns`` if any are given."""
    path = _table_path(spark, data_dir, name)
    df = spark.read.parquet(path)
    if not columns:
        return df
    require_columns(df, columns, path)
    return df.selectExpr(*quote_all(columns))


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 256 << 30,
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files as they arrive."""
    path = _table_path(spark, data_dir, name)
    # The file source rejects a path to a single file but accepts a glob that matches it.
    path_glob = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path[:-1]) + f"[{path[-1]}]"
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(path_glob)


def replace_table(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet directory at ``path`` and return a DataFrame that reads from it."""
    paths.require_replaceable(table.sparkSession, path)
    table.write.mode("overwrite").parquet(path)
    paths.commit(table.sparkSession, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = paths.join(data_dir, f"{name}.parquet")
    paths.require_exists(spark, path)
    return path
