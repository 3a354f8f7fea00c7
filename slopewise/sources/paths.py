"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from slopewise.errors import MissingInputError, OccupiedOutputError

# Spark's _SUCCESS file can be disabled, so completed outputs get their own commit marker.
_COMMIT_RECORD = "_COMMITTED"
_SPARK_MARKERS = ("_SUCCESS", "_temporary")


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def commit(spark: SparkSession, folder: str) -> None:
    """Write a commit marker to indicate that ``folder`` is fully written."""
    write_text(spark, join(folder, _COMMIT_RECORD), "")


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, join(folder, _COMMIT_RECORD))


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_folder_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the total size in bytes of each entry in ``folder``, keyed by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    child_paths = [status.getPath() for status in fs.listStatus(hadoop_path)]
    return {
        path.getName(): fs.getContentSummary(path).getLength() for path in child_paths
    }


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``. Use only on paths that the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def require_exists(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}.")


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise unless ``folder`` is missing, empty, or contains a marker from an earlier Spark write.

    Overwriting an output deletes the folder, so this prevents data loss from a mistyped path.
    """
    markers = (_COMMIT_RECORD, *_SPARK_MARKERS)
    if not any(exists(spark, join(folder, marker)) for marker in markers) and children(
        spark, folder
    ):
        raise OccupiedOutputError(
            f"{folder} is not an earlier output, so it is not replaced."
        )


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Create or overwrite a small text file, such as a schema, without running a Spark job."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content.encode())


def write_text_atomic(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    write_text(spark, temp_path := f"{path}.{uuid.uuid4().hex}", content)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise OccupiedOutputError(
            f"{path} was written by another job at the same time."
        )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
