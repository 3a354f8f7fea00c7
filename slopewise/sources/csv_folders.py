"""Read and write CSV folders with a header and standard double quoting.

Values round-trip unchanged, except for empty strings, which CSV cannot distinguish from null.
"""

from __future__ import annotations

import csv
import io
import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from slopewise.functions.sql_text import quote, quote_all
from slopewise.sources import paths

log = logging.getLogger(__name__)

SCHEMA_FILE = "_schema.json"
SHAPE_FILE = "_shape.json"
# Spark's default maxColumns, used as headroom on top of a known schema's field count.
SPARE_COLUMNS = 20_480
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1

_DIALECT = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which would then be stripped from values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(table: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV file per partition of ``table``, plus a schema file."""
    paths.require_replaceable(table.sparkSession, path)
    table.write.mode("overwrite").options(**_DIALECT, **_WRITE_OPTIONS).csv(path)
    _write_schema_and_commit(table.sparkSession, path, table.schema)


def write_indicator_csv(
    table: DataFrame, index_col: str, indicator_cols: Sequence[str], path: str
) -> None:
    """Like :func:`write_csv`, but replace ``index_col`` with the one-hot ``indicator_cols``.

    ``index_col`` holds the zero-based index of the active indicator, or null for all zeros. A
    single expression serializes all indicators, so the query plan does not grow with their number.
    """
    spark = table.sparkSession
    position = table.columns.index(index_col)
    before = table.schema[:position]
    after = table.schema[position + 1 :]
    schema = StructType(
        [
            *before,
            *(StructField(name, IntegerType()) for name in indicator_cols),
            *after,
        ]
    )

    def serialize_fields(fields: StructType) -> Column:
        """Serialize fields as comma-prefixed CSV values by prepending a dummy and stripping it."""
        options = {**_DIALECT, **_WRITE_OPTIONS, "header": False}
        return F.substr(
            F.to_csv(F.struct(F.lit(0), *quote_all(fields.names)), options), F.lit(2)
        )

    index_sql = f"int({quote(index_col)})"
    width = len(indicator_cols)
    one_hot_sql = (
        f"repeat(',0', {index_sql}) || ',1' || repeat(',0', {width - 1} - {index_sql})"
    )
    indicators = F.expr(f"coalesce({one_hot_sql}, repeat(',0', {width}))")
    line = F.substr(
        F.concat(serialize_fields(before), indicators, serialize_fields(after)),
        F.lit(2),
    )
    csv.writer(header := io.StringIO()).writerow(schema.names)
    is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK) == 0
    output_text = F.concat_ws(
        "\n", F.when(is_first_row, header.getvalue().removesuffix("\r\n")), line
    )

    paths.require_replaceable(spark, path)
    table.select(output_text).write.mode("overwrite").option(
        "maxRecordsPerFile", 0
    ).text(path)
    _write_schema_and_commit(spark, path, schema)


def replace_csv(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` and return a DataFrame over the written files to avoid recomputing it."""
    write_csv(table, path)
    return read_csv(table.sparkSession, path, table.schema)


def publish_csv(table: DataFrame, path: str) -> DataFrame:
    """Like :func:`replace_csv`, but also write the table's shape metadata."""
    written_df = replace_csv(table, path)
    write_shape(written_df, path)
    return written_df


def write_shape(written_df: DataFrame, path: str) -> None:
    """Write a sidecar file with a saved table's row count, as read back, and its columns."""
    columns = written_df.columns
    shape = {
        "n_rows": written_df.count(),
        "n_columns": len(columns),
        "columns": columns,
    }
    paths.write_text(
        written_df.sparkSession, paths.join(path, SHAPE_FILE), json.dumps(shape)
    )
    log.info(
        "Wrote %d rows and %d columns to %s", shape["n_rows"], shape["n_columns"], path
    )


def read_shape(spark: SparkSession, path: str) -> dict | None:
    """Return the metadata saved by :func:`write_shape`, if any. Overwriting a table removes it."""
    shape_path = paths.join(path, SHAPE_FILE)
    return (
        json.loads(paths.read_text(spark, shape_path))
        if paths.exists(spark, shape_path)
        else None
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file or folder with ``schema``, falling back to its schema file, then inference.

    The read fails if a header or value does not match the schema. Files without string columns
    cannot contain quoted line breaks, so ``multiLine`` is disabled to keep them splittable.
    """
    paths.require_exists(spark, path)
    reader = spark.read.options(**_DIALECT, mode="FAILFAST", enforceSchema=False)
    if schema is None and paths.exists(
        spark, schema_path := paths.join(path, SCHEMA_FILE)
    ):
        schema = StructType.fromJson(json.loads(paths.read_text(spark, schema_path)))
    if schema is None:
        return reader.csv(path, inferSchema=True, multiLine=True)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    has_strings = any(isinstance(field.dataType, StringType) for field in struct)
    return reader.csv(
        path, struct, multiLine=has_strings, maxColumns=len(struct) + SPARE_COLUMNS
    )


def _write_schema_and_commit(
    spark: SparkSession, path: str, schema: StructType
) -> None:
    paths.write_text(spark, paths.join(path, SCHEMA_FILE), schema.json())
    paths.commit(spark, path)
