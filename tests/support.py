"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import importlib.util
import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.catalog import JOBS

NAN, INF = math.nan, math.inf


def make_arrow_table(rows, schema: str) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_dataframe(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def load(data_dir, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def write_table(data_dir, name: str, table: pa.Table) -> str:
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def get_job_sql(name: str) -> str | None:
    """Return the job's reference SQL, or None if it has none."""
    module = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


def run_sql(data_dir, query: str) -> pa.Table:
    """Run an in-process DuckDB query with each Parquet table in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def to_row_tuples(table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert rows match as multisets, with doubles within relative or absolute ``tolerance``."""
    actual, expected = (
        sorted(to_row_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir, query: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple):
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    return exact_values, [value is None for value in row], rounded_floats
