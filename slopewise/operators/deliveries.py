"""Validation and type inference for CSV files, given as rows ``file_id, line_no, line_text``.

Each file is parsed using its own header. Lines are joined to compact header metadata and never
collected by file, so a very large file is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.execution import measure, spread
from slopewise.functions import csv_text
from slopewise.functions.sql_text import quote
from slopewise.operators.joins import join_lookup

_IS_HEADER = "line_no = 1"
_IS_DATA = "line_no > 1 AND line_text != ''"


def check_headers(
    lines_df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return one row per file, reporting whether each required column appears exactly once."""
    required = [*features, target]
    files_df = lines_df.groupBy("file_id").agg(
        F.expr(f"max(line_text) FILTER (WHERE {_IS_HEADER}) AS line_text"),
        F.expr(f"count_if({_IS_DATA}) AS data_lines"),
    )
    names = F.col("names")
    missing = F.array_except(F.lit(required), names)
    return files_df.withColumn(
        "names", F.coalesce(_parse_header_names(), F.array())
    ).select(
        "file_id",
        F.when(~F.array_contains(names, target), "missing_target")
        .when(F.size(missing) > 0, "missing_feature")
        .when(~_has_required_columns_once(names, required), "repeated_column")
        .otherwise("ok")
        .alias("status"),
        F.nullif(F.array_join(missing, ","), F.lit("")).alias("missing_columns"),
        F.size(names).cast("bigint").alias("n_columns"),
        "data_lines",
    )


def parse_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each data line into a ``status`` and numeric values, or raw ``line_text`` if not 'ok'.

    The error statuses, in order of precedence, are 'bad_header', 'bad_shape' and 'bad_number'.
    """
    names = F.col("names")
    cells = F.col("cells")
    numbers = F.col("numbers")
    positions = F.transform(
        F.lit(list(columns)), lambda name: F.array_position(names, name) - 1
    )
    header_metadata_df = _parse_headers(lines_df).select(
        "file_id",
        F.array_size(names).alias("width"),
        F.when(
            _has_required_columns_once(names, columns), positions.cast("array<int>")
        ).alias("positions"),
    )

    def parse_number(cell: Column) -> Column:
        """Cast a cell to double, returning null if it is missing and NaN if it is malformed."""
        fallback = F.when(~csv_text.is_missing(cell), float("nan"))
        return F.when(csv_text.is_decimal(cell), cell.cast("double")).otherwise(
            fallback
        )

    selected_cells = F.transform("positions", lambda position: F.trim(cells[position]))
    status = (
        F.when(F.isnull("positions"), "bad_header")
        .when(numbers.isNull(), "bad_shape")
        .when(
            F.exists(numbers, lambda value: F.abs(value) >= float("inf")), "bad_number"
        )
        .otherwise("ok")
    )
    value_exprs = [
        f"if(status = 'ok', numbers[{index}], NULL) AS {quote(name)}"
        for index, name in enumerate(columns)
    ]
    return (
        _with_cells(lines_df, header_metadata_df)
        .withColumn(
            "numbers",
            F.when(_has_header_width(), F.transform(selected_cells, parse_number)),
        )
        .withColumn("status", status)
        .selectExpr(
            "file_id",
            "line_no",
            "status",
            *value_exprs,
            "if(status = 'ok', NULL, line_text) AS line_text",
        )
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type ('bigint', 'double' or 'string') for each column of each file.

    Lines whose field count differs from the header are ignored. A missing cell rules out 'bigint'.
    """
    headers_df = _parse_headers(lines_df)
    widths_df = headers_df.select("file_id", F.array_size("names").alias("width"))
    cell = F.trim("cell")
    column_stats_df = (
        _with_cells(lines_df, widths_df)
        .select("file_id", F.posexplode(F.when(_has_header_width(), F.col("cells"))))
        .toDF("file_id", "position", "cell")
        .groupBy("file_id", "position")
        .agg(
            F.count("*").alias("n_cells"),
            F.count_if(csv_text.is_missing(cell)).alias("n_missing"),
            F.every(csv_text.is_bigint(cell)).alias("all_whole"),
            F.every(csv_text.is_decimal(cell) | csv_text.is_missing(cell)).alias(
                "all_numeric"
            ),
        )
    )
    columns_df = headers_df.selectExpr(
        "file_id", "posexplode_outer(names) AS (position, column_name)"
    )
    return (
        columns_df.filter("position IS NOT NULL")
        .join(column_stats_df.hint("merge"), ["file_id", "position"], "left")
        .selectExpr(
            "file_id",
            "position + 1L AS column_no",
            "column_name",
            "CASE WHEN all_whole THEN 'bigint' WHEN all_numeric THEN 'double' ELSE 'string' END"
            " AS inferred_type",
            "coalesce(n_cells, 0) AS n_cells",
            "coalesce(n_missing, 0) AS n_missing",
        )
    )


def _parse_header_names() -> Column:
    """Parse a header line into column names; null if it is empty or has an unclosed quote."""
    return csv_text.fields(F.nullif("line_text", F.lit("")))


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(_IS_HEADER).select(
        "file_id", _parse_header_names().alias("names")
    )


def _has_required_columns_once(names: Column, required: Sequence[str]) -> Column:
    matched_names = F.filter(names, lambda name: name.isin(*required))
    return F.sort_array(matched_names) == F.lit(sorted(required))


def _with_cells(lines_df: DataFrame, header_metadata_df: DataFrame) -> DataFrame:
    data_lines_df = join_lookup(
        spread(lines_df.filter(_IS_DATA)), measure(header_metadata_df), ["file_id"]
    )
    return data_lines_df.withColumn("cells", csv_text.fields(F.col("line_text")))


def _has_header_width() -> Column:
    return F.expr("array_size(cells) = width")
