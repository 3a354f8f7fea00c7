"""Parse small per-run CSV reports stored as ``run_id, report_kind, csv_text`` rows.

Report schemas vary, so each report is parsed within its own row. Only the few extracted values
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.execution import spread
from slopewise.functions import csv_text
from slopewise.functions.formatting import format_fixed_point, format_percentage

METRICS, COEFFICIENTS = "metrics", "coefficients"
N_TOP_FEATURES = 3

# Accepted headers of a coefficients report, in order of preference.
FEATURE_HEADERS = ("feature", "variable")
COEFFICIENT_HEADERS = ("coefficient", "coef")


def stack_metrics(reports: DataFrame) -> DataFrame:
    """Convert all metrics reports to ``metric, value`` rows with source row and column numbers.

    Reports with ``metric`` and ``value`` columns are in long format. All others are treated as wide
    format, where every column except ``fold`` is a metric.
    """
    metric_idx = F.col("metric_at")
    value_idx = F.col("value_at")
    position = F.col("position")
    is_long_format = metric_idx.isNotNull() & value_idx.isNotNull()
    column_name = F.get("header", position)
    label = F.when(is_long_format, F.get("line", metric_idx)).otherwise(column_name)
    return (
        _parse_csv_reports(_filter_by_kind(reports, METRICS))
        .withColumns(
            {
                "metric_at": _find_column_index("metric"),
                "value_at": _find_column_index("value"),
            }
        )
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (line_index, line)")
        .selectExpr("*", "posexplode(line) AS (position, cell)")
        .filter(
            F.when(is_long_format, position == value_idx).otherwise(
                F.lower(column_name) != "fold"
            )
        )
        .select(
            "run_id",
            F.expr("line_index + 1L AS row_no"),
            F.expr("position + 1L AS column_no"),
            _normalize_metric_name(label).alias("metric"),
            csv_text.parse_finite_decimal(F.col("cell")).alias("value"),
        )
    )


def count_feature_votes(reports: DataFrame) -> DataFrame:
    """Count how often each feature has a report's highest, lowest or top-N absolute coefficient."""

    def argmin_line(sign: int) -> Column:
        keyed = F.transform(
            "ranked", lambda e: F.struct((sign * e.number).alias("key"), e.line)
        )
        return F.array_min(keyed).line

    agg_exprs = (
        "count(*) AS n_lines",
        f"count_if(place < {N_TOP_FEATURES}) AS times_top{N_TOP_FEATURES}",
        "count_if(entry.line = highest) AS times_highest",
        "count_if(entry.line = lowest) AS times_lowest",
        "avg(abs(entry.number)) AS mean_magnitude",
    )
    return (
        _parse_csv_reports(_filter_by_kind(reports, COEFFICIENTS))
        .select(_rank_coefficients().alias("ranked"))
        .withColumns({"highest": argmin_line(-1), "lowest": argmin_line(1)})
        .selectExpr("highest", "lowest", "posexplode_outer(ranked) AS (place, entry)")
        .filter("entry IS NOT NULL")
        .groupBy(F.expr("entry.name AS feature"))
        .agg(*map(F.expr, agg_exprs))
    )


def digest(reports: DataFrame) -> DataFrame:
    """Summarize each run's MAE, R-squared and top features in one row, with nulls where missing."""
    kind = F.col("report_kind")
    top_features = F.array_join(
        F.slice(_rank_coefficients()["name"], 1, N_TOP_FEATURES), ", "
    )
    summary_columns = {
        "mae": F.when(kind == METRICS, _find_metric_cell("mae")),
        "r2": F.when(kind == METRICS, _find_metric_cell("r2")),
        "top_features": F.when(kind == COEFFICIENTS, top_features),
    }
    return (
        _parse_csv_reports(reports)
        .withColumns(summary_columns)
        .groupBy("run_id")
        .agg(
            csv_text.parse_finite_decimal(F.max("mae")).alias("mae"),
            csv_text.parse_finite_decimal(F.max("r2")).alias("r2"),
            F.nullif(F.max("top_features"), F.lit("")).alias("top_features"),
        )
        .withColumns(
            {
                "mae_text": format_fixed_point(F.col("mae"), 1),
                "r2_text": format_percentage(F.col("r2")),
            }
        )
    )


def _filter_by_kind(reports: DataFrame, kind: str) -> DataFrame:
    return reports.filter(F.col("report_kind") == kind)


def _parse_csv_reports(reports: DataFrame) -> DataFrame:
    """Parse ``csv_text`` into ``header`` and ``lines``, dropping lines with a wrong field count."""
    parsed = F.transform(csv_text.records(F.col("csv_text")), csv_text.fields)
    is_data_row = "index > 0 AND array_size(line) = array_size(parsed[0])"
    return (
        spread(reports)
        .select("run_id", "report_kind", parsed.alias("parsed"))
        .selectExpr(
            "run_id",
            "report_kind",
            "get(parsed, 0) AS header",
            "transform(get(parsed, 0), name -> lower(name)) AS lower_header",
            f"filter(parsed, (line, index) -> {is_data_row}) AS lines",
        )
    )


def _find_column_index(*names: str, header: str = "lower_header") -> Column:
    """Return the zero-based header index of the first of ``names`` that is present, or null."""
    positions = [F.nullifzero(F.array_position(header, name)) for name in names]
    return (F.coalesce(*positions) - 1).cast("int")


def _normalize_metric_name(label: Column) -> Column:
    return F.when(F.lower(label) == "r-squared", "r2").otherwise(F.lower(label))


def _find_metric_cell(name: str) -> Column:
    """Return the metric's first value in long format, falling back to wide format."""
    metric_idx = _find_column_index("metric")
    value_idx = _find_column_index("value")
    labels = F.transform(
        "lines", lambda line: _normalize_metric_name(F.get(line, metric_idx))
    )
    metric_line = F.get("lines", (F.array_position(labels, name) - 1).cast("int"))
    wide_value = F.get(F.get("lines", 0), _find_column_index(name, header="header"))
    return F.coalesce(F.get(metric_line, value_idx), wide_value)


def _rank_coefficients() -> Column:
    """Return valid ``line, name, number`` entries by descending magnitude, then file order."""
    feature_idx = _find_column_index(*FEATURE_HEADERS)
    coef_idx = _find_column_index(*COEFFICIENT_HEADERS)

    def parse_entry(line: Column) -> Column:
        coefficient = csv_text.parse_decimal(F.get(line, coef_idx))
        return F.struct(
            F.get(line, feature_idx).alias("name"), coefficient.alias("number")
        )

    def is_valid(entry: Column) -> Column:
        return (entry["name"] != "") & (F.abs(entry["number"]) < float("inf"))

    def add_sort_key(entry: Column, index: Column) -> Column:
        fields = (entry[name].alias(name) for name in ("name", "number"))
        return F.struct(
            (-F.abs(entry["number"])).alias("order"), index.alias("line"), *fields
        )

    valid_entries = F.filter(F.transform("lines", parse_entry), is_valid)
    return F.sort_array(F.transform(valid_entries, add_sort_key))
