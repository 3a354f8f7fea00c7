"""Tests CSV ingestion against a line-by-line reference parser built on Python's csv module."""

import csv
import math
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from slopewise.plans import cohorts
from slopewise.sources.tables import MEASURES, TARGET
from tests.brute_force import is_finite
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    load,
    to_row_tuples,
    write_table,
)

HEADER = ",".join(MEASURES)
MISSING = {"", "NA", "N/A", "NaN", "null"}

# Synthetic files, deliberately malformed.
EDGE_CASE_LINES = [
    (1, 2, "1,2"),
    (2, 1, ""),
    (2, 2, "1"),
    (3, 1, HEADER + ',"open'),
    (3, 2, "1"),
    (4, 1, '"age",' + HEADER[4:] + ",note,note,"),
    *[
        (4, line_no, f"{field},{'1,' * 10}x,9223372036854775808,-5")
        for line_no, field in enumerate(
            ["1e999", '" NA "', "na", '1"', "1\t", '"1', ".5"], start=2
        )
    ],
    (4, 0, "before the header"),
    (4, 20, " "),
    (5, 1, HEADER.replace("bmi", " bmi") + ",age"),
]


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    lines = load(data_root / "sf0.01", "cohort_lines")
    edge_cases = [
        (-file_id, line_no, text) for file_id, line_no, text in EDGE_CASE_LINES
    ]
    extra_lines = make_arrow_table(
        edge_cases, "file_id BIGINT, line_no BIGINT, line_text STRING"
    ).cast(lines.schema)
    return write_table(
        tmp_path_factory.mktemp("lines"),
        "cohort_lines",
        pa.concat_tables([lines, extra_lines]),
    )


def split(line: str) -> list[str] | None:
    first, *rest = csv.reader([line, "end"])
    return first if rest else None


def is_decimal(field: str) -> bool:
    return bool(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", field))


def files(data_dir):
    """Yield each file's ID, header columns and non-empty data lines keyed by line number."""
    lines_by_file = defaultdict(dict)
    for file_id, line_no, text in to_row_tuples(load(data_dir, "cohort_lines")):
        lines_by_file[file_id][line_no] = text
    for file_id, lines in lines_by_file.items():
        data_lines = {
            line_no: text for line_no, text in lines.items() if line_no > 1 and text
        }
        yield file_id, split(lines.get(1, "")) or [], data_lines


def parse_line(header: list[str], line: str) -> tuple:
    nulls, fields = [None] * len(MEASURES), split(line)
    if any(header.count(name) != 1 for name in MEASURES):
        return "bad_header", *nulls
    if fields is None or len(fields) != len(header):
        return "bad_shape", *nulls
    fields = [fields[header.index(name)].strip(" ") for name in MEASURES]
    if not all(
        f in MISSING or is_decimal(f) and math.isfinite(float(f)) for f in fields
    ):
        return "bad_number", *nulls
    return "ok", *(None if field in MISSING else float(field) for field in fields)


def test_headers_are_validated(spark, folder):
    expected = []
    for file_id, header, data_lines in files(folder):
        missing = [name for name in MEASURES if name not in header]
        status = (
            "repeated_column"
            if any(header.count(name) > 1 for name in MEASURES)
            else "ok"
        )
        if missing:
            status = "missing_target" if TARGET in missing else "missing_feature"
        expected.append(
            (file_id, status, ",".join(missing) or None, len(header), len(data_lines))
        )
    assert_same_rows(cohorts.validate_cohort_files(spark, folder), expected)


@pytest.mark.parametrize("is_huge", [False, True])
def test_lines_are_parsed_or_quarantined(spark, folder, tmp_path, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    expected, expected_quarantined = [], []
    for file_id, header, data_lines in files(folder):
        for line_no, text in data_lines.items():
            status, *values = parse_line(header, text)
            expected.append((file_id, line_no, status, *values))
            if status != "ok":
                expected_quarantined.append((file_id, line_no, status, text))
    assert_same_rows(cohorts.ingest_cohort_files(spark, folder, tmp_path), expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/delivered_cohorts"),
        expected_quarantined,
    )


def test_types_are_inferred(spark, folder):
    expected = []
    for file_id, header, data_lines in files(folder):
        rows = [
            fields
            for fields in map(split, data_lines.values())
            if fields and len(fields) == len(header)
        ]
        for index, name in enumerate(header):
            fields = [row[index].strip(" ") for row in rows]
            data_type = "string"
            if fields and all(
                field in MISSING or is_decimal(field) for field in fields
            ):
                integers = [
                    int(field) for field in fields if re.fullmatch(r"[+-]?\d+", field)
                ]
                fits_bigint = len(integers) == len(fields) and all(
                    -(2**63) <= n < 2**63 for n in integers
                )
                data_type = "bigint" if fits_bigint else "double"
            n_missing = sum(field in MISSING for field in fields)
            expected.append(
                (file_id, index + 1, name, data_type, len(fields), n_missing)
            )
    assert_same_rows(cohorts.infer_csv_types(spark, folder), expected)


def test_matrix_rows_are_saved_or_quarantined(spark, made_up, tmp_path):
    rows = to_row_tuples(load(made_up, "cohort_matrix"))
    expected = [
        (row_id, *(value if is_finite(value) else None for value in [*values, target]))
        for row_id, values, target in rows
        if values is not None and len(values) == 10
    ]
    assert_same_rows(
        cohorts.save_cohort_dataset(spark, made_up, tmp_path), expected, tolerance=0
    )
    n_quarantined = spark.read.parquet(f"{tmp_path}/quarantine/cohort").count()
    assert n_quarantined == len(rows) - len(expected) > 0
