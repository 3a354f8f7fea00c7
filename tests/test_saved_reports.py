"""Check the saved-report jobs against reference results parsed with Python's csv module."""

import csv
import io
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from slopewise.plans import run_reports
from slopewise.sources.csv_folders import read_csv
from tests.brute_force import is_finite
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    load,
    to_row_tuples,
    write_table,
)

# Synthetic reports that are deliberately malformed.
EDGE_CASE_REPORTS = [
    (-1, "metrics", "\nmetric,value,r2\r\nMAE,oops,-0.004\nmae,3,1\n\n,7,2\n"),
    (
        -1,
        "coefficients",
        'Variable,FEATURE,coef\nv,"a\nb",2\nv,,9\nv,"a ""b""",-2\nv,c,2\nv,d,2',
    ),
    (-2, "metrics", "Fold,mae,,R-Squared\n1,0.25\n2,0.25,1,1e999\n"),
    (-2, "coefficients", "feature,coefficient\nage,NaN\nbmi"),
    (-3, "notes", "metric,value\nmae,1\n"),
]


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    base_reports = load(data_root / "sf0.01", "report_files")
    edge_cases = make_arrow_table(
        EDGE_CASE_REPORTS, "run_id BIGINT, report_kind STRING, csv_text STRING"
    )
    all_reports = pa.concat_tables([base_reports, edge_cases.cast(base_reports.schema)])
    return write_table(tmp_path_factory.mktemp("reports"), "report_files", all_reports)


def reports(data_dir, report_kind: str):
    for run_id, kind, text in to_row_tuples(load(data_dir, "report_files")):
        header, *lines = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        if kind == report_kind:
            yield run_id, header, [line for line in lines if len(line) == len(header)]


def number(cell: str) -> float | None:
    try:
        return float(cell) if is_finite(float(cell)) else None
    except ValueError:
        return None


def place(header: list[str], *aliases: str) -> int | None:
    lower_header = [column.lower() for column in header]
    return next(
        (lower_header.index(name) for name in aliases if name in lower_header), None
    )


def metric(label: str) -> str:
    return "r2" if label.lower() == "r-squared" else label.lower()


def entries(header, lines) -> list[tuple[str, float]]:
    feature_idx = place(header, "feature", "variable")
    coef_idx = place(header, "coefficient", "coef")
    if feature_idx is None or coef_idx is None:
        return []
    coefficients = [(line[feature_idx], number(line[coef_idx])) for line in lines]
    return [(name, value) for name, value in coefficients if name and value is not None]


def test_stacked_metrics_match_reference(spark, folder):
    expected = []
    for run_id, header, lines in reports(folder, "metrics"):
        metric_idx = place(header, "metric")
        value_idx = place(header, "value")
        for row_no, line in enumerate(lines, start=1):
            labels = {
                idx: name for idx, name in enumerate(header) if name.lower() != "fold"
            }
            if None not in (metric_idx, value_idx):
                labels = {value_idx: line[metric_idx]}
            for idx, label in labels.items():
                expected.append(
                    (run_id, row_no, idx + 1, metric(label), number(line[idx]))
                )
    assert_same_rows(run_reports.stack_metric_reports(spark, folder), expected)


def test_feature_consensus_matches_reference(spark, folder):
    stats_by_feature = defaultdict(list)
    for _, header, lines in reports(folder, "coefficients"):
        coefficients = entries(header, lines)
        values = np.array([value for _, value in coefficients])
        top_indices = np.argsort(-abs(values), kind="stable")[:3]
        for i, (name, value) in enumerate(coefficients):
            stats = i in top_indices, i == values.argmax(), i == values.argmin()
            stats_by_feature[name].append((1, *stats, abs(value)))
    expected = [
        (
            name,
            *np.sum(stats, axis=0)[:4].astype(int).tolist(),
            float(np.mean(stats, axis=0)[4]),
        )
        for name, stats in stats_by_feature.items()
    ]
    assert_same_rows(run_reports.feature_consensus(spark, folder), expected)


def test_results_digest_matches_reference(spark, folder, tmp_path):
    summaries = {
        run_id: {} for run_id, _, _ in to_row_tuples(load(folder, "report_files"))
    }
    for run_id, header, lines in reports(folder, "metrics"):
        metric_idx, value_idx = place(header, "metric"), place(header, "value")
        for name in ("mae", "r2"):
            cells = [line[header.index(name)] for line in lines if name in header]
            if None not in (metric_idx, value_idx):
                cells[:0] = [
                    line[value_idx]
                    for line in lines
                    if metric(line[metric_idx]) == name
                ]
            summaries[run_id][name] = number(cells[0]) if cells else None
    for run_id, header, lines in reports(folder, "coefficients"):
        ranked = sorted(entries(header, lines), key=lambda entry: -abs(entry[1]))
        summaries[run_id]["top"] = ", ".join(name for name, _ in ranked[:3]) or None
    expected = []
    for run_id, summary in summaries.items():
        mae, r2 = summary.get("mae"), summary.get("r2")
        formatted = [
            None if v is None else format(v, spec)
            for v, spec in ((mae, ".1f"), (r2, ".0%"))
        ]
        expected.append((run_id, mae, r2, summary.get("top"), *formatted))
    assert_same_rows(run_reports.results_digest(spark, folder, tmp_path), expected)
    output_df = read_csv(spark, f"{tmp_path}/reports/communication_summary").filter(
        "run_id = -2"
    )
    assert output_df.first()["summary"] == "A prediction is off by 0.2 on average."
