"""Add nulls, non-finite values, duplicates, key skew and 64-bit ids to tables and shuffle rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slopewise.sources.tables import FEATURES, MEASURES, TARGET
from tests.support import INF, NAN, write_table

# Consecutive ids this large collide when cast to double.
LARGE_ID_OFFSET = 2**62
ID_COLUMNS = {
    "record_id",
    "patient_id",
    "request_id",
    "row_id",
    "sample_id",
    "file_id",
    "run_id",
}

COLUMNS_TO_CORRUPT = {
    "sites": ["site_kind", "review_budget"],
    "patient_records": ["patient_id", "site_id", "measured_at", *MEASURES],
    "people": ["age", "income", "city", "purchased", "postcode"],
    "cohort_lines": [],
    "cohort_matrix": [TARGET],
    "assay_panels": [TARGET],
    "score_requests": ["site_id", *FEATURES],
    "prediction_log": ["site_id", "predicted"],
    "outcomes": ["observed"],
    "report_files": [],
    "lineitem": ["l_quantity", "l_extendedprice", "l_discount"],
}
TABLES_ALLOWING_DUPLICATES = {
    "people",
    "score_requests",
    "prediction_log",
    "outcomes",
    "lineitem",
}


def write_dirty_tables(tables: dict[str, pa.Table], output_dir) -> str:
    rng = np.random.default_rng(0)
    for name, table in tables.items():
        write_table(output_dir, name, _corrupt_table(name, table, rng))
    return str(output_dir)


def _corrupt_table(name: str, table: pa.Table, rng) -> pa.Table:
    # Apply the same corruption to rows with the same id so that duplicates stay identical.
    ids = table.column(0).combine_chunks().dictionary_encode().indices.to_numpy()
    columns = dict(zip(table.column_names, table.columns))
    for column in COLUMNS_TO_CORRUPT[name]:
        values = columns[column]
        replacements = [(None, 0.01)]
        if pa.types.is_floating(values.type):
            replacements += [(NAN, 0.002), (INF, 0.002), (-INF, 0.002)]
        if column == "site_id":
            replacements.append((pc.mode(values)[0]["mode"].as_py(), 0.33))
        for replacement, fraction in replacements:
            replace_mask = rng.random(len(ids))[ids] < fraction
            values = pc.if_else(
                replace_mask, pa.scalar(replacement, values.type), values
            )
        columns[column] = values
    for column in ID_COLUMNS & columns.keys():
        columns[column] = pc.add(columns[column], LARGE_ID_OFFSET)
    row_indices = np.arange(table.num_rows)
    if name in TABLES_ALLOWING_DUPLICATES:
        row_indices = np.concatenate(
            [row_indices, row_indices[::20], np.full(len(row_indices) // 2, 7)]
        )
    return pa.table(columns).take(rng.permutation(row_indices))
