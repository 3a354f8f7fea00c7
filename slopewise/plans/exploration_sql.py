"""DuckDB reference queries for the jobs in :mod:`slopewise.plans.exploration`."""

from slopewise.plans.inputs_sql import FINITE, MEASURED_VALUES, format_each
from slopewise.sources.tables import MEASURES

_COLUMNS = {
    "people": (
        "person_id",
        "age",
        "income",
        "city",
        "purchased",
        "postcode",
        "remarks",
    ),
    "patient_records": ("record_id", "patient_id", "site_id", "measured_at", *MEASURES),
}

TABLE_SHAPE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {position}::BIGINT AS column_no, '{name}' AS column_name,
               count(*) AS n_rows, {len(names)}::BIGINT AS n_columns,
               count(*) FILTER ({name} IS NULL OR typeof({name}) = 'DOUBLE'
                                AND isnan(TRY_CAST({name}::VARCHAR AS DOUBLE))) AS n_missing
        FROM {table}"""
    for table, names in _COLUMNS.items()
    for position, name in enumerate(names, start=1)
)

HEAD_ROWS = f"SELECT record_id, {format_each(FINITE)} FROM patient_records ORDER BY record_id LIMIT 5"

FILTER_AND_DERIVE = f"""
    SELECT record_id, bp, s2 + s3 AS lipid_sum, abs(s1 - (s2 + s3)) AS lipid_gap,
           s1 / nullif(s3, 0) AS lipid_ratio
    FROM (SELECT record_id, {format_each(FINITE)} FROM patient_records) WHERE bp > 0 AND sex = 2"""

DESCRIBE_NUMERIC = f"""
    WITH {MEASURED_VALUES}
    SELECT column_name, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS std,
           min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
           quantile_cont(v, 0.75) AS p75, max(v) AS max_value
    FROM (SELECT unnest({list(MEASURES)}) AS column_name) LEFT JOIN measured USING (column_name)
    GROUP BY column_name"""

FEATURE_CORRELATION = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
               AS correlation
        FROM patient_records WHERE isfinite({a}) AND isfinite({b})"""
    for position, a in enumerate(MEASURES, start=1)
    for b in MEASURES[position:]
)

RANK_ROWS = f"""
    SELECT *, row_number() OVER (ORDER BY disease_progression DESC NULLS LAST, record_id) - 1
              AS row_rank
    FROM (SELECT record_id, {FINITE.format("disease_progression")} FROM patient_records)"""

# Adding and subtracting 1.5 * 2^52 rounds to the nearest integer, with ties to even.
_ROUNDED = """CASE WHEN isfinite({0})
    THEN (({0} * 1000 + 6755399441055744e0) - 6755399441055744e0) / 1000 END AS {0}"""

ROUND_NUMERIC = f"SELECT record_id, {format_each(_ROUNDED)} FROM patient_records"
