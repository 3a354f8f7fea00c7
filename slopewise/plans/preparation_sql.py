"""DuckDB SQL equivalents of the jobs in :mod:`slopewise.plans.preparation`."""

from slopewise.plans.inputs_sql import (
    COMPLETE,
    CURRENT_OUTCOMES,
    FINITE,
    HOLDOUT,
    format_each,
)
from slopewise.sources.tables import FEATURES, MEASURES

FEATURES_AND_TARGET = f"""
    WITH {COMPLETE}
    SELECT record_id, {format_each("{0}", FEATURES)}, observed AS target_disease_progression
    FROM complete"""

TRAIN_TEST_SPLIT = """
    SELECT record_id,
           CASE WHEN row_number() OVER (ORDER BY md5('42:' || record_id))
                     <= (count(*) OVER () + 4) // 5 THEN 'test' ELSE 'train' END AS split
    FROM patient_records"""

SPLIT_LEAKAGE_AUDIT = f"""
    WITH {HOLDOUT}, train AS (SELECT * FROM holdout WHERE NOT is_test), checked AS (
        SELECT 'patient' AS shared,
               EXISTS (FROM train WHERE train.patient_id = test.patient_id) AS is_leaked
        FROM holdout test WHERE is_test
        UNION ALL
        SELECT 'measurements',
               EXISTS (FROM train WHERE train.x = test.x AND train.observed = test.observed)
        FROM holdout test WHERE is_test)
    SELECT shared, count(*) AS test_rows, count(*) FILTER (is_leaked) AS leaked_rows,
           leaked_rows / test_rows AS leaked_share
    FROM checked GROUP BY shared"""

KFOLD_ASSIGN = (
    "SELECT record_id, ntile(5) OVER (ORDER BY record_id) AS fold FROM patient_records"
)

FOLD_BALANCE = f"""
    WITH {COMPLETE}, cells AS (
        SELECT own, unnest({list(MEASURES)}) AS column_name, unnest([{format_each("{0}")}]) AS v
        FROM (SELECT *, ntile(5) OVER (ORDER BY record_id) AS own FROM complete))
    SELECT fold, column_name, count(*) FILTER (own = fold) AS n_rows,
           avg(v) FILTER (own = fold) AS fold_mean, avg(v) FILTER (own != fold) AS rest_mean,
           (fold_mean - rest_mean) / nullif(stddev_pop(v), 0) AS shift
    FROM cells, range(1, 6) f(fold) GROUP BY fold, column_name"""

_SCALED = """({0} - avg({0}) FILTER (NOT is_test) OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (NOT is_test) OVER (), 0), 1) AS {0}_scaled"""

STANDARD_SCALE = f"""
    WITH {HOLDOUT}
    SELECT record_id, if(is_test, 'test', 'train') AS split, {format_each(_SCALED, FEATURES)}
    FROM holdout"""

CONCAT_FEATURE_BLOCKS = f"""
    WITH {CURRENT_OUTCOMES}
    SELECT request_id, {format_each(FINITE, FEATURES)}, observed AS disease_progression,
           CASE WHEN requested_at IS NULL THEN 'target' WHEN observed IS NULL THEN 'features'
                ELSE 'both' END AS blocks
    FROM (SELECT DISTINCT * FROM score_requests) FULL JOIN current_outcomes USING (request_id)"""
