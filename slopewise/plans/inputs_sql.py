"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

These reference queries favour simplicity, using global sorts and pairwise joins. They are used to
verify the jobs on small tables and are never run by Spark.
"""

from collections.abc import Sequence

from slopewise.sources.tables import FEATURES, MEASURES, TARGET


def format_each(
    template: str, names: Sequence[str] = MEASURES, separator: str = ", "
) -> str:
    """Format ``template`` with each name (``{0}``) and one-based position (``{1}``), then join."""
    return separator.join(
        template.format(name, position) for position, name in enumerate(names, 1)
    )


FINITE = "CASE WHEN isfinite({0}) THEN {0} END AS {0}"
FEATURE_NAMES = f"{list(FEATURES)}"
FEATURE_LIST = f"[{format_each('{0}', FEATURES)}]"

PREDICTED = "intercept + list_sum(list_transform(x, lambda v, k: v * slopes[k]))"
MAE = "avg(abs(observed - predicted))"
BIAS = "avg(observed - predicted)"
R2 = """CASE WHEN count(*) < 2 THEN NULL
    WHEN min(observed) = max(observed) THEN (max(abs(observed - predicted)) = 0)::DOUBLE
    ELSE 1 - avg((observed - predicted) ** 2) / var_pop(observed) END"""

MEASURED_VALUES = f"""measured AS (
    SELECT * FROM (
        SELECT record_id, site_id, unnest({list(MEASURES)}) AS column_name,
               unnest(range({len(MEASURES)})) AS place, unnest([{format_each("{0}")}]) AS v
        FROM patient_records)
    WHERE isfinite(v))"""

COMPLETE = f"""complete AS (
    SELECT *, {FEATURE_LIST} AS x, {TARGET} AS observed
    FROM patient_records WHERE {format_each("isfinite({0})", separator=" AND ")})"""

HOLDOUT = f"""{COMPLETE}, holdout AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || record_id)) <= (count(*) OVER () + 4) // 5
              AS is_test
    FROM complete)"""

REQUESTS = f"""requests AS (
    SELECT *, CASE WHEN {format_each("isfinite({0})", FEATURES, " AND ")} THEN {FEATURE_LIST} END AS x
    FROM (SELECT DISTINCT * FROM score_requests))"""

CURRENT_OUTCOMES = """current_outcomes AS (
    SELECT * FROM outcomes WHERE isfinite(observed)
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY reported_at DESC, observed DESC) = 1)"""

PAIRS = f"""{CURRENT_OUTCOMES}, pairs AS (
    SELECT * FROM (SELECT DISTINCT * FROM prediction_log WHERE isfinite(predicted))
    JOIN current_outcomes USING (request_id))"""

_BIN = "if(hi = lo, 0, least(floor(({1} * ({0} - lo)) / (hi - lo)), {1} - 1))::BIGINT"


def prediction_grid_sql(pairs_table: str, model_col: str) -> str:
    """Build SQL for a 2D histogram of observed and predicted values per ``model_col``."""
    return f"""
        SELECT {model_col}, {_BIN.format("observed", 20)} AS observed_bin,
               {_BIN.format("predicted", 20)} AS predicted_bin,
               count(*) AS n_pairs, {MAE} AS mae, lo, hi
        FROM (SELECT *, min(least(observed, predicted)) OVER (PARTITION BY {model_col}) AS lo,
                     max(greatest(observed, predicted)) OVER (PARTITION BY {model_col}) AS hi
              FROM {pairs_table})
        GROUP BY ALL"""


def residual_bands_sql(pairs_table: str, model_col: str) -> str:
    """Build SQL for residual statistics grouped by ``model_col`` and prediction band."""
    return f"""
        SELECT {model_col}, {_BIN.format("predicted", 10)} AS band, count(*) AS n_pairs,
               {BIAS} AS bias, stddev_pop(observed - predicted) AS spread, {MAE} AS mae
        FROM (SELECT *, min(predicted) OVER (PARTITION BY {model_col}) AS lo,
                     max(predicted) OVER (PARTITION BY {model_col}) AS hi
              FROM {pairs_table})
        GROUP BY ALL"""


def linear_fit_sql(
    splits_query: str, width: int = len(FEATURES), alpha: str = "0"
) -> str:
    """Build CTEs that fit a standardized linear model per ``fit`` by Gauss-Jordan elimination.

    ``splits_query`` must return the columns ``fit, is_test, x, observed``. The CTEs include
    ``models`` and ``scored``. Features may be constant, but not collinear.
    """
    elimination_ctes = ",\n".join(
        f"""step{k} AS MATERIALIZED (
            SELECT a.fit, a.i, a.j,
                   CASE WHEN a.i = {k} THEN a.v / p.v ELSE a.v - c.v * r.v / p.v END AS v
            FROM step{k - 1} a
            JOIN step{k - 1} p ON p.fit = a.fit AND p.i = {k} AND p.j = {k}
            JOIN step{k - 1} r ON r.fit = a.fit AND r.i = {k} AND r.j = a.j
            JOIN step{k - 1} c ON c.fit = a.fit AND c.i = a.i AND c.j = {k})"""
        for k in range(1, width + 1)
    )
    return f"""sides AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({splits_query})),
        cells AS (
            SELECT fit, row_no, unnest(range(1, {width + 2})) AS i,
                   unnest(list_append(x, observed)) AS v
            FROM sides WHERE NOT is_test),
        scaling AS (
            SELECT fit, i, count(*) AS n, avg(v) AS mean, stddev_pop(v) AS std
            FROM cells GROUP BY ALL),
        z AS (
            SELECT fit, row_no, i, coalesce((v - mean) / nullif(std, 0), 0) AS z,
                   CASE WHEN i > {width} THEN v - mean ELSE z END AS u
            FROM cells JOIN scaling USING (fit, i)),
        step0 AS MATERIALIZED (
            SELECT fit, a.i, b.i AS j,
                   sum(a.z * b.u) + CASE WHEN a.i != b.i THEN 0 WHEN sum(a.z * b.u) = 0 THEN 1
                                         ELSE {alpha} END AS v
            FROM z a JOIN z b USING (fit, row_no) WHERE a.i <= {width} GROUP BY fit, a.i, b.i),
        {elimination_ctes},
        terms AS (
            SELECT fit, i, {FEATURE_NAMES}[i] AS feature, n, mean, std, v AS standardized,
                   coalesce(v / nullif(std, 0), 0) AS slope
            FROM step{width} JOIN scaling USING (fit, i) WHERE j > {width}),
        models AS (
            SELECT fit, y.n AS train_rows, y.mean AS mean_target,
                   list(slope ORDER BY t.i) AS slopes, y.mean - sum(slope * t.mean) AS intercept
            FROM terms t JOIN scaling y USING (fit) WHERE y.i > {width} GROUP BY fit, y.n, y.mean),
        scored AS (SELECT *, {PREDICTED} AS predicted FROM sides JOIN models USING (fit))"""


BASELINE = f"{HOLDOUT}, {linear_fit_sql('SELECT *, 0 AS fit FROM holdout')}"

SCORED_REQUESTS = f"""{BASELINE}, {REQUESTS},
    scored_requests AS (SELECT requests.*, {PREDICTED} AS predicted FROM requests, models)"""

_FOLD_SPLITS = """
    SELECT *, fold = fit AS is_test
    FROM (SELECT *, ntile(5) OVER (ORDER BY record_id) AS fold FROM complete), range(1, 6) f(fit)"""

_REPEATED_SPLITS = """
    SELECT *, row_number() OVER (PARTITION BY fit ORDER BY md5(fit || ':' || record_id))
              <= (count(*) OVER (PARTITION BY fit) + 4) // 5 AS is_test
    FROM complete, range(20) s(fit)"""

TEST_SCORES = f"""scores AS (
    SELECT fit, train_rows, count(*) AS test_rows, {MAE} AS mae, {R2} AS r2, {BIAS} AS bias
    FROM scored WHERE is_test GROUP BY ALL)"""

FOLD_SCORES = f"{COMPLETE}, {linear_fit_sql(_FOLD_SPLITS)}, {TEST_SCORES}"
REPEAT_SCORES = f"{COMPLETE}, {linear_fit_sql(_REPEATED_SPLITS)}, {TEST_SCORES}"
