"""DuckDB SQL equivalents of the jobs in :mod:`slopewise.plans.scoring`."""

from slopewise.plans.inputs_sql import (
    BIAS,
    CURRENT_OUTCOMES,
    FEATURE_LIST,
    FEATURE_NAMES,
    FINITE,
    HOLDOUT,
    MAE,
    PREDICTED,
    R2,
    REQUESTS,
    SCORED_REQUESTS,
    format_each,
    linear_fit_sql,
)
from slopewise.sources.tables import FEATURES

SCORE_WITH_SAVED_MODEL = (
    f"WITH {SCORED_REQUESTS} SELECT request_id, predicted FROM scored_requests"
)

_IMPUTED_FEATURES = f"[{format_each('coalesce({0}, {0}_median, 0)', FEATURES)}] AS x"
_IMPUTED_RECORDS = f"""
    SELECT 0 AS fit, false AS is_test, {_IMPUTED_FEATURES}, disease_progression AS observed
    FROM labelled, medians"""

SCORE_WITH_SAVED_PREPROCESSING = f"""
    WITH labelled AS (
        SELECT {format_each(FINITE)} FROM patient_records WHERE isfinite(disease_progression)),
    medians AS (SELECT {format_each("median({0}) AS {0}_median", FEATURES)} FROM labelled),
    {linear_fit_sql(_IMPUTED_RECORDS, alpha="1")}
    SELECT request_id, {format_each("({0} IS NULL)::BIGINT", FEATURES, " + ")} AS n_filled,
           {PREDICTED} AS predicted
    FROM (SELECT *, {_IMPUTED_FEATURES}
          FROM (SELECT DISTINCT request_id, {format_each(FINITE, FEATURES)} FROM score_requests), medians),
         models"""

DECISION_REVIEW_FLAGS = f"""
    WITH {SCORED_REQUESTS}
    SELECT request_id, site_id, requested_at, predicted
    FROM scored_requests WHERE predicted > 200"""

PREDICTION_CONTRIBUTIONS = f"""
    WITH {SCORED_REQUESTS}
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY abs(slope * (x[i] - mean)) DESC, i)
           - 1 AS contribution_rank,
           feature, slope * (x[i] - mean) AS contribution, predicted
    FROM scored_requests, terms WHERE x IS NOT NULL QUALIFY contribution_rank < 3"""

_UNPIVOT_FEATURES = (
    f"SELECT unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_LIST}) AS v"
)

TRAINING_RANGE_REVIEW = f"""
    WITH {HOLDOUT}, {REQUESTS}, ranges AS (
        SELECT feature, min(v) AS train_min, max(v) AS train_max
        FROM ({_UNPIVOT_FEATURES} FROM holdout WHERE NOT is_test) GROUP BY feature)
    SELECT ranges.*, count(v) AS n_values, count(*) FILTER (v < train_min) AS n_below,
           count(*) FILTER (v > train_max) AS n_above
    FROM ranges LEFT JOIN ({_UNPIVOT_FEATURES} FROM requests) cases
    ON cases.feature = ranges.feature AND isfinite(v) GROUP BY ALL"""

EXTERNAL_VALIDATION = f"""
    WITH {SCORED_REQUESTS}, {CURRENT_OUTCOMES}
    SELECT date_trunc('month', requested_at)::DATE AS month_start, count(*) AS n_cases,
           {MAE} AS mae, {R2} AS r2, {BIAS} AS bias
    FROM scored_requests JOIN current_outcomes USING (request_id)
    WHERE x IS NOT NULL GROUP BY ALL"""
