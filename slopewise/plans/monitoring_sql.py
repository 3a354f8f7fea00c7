"""DuckDB SQL equivalents of the jobs in :mod:`slopewise.plans.monitoring`."""

from slopewise.plans.inputs_sql import (
    CURRENT_OUTCOMES,
    FEATURE_LIST,
    FEATURE_NAMES,
    MAE,
    MEASURED_VALUES,
    PAIRS,
    R2,
    residual_bands_sql,
    prediction_grid_sql,
)

ALIGN_PREDICTIONS = f"""
    WITH {CURRENT_OUTCOMES}
    SELECT request_id, model_name, observed, predicted, abs(observed - predicted) AS absolute_error
    FROM (SELECT DISTINCT request_id, model_name,
                 CASE WHEN isfinite(predicted) THEN predicted END AS predicted FROM prediction_log)
    LEFT JOIN current_outcomes USING (request_id)"""

LOGGED_MODEL_METRICS = f"""
    WITH {PAIRS}
    SELECT model_name, unnest(['mae', 'r2']) AS metric, unnest([{MAE}, {R2}]) AS value,
           count(*) AS n_pairs
    FROM pairs GROUP BY model_name"""

OBSERVED_VS_PREDICTED_GRID = (
    f"WITH {PAIRS} {prediction_grid_sql('pairs', 'model_name')}"
)

RESIDUAL_PROFILE = f"WITH {PAIRS} {residual_bands_sql('pairs', 'model_name')}"

PAIRED_MODEL_COMPARISON = f"""
    WITH {PAIRS}, errors AS (SELECT *, abs(observed - predicted) AS miss FROM pairs)
    SELECT a.model_name AS model_a, b.model_name AS model_b, site_id, count(*) AS n_cases,
           avg(a.miss) AS mae_a, avg(b.miss) AS mae_b, count(*) FILTER (a.miss < b.miss) AS wins_a,
           count(*) FILTER (b.miss < a.miss) AS wins_b
    FROM errors a JOIN errors b USING (request_id, site_id)
    WHERE a.model_name < b.model_name GROUP BY ALL"""

THRESHOLD_TRADEOFFS = f"""
    WITH {PAIRS}, counts AS (
        SELECT model_name, threshold,
               count(*) FILTER (observed > 200 AND predicted > threshold) AS true_pos,
               count(*) FILTER (observed <= 200 AND predicted > threshold) AS false_pos,
               count(*) FILTER (observed > 200 AND predicted <= threshold) AS false_neg,
               count(*) FILTER (observed <= 200 AND predicted <= threshold) AS true_neg
        FROM pairs, range(100, 301, 10) t(threshold) GROUP BY ALL)
    SELECT *, true_pos / nullif(true_pos + false_neg, 0) AS sensitivity,
           true_neg / nullif(true_neg + false_pos, 0) AS specificity,
           false_pos + 4 * false_neg AS cost,
           row_number() OVER (PARTITION BY model_name ORDER BY cost, threshold DESC) = 1
           AS is_cheapest
    FROM counts"""

REVIEW_BUDGET_LIST = """
    SELECT model_name, request_id, site_id, date_trunc('month', scored_at)::DATE AS month_start,
           row_number() OVER (PARTITION BY model_name, site_id, month_start
                              ORDER BY predicted DESC, request_id) AS priority,
           predicted
    FROM (SELECT DISTINCT * FROM prediction_log WHERE isfinite(predicted))
    JOIN sites USING (site_id)
    QUALIFY priority <= review_budget"""

FEATURE_DRIFT = f"""
    WITH {MEASURED_VALUES}, recent AS (
        SELECT date_trunc('month', requested_at)::DATE AS month_start,
               unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_LIST}) AS v
        FROM (SELECT DISTINCT * FROM score_requests)),
    together AS (
        SELECT *, true AS is_recent FROM recent WHERE isfinite(v)
        UNION ALL
        SELECT month_start, column_name, v, false
        FROM measured, (SELECT DISTINCT month_start FROM recent)),
    gaps AS (
        SELECT *, abs(sum(is_recent::INT) OVER upto / sum(is_recent::INT) OVER own
                      - sum(1 - is_recent::INT) OVER upto / sum(1 - is_recent::INT) OVER own) AS gap
        FROM together
        WINDOW own AS (PARTITION BY month_start, feature),
               upto AS (PARTITION BY month_start, feature ORDER BY v))
    SELECT month_start, feature, count(*) FILTER (is_recent) AS n_values,
           avg(v) FILTER (is_recent) AS month_mean, avg(v) FILTER (NOT is_recent) AS base_mean,
           max(gap) AS max_gap
    FROM gaps GROUP BY ALL HAVING bool_or(is_recent) AND NOT bool_and(is_recent)"""
