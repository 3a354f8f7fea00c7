"""DuckDB reference queries for the final output of the jobs in :mod:`slopewise.streaming.jobs`."""

from slopewise.plans.inputs_sql import (
    COMPLETE,
    CURRENT_OUTCOMES,
    FEATURE_LIST,
    FEATURE_NAMES,
    MAE,
    MEASURED_VALUES,
    PAIRS,
    R2,
    SCORED_REQUESTS,
    linear_fit_sql,
)

STREAM_SCORING = f"""
    WITH {SCORED_REQUESTS}
    SELECT request_id, requested_at, predicted, predicted > 200 AS is_flagged
    FROM scored_requests"""

STREAM_OUTCOME_UPSERT = f"WITH {CURRENT_OUTCOMES} SELECT * FROM current_outcomes"

STREAM_ERROR_MONITOR = f"""
    WITH {PAIRS}
    SELECT model_name, scored_at::DATE AS scored_day, count(*) AS n_pairs,
           avg(observed) AS mean_observed, avg(predicted) AS mean_predicted,
           {MAE} AS mae, {R2} AS r2
    FROM pairs GROUP BY ALL"""

STREAM_FEATURE_DRIFT = f"""
    WITH {MEASURED_VALUES}, base AS (
        SELECT column_name AS feature, avg(v) AS mean, stddev_pop(v) AS std
        FROM measured GROUP BY ALL),
    weeks AS (
        SELECT week_start, feature, count(*) FILTER (isfinite(v)) AS n_values,
               count(*) - n_values AS n_missing, avg(v) FILTER (isfinite(v)) AS week_mean
        FROM (SELECT date_trunc('week', requested_at)::DATE AS week_start,
                     unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_LIST}) AS v
              FROM (SELECT DISTINCT * FROM score_requests))
        GROUP BY week_start, feature)
    SELECT weeks.*, (week_mean - mean) / nullif(std, 0) AS shift
    FROM weeks LEFT JOIN base USING (feature)"""

STREAM_REVIEW_LOAD = """
    SELECT model_name, scored_at::DATE - back::INT AS window_start, count(*) AS n_scored,
           count(*) FILTER (predicted > 200) AS n_flagged, n_flagged / n_scored AS flagged_share
    FROM (SELECT DISTINCT * FROM prediction_log WHERE isfinite(predicted)), range(7) d(back)
    GROUP BY model_name, window_start"""

STREAM_MODEL_REFRESH = f"""
    WITH {COMPLETE}, {linear_fit_sql("SELECT *, 0 AS fit, false AS is_test FROM complete")}
    SELECT feature AS term, slope AS coefficient, n AS n_rows FROM terms
    UNION ALL
    SELECT 'intercept', intercept, train_rows FROM models"""
