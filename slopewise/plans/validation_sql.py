"""DuckDB reference queries for the jobs in :mod:`slopewise.plans.validation`."""

from slopewise.plans.inputs_sql import (
    BASELINE,
    BIAS,
    COMPLETE,
    FINITE,
    FOLD_SCORES,
    MAE,
    R2,
    REPEAT_SCORES,
    TEST_SCORES,
    residual_bands_sql,
    format_each,
    linear_fit_sql,
    prediction_grid_sql,
)
from slopewise.sources.tables import FEATURES

REPEATED_SPLIT_EVALUATION = f"""
    WITH {REPEAT_SCORES} SELECT fit AS random_state, mae, r2, train_rows, test_rows FROM scores"""

_SUMMARY_STATS = """unnest([count({0}), avg({0}), stddev_samp({0}), min({0}),
    quantile_cont({0}, 0.25), median({0}), quantile_cont({0}, 0.75), max({0})]) AS {0}"""

REPEATED_SPLIT_SUMMARY = f"""
    WITH {REPEAT_SCORES}
    SELECT unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
           {format_each(_SUMMARY_STATS, ["mae", "r2"])}
    FROM scores"""

CROSS_VALIDATE_LINEAR = f"""
    WITH {FOLD_SCORES}
    SELECT 'fold_' || fit AS metric, r2 AS value FROM scores
    UNION ALL
    SELECT unnest(['mean_r2', 'std_r2', 'min_r2', 'max_r2']),
           unnest(CASE WHEN count(r2) = 5 THEN [avg(r2), stddev_pop(r2), min(r2), max(r2)] END)
    FROM scores"""

CROSS_VALIDATE_SCALED = f"""
    WITH {FOLD_SCORES}
    SELECT fit AS fold, test_rows, mae, r2, mean AS bmi_mean, std AS bmi_std
    FROM scores JOIN terms USING (fit) WHERE feature = 'bmi'"""

_AGG_IF_ALL_FOLDS_SCORED = "CASE WHEN count(score) = 5 THEN {0}(score) END"

SCORE_SUMMARY = f"""
    WITH {FOLD_SCORES}
    FROM (SELECT metric, {format_each(_AGG_IF_ALL_FOLDS_SCORED, ["avg", "stddev_pop", "min", "max"])}
          FROM (SELECT unnest(['mae', 'r2']) AS metric, unnest([mae, r2]) AS score FROM scores)
          GROUP BY metric) summary(metric, mean, std, min, max)"""

FOLD_STABILITY = f"""
    WITH {FOLD_SCORES}
    SELECT metric, fold, score, avg(score) OVER own AS mean_score,
           stddev_pop(score) OVER own AS std_score, score - avg(score) OVER own AS deviation,
           row_number() OVER (PARTITION BY metric ORDER BY if(metric = 'r2', score, -score), fold)
           = 1 AS is_worst
    FROM (SELECT fit AS fold, unnest(['mae', 'r2']) AS metric, unnest([mae, r2]) AS score
          FROM scores)
    WHERE score IS NOT NULL WINDOW own AS (PARTITION BY metric)"""

_IMPUTED_FEATURE = (
    "coalesce({0}, median({0}) FILTER (fold != fit) OVER (PARTITION BY fit), 0)"
)
_IMPUTED_FOLDS = f"""
    SELECT fit, fold = fit AS is_test, [{format_each(_IMPUTED_FEATURE, FEATURES)}] AS x,
           disease_progression AS observed, {format_each("({0} IS NULL)::INT", FEATURES, " + ")} AS filled
    FROM (SELECT {format_each(FINITE)}, ntile(5) OVER (ORDER BY record_id) AS fold
          FROM patient_records WHERE isfinite(disease_progression)), range(1, 6) f(fit)"""

IMPUTED_CROSS_VALIDATION = f"""
    WITH {linear_fit_sql(_IMPUTED_FOLDS)}
    SELECT fit AS fold, count(*) AS test_rows, sum(filled)::BIGINT AS n_filled,
           {MAE} AS mae, {R2} AS r2
    FROM scored WHERE is_test GROUP BY fit"""

RESIDUAL_REPORT = f"""
    WITH {BASELINE}
    SELECT record_id, observed, predicted, observed - predicted AS residual,
           abs(residual) AS absolute_residual
    FROM scored WHERE is_test"""

_SCORED_WITH_SPLIT = "(SELECT *, if(is_test, 'test', 'train') AS split FROM scored)"

PREDICTION_GRID = f"WITH {BASELINE} {prediction_grid_sql(_SCORED_WITH_SPLIT, 'split')}"

RESIDUAL_BANDS = f"WITH {BASELINE} {residual_bands_sql(_SCORED_WITH_SPLIT, 'split')}"

SEGMENT_ERROR_REVIEW = f"""
    WITH {BASELINE}, members AS (
        SELECT observed, predicted,
               unnest(['sex', 'age', 'outcome', 'site', 'site_kind']) AS dimension,
               unnest([floor(sex)::BIGINT::VARCHAR, (10 * floor(age / 10))::BIGINT::VARCHAR,
                       (50 * floor(observed / 50))::BIGINT::VARCHAR, site_id::VARCHAR, site_kind])
               AS member
        FROM scored LEFT JOIN sites USING (site_id) WHERE is_test)
    SELECT dimension, coalesce(member, 'unknown') AS segment, count(*) AS n_rows, {MAE} AS mae,
           {BIAS} AS bias, max(abs(observed - predicted)) AS worst_error
    FROM members GROUP BY ALL"""

PREDICTION_INTERVALS = f"""
    WITH {BASELINE}, calibration AS (
        SELECT quantile_cont(observed - predicted, [0.05, 0.95]) AS tails
        FROM scored WHERE NOT is_test)
    SELECT record_id, observed, predicted, predicted + tails[1] AS lower_bound,
           predicted + tails[2] AS upper_bound,
           observed BETWEEN lower_bound AND upper_bound AS is_covered
    FROM scored, calibration WHERE is_test"""

_MONTHLY_SPLITS = """
    SELECT *, measured_at >= fit AS is_test
    FROM complete JOIN (SELECT DISTINCT date_trunc('month', measured_at)::DATE AS fit FROM complete)
    ON measured_at < fit + INTERVAL 1 MONTH"""

MONTHLY_RETRAIN_BACKTEST = f"""
    WITH {COMPLETE}, {linear_fit_sql(_MONTHLY_SPLITS)}, {TEST_SCORES}
    SELECT fit AS month_start, train_rows, test_rows, mae, r2 FROM scores WHERE train_rows >= 100"""

_ORDERS = """
    SELECT 0 AS fit, md5('42:' || l_orderkey) < '33333333' AS is_test,
           [count(*), sum(l_quantity), avg(l_discount)] AS x,
           sum(l_extendedprice * (1 - l_discount)) AS observed
    FROM lineitem WHERE isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount)
    GROUP BY l_orderkey"""

ORDER_REVENUE_HOLDOUT = f"""
    WITH {linear_fit_sql(_ORDERS, width=3)}, {TEST_SCORES}
    SELECT train_rows, test_rows, mae, r2 FROM scores"""
