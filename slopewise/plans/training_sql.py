"""DuckDB reference queries for the jobs in :mod:`slopewise.plans.training`."""

from slopewise.plans.inputs_sql import (
    BASELINE,
    FEATURE_NAMES,
    HOLDOUT,
    TEST_SCORES,
    linear_fit_sql,
)

TRAIN_BASELINE_MODEL = f"""
    WITH {BASELINE}, {TEST_SCORES}
    SELECT unnest(['MAE', 'R-squared']) AS metric, unnest([mae, r2]) AS value, train_rows, test_rows
    FROM scores"""

_RIDGE_PATH_SPLITS = "SELECT *, unnest([1, 100, 10000]) AS fit FROM holdout"

RIDGE_COEFFICIENTS = f"""
    WITH {HOLDOUT}, {linear_fit_sql(_RIDGE_PATH_SPLITS, alpha="fit")}
    SELECT fit::BIGINT AS alpha, feature, standardized AS coefficient, slope AS raw_coefficient
    FROM terms"""

# The fit ID is alpha * 10 + inner fold, where fold 0 is the refit on the full training set.
_ALPHA_SEARCH_SPLITS = """
    SELECT x, observed, (10 ** (power + 1))::BIGINT + tested AS fit,
           if(tested = 0, held_back, fold = tested) AS is_test
    FROM (SELECT x, observed, is_test AS held_back,
                 ntile(5) OVER (PARTITION BY is_test ORDER BY record_id) AS fold FROM holdout),
         range(6) a(power), range(6) f(tested)
    WHERE tested = 0 OR NOT held_back"""

RIDGE_ALPHA_SEARCH = f"""
    WITH {HOLDOUT}, {linear_fit_sql(_ALPHA_SEARCH_SPLITS, alpha="fit // 10")}, {TEST_SCORES}, searched AS (
        SELECT fit // 10 AS alpha, avg(mae) FILTER (fit % 10 > 0) AS cv_mae,
               max(mae) FILTER (fit % 10 = 0) AS refit_mae
        FROM scores GROUP BY ALL)
    SELECT alpha, cv_mae, alpha = chosen AS is_chosen, if(is_chosen, refit_mae, NULL) AS test_mae
    FROM searched, (SELECT max(alpha) AS chosen FROM searched
                    WHERE cv_mae <= (SELECT min(cv_mae) FROM searched) * (1 + 1e-9))"""

_ABLATION_SPLITS = """
    SELECT fit, is_test, observed, list_transform(x, lambda v, i: if(i = fit, 0, v)) AS x
    FROM holdout, range(11) d(fit)"""

FEATURE_ABLATION = f"""
    WITH {HOLDOUT}, {linear_fit_sql(_ABLATION_SPLITS)}, {TEST_SCORES}
    SELECT coalesce({FEATURE_NAMES}[fit], 'none') AS dropped, mae, r2 FROM scores"""
