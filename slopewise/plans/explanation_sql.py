"""DuckDB reference queries for the jobs in :mod:`slopewise.plans.explanation`."""

from slopewise.plans.inputs_sql import (
    BASELINE,
    COMPLETE,
    HOLDOUT,
    REPEAT_SCORES,
    TEST_SCORES,
    linear_fit_sql,
)

# Fit 0 is the holdout split; fits 1-5 are the cross-validation folds.
_HOLDOUT_AND_FOLDS = """
    SELECT x, observed, fit, if(fit = 0, held_back, fold = fit) AS is_test
    FROM (SELECT x, observed, is_test AS held_back, ntile(5) OVER (ORDER BY record_id) AS fold
          FROM holdout), range(6) f(fit)"""

CASE_STUDY = f"""
    WITH {HOLDOUT}, {linear_fit_sql(_HOLDOUT_AND_FOLDS)}, {TEST_SCORES}
    SELECT *
    FROM (SELECT avg(mae) AS cv_mae, CASE WHEN count(r2) = 5 THEN avg(r2) END AS cv_r2
          FROM scores WHERE fit > 0),
         (SELECT mae AS test_mae, r2 AS test_r2 FROM scores WHERE fit = 0),
         (SELECT first(feature ORDER BY standardized DESC, i) AS strongest_positive,
                 max(standardized) AS highest_coefficient,
                 first(feature ORDER BY standardized, i) AS strongest_negative,
                 min(standardized) AS lowest_coefficient
          FROM terms WHERE fit = 0)"""

COEFFICIENT_RANKING = f"""
    WITH {BASELINE}
    SELECT feature, slope AS coefficient, abs(slope) AS absolute_coefficient,
           row_number() OVER (ORDER BY abs(slope) DESC, i) - 1 AS coefficient_rank,
           row_number() OVER (ORDER BY abs(standardized) DESC, i) - 1 AS standardized_rank
    FROM terms"""

STANDARDIZED_COEFFICIENTS = f"""
    WITH {BASELINE}
    SELECT feature, mean AS train_mean, std AS train_std, standardized AS coefficient,
           row_number() OVER (ORDER BY standardized, i) - 1 AS coefficient_rank
    FROM terms"""

COEFFICIENT_STABILITY = f"""
    WITH {REPEAT_SCORES}
    SELECT feature, avg(standardized) AS mean_coefficient,
           stddev_samp(standardized) AS std_coefficient, min(standardized) AS min_coefficient,
           max(standardized) AS max_coefficient,
           count(*) FILTER (standardized > 0) AS times_positive,
           count(*) FILTER (place <= 3) AS times_top3
    FROM (SELECT *, row_number() OVER (PARTITION BY fit ORDER BY abs(standardized) DESC, i) AS place
          FROM terms)
    GROUP BY feature"""

_LARGE_SITES = """
    SELECT *, site_id AS fit, false AS is_test FROM complete WHERE site_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY site_id) >= 30"""

PER_SITE_MODELS = f"""
    WITH {COMPLETE}, {linear_fit_sql(_LARGE_SITES)}
    SELECT fit AS site_id, feature, standardized AS coefficient, mean_target AS intercept,
           train_rows AS n_rows
    FROM terms JOIN models USING (fit)"""
