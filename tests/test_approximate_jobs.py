"""Tests that sketch-based and sampling jobs stay within their stated error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from slopewise.catalog import JOBS
from slopewise.operators import profile
from slopewise.plans.inputs_sql import MEASURED_VALUES, PAIRS
from slopewise.sources.tables import FEATURES
from tests.brute_force import is_finite
from tests.made_up_tables import generate_tables
from tests.rough_tables import write_dirty_tables
from tests.support import load, to_row_tuples, run_sql


@pytest.fixture(scope="module", params=["shared", "made_up"])
def folder(request, data_root, tmp_path_factory):
    """Return a directory of tables large enough to force the sketches to drop values."""
    if request.param == "shared":
        return str(data_root / "sf0.01")
    return write_dirty_tables(generate_tables(30_000), tmp_path_factory.mktemp("large"))


def assert_near_quantile(
    value: float, sorted_values, q: float, rank_error: float
) -> None:
    last_index = len(sorted_values) - 1
    assert sorted_values[math.floor((q - rank_error) * last_index)] <= value
    assert value <= sorted_values[math.ceil((q + rank_error) * last_index)]


def test_site_quartiles_are_within_error_bounds(spark, folder):
    query = f"""WITH {MEASURED_VALUES} SELECT site_id, column_name, list(v ORDER BY v)
                    FROM measured WHERE site_id IS NOT NULL GROUP BY ALL"""
    expected = {
        (site, name): values
        for site, name, values in to_row_tuples(run_sql(folder, query))
    }
    rows = JOBS["describe_by_site_approx"](spark, folder).collect()
    assert len(rows) == len(expected)
    for row in rows:
        values = expected[row.site_id, row.column_name]
        exact_stats = len(values), np.mean(values), values[0], values[-1]
        assert (row.n_values, row.mean, row.min_value, row.max_value) == pytest.approx(
            exact_stats
        )
        for name, q in profile.QUARTILES.items():
            assert_near_quantile(row[name], values, q, 0.01)


def test_sketches_are_merged_across_partitions(spark, as_if_huge):
    df = spark.range(90_000, numPartitions=9).selectExpr(
        "1 AS g", "if(id < 5e4, id, NULL) AS v"
    )
    (row,) = profile.describe_groups(df, "g", ["v"]).collect()
    assert (row.n_values, row.mean, row.min_value, row.max_value) == (
        50_000,
        24_999.5,
        0,
        49_999,
    )
    for name, q in profile.QUARTILES.items():
        assert_near_quantile(row[name], range(50_000), q, 0.01)


def test_imputes_all_missing_values_with_approximate_medians(spark, folder):
    original = load(folder, "patient_records").sort_by("record_id")
    imputed = JOBS["impute_median_approx"](spark, folder).toArrow().sort_by("record_id")
    n_missing = 0
    for name in FEATURES:
        before = original[name].to_numpy()
        after = imputed[name].to_numpy()
        finite_mask = np.isfinite(before)
        assert (before[finite_mask] == after[finite_mask]).all()
        (fill_value,) = set(after[~finite_mask])
        assert is_finite(fill_value)
        assert_near_quantile(fill_value, np.sort(before[finite_mask]), 0.5, 0.001)
        n_missing += ~finite_mask
    assert (imputed["n_filled"].to_numpy() == n_missing).all()


def test_error_quantiles(spark, folder):
    query = f"""WITH {PAIRS} SELECT model_name, list(abs(observed - predicted))
                    FROM pairs GROUP BY ALL"""
    expected = dict(to_row_tuples(run_sql(folder, query)))
    rows = JOBS["error_quantiles_approx"](spark, folder).collect()
    assert len(rows) == len(expected)
    for row in rows:
        errors = sorted(expected[row.model_name])
        assert (row.n_pairs, row.worst_error) == (len(errors), errors[-1])
        for value, q in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(value, errors, q, 0.005)


@pytest.mark.parametrize("scale", [None, "sf0.001", "sf0.1"])
def test_cardinality_estimates_are_within_error_bounds(
    spark, made_up, data_root, scale
):
    data_dir = str(data_root / scale) if scale else made_up
    people = load(data_dir, "people")
    rows = JOBS["category_levels_approx"](spark, data_dir).collect()
    assert [row.column_name for row in rows] == [
        "person_id",
        "city",
        "postcode",
        "remarks",
    ]
    for name, n_values, estimate in rows:
        values = [value for value in people[name].to_pylist() if value]
        assert n_values == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03, abs=1)


def test_duplicates_do_not_change_cardinality_estimate(spark):
    distinct_df = spark.range(50_000).selectExpr("string(id) AS c")
    estimates = [
        profile.estimate_cardinality(df, ["c"]).first()
        for df in (distinct_df, distinct_df.union(distinct_df))
    ]
    assert estimates[0].approx_levels == estimates[1].approx_levels


def test_scatter_sample_is_unbiased_and_deterministic(spark, folder):
    query = f"""WITH {PAIRS} SELECT model_name, request_id, observed, predicted,
                    observed - predicted FROM pairs ORDER BY request_id"""
    all_pairs = defaultdict(list)
    sampled_pairs = defaultdict(list)
    for model, *pair in to_row_tuples(run_sql(folder, query)):
        all_pairs[model].append(tuple(pair))
    sample = sorted(to_row_tuples(JOBS["scatter_sample"](spark, folder)))
    assert sample == sorted(to_row_tuples(JOBS["scatter_sample"](spark, folder)))
    for model, sample_no, *pair in sample:
        sampled_pairs[model].append(tuple(pair))
        assert sample_no == len(sampled_pairs[model])
    for model, pairs in all_pairs.items():
        assert sampled_pairs[model] == sorted(set(sampled_pairs[model]) & set(pairs))
        assert len(sampled_pairs[model]) == min(len(pairs), 200)
        if len(pairs) > 200:
            for ordered in (pairs, sorted(pairs, key=lambda pair: pair[3])):
                assert (
                    60
                    <= len(set(sampled_pairs[model]) & set(ordered[: len(pairs) // 2]))
                    <= 140
                )
