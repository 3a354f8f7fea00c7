"""Check that jobs match their reference SQL, where it exists, and use scalable query plans."""

import pytest

from slopewise.catalog import JOBS
from tests.support import assert_matches_sql, get_query_plan, get_job_sql

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


@pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
def test_job_matches_reference_sql(job_run, tables, name):
    assert_matches_sql(job_run(name).result, tables, get_job_sql(name))


@pytest.mark.parametrize("name", JOBS)
def test_executed_plans_have_no_unscalable_operators(job_run, name):
    operators = job_run(name).steps
    assert "Scan parquet" in operators and not operators & UNSCALABLE_OPERATORS


@pytest.mark.parametrize(
    "name", ["category_codes", "feature_drift", "residual_profile"]
)
def test_job_matches_sql_with_broadcast_disabled(spark, tables, as_if_huge, name):
    assert_matches_sql(JOBS[name](spark, tables), tables, get_job_sql(name))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables):
    plan = get_query_plan(JOBS["filter_and_derive"](spark, tables))
    assert "GreaterThan(bp,0.0), EqualTo(sex,2.0)" in plan
    assert (
        "struct<record_id:bigint,sex:double,bp:double,s1:double,s2:double,s3:double>"
        in plan
    )


@pytest.mark.parametrize("name", ["train_test_split", "kfold_assign", "impute_median"])
def test_rows_are_labelled_without_a_shuffle(spark, tables, name):
    assert "Exchange" not in get_query_plan(JOBS[name](spark, tables))


@pytest.mark.parametrize("name", ["review_budget_list", "scatter_sample"])
def test_group_limit_is_applied_before_shuffle(spark, tables, name):
    assert ", Partial" in get_query_plan(JOBS[name](spark, tables))
