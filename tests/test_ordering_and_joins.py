import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slopewise.execution import measure
from slopewise.operators import ordering
from slopewise.operators.joins import join_lookup, outer_join_blocks
from slopewise.operators.ordering import Running
from tests.support import INF, assert_same_rows, make_dataframe, get_query_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with one hot group key and one hot sort value."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", 'q"\\', "𠮷", None]
    values = [5.0] * 6 + [None, -INF, INF, 0.1, 7.0]
    rows = [
        (rng.choice(groups), rng.choice(values), 2**62 + i, i % 7) for i in range(600)
    ]
    return make_dataframe(spark, rows, "g STRING, v DOUBLE, id BIGINT, w BIGINT")


@pytest.mark.parametrize("group_by", [[], ["g"]])
def test_running_totals_match_window_aggregates(skewed, as_if_huge, group_by):
    window = Window.partitionBy(*group_by).orderBy("v", "id")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {"total": Running(F.sum, F.col("w")), "top": Running(F.max, F.col("id"))}
    assert_same_rows(
        ordering.with_running_totals(skewed, totals, ["v", "id"], group_by),
        skewed.select("*", F.sum("w").over(window), F.max("id").over(window)),
    )


def test_hot_key_is_split_across_range_partitions(skewed, as_if_huge):
    sizes = (
        ordering._with_range_partition_id(skewed, ["g", "v", "id"])
        .groupBy("_range")
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < 600 / 10


def test_row_index_handles_empty_input(skewed):
    assert ordering.with_row_index(skewed.filter("w < 0"), "place", ["id"]).count() == 0


@pytest.mark.parametrize("limit", [3, 5000])
def test_top_n_per_group_matches_row_number_filter(skewed, limit):
    row_number = F.row_number().over(Window.partitionBy("g").orderBy("w", "id"))
    assert_same_rows(
        ordering.top_n_per_group(skewed, "place", ["w", "id"], ["g"], limit),
        skewed.withColumn("place", row_number).filter(F.col("place") <= limit),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_broadcasts_only_hot_keys(spark, skewed, as_if_huge, how):
    lookup_df = make_dataframe(
        spark, [("hot", 1), ("a", 2), ("𠮷", 3), ("b", 4), (None, 5)], "g STRING, n INT"
    )
    joined_df = join_lookup(skewed, measure(lookup_df), ["g"], how)
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "g", how))


def test_broadcast_size_check_includes_string_length(spark):
    long_strings_df = spark.range(70).selectExpr("repeat('x', 1000000) || id AS text")
    assert not measure(long_strings_df).fits_broadcast
    assert measure(spark.range(70)).fits_broadcast


def test_blocks_are_outer_joined_by_key(spark):
    blocks = {
        "left": make_dataframe(spark, [(1, "a"), (2, "b")], "id INT, x STRING"),
        "right": make_dataframe(spark, [(3, 30), (2, 20)], "id INT, y INT"),
    }
    assert_same_rows(
        outer_join_blocks(blocks, "id", "blocks"),
        [
            (1, "a", None, ["left"]),
            (2, "b", 20, ["left", "right"]),
            (3, None, 30, ["right"]),
        ],
    )
