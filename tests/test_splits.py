from collections import Counter
from hashlib import md5

import numpy as np
import pytest

from slopewise.errors import NotEnoughRowsError
from slopewise.operators import hash_cuts, splits
from tests.brute_force import get_holdout_keys
from tests.support import make_dataframe, to_row_tuples


def ids(df) -> set:
    return {row.id for row in df.select("id").collect()}


@pytest.mark.parametrize(
    "n_rows, n_test", [(0, 0), (1, 1), (15, 3), (442, 89), (20_001, 4001)]
)
def test_exact_split_holds_out_20_percent_rounded_up(spark, n_rows, n_test):
    split = splits.exact_split(spark.range(n_rows), "id")
    assert ids(split.test) == get_holdout_keys(range(n_rows))
    assert (split.test.count(), split.train.count()) == (n_test, n_rows - n_test)


@pytest.mark.parametrize("max_rows", [None, 10**9])
def test_hash_cutoff_is_found_by_prefix_search_and_fallback(
    spark, monkeypatch, max_rows
):
    monkeypatch.setattr(hash_cuts, "MAX_CELLS", 300)
    split = splits.exact_split(
        spark.range(20_000), "id", max_rows=max_rows, sums=["sum(id)"]
    )
    expected = get_holdout_keys(range(20_000))
    assert ids(split.test) == expected
    assert np.sum(split.train_sums) == sum(range(20_000)) - sum(expected)


def test_rows_with_same_key_stay_in_same_split(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 'hot', string(id)) AS id")
    split = splits.exact_split(df, "id")
    assert not ids(split.test) & ids(split.train)
    assert split.test.count() >= 600


@pytest.mark.parametrize("max_cells", [100, hash_cuts.MAX_CELLS])
def test_repeated_splits_match_individual_splits(spark, monkeypatch, max_cells):
    monkeypatch.setattr(hash_cuts, "MAX_CELLS", max_cells)
    seeds = [*range(8), 42]
    with splits.repeated_splits(spark.range(2000), "id", seeds) as repeats:
        test_rows = set(to_row_tuples(repeats.held_out().select("random_state", "id")))
        train_df, parts_by_seed = repeats.training_parts()
        train_rows = to_row_tuples(train_df.select("random_state", "id"))
    assert not repeats.rows.storageLevel.useMemory
    for seed in seeds:
        expected = get_holdout_keys(range(2000), seed)
        assert {key for row_seed, key in test_rows if row_seed == seed} == expected
        train_keys = sorted(
            key for part, key in train_rows if part in parts_by_seed[seed]
        )
        assert train_keys == sorted(set(range(2000)) - expected)


@pytest.mark.parametrize(
    "key", ["id", "if(id % 50 = 0, NULL, id DIV 2)", "if(id % 5 = 0, 7, id)"]
)
def test_repeated_splits_scan_input_once_for_any_key_distribution(spark, key):
    n_read = spark.sparkContext.accumulator(0)
    seeds = range(8)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    df = spark.range(5000).selectExpr(f"{key} AS id")
    with splits.repeated_splits(
        df.mapInArrow(count_rows, df.schema), "id", seeds
    ) as repeats:
        test_rows = to_row_tuples(repeats.held_out().select("random_state", "id"))
        train_df, parts_by_seed = repeats.training_parts()
        train_rows = to_row_tuples(train_df.select("random_state", "id"))
        first_train_counts = Counter(row.id for row in repeats.split(0).train.collect())
    assert n_read.value == 5000
    key_counts = Counter(row.id for row in df.collect())
    for seed in seeds:
        digests = {
            k: md5(f"{seed}:{k}".encode()).hexdigest()
            for k in key_counts
            if k is not None
        }
        cutoff = sorted(digests[k] for k in key_counts.elements() if k is not None)[999]
        expected = Counter(
            {k: key_counts[k] for k, digest in digests.items() if digest <= cutoff}
        )
        assert Counter(k for row_seed, k in test_rows if row_seed == seed) == expected
        assert (
            Counter(k for part, k in train_rows if part in parts_by_seed[seed])
            == key_counts - expected
        )
        assert seed or first_train_counts == key_counts - expected


def test_repeated_splits_accept_empty_input_and_reject_all_null_keys(spark):
    with splits.repeated_splits(spark.range(0), "id", [0, 1]) as repeats:
        assert repeats.held_out().count() == 0
    null_keys_df = spark.range(9).selectExpr("bigint(NULL) AS id")
    with pytest.raises(ValueError, match="must not be null"), splits.repeated_splits(
        null_keys_df, "id"
    ):
        pass


def test_approximate_split_is_stable_when_rows_are_added(spark):
    small_test_ids, large_test_ids = (
        ids(splits.approximate_split(spark.range(n), "id").test) for n in (500, 5000)
    )
    assert small_test_ids == {key for key in large_test_ids if key < 500}
    assert len(large_test_ids) == pytest.approx(1000, abs=100)


def test_folds_are_contiguous_with_larger_folds_first(spark):
    keys = [2**62 + 3 * i for i in range(440)] + [-5, 0]
    folds_df = splits.contiguous_folds(
        make_dataframe(spark, zip(keys), "id BIGINT"), "id"
    ).rows
    folds_in_key_order = [fold for _, fold in sorted(to_row_tuples(folds_df))]
    assert folds_in_key_order == [1] * 89 + [2] * 89 + [3] * 88 + [4] * 88 + [5] * 88


def test_too_few_rows_or_invalid_test_size_raises(spark):
    with pytest.raises(NotEnoughRowsError, match="5 folds from 4 rows"):
        splits.contiguous_folds(spark.range(4), "id")
    with pytest.raises(ValueError, match="test_size"):
        splits.exact_split(spark.range(4), "id", test_size=1)


def test_grouped_folds_preserve_groups_and_are_balanced_and_stable(spark):
    def assign_folds(n_rows):
        df = spark.range(n_rows).selectExpr(
            "id", "if(id % 10 = 0, NULL, id DIV 4) AS patient"
        )
        return set(to_row_tuples(splits.assign_grouped_folds(df, "patient", "id").rows))

    assignments = assign_folds(10_000)
    patient_folds = {
        (patient, fold) for _, patient, fold in assignments if patient is not None
    }
    assert len(patient_folds) == 2500
    ungrouped_folds = [fold for _, patient, fold in assignments if patient is None]
    for folds in ([fold for _, fold in patient_folds], ungrouped_folds):
        fractions = [Counter(folds)[fold] / len(folds) for fold in range(1, 6)]
        assert fractions == pytest.approx([0.2] * 5, abs=2 / len(folds) ** 0.5)
    assert assign_folds(1000) <= assignments
