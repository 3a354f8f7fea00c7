from collections import Counter

import numpy as np
import pytest

from slopewise.llm import jobs, jobs_sql, mixing
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_leading_columns_match,
    documents,
    words,
)
from tests.support import assert_same_rows, make_dataframe


def redistribute_budget(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def test_sizes_match_reference_sql(spark, corpus):
    query = jobs_sql.DOCUMENT_AND_SOURCE_SIZES
    assert_leading_columns_match(jobs.curriculum_mix(spark, corpus), corpus, query)


def test_targets_are_capped_redistributed_and_met_in_any_row_order(spark):
    n_documents = {
        "": 4,
        "Z": 300,
        "a": 40,
        "~": 90,
        "é": 10,
        "\uffff": 1,
        "𠮷": 100,
        None: 60,
    }
    sources = [source for source, n in n_documents.items() for _ in range(n)]
    rows = [
        (doc_id, "w " * (doc_id % 17), source) for doc_id, source in enumerate(sources)
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
    targets = redistribute_budget(
        source_sizes, dict(zip(n_documents, [3, 1, 2] * 3)), 1.5
    )

    plan_rows = mixing.plan_mix(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA), jobs.CURRICULUM
    ).collect()
    for row in plan_rows:
        sampled_sizes[sources[row.doc_id]] += row.taken
        assert row.target == pytest.approx(targets[sources[row.doc_id]])
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 8 for source in n_documents
    )
    reordered_plan_df = mixing.plan_mix(
        make_dataframe(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(3),
        jobs.CURRICULUM,
    )
    assert_same_rows(reordered_plan_df, plan_rows)


def test_mix_order_follows_weight_schedules(spark):
    schedules = {"early": (4, 0, 0), "late": (0, 0, 4), "steady": (1, 1, 1)}
    rows = [
        (doc_id, "w " * 10, source) for doc_id, source in enumerate([*schedules] * 200)
    ]
    curriculum = mixing.Curriculum([schedules.pop("steady")], by_source=schedules)
    mixed_rows = mixing.build_mix(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA), curriculum
    ).collect()
    assert sorted(row.doc_id for row in mixed_rows) == list(range(600))
    assert [row.position for row in mixed_rows] == pytest.approx(
        range(5, 6000, 10), abs=15
    )

    progress = np.linspace(0, 1, 10_001)
    weights = {
        source: np.interp(progress, (0, 0.5, 1), schedule)
        for source, schedule in schedules.items()
    }
    cumulative_total = np.cumsum(sum(weights.values()) + 1) / 50
    for source, source_weights in weights.items():
        expected_counts = np.interp(
            np.arange(1, 601), cumulative_total, np.cumsum(source_weights) / 50
        )
        assert np.cumsum([row.source == source for row in mixed_rows]) == pytest.approx(
            expected_counts, abs=2
        )


@pytest.mark.parametrize("is_huge", [False, True])
def test_job_reports_the_interleaved_mix(spark, tmp_path, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rows = [
        (doc_id or None, "w " * ((doc_id + 1) % 7), ["a", "b", None][doc_id % 3])
        for doc_id in range(90)
    ]
    docs_df = make_dataframe(spark, rows + rows[:4], DOCUMENT_SCHEMA)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    ordered_ids = [
        row.doc_id for row in mixing.build_mix(docs_df, jobs.CURRICULUM).collect()
    ]

    def get_min_max(values: list) -> tuple:
        return min(values, default=None), max(values, default=None)

    expected = []
    for row in mixing.plan_mix(docs_df, jobs.CURRICULUM).collect():
        ranks = [
            rank for rank, doc_id in enumerate(ordered_ids) if doc_id == row.doc_id
        ]
        expected.append((*row[:5], *get_min_max(row.positions), *get_min_max(ranks)))
    assert_same_rows(jobs.curriculum_mix(spark, str(tmp_path)), expected)


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = "w " * 100_000
    rows = [
        (None, "a b", None, 7),
        (1, None, "s", 7),
        (2, "", "t", 7),
        *[(3, long_text, "s", None)] * 2,
    ]
    docs_df = make_dataframe(spark, rows, f"{DOCUMENT_SCHEMA}, _ticket INT")
    two_epoch_curriculum = mixing.Curriculum([(1, 1)], budget=5)
    assert_same_rows(
        mixing.build_mix(docs_df, two_epoch_curriculum).drop("position"),
        [rows[0]] * 2 + [rows[3]] * 4,
    )
    assert mixing.plan_mix(documents(spark, []), two_epoch_curriculum).count() == 0
    assert mixing.audit_mix(documents(spark, []), two_epoch_curriculum).count() == 0
    with pytest.raises(ValueError, match="same number"):
        mixing.Curriculum([(1, 1), (1, 2, 3)])
