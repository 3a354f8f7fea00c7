import numpy as np
import pytest

from slopewise.llm import embeddings, jobs
from tests.llm.support import summarise_connected_components
from tests.support import INF, NAN, assert_same_rows, make_dataframe, to_row_tuples

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


@pytest.mark.parametrize(
    "spread", [np.ones(40), 0.5 ** np.arange(40) + 0.01], ids=["even", "steep"]
)
def test_near_duplicates_match_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(embeddings, "STRIP_ROWS", 32)
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(60, 40))[
        np.r_[np.zeros(200, int), rng.integers(60, size=400)]
    ]
    vectors = (centroids + rng.normal(0, 0.22, (600, 40))) * spread
    keys = (rng.permutation(600) - 300).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = list(zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1))))
    result = embeddings.near_duplicates(
        make_dataframe(spark, zip(keys, vectors.tolist()), VECTOR_SCHEMA)
    )
    assert len(edges) > 1000
    assert_same_rows(
        result,
        [
            (*row, row[0] == row[2])
            for row in summarise_connected_components(keys, edges)
        ],
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]] * 2
    valid = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    others = [
        (None, [1.0, 1.0]),
        (30, [1.0, 1.0, 0.0]),
        (31, [1.0] * 5000),
        (32, [2.0] * 5000),
    ]
    rows = [(*row, "x") for row in (*enumerate(invalid), *valid, *others)]
    result = embeddings.near_duplicates(
        make_dataframe(spark, rows, f"{VECTOR_SCHEMA}, digest STRING")
    )
    singletons = [(key, 0, key, True) for key in (*range(12), None, 30)]
    clustered = [(key, 3, 20, key == 20) for key, _ in valid]
    assert_same_rows(
        result, [*singletons, *clustered, (31, 1, 31, True), (32, 1, 31, False)]
    )
    assert (
        embeddings.near_duplicates(make_dataframe(spark, [], VECTOR_SCHEMA)).count()
        == 0
    )


def test_job_flags_only_the_injected_duplicate(spark, corpus):
    duplicates = jobs.embedding_duplicates(spark, corpus).filter("NOT kept")
    assert to_row_tuples(duplicates) == [(-2, 1, -3, False)]
