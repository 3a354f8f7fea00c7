import logging
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slopewise.llm import cores, jaccard, jobs, links
from slopewise.llm.shingles import compute_minhashes, hash_shingles
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    summarise_connected_components,
    prose,
    words,
)
from tests.support import assert_same_rows, make_dataframe, load


def deduplicate_brute_force(keys, texts) -> list[tuple]:
    tokenized = map(words, texts)
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if a and 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))
    ]
    return [
        (key, root, degree, key == root)
        for key, degree, root in summarise_connected_components(keys, edges)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    tokens = text.split()
    for idx in rng.sample(range(len(tokens)), n_edits):
        tokens[idx] = str(rng.random())
    return " ".join(tokens)


def test_job_matches_brute_force(spark, corpus):
    docs = load(corpus, "documents").to_pydict()
    assert_same_rows(
        jobs.jaccard_join(spark, corpus),
        deduplicate_brute_force(docs["doc_id"], docs["text"]),
    )


def test_large_clusters_and_chains_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 16)
    rng = random.Random(1)
    tokens = prose(2, 400).split()
    texts = [
        apply_random_edits(prose(1, 120), rng.randint(0, 3), rng) for _ in range(150)
    ]
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{prose(3, 60)} {prose(100 + n, 30)}" for n in range(60)]
    rng.shuffle(texts)
    result = jaccard.cluster_near_duplicates(documents(spark, texts))
    assert_same_rows(result, deduplicate_brute_force(range(len(texts)), texts))


def test_highly_similar_texts_skip_pairwise_verification(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 16)
    verified_ids = []
    original_verify = jaccard._verified

    def verify_spy(tiles, *args):
        verified_ids.extend(row.id for row in tiles.collect())
        return original_verify(tiles, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    texts = [
        prose(2, 100),
        prose(2, 99),
        *(f"{prose(1, 100)} visit {n % 290}" for n in range(300)),
    ]
    result = jaccard.cluster_near_duplicates(documents(spark, texts))
    assert_same_rows(result, deduplicate_brute_force(range(len(texts)), texts))
    assert set(verified_ids) == {0, 1}


def test_core_members_form_a_clique(spark):
    rng = random.Random(4)
    texts = [
        apply_random_edits(prose(1, rng.randint(170, 230)), n % 5, rng)
        for n in range(200)
    ]
    rows = [(n, bytes([n]), text, 1, 7, 1 / 50) for n, text in enumerate(texts)]
    schema = "id BIGINT, digest BINARY, text STRING, n_copies BIGINT, group BIGINT, load DOUBLE"
    members = make_dataframe(spark, rows, schema)
    core_rows = cores.count_core_links(
        members, members.drop("group", "load"), 0.8, 5
    ).collect()
    expected = deduplicate_brute_force(
        [row.id for row in core_rows], [texts[row.id] for row in core_rows]
    )
    assert 20 < len(core_rows) < 150
    assert [(row.id, row.root, row.n_links) for row in core_rows] == [
        row[:3] for row in expected
    ]


def test_clusters_distinct_texts_with_duplicate_ids(spark):
    texts = [prose(seed, n_words) for seed in range(20) for n_words in (100, 99)]
    docs = make_dataframe(
        spark, [(5, text, None) for text in [*texts, prose(99, 100)]], DOCUMENT_SCHEMA
    )
    assert_same_rows(
        jaccard.cluster_near_duplicates(docs),
        [(5, 5, 1, True)] * 40 + [(5, 5, 0, True)],
    )


def test_prefix_length_decreases_for_pairs_at_similarity_threshold(spark, caplog):
    texts = [prose(seed, n_words) for seed in range(40) for n_words in (54, 44, 43)]
    with caplog.at_level(logging.INFO, jaccard.log.name):
        result = jaccard.cluster_near_duplicates(documents(spark, texts))
    prefix_lengths = [
        record.args[0] for record in caplog.records if record.name == jaccard.log.name
    ]
    assert prefix_lengths == [6, 5]
    assert_same_rows(result, deduplicate_brute_force(range(len(texts)), texts))


def test_minhash_match_rate_estimates_jaccard_similarity():
    texts = pa.array(
        [prose(seed, n_words) for seed in range(50) for n_words in (104, 84)]
    )
    signatures = compute_minhashes(*hash_shingles(texts, 5), 192, seed=0)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.015)
    assert match_rates.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 192), rel=0.3)


def test_keeps_one_row_per_cluster_for_edge_case_input(spark):
    long_text = prose(1, 150_000)
    expected = [
        (None, "a b"),
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, ""),
        (4, "a b"),
        (6, long_text),
    ]
    duplicates = [(4, "a b"), (5, "A\n\nB"), (7, f"{long_text} more")]
    rows = [(*row, None, "mine") for row in expected + duplicates]
    docs = make_dataframe(spark, rows, f"{DOCUMENT_SCHEMA}, _id STRING")
    assert_same_rows(jaccard.drop_near_duplicates(docs), rows[: len(expected)])
    assert jaccard.drop_near_duplicates(documents(spark, [])).count() == 0


def test_keeps_unique_text_that_shares_an_id_with_a_duplicate(spark):
    expected = [
        (1, prose(1, 60), None),
        (2, prose(2, 60), None),
        (1, prose(3, 60), None),
    ]
    docs = make_dataframe(
        spark, [*expected, expected[0], (2, prose(1, 59), None)], DOCUMENT_SCHEMA
    )
    assert_same_rows(jaccard.drop_near_duplicates(docs), expected)


def test_connected_components_merges_star_graphs_without_broadcast(spark, as_if_huge):
    edges = [*((leaf, leaf % 2) for leaf in range(2, 100)), (100, 0), (100, 1)]
    result = links.connected_components(
        make_dataframe(spark, edges, "a BIGINT, b BIGINT")
    )
    assert_same_rows(result, [(n, 0) for n in range(1, 101)])


def test_connected_components_handles_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(1, 40), 39)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 200)), (0, 0)]
    result = links.connected_components(
        make_dataframe(spark, edges, "a BIGINT, b BIGINT")
    )
    assert_same_rows(
        result,
        [*((n, 1) for n in range(2, 40)), *((n, 100) for n in [*range(101, 200), 500])],
    )
