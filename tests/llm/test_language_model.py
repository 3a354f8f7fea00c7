import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from slopewise.llm import jobs, language_model
from slopewise.llm.word_classes import count_class_bigrams, cluster_by_exchange
from tests.llm.support import documents, words
from tests.support import assert_same_rows, make_dataframe, load

SMALL_MODEL_SETTINGS = language_model.ModelSettings(
    n_classes=4, own_units=9, ending_units=4, transition_prior=2
)
GRAMMAR = (("the", "a", "my"), ("cat", "dog", "hen"), ("runs", "eats", "naps"))


def test_job_has_exact_counts_and_beats_unigrams_on_held_out_texts(spark, corpus):
    input_rows = load(corpus, "documents").to_pylist()
    tokens_by_id = {row["doc_id"]: [*words(row["text"]), None] for row in input_rows}
    held_out = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out
        for token in tokens_by_id[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            doc_id in held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),)
        for doc_id, tokens in tokens_by_id.items()
    ]
    scored_rows = jobs.language_model_scores(spark, corpus).collect()
    assert_same_rows([row[:6] for row in scored_rows], expected)
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_classes_match_parts_of_speech_and_scores_match_formula(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 50)
    rng = random.Random(1)
    texts = [" ".join(map(rng.choice, GRAMMAR * 2)) for _ in range(200)] + [
        "my yak naps"
    ]
    model = language_model.fit(documents(spark, texts), SMALL_MODEL_SETTINGS)
    assert sorted(model.classes_of(list(group)) for group in GRAMMAR) == [
        [1] * 3,
        [2] * 3,
        [3] * 3,
    ]

    counts = Counter(token for text in texts for token in [*words(text), None])
    vocabulary = [word for word in counts if word] + ["unseen"]
    class_by_token = {None: 0, **dict(zip(vocabulary, model.classes_of(vocabulary)))}
    class_sequences = (
        map(class_by_token.get, [None, *words(text), None]) for text in texts
    )
    transition_counts = Counter(
        pair for sequence in class_sequences for pair in pairwise(sequence)
    )
    class_counts = np.zeros(4)
    smoothed_counts = np.array([0, 0.5, 0.5, 0.5])
    for token, count in counts.items():
        class_counts[class_by_token[token]] += count
        smoothed_counts[class_by_token[token]] += count + 0.5

    def log_probability(prev_token: str | None, token: str | None) -> float:
        a = class_by_token[prev_token]
        b = class_by_token[token]
        transition_prob = (
            transition_counts[a, b] + 2 * smoothed_counts[b] / smoothed_counts.sum()
        ) / (class_counts[a] + 2)
        return math.log10(transition_prob * (counts[token] + 0.5) / smoothed_counts[b])

    eval_texts = ["The YAK runs", "runs yak the", "a unseen", None]
    expected = [
        sum(log_probability(*p) for p in pairwise([None, *words(t), None]))
        for t in eval_texts
    ]
    assert_same_rows(
        model.score(documents(spark, eval_texts)).select("doc_id", "score"),
        enumerate(expected),
    )
    assert expected[0] > expected[1] + 5


@pytest.mark.parametrize("frequent_words", [50, 1 << 21])
def test_rare_words_are_classified_by_context(spark, monkeypatch, frequent_words):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent_words)
    monkeypatch.setattr(language_model, "TOKENS_PER_BUCKET", 50)
    monkeypatch.setattr(language_model, "WORDS_PER_BLOCK", 2)
    # Synthetic words whose shared suffix does not indicate their part of speech.
    rare_groups = [[f"{word}ish" for word in group] for group in GRAMMAR]
    word_groups = [[*common * 9, *rare] for common, rare in zip(GRAMMAR, rare_groups)]
    rng = random.Random(1)
    texts = [" ".join(map(rng.choice, word_groups * 2)) for _ in range(300)]
    model = language_model.fit(documents(spark, texts), SMALL_MODEL_SETTINGS)
    vocabulary = sorted({word for group in word_groups for word in group})
    class_by_token = {None: 0, **dict(zip(vocabulary, model.classes_of(vocabulary)))}
    assert sorted(
        sorted(set(map(class_by_token.get, group))) for group in word_groups
    ) == [[1], [2], [3]]

    bigrams_by_doc = [list(pairwise([None, *words(text), None])) for text in texts]
    counts = Counter(token for bigrams in bigrams_by_doc for _, token in bigrams)
    transition_counts = np.zeros((4, 4))
    smoothed_counts = np.array([0, 0.5, 0.5, 0.5])
    for prev_token, token in (pair for bigrams in bigrams_by_doc for pair in bigrams):
        transition_counts[class_by_token[prev_token], class_by_token[token]] += 1
    for token, count in counts.items():
        smoothed_counts[class_by_token[token]] += count + 0.5

    def log_probability(prev_token: str | None, token: str | None) -> float:
        a = class_by_token[prev_token]
        b = class_by_token[token]
        transition_prob = (
            transition_counts[a, b] + 2 * smoothed_counts[b] / smoothed_counts.sum()
        ) / (transition_counts[a].sum() + 2)
        return math.log10(transition_prob * (counts[token] + 0.5) / smoothed_counts[b])

    expected = [
        sum(log_probability(*pair) for pair in bigrams) for bigrams in bigrams_by_doc
    ]
    assert_same_rows(
        model.score(documents(spark, texts)).select("doc_id", "score"),
        enumerate(expected),
    )


def test_exchange_clustering_converges_to_local_optimum():
    token_ids = np.r_[0, np.random.default_rng(1).zipf(1.4, 3000) % 25, 0]
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (token_ids[:-1], token_ids[1:]), 1)

    def log_likelihood(classes: np.ndarray) -> float:
        class_bigrams = count_class_bigrams(bigrams, classes, 5)
        nonzero_counts = class_bigrams[class_bigrams > 0]
        class_counts = class_bigrams.sum(axis=1)[class_bigrams.any(axis=1)]
        return nonzero_counts @ np.log(nonzero_counts) - 2 * class_counts @ np.log(
            class_counts
        )

    classes = cluster_by_exchange(bigrams, 5, max_sweeps=100)
    candidates = (
        np.where(np.arange(25) == w, k, classes)
        for w in range(1, 25)
        for k in range(1, 5)
    )
    assert max(map(log_likelihood, candidates)) == pytest.approx(
        log_likelihood(classes), abs=1e-6
    )


def test_handles_edge_case_rows_and_empty_corpus(spark):
    model = language_model.fit(documents(spark, []), SMALL_MODEL_SETTINGS)
    rows = [(None, None, 1), (1, "", 1), *[(2, "w " * 700_000, None)] * 2]
    scored_df = model.score(
        make_dataframe(spark, rows, "doc_id BIGINT, text STRING, row INT")
    )
    token_counts = [(None, 1), (1, 1), (2, 700_001), (2, 700_001)]
    assert_same_rows(
        scored_df,
        [(doc_id, n, 0, -n * math.log10(4), 4.0, 0.0) for doc_id, n in token_counts],
        1e-5,
    )
    assert model.score(documents(spark, [])).count() == 0
