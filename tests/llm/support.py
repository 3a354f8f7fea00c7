"""Synthetic corpora and single-machine reference implementations shared by operator tests."""

from __future__ import annotations

import random
import re
import string

from tests.support import assert_matches_sql, make_dataframe, run_sql

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
# Synthetic edge cases for word tokenization.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï\u00a0CÖDE\u2003İ \x00 \x1c 𠮷野家 e\u0301",
    "a a a a a\na a a a a\n\n \n \n",
    "CC BY cc-by Cc\nbY; mit_LICENSE Apache licensed GNU general public",
    "#*$%&|<> " * 60,
    "x" * 5000,
)


def documents(spark, texts, source="web"):
    return make_dataframe(
        spark,
        [(doc_id, text, source) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def prose(seed: int, n_words: int) -> str:
    """Generate a text of random words, so that texts with different seeds do not overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def summarise_connected_components(keys, edges) -> list[tuple[int, int, int]]:
    """Return ``(key, degree, min key in component)`` per row; edges are pairs of row indices."""
    degrees, labels = [0] * len(keys), list(keys)
    for edge in edges:
        for node in edge:
            degrees[node] += 1
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return list(zip(keys, degrees, labels))


def assert_leading_columns_match(result, data_dir, query: str) -> None:
    n_columns = run_sql(data_dir, query).num_columns
    assert_matches_sql(result.select(result.columns[:n_columns]), data_dir, query)
