"""Licence notice detection using a positional inverted index of each template's rarest words.

Each template is indexed by the offsets of its anchors, the words with the highest inverse document
frequency (IDF). Each anchor found in a text votes for the template's implied start position. Only
candidates with at least two votes are checked for key phrases and scored on the remaining words.

One scan computes document frequencies and a second finds matches. The index grows only with the
templates, so it is a literal in the query plan: no text is shuffled and no Python runs in tasks.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.llm.expressions import (
    ascii_lower,
    column,
    find_all,
    let,
    with_struct_fields,
)
from slopewise.llm.license_templates import TEMPLATES, LicenseTemplate

# A word is a run of ASCII alphanumeric or non-ASCII characters. Separators are listed individually
# because Java regex checks single characters with one table lookup, but ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
LICENSE_WORD = f"[^{_SEPARATORS}]+"
WORDS_PER_ANCHOR = 3
# Allow one inserted or deleted word per this many template words.
WORDS_PER_EDIT = 4
# A vote is packed into one integer: template index * _STRIDE + _ORIGIN + implied start position.
_STRIDE, _ORIGIN = 1 << 33, 1 << 32

_TEMPLATE_ENTRY_SCHEMA = (
    "struct<label: string, n_words: int, slack: int, key_phrases: array<string>,"
    " weights: map<string, double>, total_weight: double>"
)


def tokenize_license_text(text: str) -> list[str]:
    return re.findall(LICENSE_WORD, text.encode().lower().decode())


def compute_idf(
    docs: DataFrame, vocabulary: set[str], text_col: str
) -> dict[str, float]:
    """Compute the smoothed IDF of each word in a small vocabulary across all documents."""
    vocab_words = F.filter(
        _words(text_col), lambda word: _is_in_vocabulary(word, vocabulary)
    )
    distinct_words = F.array_distinct(
        F.transform(F.array_distinct(vocab_words), ascii_lower)
    )
    # Words are never empty, so an empty-string sentinel gives the total document count.
    doc_words = docs.select(F.explode(F.array_append(distinct_words, "")).alias("word"))
    doc_freqs = defaultdict(int, doc_words.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freqs[""]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``matches`` columns, replacing any existing columns with those names.

    Each match has a ``template`` index, ``label``, zero-based ``start`` word position and
    ``score``: the IDF-weighted fraction of the template's words found there. Every occurrence of an
    exact-match template is reported, including overlaps. Matches are ordered by template and
    start.

    Null or empty text has no words and no matches. Rows are matched independently, so duplicates
    get identical results. Other columns are passed through, and empty input produces empty output.
    """
    template_tokens = [
        tokenize_license_text(template.wording) for template in templates
    ]
    if not template_tokens or min(map(len, template_tokens)) < 2:
        raise ValueError("Give at least one template, and at least two words in each.")
    idf = compute_idf(docs, {word for words in template_tokens for word in words}, text)
    postings = _build_postings(template_tokens, idf)
    entries = _typed_literal(
        [_build_template_entry(template, idf) for template in templates],
        f"array<{_TEMPLATE_ENTRY_SCHEMA}>",
    )

    def match_templates(words: Column) -> Column:
        candidates = let(
            _generate_anchor_votes(words, postings), _filter_repeated_votes
        )
        scored = F.transform(
            candidates, lambda vote: _verify_candidate(words, vote, entries)
        )
        matches = F.filter(scored, lambda match: match["score"] >= min_score)
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            let(
                matches, lambda raw_matches: _deduplicate_matches(raw_matches, entries)
            ).alias("matches"),
        )

    return with_struct_fields(docs, let(_words(text), match_templates))


def _words(text_col: str) -> Column:
    """Tokenize a text column, preserving case. Only words needed for matching are lower-cased later."""
    return find_all(column(text_col), LICENSE_WORD)


def _is_in_vocabulary(word: Column, vocabulary: Iterable[str]) -> Column:
    """Check vocabulary membership, ignoring case for ASCII only (the Java regex default)."""
    return word.rlike(f"^(?i){_build_trie_pattern(sorted(vocabulary))}")


def _build_trie_pattern(sorted_words: list[str]) -> str:
    branches = [
        (
            re.escape(prefix) + _build_trie_pattern([word[1:] for word in words])
            if prefix
            else r"\z"
        )
        for prefix, words in groupby(sorted_words, key=lambda word: word[:1])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _build_postings(
    template_tokens: Sequence[list[str]], idf: Mapping[str, float]
) -> dict[str, list[int]]:
    """Map each anchor word to its packed votes for an occurrence at position 0."""
    postings = defaultdict(list)
    for template_index, words in enumerate(template_tokens):
        ranked_by_idf = sorted(enumerate(words), key=lambda item: -idf[item[1]])
        for offset, word in ranked_by_idf[
            : max(2, math.ceil(len(words) / WORDS_PER_ANCHOR) + 1)
        ]:
            postings[word].append(template_index * _STRIDE + _ORIGIN - offset)
    return postings


def _build_template_entry(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words = tokenize_license_text(template.wording)
    phrases = template.key_phrases or (template.wording,)
    weights = {word: idf[word] for word in words}
    return {
        "label": template.label,
        "n_words": len(words),
        "slack": len(words) // WORDS_PER_EDIT if template.key_phrases else 0,
        "key_phrases": [
            f" {' '.join(tokenize_license_text(phrase))} " for phrase in phrases
        ],
        "weights": weights,
        "total_weight": sum(weights.values()),
    }


def _generate_anchor_votes(words: Column, postings: Mapping[str, list[int]]) -> Column:
    index = _typed_literal(postings, "map<string, array<bigint>>")

    def get_word_votes(word: Column, position: Column) -> Column:
        votes = F.transform(index[ascii_lower(word)], lambda vote: vote + position)
        return F.when(_is_in_vocabulary(word, postings), votes)

    return F.sort_array(F.flatten(F.array_compact(F.transform(words, get_word_votes))))


def _filter_repeated_votes(votes: Column) -> Column:
    return F.array_distinct(
        F.filter(votes, lambda vote, i: F.get(votes, i + 1) == vote)
    )


def _verify_candidate(words: Column, vote: Column, entries: Column) -> Column:
    """Decode a vote into a scored match. The score is null if a key phrase is missing."""
    template_index = F.call_function("div", vote, F.lit(_STRIDE)).cast("int")
    entry = entries[template_index]
    start = vote % _STRIDE - _ORIGIN
    window_start = F.greatest(start - entry["slack"], F.lit(0))
    window_length = start + entry["n_words"] + entry["slack"] - window_start
    window_words = F.slice(
        words, (window_start + 1).cast("int"), window_length.cast("int")
    )

    def score_window(window: Column) -> Column:
        window_text = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
        missing_words = F.array_except(F.map_keys(entry["weights"]), window)
        missing_weight = F.aggregate(
            missing_words, F.lit(0.0), lambda acc, word: acc + entry["weights"][word]
        )
        has_key_phrases = F.forall(
            entry["key_phrases"], lambda phrase: window_text.contains(phrase)
        )
        return F.when(has_key_phrases, 1 - missing_weight / entry["total_weight"])

    return F.struct(
        template_index.alias("template"),
        entry["label"].alias("label"),
        F.greatest(start, F.lit(0)).alias("start"),
        let(F.transform(window_words, ascii_lower), score_window).alias("score"),
    )


def _deduplicate_matches(matches: Column, entries: Column) -> Column:
    """Keep the first of nearby matches per template, as an edited notice can yield several starts."""

    def is_distinct(match: Column, i: Column) -> Column:
        previous = F.get(matches, i - 1)
        within_slack = (
            match["start"] - previous["start"] <= entries[match["template"]]["slack"]
        )
        return (i == 0) | (previous["template"] != match["template"]) | ~within_slack

    return F.filter(matches, is_distinct)
