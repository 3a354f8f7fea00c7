"""Quality filters based on the document frequency of each line within a host.

Boilerplate such as menus, cookie notices and signatures appears in many documents from one host.
These lines are detected by frequency and removed, and documents that are mostly boilerplate are
rejected. Only line hashes are shuffled for the count, and only built-in Spark expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.execution import checkpoint, measure
from slopewise.llm.expressions import (
    WORD,
    column,
    count_matches,
    find_all,
    fold_case,
    null_safe_key,
    let,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from slopewise.operators.joins import join_lookup

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it appears in more than ``line_documents`` of its host's documents and in
    more than the fraction ``line_share`` of them. It is also removed, regardless of host size, if it
    appears in more than ``line_ceiling`` of them.

    A document is rejected if boilerplate removal drops more than ``removed_share`` of its words or
    leaves fewer than ``min_words``.
    """

    line_documents: int = 4
    line_share: float = 0.01
    removed_share: float = 0.5
    min_words: int = 50
    repeat_percent: int = 50
    line_ceiling: int = 10


def find_boilerplate_lines(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return ``host_hash``, ``line_hash`` and ``n_documents`` for lines above the thresholds.

    Documents with identical text count once, so duplicates do not turn their own lines into
    boilerplate.
    """
    return _filter_frequent_lines(_explode_line_hashes(docs, text, host), thresholds)


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Apply the quality rules to every row, adding or replacing these columns:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
      duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once);
    - ``base_failed``: the original text is too short or too repetitive;
    - ``clean_text``, ``n_removed_lines`` and ``n_removed_words``: the result of boilerplate removal;
    - ``kept``: the text passes the base checks and retains enough words after boilerplate removal.

    Lines are compared case-insensitively by their letters only; lines without letters are never
    removed. Null or empty text has no words, fails, and is copied unchanged to ``clean_text``. Null
    hosts are treated as one host, duplicates get the same result, and empty input gives empty output.
    """
    join_key = unique_column_name(docs, "text_hash")
    boilerplate_col = unique_column_name(docs, "boilerplate")
    doc_lines = _explode_line_hashes(docs, text, host)
    line_keys = ["host_hash", "line_hash"]
    frequent_lines = measure(
        _filter_frequent_lines(doc_lines, thresholds).select(line_keys)
    )
    # Collect frequent lines per text, so that row size does not grow with the size of the host.
    boilerplate_by_text = (
        join_lookup(
            doc_lines.filter("line_hash IS NOT NULL"),
            frequent_lines,
            line_keys,
            "inner",
        )
        .groupBy(F.col("text_hash").alias(join_key))
        .agg(F.collect_set("line_hash").alias(boilerplate_col))
    )
    joined = join_lookup(
        docs.withColumn(join_key, _text_hash(text, host)),
        measure(boilerplate_by_text),
        [join_key],
    )
    with_stats = with_struct_fields(joined, _text_statistics(column(text)))
    cleaned = with_struct_fields(
        with_stats, _remove_boilerplate(column(text), F.col(boilerplate_col))
    )

    n_words = F.col("n_words")
    n_removed = F.col("n_removed_words")
    is_repetitive = 100 * F.col("n_repeat_words") > thresholds.repeat_percent * n_words
    fails_base_checks = (n_words < thresholds.min_words) | is_repetitive
    fails_after_cleaning = (n_removed > thresholds.removed_share * n_words) | (
        n_words - n_removed < thresholds.min_words
    )
    quality_flags = {
        "base_failed": fails_base_checks,
        "kept": ~fails_base_checks & ~fails_after_cleaning,
    }
    return cleaned.withColumns(quality_flags).drop(join_key, boilerplate_col)


def _host_hash(host: str) -> Column:
    return F.xxhash64(null_safe_key(column(host)))


def _text_hash(text: str, host: str) -> Column:
    """Hash the host and text, so that duplicate texts within a host share a key."""
    return F.xxhash64(_host_hash(host), null_to_empty(column(text)))


def _explode_line_hashes(docs: DataFrame, text: str, host: str) -> DataFrame:
    """Explode each document's :func:`_line_hashes_with_sentinel`, computing the hashes only once."""
    hashed = docs.select(
        _host_hash(host).alias("host_hash"),
        _text_hash(text, host).alias("text_hash"),
        _line_hashes_with_sentinel(column(text)).alias("lines"),
    )
    return checkpoint(hashed).selectExpr(
        "host_hash", "text_hash", "explode(lines) AS line_hash"
    )


def _filter_frequent_lines(
    doc_lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    counts = doc_lines.groupBy("host_hash", "line_hash").agg(
        F.count_distinct("text_hash").alias("n_documents")
    )
    n_documents = F.col("n_documents")
    counts = checkpoint(
        counts.filter(
            n_documents > min(thresholds.line_documents, thresholds.line_ceiling)
        )
    )
    host_sizes = counts.filter("line_hash IS NULL").selectExpr(
        "host_hash", "n_documents AS host_size"
    )
    line_counts = join_lookup(
        counts.filter("line_hash IS NOT NULL"),
        measure(host_sizes),
        ["host_hash"],
        "inner",
    )
    exceeds_share = n_documents > thresholds.line_share * F.col("host_size")
    return line_counts.filter(
        exceeds_share | (n_documents > thresholds.line_ceiling)
    ).drop("host_size")


def _line_hashes(text: Column) -> Column:
    """Return one hash per line, in order, with null for lines that contain no letters."""
    normalized = fold_case(
        F.regexp_replace(null_to_empty(text), r"[^\p{L}\p{M}\n]+", "")
    )
    return F.transform(
        F.split(normalized, "\n"), lambda line: F.when(line != "", F.xxhash64(line))
    )


def _line_hashes_with_sentinel(text: Column) -> Column:
    """Return the distinct line hashes plus a null sentinel used to count documents per host."""
    return F.array_union(_line_hashes(text), F.array(F.lit(None).cast("bigint")))


def _remove_boilerplate(text: Column, boilerplate_hashes: Column) -> Column:
    def build_result(clean_text: Column, n_lines: Column, n_words: Column) -> Column:
        return F.struct(
            clean_text.alias("clean_text"),
            n_lines.cast("bigint").alias("n_removed_lines"),
            n_words.cast("bigint").alias("n_removed_words"),
        )

    def flag_boilerplate(hashes: Column) -> Column:
        return let(
            F.array_intersect(hashes, boilerplate_hashes),
            lambda matches: F.transform(
                hashes, lambda h: F.array_contains(matches, h).eqNullSafe(True)
            ),
        )

    def remove_flagged_lines(is_boilerplate: Column) -> Column:
        lines = F.split(text, "\n")
        clean_text = F.array_join(
            F.filter(lines, lambda _, i: ~is_boilerplate[i]), "\n"
        )
        return let(
            F.filter(lines, lambda _, i: is_boilerplate[i]),
            lambda removed: build_result(
                clean_text, F.size(removed), count_matches(F.array_join(removed, "\n"))
            ),
        )

    unchanged = build_result(text, F.lit(0), F.lit(0))
    cleaned = let(let(_line_hashes(text), flag_boilerplate), remove_flagged_lines)
    return F.when(text.isNull() | boilerplate_hashes.isNull(), unchanged).otherwise(
        cleaned
    )


def _text_statistics(text: Column) -> Column:
    lines_with_words = F.filter(
        F.split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD)
    )
    n_dup_lines = let(
        lines_with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    return let(
        find_all(text),
        lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
            count_matches(text, SYMBOL).alias("n_symbols"),
            n_dup_lines.cast("bigint").alias("n_dup_lines"),
            _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the n-grams by hash makes duplicates adjacent, which keeps this cheap for long texts.
    """

    def hash_ngram(start: Column) -> Column:
        digest = F.xxhash64(*(words[start + offset] for offset in range(REPEAT_WINDOW)))
        return F.struct(digest.alias("digest"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(ngrams, i - 1)
            next_ngram = F.get(ngrams, i + 1)
            return (prev_ngram["digest"] == ngram["digest"]) | (
                next_ngram["digest"] == ngram["digest"]
            )

        word_positions = F.transform(
            F.filter(ngrams, is_repeated),
            lambda ngram: F.array(
                *(ngram["start"] + offset for offset in range(REPEAT_WINDOW))
            ),
        )
        return F.size(F.array_distinct(F.flatten(word_positions)))

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    n_covered = let(F.sort_array(F.transform(starts, hash_ngram)), count_covered_words)
    return F.when(F.size(words) > REPEAT_WINDOW, n_covered).otherwise(0)
