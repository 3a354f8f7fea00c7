"""Text scoring with a class-based bigram language model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class). The count and class of every
word in the corpus are stored in a DataFrame. Initial clustering runs on a fixed-size bigram matrix
of units: the most frequent words get dedicated units and all others are pooled by suffix. Spark
then reassigns each pooled word based on its own contexts. Unseen words use their suffix's class.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.execution import create_local_table, spread, written
from slopewise.llm.expressions import column
from slopewise.llm.word_arrays import (
    TokenizedTexts,
    hash_strings,
    to_list_array,
    split_words,
    lengths_to_offsets,
    slice_text_batches,
)
from slopewise.llm.word_classes import (
    select_best_classes,
    count_class_bigrams,
    cluster_by_exchange,
)

ENDING_LETTERS = 3
# Words with relative frequency >= 1 / N are shipped with each task, capping the lexicon at N words.
FREQUENT_WORDS = 1 << 21
SLICES_PER_MERGE = 32
CONTEXT_SLICES_PER_MERGE = 16
# Pooled words are assigned classes in buckets of about this many tokens, one word block at a time.
TOKENS_PER_BUCKET = 1 << 18
WORDS_PER_BLOCK = 4096


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. Each task holds ``(1 + own_units + ending_units) ** 2`` counts.

    ``word_prior`` is the pseudocount added to each word and to one unseen word per class.
    ``transition_prior`` is the total pseudocount per source class, split by unigram frequency.
    """

    n_classes: int = 64
    own_units: int = 1279
    ending_units: int = 768
    max_sweeps: int = 8
    word_prior: float = 0.5
    transition_prior: float = 256.0


@dataclass(frozen=True)
class Lexicon:
    """Frequent words sorted by hash, with their counts and units. Unit 0 marks a pooled word."""

    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    ending_units: int

    def describe(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, count (0 if not in the lexicon) and unit of each word."""
        hashes = hash_strings(vocabulary).view(np.int64)
        counts, units = np.zeros((2, len(hashes)), np.int64)
        if len(self.hashes):
            indices = np.searchsorted(self.hashes, hashes).clip(
                max=len(self.hashes) - 1
            )
            in_lexicon = self.hashes[indices] == hashes
            counts = self.counts[indices] * in_lexicon
            units = self.units[indices] * in_lexicon
        return (
            hashes,
            counts,
            np.where(units, units, _assign_suffix_units(vocabulary, self.ending_units)),
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model. Unit 0 and class 0 are the end token, which also precedes each text.

    ``log_steps[a, b]`` is log10 of P(b | a) divided by the smoothed token count of class ``b``.
    ``word_counts`` includes ``word_class`` and ``moved`` (true if it differs from the suffix class).
    """

    settings: ModelSettings
    word_counts: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    log_steps: np.ndarray
    n_texts: int
    n_tokens: int
    n_types: int

    def classes_of(self, words: list[str]) -> list[int]:
        hashes, _, units = self.lexicon.describe(pa.array(words, pa.string()))
        known_words = self.word_counts.filter(F.col("word").isin(hashes.tolist()))
        class_by_hash = dict(known_words.select("word", "word_class").collect())
        return list(
            map(class_by_hash.get, hashes.tolist(), self.classes[units].tolist())
        )

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's key, ``n_tokens``, ``n_known`` (tokens seen in training), ``score``
        (log10 probability), ``perplexity`` and a smoothed ``unigram_score`` baseline.

        Null or empty text is scored as a single end token. Keys are passed through, so they may be
        null or duplicated. Other columns are ignored, and empty input produces empty output.
        """
        texts = spread(
            docs.select(column(key).alias("key"), column(text).alias("text"))
        )
        prior = self.settings.word_prior
        sequences = _build_class_sequences(
            texts, self.lexicon, self.classes, self.word_counts, prior
        )
        log_counts = F.col("log_counts") + math.log10(self.n_texts + prior)
        n_known = F.col("n_known") + int(self.n_texts > 0)
        log_total = math.log10(self.n_tokens + prior * (self.n_types + 1))
        score = log_counts + F.col("log_steps")
        return _sum_log_transitions(sequences, self.log_steps).select(
            F.col("key").alias(key),
            "n_tokens",
            n_known.alias("n_known"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
            (log_counts - F.col("n_tokens") * log_total).alias("unigram_score"),
        )


def fit(
    docs: DataFrame, settings: ModelSettings = ModelSettings(), text: str = "text"
) -> ClassBigramModel:
    """Fit the model in four scans that count words, unit bigrams, contexts and class bigrams.

    Text is split on ASCII whitespace, with A to Z lower-cased and one end token appended per row.
    Rows are not deduplicated. With empty input, every token is unseen and the class distribution
    is uniform. Words are identified by a 64-bit hash.
    """
    texts = spread(docs.select(column(text).alias("text")))
    word_counts = written(_count_words(texts, settings.ending_units))
    n_words = word_counts.agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n") >= n_words / FREQUENT_WORDS
    frequent = word_counts.filter(is_frequent).toArrow().sort_by("word")

    counts = frequent["n"].to_numpy()
    unit_offset = 1 + settings.ending_units
    top_indices = np.argsort(-counts, kind="stable")[: settings.own_units]
    units = np.zeros(len(counts), np.int32)
    units[top_indices] = unit_offset + np.arange(len(top_indices))
    lexicon = Lexicon(frequent["word"].to_numpy(), counts, units, settings.ending_units)
    bigrams = _count_bigrams(texts, lexicon, unit_offset + len(top_indices))

    types_by_suffix = word_counts.groupBy("ending").count().toArrow()
    suffix_units, n_types = (values.to_numpy() for values in types_by_suffix.columns)
    pooled_types = np.bincount(suffix_units, n_types, unit_offset)
    pooled_types -= np.bincount(
        frequent["ending"].to_numpy()[top_indices], minlength=unit_offset
    )
    unit_types = np.r_[pooled_types, np.ones(len(top_indices))]
    n_texts = int(bigrams[0].sum())
    n_classes = settings.n_classes
    classes = cluster_by_exchange(bigrams, n_classes, settings.max_sweeps)
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    log_transitions = _compute_log_transitions(
        class_bigrams, np.bincount(classes, unit_types, n_classes), settings
    )

    n_buckets = 1 + (n_words - int(counts[top_indices].sum())) // TOKENS_PER_BUCKET
    contexts = _count_contexts(texts, lexicon, classes, n_classes, n_buckets)
    pooled = _assign_word_classes(contexts, log_transitions)
    top_word_rows = [
        (lexicon.hashes[i], counts[i], classes[units[i]], False) for i in top_indices
    ]
    assignments = written(
        pooled.union(
            create_local_table(docs.sparkSession, top_word_rows, pooled.schema.toDDL())
        )
    )

    # From here on, frequent words in the same class share one unit.
    frequent_classes = (
        assignments.filter(is_frequent)
        .toArrow()
        .sort_by("word")["word_class"]
        .to_numpy()
    )
    lexicon = Lexicon(
        lexicon.hashes, counts, unit_offset + frequent_classes, settings.ending_units
    )
    classes = np.r_[classes[:unit_offset], np.arange(n_classes)].astype(
        _class_dtype(n_classes)
    )
    reassigned_rare_words = assignments.filter(F.col("moved") & ~is_frequent)
    keyed_texts = texts.withColumn("key", F.lit(0))
    sequences = _build_class_sequences(
        keyed_texts, lexicon, classes, reassigned_rare_words, settings.word_prior
    )
    type_counts = np.zeros(n_classes)
    for word_class, count in assignments.groupBy("word_class").count().collect():
        type_counts[word_class] = count
    return ClassBigramModel(
        settings,
        assignments,
        lexicon,
        classes,
        _compute_log_transitions(
            _count_class_transitions(sequences, n_classes), type_counts, settings
        ),
        n_texts=n_texts,
        n_tokens=n_words + n_texts,
        n_types=int(n_types.sum()) + (n_texts > 0),
    )


def _assign_suffix_units(vocabulary: pa.Array, n_units: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(vocabulary, -ENDING_LETTERS).dictionary_encode()
    units = 1 + (hash_strings(suffixes.dictionary) % n_units).astype(np.int64)
    return units[suffixes.indices.to_numpy()]


def _build_token_sequence(words: TokenizedTexts, word_labels: np.ndarray) -> np.ndarray:
    """Concatenate the unit or class ids of all texts, with a 0 before, between and after texts."""
    sequence = np.zeros(len(words.codes) + len(words.per_text) + 1, np.intp)
    sequence[np.arange(len(words.codes)) + words.owners + 1] = word_labels[words.codes]
    return sequence


def _count_words(texts: DataFrame, ending_units: int) -> DataFrame:
    def count_slice(batch: pa.RecordBatch) -> pa.Table:
        words = split_words(batch["text"])
        hashes = hash_strings(words.vocabulary).view(np.int64)
        suffix_units = _assign_suffix_units(words.vocabulary, ending_units)
        return pa.table(
            {"word": hashes, "ending": suffix_units, "n": np.bincount(words.codes)}
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in batched(
            map(count_slice, slice_text_batches(batches)), SLICES_PER_MERGE
        ):
            by_word = pa.concat_tables(tables).group_by(
                ["word", "ending"], use_threads=False
            )
            merged = by_word.aggregate([("n", "sum")]).select(
                ["word", "ending", "n_sum"]
            )
            yield from merged.rename_columns(["word", "ending", "n"]).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, "word BIGINT, ending BIGINT, n BIGINT"
    )
    return partial_counts.groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n")
    )


def _count_bigrams(texts: DataFrame, lexicon: Lexicon, n_units: int) -> np.ndarray:
    def to_unit_sequence(batch: pa.RecordBatch) -> np.ndarray:
        words = split_words(batch["text"])
        return _build_token_sequence(words, lexicon.describe(words.vocabulary)[2])

    return _count_pairs(texts, "text", to_unit_sequence, n_units)


def _count_class_transitions(sequences: DataFrame, n_classes: int) -> np.ndarray:
    projected = sequences.select("n_tokens", "chain", "moves")
    return _count_pairs(
        projected,
        "chain",
        lambda batch: _apply_class_reassignments(batch, n_classes),
        n_classes,
    )


def _count_pairs(
    df: DataFrame,
    slice_col: str,
    to_sequence: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size**2, np.int64)
        for sequence in map(to_sequence, slice_text_batches(batches, slice_col)):
            np.add.at(counts, sequence[:-1] * size + sequence[1:], 1)
        cells = np.flatnonzero(counts).astype(np.int32)
        yield from pa.table({"cell": cells, "n": counts[cells]}).to_batches(1 << 16)

    cell_counts = (
        df.mapInArrow(count_partition, "cell INT, n BIGINT").groupBy("cell").sum("n")
    )
    bigrams = np.zeros(size**2)
    for cells, counts in cell_counts.toArrow().to_batches():
        bigrams[cells.to_numpy()] = counts.to_numpy()
    return bigrams.reshape(size, size)


def _count_contexts(
    texts: DataFrame,
    lexicon: Lexicon,
    classes: np.ndarray,
    n_classes: int,
    n_buckets: int,
) -> DataFrame:
    """Compute partial counts of the classes adjacent to each pooled word, packed by hash bucket.

    Each of a row's ``words`` has an initial class in ``own`` and ``lengths`` entries in ``contexts``
    and ``counts``. A context is the preceding class, or ``n_classes`` plus the following class.
    """
    width = 2 * n_classes

    def extract_contexts(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(batch["text"])
        hashes, _, units = lexicon.describe(words.vocabulary)
        initial_classes = classes[units].astype(np.int16)
        is_pooled = units <= lexicon.ending_units
        token_indices = np.flatnonzero(is_pooled[words.codes])
        sequence = _build_token_sequence(words, initial_classes)
        prev_indices = token_indices + words.owners[token_indices]
        contexts = np.stack(
            [sequence[prev_indices], n_classes + sequence[prev_indices + 2]]
        ).astype(np.int16)
        codes = (np.cumsum(is_pooled, dtype=np.int32) - 1)[words.codes[token_indices]]
        return hashes[is_pooled], initial_classes[is_pooled], codes, contexts

    def merge_slices(slices: Iterable[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, initial_classes, codes, contexts = zip(*slices)
        words, first_indices, inverse = np.unique(
            np.hstack(hashes), return_index=True, return_inverse=True
        )
        parts = zip(
            lengths_to_offsets(np.array([len(part) for part in hashes])),
            codes,
            contexts,
        )
        cells = np.hstack(
            [inverse[start + code] * width + context for start, code, context in parts]
        )
        cells, counts = np.unique(cells, return_counts=True)
        lengths = np.bincount(cells // width)
        # Buckets are hash ranges, so the sorted words are already grouped by bucket.
        buckets = (words >> 32) * n_buckets >> 32
        buckets, starts, n_words = np.unique(
            buckets, return_index=True, return_counts=True
        )
        n_cells = np.add.reduceat(lengths, starts)
        return pa.record_batch(
            {
                "bucket": buckets,
                "words": to_list_array(words, n_words),
                "own": to_list_array(
                    np.hstack(initial_classes)[first_indices], n_words
                ),
                "lengths": to_list_array(lengths.astype(np.int16), n_words),
                "contexts": to_list_array((cells % width).astype(np.int16), n_cells),
                "counts": to_list_array(counts.astype(np.int32), n_cells),
            }
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = map(extract_contexts, slice_text_batches(batches))
        yield from map(merge_slices, batched(slices, CONTEXT_SLICES_PER_MERGE))

    schema = (
        "bucket BIGINT, words ARRAY<BIGINT>, own ARRAY<SMALLINT>, lengths ARRAY<SMALLINT>,"
        " contexts ARRAY<SMALLINT>, counts ARRAY<INT>"
    )
    return texts.mapInArrow(count_partition, schema)


def _assign_word_classes(contexts: DataFrame, log_transitions: np.ndarray) -> DataFrame:
    """Aggregate the output of :func:`_count_contexts` and assign each word its best-scoring class."""
    width = 2 * len(log_transitions)

    def assign_classes(bucket: pa.Table) -> pa.Table:
        def flatten(name: str) -> np.ndarray:
            return pc.list_flatten(bucket[name]).to_numpy()

        words, first_indices, inverse = np.unique(
            flatten("words"), return_index=True, return_inverse=True
        )
        cells = np.repeat(inverse, flatten("lengths")) * width + flatten("contexts")
        order = np.argsort(cells)
        cells = cells[order]
        counts = flatten("counts")[order]
        initial_classes = flatten("own")[first_indices]
        totals = np.zeros(len(words), np.int64)
        best_classes = np.zeros(len(words), np.int32)
        for start, stop in pairwise(
            [*range(0, len(words), WORDS_PER_BLOCK), len(words)]
        ):
            block = slice(*np.searchsorted(cells, [start * width, stop * width]))
            context_counts = np.bincount(
                cells[block] - start * width, counts[block], (stop - start) * width
            )
            context_counts = context_counts.reshape(-1, width)
            totals[start:stop] = context_counts.sum(axis=1) / 2
            best_classes[start:stop] = select_best_classes(
                context_counts, initial_classes[start:stop], log_transitions
            )
        return pa.table(
            {
                "word": words,
                "n": totals,
                "word_class": best_classes,
                "moved": best_classes != initial_classes,
            }
        )

    schema = "word BIGINT, n BIGINT, word_class INT, moved BOOLEAN"
    return contexts.groupBy("bucket").applyInArrow(assign_classes, schema)


def _compute_log_transitions(
    class_bigrams: np.ndarray, type_counts: np.ndarray, settings: ModelSettings
) -> np.ndarray:
    token_counts = class_bigrams.sum(axis=1)
    smoothed_unigrams = token_counts + settings.word_prior * (type_counts + 1)
    smoothed_bigrams = (
        class_bigrams
        + settings.transition_prior * smoothed_unigrams / smoothed_unigrams.sum()
    )
    return np.log10(
        smoothed_bigrams
        / smoothed_bigrams.sum(axis=1, keepdims=True)
        / smoothed_unigrams
    )


def _class_dtype(n_classes: int) -> np.dtype:
    return np.min_scalar_type(n_classes - 1)


def _build_class_sequences(
    texts: DataFrame,
    lexicon: Lexicon,
    classes: np.ndarray,
    word_counts: DataFrame,
    prior: float,
) -> DataFrame:
    """Return each text's class sequence, ``n_tokens``, and its words' ``n_known`` and ``log_counts``.

    ``chain`` holds the classes derived from the lexicon. Words missing from it are joined to
    ``word_counts``, and ``moves`` lists the positions where their class was reassigned.
    """

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"])
            n_rows = batch.num_rows
            hashes, counts, units = lexicon.describe(words.vocabulary)
            flat_sequence = _build_token_sequence(words, classes[units])[1:].astype(
                classes.dtype
            )
            sequences = np.split(
                flat_sequence, lengths_to_offsets(words.per_text + 1)[1:]
            )
            log_counts = np.bincount(
                words.owners, np.log10(counts + prior)[words.codes], n_rows
            )
            rare_indices = np.flatnonzero((counts == 0)[words.codes])
            positions = (
                rare_indices
                - lengths_to_offsets(words.per_text)[words.owners[rare_indices]]
            )
            n_rare = np.bincount(words.owners[rare_indices], minlength=n_rows)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_tokens": words.per_text + 1,
                    "n_frequent": words.per_text - n_rare,
                    "log_counts": log_counts.astype(np.float64),
                    "chain": pa.array(
                        [sequence.tobytes() for sequence in sequences], pa.binary()
                    ),
                    "word": to_list_array(hashes[words.codes[rare_indices]], n_rare),
                    "place": to_list_array(positions.astype(np.int32), n_rare),
                }
            )

    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, n_tokens BIGINT, n_frequent BIGINT,"
        " log_counts DOUBLE, chain BINARY, word ARRAY<BIGINT>, place ARRAY<INT>"
    )
    encoded = texts.mapInArrow(encode_partition, schema)
    with_row_ids = written(encoded.withColumn("row", F.monotonically_increasing_id()))

    # Words outside the lexicon were scored as unseen above. All are rare, so none skews this join.
    rare_tokens = with_row_ids.select("row", F.inline(F.arrays_zip("word", "place")))
    corrections = (
        rare_tokens.join(word_counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_seen"),
            F.sum(F.log10(F.col("n") / prior + 1)).alias("lift"),
            F.collect_list(
                F.when(F.col("moved"), F.struct("place", "word_class"))
            ).alias("moves"),
        )
    )
    return with_row_ids.join(corrections, "row", "left").selectExpr(
        "key",
        "n_tokens",
        "n_frequent + coalesce(n_seen, 0) AS n_known",
        "log_counts + coalesce(lift, 0D) AS log_counts",
        "chain",
        "moves",
    )


def _apply_class_reassignments(batch: pa.RecordBatch, n_classes: int) -> np.ndarray:
    """Apply ``moves`` to a batch of class sequences, in the :func:`_build_token_sequence` layout."""
    concatenated = np.frombuffer(
        b"".join(batch["chain"].to_pylist()), _class_dtype(n_classes)
    )
    sequence = np.r_[0, concatenated.astype(np.intp)]
    reassignments = batch["moves"].flatten()
    n_reassignments = pc.list_value_length(batch["moves"]).fill_null(0).to_numpy()
    starts = np.repeat(
        1 + lengths_to_offsets(batch["n_tokens"].to_numpy()), n_reassignments
    )
    sequence[starts + reassignments.field("place").to_numpy()] = reassignments.field(
        "word_class"
    ).to_numpy()
    return sequence


def _sum_log_transitions(
    sequences: DataFrame, log_transitions: np.ndarray
) -> DataFrame:
    """Replace each class sequence with ``log_steps``, the sum of its log transition scores."""

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "chain"):
            sequence = _apply_class_reassignments(batch, len(log_transitions))
            row_indices = np.repeat(
                np.arange(batch.num_rows), batch["n_tokens"].to_numpy()
            )
            sums = np.bincount(
                row_indices, log_transitions[sequence[:-1], sequence[1:]]
            )
            yield batch.drop_columns(["chain", "moves"]).append_column(
                "log_steps", pa.array(sums)
            )

    output_template = sequences.drop("chain", "moves").withColumn(
        "log_steps", F.col("log_counts")
    )
    return sequences.mapInArrow(score_partition, output_template.schema)
