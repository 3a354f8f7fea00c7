import os
import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slopewise.llm import bins, jobs, packing, tokenizing
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import make_dataframe, load


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_FILE


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_by_sequence(rows, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            prev_row.length for prev_row in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def test_job_packs_every_token_exactly_once(spark, corpus, encode):
    packed_rows = jobs.sequence_packing(spark, corpus).collect()
    for document in load(corpus, "documents").to_pylist():
        ids = np.array([*encode(document["text"]), 0], "<u4")
        starts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids), 2048)]
        chunks = enumerate(zip(starts, np.split(ids, starts[1:])))
        expected = [
            (index, start, len(chunk), zlib.crc32(chunk))
            for index, (start, chunk) in chunks
        ]
        assert (
            sorted(row[1:5] for row in packed_rows if row.doc_id == document["doc_id"])
            == expected
        )
    assert (
        len(group_by_sequence(packed_rows, 2048))
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )


def test_fast_encoder_matches_reference_tokenizer(tokenizer_file, encode):
    encoder = tokenizing.Encoder(tokenizer_file)
    edge_case_fragments = st.sampled_from(
        [" ", "\n", "'s", "'LL", "<|endoftext|>", "\x85", "٣", " " * 1500]
    )

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.text(max_size=8) | edge_case_fragments).map("".join)
        | st.sampled_from(EDGE_CASE_TEXTS)
    )
    def assert_ids_match(text):
        (ids,) = encoder.encode(pa.array([text], pa.string()))
        assert ids.tolist() == encode(text)

    assert_ids_match()


def test_encoder_supports_other_tokenizer_types(tokenizer_file):
    path = tokenizer_file.with_name("word_bpe_49k.json")
    (ids,) = tokenizing.Encoder(path).encode(pa.array(["Two Words"]))
    expected = Tokenizer.from_file(str(path)).encode(
        "Two Words", add_special_tokens=False
    )
    assert ids.tolist() == expected.ids


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=6), st.integers(12, 15))
def test_best_fit_matches_reference_and_lower_bound_is_valid(sizes, capacity):
    lengths = np.array(sizes)
    candidates = product(*(range(item + 1) for item in range(len(sizes))))
    optimum = min(
        len(set(c)) for c in candidates if np.bincount(c, lengths).max() <= capacity
    )
    bin_loads = []
    for length in sorted(sizes, reverse=True):
        best_load = max(
            (bin_load for bin_load in bin_loads if bin_load + length <= capacity),
            default=0,
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    bin_ids = bins.best_fit_decreasing(lengths, capacity)
    assert sorted(np.bincount(bin_ids, lengths)) == sorted(bin_loads)
    assert -(-sum(sizes) // capacity) <= bins.lower_bound(lengths, capacity) <= optimum


def test_lower_bound_is_tighter_than_volume_bound():
    assert bins.lower_bound(np.full(30, 34), 100) == 15
    assert bins.lower_bound(np.repeat([75, 30], [10, 9]), 100) == 13


def test_exchanges_reduce_sequence_count_and_optimality_gaps_are_correct(spark):
    lengths = np.random.default_rng(4).integers(15, 70, 1200).tolist()
    chunks_df = make_dataframe(spark, zip(lengths), "length BIGINT")
    baseline_rows = packing.pack(
        chunks_df, 100, partition_pieces=60, max_exchanges=0
    ).collect()
    packed_rows = packing.pack(chunks_df, 100, partition_pieces=60).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert len(group_by_sequence(packed_rows, 100)) < len(
        group_by_sequence(baseline_rows, 100)
    )
    for partition in {row.partition for row in packed_rows}:
        partition_rows = [row for row in packed_rows if row.partition == partition]
        bound = bins.lower_bound(np.array([row.length for row in partition_rows]), 100)
        assert {row.gap for row in partition_rows} == {
            len(group_by_sequence(partition_rows, 100)) - bound
        }


def test_sequence_ids_follow_order_by_columns(spark):
    rng = np.random.default_rng(5)
    rows = zip(rng.permutation(1200).tolist(), rng.integers(15, 70, 1200).tolist())
    chunks_df = make_dataframe(spark, rows, "rank BIGINT, length BIGINT")
    packed_rows = packing.pack(
        chunks_df, 100, order_by=["rank"], partition_pieces=10
    ).collect()
    assert sum(map(len, group_by_sequence(packed_rows, 100).values())) == 1200
    assert (
        np.corrcoef([(row.rank, row.sequence_id) for row in packed_rows], rowvar=False)[
            0, 1
        ]
        > 0.9
    )


def test_assembled_sequences_preserve_tokens_of_edge_case_rows(
    spark, tokenizer_file, encode
):
    texts = [None, "", "twice", "twice", prose(1, 40_000)]
    docs_df = make_dataframe(
        spark,
        [(None, text, 1) for text in texts],
        "doc_id BIGINT, text STRING, piece INT",
    )
    packed_df = packing.pack(
        tokenizing.tokenize_and_chunk(docs_df, tokenizer_file, 512, end_id=7), 512
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
    all_ids = np.frombuffer(b"".join(sequences.values()), "<u4")
    assert sorted(all_ids) == sorted(
        token for text in texts for token in [*encode(text), 7]
    )


def test_handles_invalid_lengths_column_collisions_and_empty_input(spark):
    rows = [(length, -1, "mine") for length in (None, 0, 11, 10)]
    packed_df = packing.pack(
        make_dataframe(spark, rows, "length INT, offset INT, _row STRING"), 10
    )
    actual = {row.length: (row.offset, row["_row"]) for row in packed_df.collect()}
    assert actual == {**dict.fromkeys((None, 0, 11), (None, "mine")), 10: (0, "mine")}
    assert packing.pack(jobs.token_pieces(documents(spark, [])), 2048).count() == 0
