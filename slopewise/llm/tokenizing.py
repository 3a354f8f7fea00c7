"""Tokenize documents and split the token ids into chunks that fit in a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from slopewise.execution import spread
from slopewise.llm.expressions import column
from slopewise.llm.word_arrays import lengths_to_offsets, slice_text_batches

TOKEN_TYPE = np.dtype("<u4")
# Pre-tokenization regex used by byte-level BPE tokenizers.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_RECENT_UNICODE_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"
_LONG_RUN_PATTERN = "[^ ]{1000}|[ \t-\r]{1000}"


class Encoder:
    """Encode full texts using a ``tokenizers`` JSON file, without adding special tokens.

    Plain byte-level BPE runs on ``tiktoken``, which produces the same ids about ten times faster.
    Falls back to ``tokenizers`` for other configurations, for characters that the two libraries'
    Unicode tables might classify differently, and for character runs too long for ``tiktoken``.
    """

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._ranks = (
            _byte_ranks(definition) if _is_plain_byte_bpe(definition) else None
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        texts = texts.fill_null("")
        fallback_mask = pc.or_(
            pc.match_substring_regex(texts, _RECENT_UNICODE_PATTERN),
            pc.match_substring_regex(texts.cast(pa.large_binary()), _LONG_RUN_PATTERN),
        )
        for text, needs_fallback in zip(texts.to_pylist(), fallback_mask.to_pylist()):
            if needs_fallback or self._ranks is None:
                yield np.array(
                    self._general.encode(text, add_special_tokens=False).ids, TOKEN_TYPE
                )
            else:
                yield self._fast.encode_to_numpy(text, allowed_special="all")

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "own",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_length: int,
    end_id: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into chunks of up to ``max_length`` tokens.

    Each output row has the key, ``piece`` (chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's first chunk can be shorter than
    ``max_length``. Null or empty text yields just ``end_id``. Keys are not deduplicated, so
    duplicate rows produce duplicate chunks. Other columns are dropped, and empty input returns an
    empty DataFrame.
    """
    encoder = Encoder(tokenizer_file)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eos = np.array([end_id], TOKEN_TYPE)
        for batch in slice_text_batches(batches):
            encoded = list(encoder.encode(batch["text"]))
            ids = np.concatenate(
                [part for doc in encoded for part in (doc, eos)], dtype=TOKEN_TYPE
            )
            n_tokens = np.array([len(doc) + 1 for doc in encoded])
            n_chunks = -(-n_tokens // max_length)
            doc_idx = np.repeat(np.arange(len(n_tokens)), n_chunks)
            chunk_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_chunks)[doc_idx]
            lengths = np.where(
                chunk_idx == 0, (n_tokens[doc_idx] - 1) % max_length + 1, max_length
            )
            offsets = (TOKEN_TYPE.itemsize * np.r_[0, np.cumsum(lengths)]).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": lengths_to_offsets(lengths)
                    - lengths_to_offsets(n_tokens)[doc_idx],
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )

    texts = spread(
        docs.select(column(key_col).alias("key"), column(text_col).alias("text"))
    )
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("key", key_col)


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Check that the tokenizer only splits on :data:`BYTE_LEVEL_SPLIT` and merges in id order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported = [
        definition["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    for token in definition["added_tokens"]:
        unsupported += map(token.get, ("single_word", "lstrip", "rstrip"))
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    return not any(unsupported) and merge_ids == list(range(256, 256 + len(merge_ids)))


def _byte_ranks(definition: dict) -> dict[bytes, int]:
    """Map each token's raw bytes to its merge rank.

    The vocabulary stores visible Latin-1 bytes as is and remaps the rest starting at U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 256))
    n_ranks = 256 + len(definition["model"]["merges"])
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in definition["model"]["vocab"].items()
        if rank < n_ranks
    }
