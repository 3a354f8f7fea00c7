"""Train the block labeller on a bounded sample and apply it to every page."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.execution import spread
from slopewise.llm.expressions import column
from slopewise.llm.webpages import layouts
from slopewise.llm.webpages.blocks import REGION_BITS, TAG_BITS, Block, split_blocks
from slopewise.llm.webpages.features import vectorize_blocks
from slopewise.llm.webpages.lstm import BiLstm
from slopewise.llm.word_arrays import slice_text_batches

PAGES_PER_BATCH = 32

LabelledPage = tuple[list[Block], list[bool]]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sampling limits for training. The limits do not apply to inference.

    Up to ``sample_pages`` pages of at most ``sample_page_bytes`` each are sampled by hash.
    """

    sample_pages: int = 200
    sample_page_bytes: int = 200_000
    composed_pages: int = 1500
    n_epochs: int = 8
    width: int = 24
    seed: int = 0


def train_labeller(
    pages: DataFrame, config: TrainingConfig = TrainingConfig(), html_col: str = "html"
) -> BiLstm:
    """Train a labeller without manual labels.

    Uses sampled pages whose markup identifies the article, plus synthetic pages generated from the
    sample's words. If the sample has no words, they are taken from built-in boilerplate phrases.
    """
    sample = [
        split_blocks(page)
        for page in _sample_pages(pages.select(column(html_col)), config)
    ]
    words = [
        word for blocks in sample for block in blocks for word in block.text.split()
    ]
    words = words or " ".join(map(" ".join, layouts.PHRASES.values())).split()
    rng = Random(config.seed)
    synthetic = [
        layouts.generate_synthetic_page(words, rng)
        for _ in range(config.composed_pages)
    ]
    weakly_labelled = [
        (blocks, labels)
        for blocks in sample
        if any(labels := _infer_labels_from_markup(blocks))
    ]
    return fit_labeller(synthetic + weakly_labelled, config)


def fit_labeller(
    examples: Sequence[LabelledPage], config: TrainingConfig = TrainingConfig()
) -> BiLstm:
    """Fit a labeller on ``(blocks, labels)`` pairs, where a true label marks main text."""
    batches = []
    for batch in batched(
        sorted(examples, key=lambda page: len(page[0])), PAGES_PER_BATCH
    ):
        blocks, labels = zip(*batch)
        lengths = np.array([len(page) for page in blocks])
        batches.append(
            (
                vectorize_blocks(blocks),
                lengths,
                np.concatenate(labels, dtype=np.float32),
            )
        )
    rng = np.random.default_rng(config.seed)
    labeller = BiLstm.untrained(batches[0][0].shape[1], config.width, rng)
    labeller.train(batches, config.n_epochs, rng)
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add or replace ``text_col`` with the blocks labelled as main text, joined by blank lines.

    Pages are parsed in full, even if long or malformed. A null or empty page, or one without main
    text, yields an empty string. Pages are labelled independently with no shuffle, so duplicate
    rows get the same text, other columns pass through, and empty input returns an empty DataFrame.
    """

    @F.arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        batches = slice_text_batches(
            [pa.record_batch({"html": html.fill_null("")})], "html"
        )
        texts = [
            text
            for batch in batches
            for text in extract_batch_texts(batch["html"].to_pylist(), labeller)
        ]
        return pa.array(texts, pa.string())

    return spread(pages).withColumn(text_col, main_text(column(html_col)))


def extract_batch_texts(pages: Iterable[str], labeller: BiLstm) -> Iterator[str]:
    """Run inference on a small batch of pages and yield the main text of each."""
    page_blocks = [split_blocks(page) for page in pages]
    lengths = np.array([len(blocks) for blocks in page_blocks])
    logits = (
        labeller.logits(vectorize_blocks(page_blocks), lengths)
        if lengths.any()
        else np.empty(0)
    )
    for blocks, page_logits in zip(page_blocks, np.split(logits, np.cumsum(lengths))):
        yield "\n\n".join(block.text for block in compress(blocks, page_logits > 0))


def _sample_pages(pages: DataFrame, config: TrainingConfig) -> list[str]:
    pages = pages.toDF("html")
    bucket = F.pmod(F.xxhash64("html", F.lit(config.seed)), max(pages.count(), 1))
    within_size_limit = F.octet_length("html") <= config.sample_page_bytes
    candidates = pages.filter(
        within_size_limit & (bucket < 2 * config.sample_pages)
    ).distinct()
    return [
        row.html for row in candidates.orderBy(bucket, "html").take(config.sample_pages)
    ]


def _infer_labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Label blocks as main text if inside an ``article`` and outside all boilerplate regions."""
    boilerplate_mask = ~(
        REGION_BITS["article"] | REGION_BITS["content"] | REGION_BITS["header"]
    )
    elements = (block.element for block in blocks)
    return [
        bool(e.tags & TAG_BITS["article"]) and not e.regions & boilerplate_mask
        for e in elements
    ]
