"""Jobs that apply the corpus operators to the tables in a directory, with production settings."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.errors import MissingInputError
from slopewise.llm import (
    embeddings,
    jaccard,
    language_model,
    licenses,
    mixing,
    packing,
    pii,
    quality,
    tokenizing,
    urls,
)
from slopewise.llm.license_templates import NAME_TEMPLATES
from slopewise.llm.webpages import extraction
from slopewise.sources.tables import read_table

log = logging.getLogger(__name__)

# Source weights start equal and then diverge, averaging 3, 1 and 2.
CURRICULUM = mixing.Curriculum(
    schedules=((2, 3.25, 3.5), (2, 0.75, 0.5), (2, 2, 2)), budget=1.5, max_epochs=2
)
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)
PSEUDONYM_KEY_SETTING = "spark.slopewise.pseudonyms.secret"
DEMO_KEY = "public trial key"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.95, marking each cluster's lowest ID as kept."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return embeddings.near_duplicates(vectors)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix, and report each document's word count and placement in it."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    return mixing.audit_mix(docs, CURRICULUM)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses that it names or quotes.

    The ``base`` columns cover name-only matches of the four license families; ``labels`` also
    includes versions and notices. ``score`` is the highest match score, or 0 if nothing matches.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(NAME_TEMPLATES)
    )
    return licenses.scan_licenses(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("bigint").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based bigram model trained on an 80% split.

    ``base_score`` is a unigram baseline on the same counts, to show the gain from word classes.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = language_model.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack their chunks into as few training sequences as possible."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return packing.pack(token_pieces(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its path template.

    Pages have no reviewed labels, so templates are weakly labelled by the rules and suspect words.
    """
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    return urls.classify_urls(
        pages, urls.weak_label(F.col("url"), URL_RULES), URL_RULES
    ).drop("url")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject documents that are short, repetitive, or mostly boilerplate from their source."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    return quality.evaluate_quality(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a block classifier trained on a sample of the pages."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    extracted = extraction.extract_main_text(pages, extraction.train_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by consistent pseudonyms."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return pii.pseudonymize(docs, pseudonym_key(spark)).select(
        "doc_id",
        "text",
        F.size("findings").cast("bigint").alias("n_findings"),
        F.array_join(F.sort_array(F.array_distinct("findings.kind")), ",").alias(
            "kinds"
        ),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at Jaccard similarity >= 0.8 over five-word shingles."""
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks, each with a checksum of its token IDs.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise MissingInputError(
            f"Name the folder of {TOKENIZER_FILE}, or set TOKENIZER_DIR."
        )
    chunks = tokenizing.tokenize_and_chunk(
        docs, Path(resolved_dir) / TOKENIZER_FILE, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set: anyone can undo these pseudonyms.", PSEUDONYM_KEY_SETTING
        )
    return key or DEMO_KEY
