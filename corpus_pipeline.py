"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.execution import written
from slopewise.llm import jaccard, jobs, mixing, packing, pii, quality
from slopewise.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive and low-content documents, and strip boilerplate lines.

    Null or empty text counts as short.
    """
    valid_docs = quality.evaluate_quality(_wrap_documents(docs)).filter("kept")
    return _unwrap_with_text(valid_docs, "clean_text")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest ID in each cluster.

    Identical rows collapse to one. Rows with no words or no ID are never treated as duplicates.
    """
    return jaccard.drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null text stays null."""
    return _unwrap_with_text(
        pii.pseudonymize(_wrap_documents(docs), jobs.pseudonym_key(spark)), "text"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order documents for training, including each once or twice and dropping any without words."""
    return mixing.build_mix(_wrap_documents(docs), jobs.CURRICULUM).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a training sequence.

    ``sequence_id`` follows the file order of the mixing stage's output, which preserves the
    curriculum. Null or empty text yields a single chunk containing only the end token.
    """
    order_columns = {
        # Spark only zero-pads part numbers to five digits, so longer file names must sort later.
        "name_length": F.length(F.input_file_name()),
        "file": F.input_file_name(),
        "block": F.input_file_block_start(),
        "row": F.monotonically_increasing_id(),
    }
    row_metadata = F.struct(
        "doc_id", *(column.alias(name) for name, column in order_columns.items())
    )
    chunks = jobs.token_pieces(docs.select(row_metadata.alias("doc_id"), "text"))
    chunks = chunks.select("doc_id.*", *chunks.columns[1:])
    packed = packing.pack(
        chunks, jobs.SEQUENCE_TOKENS, order_by=[*order_columns, "piece"]
    ).drop(*order_columns)
    return packed.select(*(name for name in packed.columns if name != "ids"), "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, deduplicate, pseudonymize, mix and pack the ``documents`` table.

    Intermediate results are materialized as Parquet in the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = written(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Copy each row into a ``document`` struct so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("document"))


def _unwrap_with_text(wrapped: DataFrame, text_col: str) -> DataFrame:
    document = F.col("document").withField("text", F.col(text_col))
    if "n_chars" in wrapped.schema["document"].dataType.names:
        document = document.withField("n_chars", F.length(text_col).cast("bigint"))
    return wrapped.select(document.alias("document")).select("document.*")
