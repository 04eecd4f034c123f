"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All stages
except the last preserve their input columns. Each result is materialized to the shared checkpoint
directory, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from tarnwell.llm.blocks import apply_preserving_columns
from tarnwell.llm.bpe import encode_documents
from tarnwell.llm.decontamination import decontaminate
from tarnwell.llm.line_dedup import remove_similar_lines
from tarnwell.llm.near_duplicates import drop_near_duplicates
from tarnwell.llm.pieces import resolve_tokenizer_path
from tarnwell.llm.quality import assess_quality
from tarnwell.llm.queries import WORD_TOKENIZER, read_dataset
from tarnwell.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including those with null or empty text."""
    return apply_preserving_columns(docs, lambda df: assess_quality(df).filter("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left blank as a result.

    Unmodified documents are kept, even if null or empty. ``n_chars`` is recomputed if present.
    """
    should_keep = (size("removed_lines") == 0) | col("text").rlike(r"\S")
    deduped_df = apply_preserving_columns(
        docs, lambda df: remove_similar_lines(df).filter(should_keep)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles.

    Documents with no words or no id are never matched and are kept. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, since the surrounding text often leaks the answer.

    Documents with null or empty text are kept.
    """
    benchmark_df = read_dataset(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: decontaminate(df, benchmark_df).filter("NOT contaminated")
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 of the decoded text. Null text has no tokens."""
    encoded_df = encode_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), round_trip=True
    )
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` dataset in ``sf_dir``."""
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
