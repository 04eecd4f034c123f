"""Queries that run each operator on a full dataset with production settings, one summary row per input.

Each query takes a Spark session and the directory of the Parquet datasets. Texts and token ids are
returned as digests, so results are cheap to store and compare. Queries that can be expressed in
SQL have a DuckDB statement of the same name alongside this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tarnwell.llm.bpe import encode_documents
from tarnwell.llm.chat import format_conversations, parse_conversations
from tarnwell.llm.decontamination import decontaminate
from tarnwell.llm.line_dedup import remove_similar_lines
from tarnwell.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tarnwell.llm.pieces import resolve_tokenizer_path
from tarnwell.llm.quality import assess_quality
from tarnwell.llm.scoring import MaskedModel
from tarnwell.llm.substring_dedup import remove_repeated_passages
from tarnwell.llm.token_files import TokenFiles
from tarnwell.llm.url_filter import ALLOW, BLOCK, classify_urls
from tarnwell.sources.folders import Folder
from tarnwell.sources.literals import literal_rows
from tarnwell.sources.scratch import checkpoint_root

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Hostname keywords that indicate gambling, pharmacy spam, pornography, advertising or a link farm.
BLOCKED_HOST_WORDS = (
    "bets",
    "casino",
    "poker",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "ads",
    "spam",
)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity on two-word shingles."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir),
        SimilarityConfig(shingle_words=2, threshold_percent=80),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to its host's trust and distrust scores."""
    rules_df = literal_rows(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return classify_urls(
        read_dataset(spark, data_dir, "pages"), rules_df, BLOCKED_HOST_WORDS
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded_df = encode_documents(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        True,
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked window model on the whole corpus, and score every document with it."""
    documents = _read_texts(spark, data_dir)
    return MaskedModel.fit(documents).score(documents)


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with 80% word similarity to earlier ones, and report removed lines and remaining text."""
    return remove_similar_lines(
        _read_texts(spark, data_dir), threshold_percent=80
    ).select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        length("text").cast("long").alias("kept_chars"),
        sha2("text", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in ten-word windows shared with benchmark items, and digest the item ids."""
    overlap_df = decontaminate(
        _read_texts(spark, data_dir),
        read_dataset(spark, data_dir, "benchmark"),
        window=10,
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    return assess_quality(_read_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_covered_words", "longest_repeat"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows, and digest the remaining words."""
    deduplicated_df = remove_repeated_passages(_read_texts(spark, data_dir), window=35)
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return digests of the turns and the loss text."""
    parsed_df = parse_conversations(format_conversations(turns))
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to temporary token files, read them back, and summarize each document."""
    token_files = TokenFiles(
        spark, Folder(spark, checkpoint_root(spark)).new_temporary("tokens").path
    )
    token_files.write(
        _read_texts(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    return token_files.read(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents").select("doc_id", "text")
