"""Encode documents to BPE token ids and decode them, each in a single pass without a shuffle."""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StringType, StructType

from tarnwell.llm.backtracking import (
    BacktrackingEncoder,
    OffsetTableDecoder,
    validate_definition,
)
from tarnwell.llm.blocks import Columns, map_text_blocks, map_batches, get_utf8_texts
from tarnwell.llm.pieces import (
    PIECE_BLOCK_BYTES,
    PieceCache,
    supports_word_splitting,
    pack_token_ids,
)


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens`` and ``ids``, matching the tokenizers library.

    ``tokenizer_path`` is a byte-level BPE JSON file and only needs to exist on the driver. No
    special tokens, truncation or padding are applied. ``ids`` is an array or, if ``packed`` is set,
    a binary value of little-endian uint32s. With ``round_trip``, the ids are also decoded into a
    ``decoded`` column in the same pass.

    Null text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, so duplicates and null ids need no special handling. Other columns are dropped.
    """
    codec = _broadcast_codec(documents.sparkSession, tokenizer_path)

    def encode_block(block: pa.RecordBatch) -> Columns:
        ids = codec.value.encoder.encode(get_utf8_texts(block))
        decoded = [codec.value.decoder.decode(ids)] if round_trip else []
        return [ids.value_lengths(), pack_token_ids(ids) if packed else ids, *decoded]

    fields = (
        f"n_tokens long, ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * round_trip
    )
    texts_df = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    return map_text_blocks(
        texts_df, encode_block, fields, ["doc_id"], PIECE_BLOCK_BYTES
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each ``ids`` array and return ``doc_id`` and ``text``. Special tokens are kept in the text.

    Unknown and null ids are skipped, and a null array decodes to an empty string.
    """
    codec = _broadcast_codec(encoded_df.sparkSession, tokenizer_path)
    ids_df = encoded_df.select("doc_id", col("ids").cast("array<int>"))
    return map_batches(
        ids_df,
        lambda batches: (
            [batch.column(0), codec.value.decoder.decode(batch.column(1))]
            for batch in batches
        ),
        StructType([ids_df.schema[0]]).add("text", StringType()),
    )


class _Codec:
    """Tokenizer definition whose lookup tables are built lazily per worker and reused across tasks."""

    def __init__(self, definition: str):
        validate_definition(definition)
        self._definition = definition

    @cached_property
    def encoder(self) -> PieceCache:
        encode = BacktrackingEncoder(self._definition).encode
        return PieceCache(
            lambda pieces: list(map(encode, pieces)),
            supports_word_splitting(self._definition),
        )

    @cached_property
    def decoder(self) -> OffsetTableDecoder:
        return OffsetTableDecoder(self._definition)


def _broadcast_codec(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(
        _Codec(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
