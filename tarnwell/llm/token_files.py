"""Store a tokenized corpus in compressed files with random access to individual documents.

Documents are range-partitioned by ID, and each task streams its own files to the shared directory.
File names are unique per task attempt, and readers only see files listed in the manifest. Spark
commits the manifest, so failed or retried tasks never cause missing or duplicate documents.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tarnwell.errors import AlreadyExists
from tarnwell.llm.blocks import Columns, iter_blocks, map_batches, get_utf8_texts
from tarnwell.llm.frames import FrameReader, FrameWriter
from tarnwell.llm.pieces import (
    PIECE_BLOCK_BYTES,
    PieceCache,
    supports_word_splitting,
    pack_token_ids,
)
from tarnwell.llm.words import to_list_array, lengths_to_offsets, concat_ranges
from tarnwell.sources.folders import Folder
from tarnwell.sources.scratch import collect_bounded

# Enough for about 500 TB at the default file size.
MAX_FILES = 1_000_000

_MANIFEST_SCHEMA = "task int, number int, file string, first_doc_id long, last_doc_id long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20
_WRITE_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class TokenFiles:
    """A directory of token files. Executors must be able to access it via both Spark and PyArrow."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        file_bytes: int = 512 << 20,
    ) -> None:
        """Encode each text with the tokenizers library, append ``end_id``, and write in ``doc_id`` order.

        Null text is stored as just ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Rows with
        duplicate IDs are all stored, sorted by text. Rows with a null ID are dropped because they
        cannot be looked up. Raises ``AlreadyExists`` if the directory already has a manifest.
        """
        folder = Folder(self.spark, self.path)
        if (folder / "manifest").is_written():
            raise AlreadyExists(f"{self.path} already holds token files")
        base_uri = folder.qualified_path
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        encoder = self.spark.sparkContext.broadcast(_Encoder(tokenizer_json, end_id))
        sorted_df = (
            documents.select(
                col("doc_id").cast("long").alias("doc_id"),
                make_valid_utf8("text").alias("text"),
            )
            .filter(col("doc_id").isNotNull())
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        manifest_df = map_batches(
            sorted_df,
            lambda batches: _write(batches, encoder.value, base_uri, file_bytes),
            _MANIFEST_SCHEMA,
        )
        manifest_df.write.mode("append").parquet((folder / "manifest").path)

    def manifest(self) -> DataFrame:
        """Return one row per file with its document ID range and token count."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            (Folder(self.spark, self.path) / "manifest").path
        )

    def read(
        self, doc_ids_df: DataFrame | None = None, packed: bool = False
    ) -> DataFrame:
        """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        If ``doc_ids_df`` is given, only the frames for its ``doc_id`` values are fetched and
        decompressed; unknown and null IDs are ignored. ``ids`` is an array, or little-endian uint32
        bytes if ``packed`` is set. A corrupt frame fails the read.
        """
        manifest_rows = sorted(
            collect_bounded(self.manifest(), MAX_FILES, "token files")
        )
        index = self.spark.sparkContext.broadcast(
            _ManifestIndex(Folder(self.spark, self.path).qualified_path, manifest_rows)
        )
        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        if doc_ids_df is None:
            file_indices_df = self.spark.range(
                0, len(manifest_rows), 1, max(1, len(manifest_rows))
            )
            return map_batches(
                file_indices_df,
                lambda batches: index.value.scan(batches, packed),
                schema,
            )
        sorted_ids_df = (
            doc_ids_df.select(col("doc_id").cast("long"))
            .dropna()
            .distinct()
            .orderBy("doc_id")
        )
        return map_batches(
            sorted_ids_df, lambda batches: index.value.fetch(batches, packed), schema
        )


class _Encoder:
    """A serialized tokenizer. Each worker loads it once and reuses its cache across tasks."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        max_token_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self.id_bytes = 2 if max_token_id < 1 << 16 else 4
        self._end = end_id.to_bytes(self.id_bytes, "little")

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for block in iter_blocks(batches, PIECE_BLOCK_BYTES):
            encoded = pack_token_ids(
                self._cache.encode(get_utf8_texts(block)), f"<u{self.id_bytes}"
            )
            yield from zip(
                block.column("doc_id").to_pylist(),
                (ids + self._end for ids in encoded.to_pylist()),
            )

    @cached_property
    def _cache(self) -> PieceCache:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_pieces(pieces: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    pieces, add_special_tokens=False
                )
            ]

        return PieceCache(encode_pieces, supports_word_splitting(self._definition))


def _write(
    batches: Iterator[pa.RecordBatch], encoder: _Encoder, base_uri: str, file_bytes: int
) -> Iterator[Columns]:
    fs, directory = _resolve_file_system(base_uri)
    partition_id = TaskContext.get().partitionId()
    documents = encoder.encode(batches)
    for file_index, first_doc in enumerate(documents):
        file_name, n_tokens = (
            f"tokens-{partition_id:05d}-{file_index:04d}-{uuid.uuid4().hex[:12]}.zst",
            0,
        )
        fs.create_dir(directory)
        with fs.open_output_stream(
            f"{directory}/{file_name}", None, _WRITE_BUFFER_BYTES
        ) as stream:
            writer = FrameWriter(stream, encoder.id_bytes)
            for doc_id, token_bytes in chain([first_doc], documents):
                writer.append(doc_id, token_bytes)
                n_tokens += len(token_bytes) // encoder.id_bytes
                if writer.size >= file_bytes:
                    break
            writer.finish()
        yield [
            [value]
            for value in (
                partition_id,
                file_index,
                file_name,
                first_doc[0],
                doc_id,
                n_tokens,
            )
        ]


class _ManifestIndex:
    """An in-memory index for locating documents. Manifest rows must be in document order."""

    def __init__(self, base_uri: str, manifest_rows: list):
        self._location = base_uri
        self._names = [row.file for row in manifest_rows]
        self._firsts = np.array([row.first_doc_id for row in manifest_rows], np.int64)
        self._lasts = np.array([row.last_doc_id for row in manifest_rows], np.int64)
        self._starts = lengths_to_offsets([row.n_tokens for row in manifest_rows])

    def scan(
        self, file_indices: Iterator[pa.RecordBatch], packed: bool
    ) -> Iterator[Columns]:
        for batch in file_indices:
            for file_index in batch.column(0).to_pylist():
                yield from self._read(file_index, None, packed)

    def fetch(
        self, sorted_ids: Iterator[pa.RecordBatch], packed: bool
    ) -> Iterator[Columns]:
        for batch in sorted_ids:
            doc_ids = batch.column(0).to_numpy()
            starts = np.searchsorted(doc_ids, self._firsts)
            ends = np.searchsorted(doc_ids, self._lasts, "right")
            for file_index in np.flatnonzero(ends > starts):
                yield from self._read(
                    file_index, doc_ids[starts[file_index] : ends[file_index]], packed
                )

    def _read(
        self, file_index: int, doc_ids: np.ndarray | None, packed: bool
    ) -> Iterator[Columns]:
        fs, directory = _resolve_file_system(self._location)
        with fs.open_input_file(f"{directory}/{self._names[file_index]}") as file:
            reader = FrameReader(file)
            frames, lengths = np.arange(len(reader.doc_ids)), np.diff(
                reader.token_offsets
            )
            if doc_ids is not None:
                left = np.searchsorted(reader.doc_ids, doc_ids)
                frames = concat_ranges(
                    left, np.searchsorted(reader.doc_ids, doc_ids, "right") - left
                )
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(lengths[frames]) // _TOKENS_PER_BATCH))
                + 1
            )
            for batch in np.split(frames, split_points):
                flat_ids = np.frombuffer(
                    b"".join(reader.read(batch)), f"<u{reader.id_bytes}"
                )
                ids = to_list_array(lengths_to_offsets(lengths[batch]), flat_ids)
                starts = self._starts[file_index] + reader.token_offsets[batch]
                yield [
                    reader.doc_ids[batch],
                    starts,
                    lengths[batch],
                    pack_token_ids(ids) if packed else ids,
                ]


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{path}"
    )
