"""Read and write token id files in the Zstandard seekable format.

A file holds one independent frame per document, with token ids encoded as little-endian unsigned
integers. Two skippable frames follow: an index (the token id width in bytes, then the ascending
document ids as 64-bit integers), and the seek table, with the compressed size, uncompressed size and
checksum of every preceding frame. Running ``zstd -d`` therefore outputs just the token id stream.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tarnwell.errors import TarnwellError
from tarnwell.llm.words import lengths_to_offsets

# The magic numbers and the checksum flag of the seekable format, and the magic number of our index.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_INDEX_MAGIC = 0x184D2A50

_HEADER, _ENTRY, _FOOTER, _DOC_ID = (
    struct.Struct(fmt) for fmt in ("<II", "<III", "<IBI", "<q")
)


class CorruptTokenFile(TarnwellError):
    """Raised when a token file is truncated or a frame fails checksum validation."""


class FrameWriter:
    """Appends documents to a stream in ascending id order."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._index = bytearray([id_bytes])
        self._entries = bytearray()
        self._written = 0

    @property
    def size(self) -> int:
        return self._written + len(self._index) + len(self._entries)

    def append(self, doc_id: int, token_ids: bytes) -> None:
        self._index += _DOC_ID.pack(doc_id)
        self._write_frame(self._compressor.compress(token_ids), token_ids)

    def finish(self) -> None:
        self._write_frame(
            _build_skippable_frame(
                _INDEX_MAGIC, self._index + xxhash.xxh64_digest(self._index)
            ),
            b"",
        )
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._written += len(frame)
        self._entries += _ENTRY.pack(
            len(frame), len(uncompressed), _checksum(uncompressed)
        )


class FrameReader:
    """Loads the seek table and index eagerly, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        num_frames, flags, magic = _FOOTER.unpack(self._tail(_FOOTER.size))
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC) or not num_frames:
            raise CorruptTokenFile("the file does not end in a seek table")
        seek_table = self._tail(num_frames * _ENTRY.size + _FOOTER.size)
        frame_sizes, self._sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4", 3 * num_frames).reshape(-1, 3).T
        )
        self._offsets = lengths_to_offsets(frame_sizes)
        if self._offsets[-1] + _HEADER.size + len(seek_table) != file.size():
            raise CorruptTokenFile("the seek table does not match the file's size")
        index = file.read_at(int(frame_sizes[-1]), int(self._offsets[-2]))[
            _HEADER.size :
        ]
        if xxhash.xxh64_digest(index[:-8]) != index[-8:]:
            raise CorruptTokenFile("the index does not match its checksum")
        self.id_bytes = index[0]
        self.doc_ids = np.frombuffer(index[1:-8], "<i8")
        self.token_offsets = lengths_to_offsets(self._sizes[:-1]) // self.id_bytes

    def read(self, frame_indices: Iterable[int]) -> Iterator[bytes]:
        """Yield each frame's decompressed, verified content. Consecutive frames are fetched in one request."""
        indices = np.fromiter(frame_indices, np.int64)
        for run in (
            np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1)
            if len(indices)
            else ()
        ):
            offsets = self._offsets[run[0] : run[-1] + 2].tolist()
            data = memoryview(self._file.read_at(offsets[-1] - offsets[0], offsets[0]))
            for frame_index, start, end in zip(run, offsets, offsets[1:]):
                yield self._verified(
                    frame_index, data[start - offsets[0] : end - offsets[0]]
                )

    def _verified(self, frame_index: int, frame: memoryview) -> bytes:
        try:
            if zstandard.frame_content_size(frame) == self._sizes[frame_index]:
                uncompressed = self._decompressor.decompress(frame)
                if _checksum(uncompressed) == self._checksums[frame_index]:
                    return uncompressed
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"document {self.doc_ids[frame_index]} cannot be decompressed"
            ) from error
        raise CorruptTokenFile(
            f"document {self.doc_ids[frame_index]} does not match its checksum"
        )

    def _tail(self, size: int) -> bytes:
        if size > self._file.size():
            raise CorruptTokenFile("the file is shorter than its seek table")
        return self._file.read_at(size, self._file.size() - size)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
