"""Cached tokenization: split texts at boundaries no token can cross and encode each distinct piece once.

A few thousand words make up most of any text, so caching saves about 90% of the tokenizer's work.
The cache is keyed by the pieces themselves rather than hashes, and never changes a result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnwell.llm.words import to_list_array, lengths_to_offsets

# Pre-tokenizer patterns whose matches never contain whitespace after a non-whitespace character.
_WORD_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
)
# Normalizers that process the two sides of such a word boundary independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_MAX_CACHED_PIECE_LENGTH = 64
_PIECES_PER_CALL = 2_000

# The whole cache is scanned once for each block of texts, so these blocks are larger than usual.
PIECE_BLOCK_BYTES = 4 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def get_stage_steps(stage: dict[str, Any] | None) -> list[dict[str, Any]]:
    """Flatten a tokenizer's normalizer or pre-tokenizer config into a list of steps."""
    if stage is None or stage["type"] != "Sequence":
        return [stage] if stage else []
    return [
        step
        for child in stage.get("normalizers", stage.get("pretokenizers"))
        for step in get_stage_steps(child)
    ]


def supports_word_splitting(tokenizer_json: str) -> bool:
    """Check whether a tokenizer is known to produce the same ids after ``split_into_pieces``."""
    config = json.loads(tokenizer_json)
    steps = get_stage_steps(config["pre_tokenizer"])
    if not steps or any(step.get("add_prefix_space") for step in steps):
        return False
    first_step, *remaining_steps = steps
    uses_word_pattern = first_step.get("pattern", {}).get(
        "Regex"
    ) in _WORD_PATTERNS and (
        (first_step["behavior"], first_step["invert"])
        in (("Removed", True), ("Isolated", False))
    )
    return (
        (
            uses_word_pattern
            or first_step["type"] == "ByteLevel"
            and first_step.get("use_regex", True)
        )
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _LOCAL_NORMALIZERS for step in get_stage_steps(config["normalizer"])
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def split_into_pieces(
    texts: Sequence[bytes], at_words: bool = True
) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all texts, and the index of each text's first piece followed by the total.

    Texts are split before each space or line feed that follows a non-whitespace character.
    """
    joined = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    data = np.frombuffer(joined, np.uint8)
    is_boundary = np.zeros(len(joined) + 1, bool)
    if at_words:
        is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
            data[:-1] > ord(" ")
        )
        # In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(joined)]
    pieces = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
    return pieces, np.searchsorted(offsets, text_offsets)


def pack_token_ids(ids: pa.ListArray, dtype: str = "<u4") -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned integers."""
    values = ids.values.to_numpy().astype(dtype)
    buffers = [
        None,
        pa.py_buffer(ids.offsets.to_numpy().astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)


class PieceCache:
    """Encodes texts piece by piece, with an LFU cache of token ids for up to ``capacity`` pieces."""

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        at_words: bool,
        capacity: int = 800_000,
    ):
        self._encode = encode
        self._at_words = at_words
        self._capacity = capacity
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.float32)

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        pieces, text_offsets = split_into_pieces(texts, self._at_words)
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.offsets.to_numpy()[text_offsets], ids.values)

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        # Build the hash table from the block's pieces and probe it with the much larger cache.
        piece_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        slots = np.full(len(pieces), -1)
        hits = np.flatnonzero(piece_indices >= 0)
        slots[piece_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._pieces) + np.arange(len(misses))

        uncached = pieces.take(misses)
        batches = (
            uncached.slice(start, _PIECES_PER_CALL)
            for start in range(0, len(uncached), _PIECES_PER_CALL)
        )
        encoded = (
            self._encode(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(pa.array(ids, self._ids.type) for ids in encoded)]
        )
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        self._uses = np.append(self._uses, np.zeros(len(uncached), np.float32))
        self._uses[slots] += 1
        ids = self._ids.take(slots)
        self._forget_rare()
        return ids

    def _forget_rare(self) -> None:
        if (
            max(len(self._pieces), self._pieces.nbytes // _MAX_CACHED_PIECE_LENGTH)
            <= self._capacity
        ):
            return
        cacheable = np.flatnonzero(
            pc.binary_length(self._pieces).to_numpy() <= _MAX_CACHED_PIECE_LENGTH
        )
        retained = cacheable[
            np.argsort(-self._uses[cacheable], kind="stable")[: self._capacity * 3 // 4]
        ]
        self._pieces, self._ids = self._pieces.take(retained), self._ids.take(retained)
        # Decay the usage counts so the cache adapts as the corpus vocabulary changes.
        self._uses = self._uses[retained] / 2
