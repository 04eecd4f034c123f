"""Linear-time byte-pair encoding (BPE) by backtracking, without replaying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair of tokens is
the encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
At each position, the encoder therefore picks the longest token compatible with the previous one
and backtracks if there is none. Only one valid sequence can reach a given position, so the
encoder backtracks from each position at most once.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tarnwell.errors import InvalidSetting
from tarnwell.llm.pieces import get_stage_steps
from tarnwell.llm.words import to_list_array, lengths_to_offsets

# Byte-level vocabularies map these bytes to their own code points, and the rest in order from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# Code point offset for a word's last character, so the end-of-word marker never collides with text.
_FINAL = 0x200


class BacktrackingEncoder:
    """Encoder that reproduces the byte-level BPE tokenizer described by the JSON ``definition``.

    Normalization and pre-tokenization are delegated to the tokenizer's own steps because they
    depend on Unicode tables. Added tokens are recognized in the input but never appended.
    """

    def __init__(self, definition: str):
        config = validate_definition(definition)
        model = config["model"]
        self._marks_ends = bool(suffix := model.get("end_of_word_suffix") or "")
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split_words = tokenizer.pre_tokenizer.pre_tokenize_str

        # Tokens are indexed by rank: the base alphabet first, then one token per merge.
        tokens = [*_CHAR_TO_BYTE, *(char + suffix for char in _CHAR_TO_BYTE if suffix)]
        patterns = [
            *_CHAR_TO_BYTE,
            *(chr(ord(char) + _FINAL) for char in _CHAR_TO_BYTE if suffix),
        ]
        token_to_rank = {token: rank for rank, token in enumerate(tokens)}
        self._letters = len(tokens)
        self._parts: list[tuple[int, int]] = [
            (rank, rank) for rank in range(self._letters)
        ]
        self._merges: list[dict[int, int]] = [{} for _ in tokens]
        for merge in model["merges"]:
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = token_to_rank.get(first)
            right = token_to_rank.get(second)
            # A merge can never apply if its two tokens are never adjacent.
            if left is None or right is None or not self.compatible(left, right):
                continue
            token_to_rank[first + second] = self._merges[left][right] = len(tokens)
            tokens.append(first + second)
            patterns.append(patterns[left] + patterns[right])
            self._parts.append((left, right))
            self._merges.append({})

        self._ids = [model["vocab"][token] for token in tokens]
        self._lengths = [len(pattern) for pattern in patterns]
        pattern_to_rank = {pattern: rank for rank, pattern in enumerate(patterns)}
        self._shorter = [
            _longest_proper_prefix(pattern, pattern_to_rank) for pattern in patterns
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern, rank in pattern_to_rank.items():
            self._automaton.add_word(pattern, rank)
        self._automaton.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated text of two tokens yields the same two tokens.

        Undoes the merges that produced them in reverse order. The pair is incompatible if, at any
        step, the two tokens at the boundary would have merged with each other earlier.
        """
        merge_pairs = self._parts
        merges = self._merges
        alphabet_size = self._letters
        rank_limit = len(merge_pairs)
        while merges[left].get(right, rank_limit) >= rank_limit:
            if left > right:
                if left < alphabet_size:
                    return True
                rank_limit, left = left, merge_pairs[left][1]
            elif right < alphabet_size:
                return True
            else:
                # Merges of equal rank apply left to right, so the one at the boundary takes priority.
                rank_limit = right + 1
                right = merge_pairs[right][0]
        return False

    def encode(self, text: str) -> list[int]:
        ids = []
        for index, segment in enumerate(self._split_added(text)):
            if index % 2:
                ids.append(self._added[segment])
            else:
                for word, _ in self._split_words(self._normalize(segment)):
                    ids += self._encode_word(word)
        return ids

    def _encode_word(self, word: str) -> list[int]:
        if self._marks_ends:
            word = word[:-1] + chr(ord(word[-1]) + _FINAL)
        lengths = self._lengths
        longest_prefix = self._shorter
        compatible = self.compatible
        size = len(word)
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = [0] * (size + 1)
        for end, token in self._automaton.iter(word):
            longest_match[end + 1 - lengths[token]] = token

        tokens, pos, token = [], 0, longest_match[0]
        while pos < size:
            if token < 0:
                longest_match[pos] = -1
                token = tokens.pop()
                pos, token = pos - lengths[token], longest_prefix[token]
            elif longest_match[end := pos + lengths[token]] >= 0 and (
                not pos or compatible(tokens[-1], token)
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
            else:
                token = longest_prefix[token]
        return [self._ids[token] for token in tokens]


class OffsetTableDecoder:
    """Decoder that gathers token bytes from a single buffer indexed by an offset table."""

    def __init__(self, definition: str):
        config = validate_definition(definition)
        self._as_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        to_bytes = _token_to_bytes if self._as_bytes else str.encode
        # An Arrow binary array provides both the buffer and the offset table. Unassigned ids are null.
        self._table = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 1)
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, skipping unknown and null ids.

        A null list decodes to an empty string. If the tokenizer has no decoder, the raw token
        strings are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        is_known = self._known.take(flat_ids + 1, mode="clip")
        if not is_known.all():
            flat_ids = flat_ids[is_known]
            offsets = lengths_to_offsets(is_known)[offsets]
        tokens = to_list_array(offsets, self._table.take(flat_ids))
        if not self._as_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    @cached_property
    def _known(self) -> np.ndarray:
        """Boolean mask of the ids that map to a token, covering -1 through the maximum id plus one."""
        return np.pad(self._table.is_valid().to_numpy(zero_copy_only=False), 1)


def validate_definition(definition: str) -> dict:
    """Return the parsed definition, raising ``InvalidSetting`` if the tokenizer is unsupported."""
    config = json.loads(definition)
    model = config["model"]
    steps = get_stage_steps(config["pre_tokenizer"])
    if model["type"] != "BPE" or not any(step["type"] == "ByteLevel" for step in steps):
        raise InvalidSetting("the tokenizer must be a byte-level BPE")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        ]
        unsupported += ["normalized"] * bool(
            token["normalized"] and config["normalizer"]
        )
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(config["decoder"]["type"])
    if unsupported:
        raise InvalidSetting(
            f"unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )
    return config


def _longest_proper_prefix(pattern: str, pattern_to_rank: dict[str, int]) -> int:
    prefixes = (pattern[:length] for length in range(len(pattern) - 1, 0, -1))
    return next(
        (pattern_to_rank[prefix] for prefix in prefixes if prefix in pattern_to_rank),
        -1,
    )


def _token_to_bytes(name: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, name))
        if _CHAR_TO_BYTE.keys() >= set(name)
        else name.encode()
    )
