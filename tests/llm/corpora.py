"""Small test corpora and helpers for building them. All texts are synthetic."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two\twords",
    "ÉCOLE Straße ΟΔΟΣ İstanbul e\u0301 ﬁ 漢字かな 😀👩‍👩‍👧 a\u00a0b c\u2003 \u3000d\x85 e\x1cf\x00g",
    "it's  we'll\r\n\r\n  I'M 12345 x,y. \n \n",
    "<|endoftext|> a<|startoftext|>b  <|endoftext|><|ENDOFTEXT|> </w> x</w>",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution, as in natural language."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        replacement = [f"x{rng.randrange(10**6)}"] * rng.randrange(len(edited) < 3, 2)
        edited[pos : pos + rng.randrange(2)] = replacement
    return edited


def assign_ids(
    texts: list[str | None], seed: int | None = None
) -> list[tuple[int, str | None]]:
    """Pair each text with a unique ID, some negative. Shuffle the IDs if a seed is given."""
    ids = [3 * i - 10 for i in range(len(texts))]
    if seed is not None:
        random.Random(seed).shuffle(ids)
    return list(zip(ids, texts))


def collect_by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}
