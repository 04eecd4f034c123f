import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarnwell.errors import InvalidSetting
from tarnwell.llm.backtracking import BacktrackingEncoder, OffsetTableDecoder
from tarnwell.llm.bpe import decode_documents, encode_documents
from tarnwell.llm.pieces import (
    PieceCache,
    supports_word_splitting,
    resolve_tokenizer_path,
)
from tarnwell.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    assign_ids,
)

both_tokenizers = pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
FRAGMENTS = [
    *"aetin0'.-=é漢 \n\t\r\x85\u00a0\u2028\u3000\u0301Σ",
    "'s",
    "ing",
    "  ",
    "<|endoftext|>",
    "</w>",
]


@cache
def codec(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = BacktrackingEncoder(tokenizer_json)
    assert supports_word_splitting(tokenizer_json)
    piece_cache = PieceCache(
        lambda pieces: list(map(encoder.encode, pieces)), True, capacity=40
    )
    return (
        Tokenizer.from_str(tokenizer_json),
        encoder,
        piece_cache,
        OffsetTableDecoder(tokenizer_json),
    )


@both_tokenizers
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    reference, encoder, piece_cache, decoder = codec(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [encoder.encode(text) for text in texts] == expected
    ids = piece_cache.encode([text.encode() for text in texts])
    assert ids.to_pylist() == expected
    assert decoder.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@both_tokenizers
def test_backtracking_on_concatenated_tokens_matches_reference(name):
    reference, encoder, *_ = codec(name)
    rng = random.Random(3)
    tokens = sorted(
        token.strip("Ġ").removesuffix("</w>") for token in reference.get_vocab()
    )
    text = " ".join(["".join(rng.choices(tokens, k=3)) for _ in range(20_000)] + tokens)
    assert encoder.encode(text) == reference.encode(text, add_special_tokens=False).ids


@both_tokenizers
def test_decoding_arbitrary_token_ids_matches_reference(name):
    reference, *_, decoder = codec(name)
    rng = random.Random(4)
    ids = [
        [rng.randrange(rng.choice([256, 60_000])) for _ in range(9)] for _ in range(300)
    ]
    assert decoder.decode(pa.array(ids)).to_pylist() == reference.decode_batch(
        ids, skip_special_tokens=False
    )
    assert decoder.decode(
        pa.array([None, [None, -5], []], pa.list_(pa.int32()))
    ).to_pylist() == ["", "", ""]


@both_tokenizers
def test_documents_round_trip(frame, name):
    reference = codec(name)[0]
    path = resolve_tokenizer_path(name)
    rows = assign_ids(
        [*EDGE_CASE_TEXTS, "a" * 200_001, "ab" * 50_000 + " " * 3000 + "=" * 7777]
    )
    documents_df = frame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    encoded_df = encode_documents(documents_df, path)
    encoded = collect_by_id(encoded_df)
    decoded = collect_by_id(decode_documents(encoded_df, path))
    packed = collect_by_id(
        encode_documents(documents_df, path, packed=True, round_trip=True)
    )
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (encoded[doc_id].n_tokens, encoded[doc_id].ids) == (len(ids), ids)
        assert packed[doc_id].ids == np.array(ids, "<u4").tobytes()
        assert decoded[doc_id].text == reference.decode(ids, skip_special_tokens=False)
        assert packed[doc_id].decoded == decoded[doc_id].text


def test_invalid_utf8_decodes_to_replacement_character(spark):
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    encoded_df = encode_documents(
        invalid_df, resolve_tokenizer_path(BYTE_TOKENIZER), round_trip=True
    )
    assert encoded_df.first().decoded == "a\ufffdb"


def test_unsupported_tokenizer_configs_raise_or_disable_word_splitting():
    config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    with pytest.raises(InvalidSetting, match="dropout"):
        BacktrackingEncoder(
            json.dumps(config | {"model": config["model"] | {"dropout": 0.1}})
        )
    assert not supports_word_splitting(
        json.dumps(config | {"normalizer": {"type": "Strip"}})
    )
    assert not supports_word_splitting(
        json.dumps(
            config | {"pre_tokenizer": {"type": "ByteLevel", "use_regex": False}}
        )
    )
