"""Test the pipeline on a synthetic corpus with one case targeting each stage."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tarnwell.llm.pieces import resolve_tokenizer_path
from tarnwell.llm.queries import WORD_TOKENIZER
from tests.comparison import assert_rows
from tests.llm.corpora import generate_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(13)
CLEAN, OTHER, QUOTING, QUESTION = (
    generate_words(RNG, length, 10**6) for length in (300, 200, 80, 20)
)


def wrap_words(words, words_per_line):
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, len(words), words_per_line)
    )


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        wrap_words(CLEAN, 20),
        wrap_words(OTHER + CLEAN[:19], 20),
        wrap_words(CLEAN, 20),
        wrap_words([*CLEAN, "rewrapped"], 50),
        wrap_words(QUOTING + QUESTION, 30),
        wrap_words(["buy", "now", "please"] * 40, 7),
        "too short",
        None,
    ]
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    frame(rows, DOCUMENTS_SCHEMA).write.parquet(str(path / "documents.parquet"))
    benchmark_df = frame([(1, " ".join(QUESTION))], "item_id long, text string")
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_encodes_only_clean_documents_with_duplicate_lines_removed(spark, folder):
    reference = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = [
        reference.encode(" ".join(words), add_special_tokens=False).ids
        for words in (CLEAN, OTHER)
    ]
    assert_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "ids"),
        list(enumerate(expected)),
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [3, 3, 4, 5, None]),
        ("line_dedup", [1, 2, 3, 3, 5, None]),
        ("near_dedup", [1, 2, 3, 5, None]),
        ("decontamination", [1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_stage_preserves_input_schema_with_conflicting_columns(
    spark, frame, folder, name, kept
):
    text = " ".join(CLEAN)
    long_text = wrap_words([f"u{i}" for i in range(200_000)], 50_000)
    texts = {1: None, 2: "", 3: text, 4: text, 5: long_text, None: text}
    rows = {
        doc_id: (doc_id, text, None, None, None if text is None else len(text), *"wxyz")
        for doc_id, text in texts.items()
    }
    extra_schema = (
        "kept string, removed_lines string, contaminated string, others string"
    )
    documents_df = frame(
        [*rows.values(), rows[3]], f"{DOCUMENTS_SCHEMA}, {extra_schema}"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, folder)
    assert result_df.dtypes == documents_df.dtypes
    assert_rows(result_df, [rows[doc_id] for doc_id in kept])


def test_all_stages_handle_empty_corpus(spark, frame, folder):
    empty_df = frame([], DOCUMENTS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, folder).collect() == []
