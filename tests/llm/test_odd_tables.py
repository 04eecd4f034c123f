"""Test each operator with empty input, synthetic edge-case rows and conflicting column names."""

import pytest
from pyspark.sql.functions import lit

from tarnwell.llm.bpe import encode_documents
from tarnwell.llm.decontamination import decontaminate
from tarnwell.llm.line_dedup import remove_similar_lines
from tarnwell.llm.near_duplicates import near_duplicate_groups
from tarnwell.llm.pieces import resolve_tokenizer_path
from tarnwell.llm.quality import assess_quality
from tarnwell.llm.queries import WORD_TOKENIZER
from tarnwell.llm.scoring import MaskedModel
from tarnwell.llm.substring_dedup import remove_repeated_passages
from tarnwell.llm.token_files import TokenFiles
from tests.comparison import assert_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA

ROWS = [
    (1, None),
    (2, ""),
    (3, "a b c"),
    (3, "a b c"),
    (4, "a b c"),
    (None, "x y"),
    (None, None),
]
CONFLICTING_COLUMNS = [
    "kept",
    "N_Words",
    "others",
    "spans",
    "row",
    "version",
    "lines",
    "digest",
    "id_hash",
    "_2",
    "a.b`c",
]

# Maps each operator to an output column and its expected value for each row.
EXPECTED = {
    "quality": ("n_words", [0, 0, 3, 3, 3, 2, 0]),
    "decontamination": ("n_hit", [0, 0, 2, 2, 2, 0, 0]),
    "lines": ("text", [None, "", "a b c", "a b c", "", "x y", None]),
    "passages": ("text", [None, "", "", "", "", "x y", None]),
    "near duplicates": ("component_id", [1, 2, 3, 3, 3, None, None]),
    "scoring": ("n_tokens", [0, 0, 3, 3, 3, 2, 0]),
    "encoding": ("n_tokens", [0, 0, 3, 3, 3, 2, 0]),
    "token files": ("n_tokens", [1, 1, 4, 4, 4]),
}


@pytest.fixture
def operators(spark, frame, tmp_path):
    def round_trip_token_files(df):
        token_files = TokenFiles(spark, str(tmp_path / "tokens"))
        token_files.write(df, resolve_tokenizer_path(WORD_TOKENIZER), end_id=0)
        return token_files.read()

    benchmark_df = frame([("q", "b c", 1)], "item_id string, text string, doc_id int")
    return {
        "quality": assess_quality,
        "decontamination": lambda df: decontaminate(df, benchmark_df),
        "lines": remove_similar_lines,
        "passages": lambda df: remove_repeated_passages(df, window=2),
        "near duplicates": near_duplicate_groups,
        "scoring": lambda df: MaskedModel.fit(df).score(df),
        "encoding": lambda df: encode_documents(
            df, resolve_tokenizer_path(WORD_TOKENIZER)
        ),
        "token files": round_trip_token_files,
    }


@pytest.mark.parametrize("name", EXPECTED)
@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input_and_null_text(frame, operators, name, rows):
    assert len(operators[name](frame(rows, DOCUMENTS_SCHEMA)).collect()) == len(rows)


@pytest.mark.parametrize("name", EXPECTED)
def test_handles_nulls_duplicate_rows_and_conflicting_columns(frame, operators, name):
    documents_df = frame(ROWS, DOCUMENTS_SCHEMA).select(
        "*", *(lit("own").alias(col_name) for col_name in CONFLICTING_COLUMNS)
    )
    result_df, (column, expected_values) = (
        operators[name](documents_df.coalesce(2)),
        EXPECTED[name],
    )
    rows = result_df.collect()
    assert_rows(
        [(row.doc_id, row[column]) for row in rows],
        [(row[0], v) for row, v in zip(ROWS, expected_values)],
    )
    assert len({col_name.lower() for col_name in result_df.columns}) == len(
        result_df.columns
    )
    if "text" in result_df.columns:
        passthrough_columns = ("others", "row", "version", "_2", "a.b`c")
        assert {row[col_name] for row in rows for col_name in passthrough_columns} == {
            "own"
        }
