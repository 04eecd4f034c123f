"""Validate the production queries on the sample corpus against reference SQL or the tokenizers library."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarnwell.jobs import get_expected_sql
from tarnwell.llm import queries
from tarnwell.llm.pieces import resolve_tokenizer_path
from tests.comparison import assert_matches_sql, assert_rows, connect

QUERIES_WITH_SQL = [
    queries.near_duplicate_classes,
    queries.similar_lines,
    queries.benchmark_overlap,
    queries.quality_verdicts,
    queries.repeated_passages,
]


def encode_documents(dataset_dir, tokenizer_name):
    reference = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    doc_ids, texts = zip(
        *connect(dataset_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    encodings = reference.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return reference, {
        doc_id: encoding.ids for doc_id, encoding in zip(doc_ids, encodings)
    }


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir(0.01)), get_expected_sql(query), data_dir(0.01)
    )


def test_bpe_digests_match_reference_tokenizer(spark, data_dir):
    reference, token_ids_by_doc = encode_documents(
        data_dir(0.01), queries.WORD_TOKENIZER
    )

    def compute_digests(ids):
        payloads = (
            np.array(ids, "<u4"),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        return [hashlib.sha256(payload).hexdigest() for payload in payloads]

    expected = [
        (doc_id, len(ids), *compute_digests(ids))
        for doc_id, ids in token_ids_by_doc.items()
    ]
    assert_rows(queries.bpe_round_trip(spark, data_dir(0.01)), expected)


def test_token_files_contain_reference_token_ids_in_order(spark, data_dir):
    _, token_ids_by_doc = encode_documents(data_dir(0.01), queries.BYTE_TOKENIZER)
    ids_with_eos = [np.array([*ids, 0], "<u4") for ids in token_ids_by_doc.values()]
    expected = zip(
        token_ids_by_doc,
        accumulate(map(len, ids_with_eos), initial=0),
        map(len, ids_with_eos),
        map(zlib.crc32, ids_with_eos),
    )
    assert_rows(queries.token_file_contents(spark, data_dir(0.01)), list(expected))


def test_masked_model_outperforms_unigram_baseline(spark, data_dir):
    scores_df = queries.pseudo_likelihoods(spark, data_dir(0.01))
    words_sql = "SELECT unnest(regexp_extract_all(lower(text), '[^\\x20\\x09-\\x0D]+')) AS word FROM documents"
    counts_relation = connect(data_dir(0.01)).sql(
        f"SELECT count(*) AS n FROM ({words_sql}) GROUP BY word"
    )
    counts = counts_relation.fetchnumpy()["n"]
    num_tokens, log_likelihood = scores_df.selectExpr(
        "sum(n_tokens)", "sum(log_likelihood)"
    ).first()
    assert num_tokens == counts.sum() and log_likelihood > counts @ np.log(
        counts / num_tokens
    )


def test_url_filter_classifies_every_page_and_blocks_spam_hosts(spark, data_dir):
    verdicts = queries.url_verdicts(spark, data_dir(0.01)).collect()
    assert_rows(
        [row[:1] for row in verdicts],
        connect(data_dir(0.01)).sql("SELECT page_id FROM pages").fetchall(),
    )
    unmatched_rows = [row for row in verdicts if row.rule is None]
    assert {
        row.verdict
        for row in unmatched_rows
        if "spam" in row.host or "casino" in row.host
    } == {"block"}
    assert "allow" in {row.verdict for row in unmatched_rows}
