import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tarnwell.errors import AlreadyExists
from tarnwell.llm.frames import CorruptTokenFile, FrameReader, FrameWriter
from tarnwell.llm.pieces import resolve_tokenizer_path
from tarnwell.llm.queries import BYTE_TOKENIZER
from tarnwell.llm.token_files import TokenFiles
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assign_ids,
    generate_words,
)


def expected_rows(rows, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    offset = 0
    expected = []
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    return expected


@pytest.fixture(scope="module")
def stored(spark, frame, tmp_path_factory):
    rng = random.Random(5)
    rows = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            "long " * 1_200_000,
            *(" ".join(generate_words(rng, 80)) for _ in range(90)),
        ],
        seed=1,
    )
    rows += [(None, "no id"), *[(2, " ".join(generate_words(rng, 400)))] * 3]
    files = TokenFiles(spark, str(tmp_path_factory.mktemp("token files")))
    files.write(
        frame(rows, DOCUMENTS_SCHEMA),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
        file_bytes=1000,
    )
    return files, expected_rows(rows, 0)


def test_documents_round_trip_with_correct_offsets(stored):
    files, expected = stored
    assert files.manifest().count() > 8
    assert sorted(files.read().collect()) == expected


def test_standard_zstd_reader_returns_raw_token_ids(stored):
    files, expected = stored
    compressed = b"".join(
        (Path(files.path) / row.file).read_bytes()
        for row in sorted(files.manifest().collect())
    )
    raw = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    assert np.frombuffer(raw, "<u2").tolist() == [
        token for *_, ids in expected for token in ids
    ]


def test_only_requested_frames_are_decompressed(spark, frame, stored, tmp_path):
    files = TokenFiles(spark, str(shutil.copytree(stored[0].path, tmp_path / "copy")))
    first_file = Path(files.path) / min(files.manifest().collect()).file
    # Simulate an orphan file from a failed attempt and corruption in the first document's frame.
    shutil.copy(first_file, first_file.with_name("tokens-00000-0000-stray.zst"))
    content = bytearray(first_file.read_bytes())
    content[9] ^= 0xFF
    first_file.write_bytes(content)

    requested_df = frame(
        [(-7,), (2,), (2,), (41,), (3,), (None,), (10**9,)], "doc_id long"
    )
    assert sorted(files.read(requested_df).collect()) == [
        row for row in stored[1] if row[0] in (-7, 2, 41)
    ]
    with pytest.raises(Exception, match="CorruptTokenFile"):
        files.read().collect()


def test_corruption_is_detected_or_leaves_data_intact():
    stream = pa.BufferOutputStream()
    payloads = [bytes(range(40)), b"\x07\x00" * 90]
    writer = FrameWriter(stream, id_bytes=2)
    for doc_id, ids in enumerate(payloads):
        writer.append(doc_id, ids)
    writer.finish()
    intact = stream.getvalue().to_pybytes()
    flipped = [
        intact[:i] + bytes([intact[i] ^ 0x55]) + intact[i + 1 :]
        for i in range(len(intact))
    ]
    for corrupted in [*flipped, intact[:-1], intact[1:], b""]:
        try:
            reader = FrameReader(pa.BufferReader(corrupted))
            assert (reader.doc_ids.tolist(), reader.id_bytes) == ([0, 1], 2)
            assert list(reader.read([0, 1])) == payloads
        except CorruptTokenFile:
            continue


def test_supports_ids_above_uint16_and_rejects_overwrite(spark, frame, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    documents_df = frame([(1, "a b")], DOCUMENTS_SCHEMA)
    files.write(documents_df, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=70_000)
    with pytest.raises(AlreadyExists):
        files.write(documents_df, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0)
    assert files.read().collect() == expected_rows([(1, "a b")], 70_000)
