import math
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from tarnwell import read_files, write_files
from tarnwell.errors import AlreadyExists, InvalidSetting, SchemaViolation
from tarnwell.sources.files import FILE_FORMATS
from tarnwell.sources.scratch import cached
from tests.comparison import assert_rows, at, read_data_files
from tests.settings import session_setting

# Synthetic strings that CSV readers often corrupt.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "NULL",
        "null",
        "\\N",
        "#comment",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
    ),
    *(
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\t",
        "\x00",
        "\ufeffa",
        "e\u0301 🧾",
        "x" * 100_000,
    ),
]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_round_trip_is_lossless(spark, frame, tmp_path, file_format):
    numbers = [0.1 + 0.2, math.nan, math.inf, -math.inf, 5e-324, None]
    times = [
        at("2021-03-14 02:30:00.000001"),
        at("1970-01-01"),
        at("2099-12-31 23:59:59.999999"),
    ]
    rows = [
        (
            text,
            numbers[i % 6],
            times[i % 3],
            date(1999, 1, 1 + i),
            Decimal("1234567890.10"),
            text,
        )
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 6]
    schema = "a string, x double, t timestamp_ntz, d date, m decimal(12, 2), z string"
    write_files(
        frame(rows, schema), file_format, str(tmp_path / "out"), "errorifexists"
    )
    assert_rows(read_files(spark, file_format, str(tmp_path / "out"), schema), rows)


def test_csv_preserves_special_character_combinations(spark, frame, tmp_path):
    texts = ["".join(characters) for characters in product('",\\\n\r \x00a', repeat=3)]
    rows = list(zip(texts, reversed(texts)))
    schema = "a string, b string"
    write_files(frame(rows, schema), "csv", str(tmp_path / "out"), "append")
    assert_rows(read_files(spark, "csv", str(tmp_path / "out"), schema), rows)


def test_csv_read_rejects_mismatched_column_order(spark, frame, tmp_path):
    write_files(frame([(1, 2)], "b int, a int"), "csv", str(tmp_path / "out"), "append")
    with pytest.raises(Exception, match="header does not conform"):
        read_files(spark, "csv", str(tmp_path / "out"), "a int, b int").collect()


def test_single_column_csv_write_rejects_nulls(frame, tmp_path):
    with pytest.raises(SchemaViolation, match="empty line"):
        write_files(
            frame([(1,), (None,)], "n int"), "csv", str(tmp_path / "out"), "append"
        )


def test_json_preserves_nested_nulls(spark, frame, tmp_path):
    schema = "s struct<k: string>, tags array<string>"
    rows = [(None, None), ((None,), []), (("",), [None, "a", "a"])]
    write_files(frame(rows, schema), "json", str(tmp_path / "out"), "append")
    assert_rows(read_files(spark, "json", str(tmp_path / "out"), schema), rows)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_write_modes(spark, frame, tmp_path, file_format):
    path = str(tmp_path / "out")

    def write_and_read(mode, value):
        write_files(frame([(value,)], "n int"), file_format, path, mode)
        return sorted(
            row.n for row in read_files(spark, file_format, path, "n int").collect()
        )

    assert write_and_read("ignore", 1) == [1]
    original_files = read_data_files(path)
    assert write_and_read("ignore", 2) == [1]
    with pytest.raises(AlreadyExists):
        write_and_read("errorifexists", 3)
    assert read_data_files(path) == original_files
    assert write_and_read("append", 4) == [1, 4]
    assert write_and_read("overwrite", 5) == [5]


def test_overwrite_removes_stale_partitions_despite_dynamic_overwrite_mode(
    spark, frame, tmp_path
):
    path = str(tmp_path / "out")
    schema = "kind string, n int"
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        write_files(
            frame([("a", 1), ("007", 2)], schema),
            "parquet",
            path,
            "overwrite",
            ["kind"],
        )
        write_files(
            frame([("007", 3), (None, 4)], schema),
            "parquet",
            path,
            "overwrite",
            ["kind"],
        )
    assert_rows(read_files(spark, "parquet", path, schema), [("007", 3), (None, 4)])


def test_overwrite_supports_same_source_and_target_path(spark, frame, tmp_path):
    path = str(tmp_path / "with space")
    write_files(frame([(1,), (2,)], "n int"), "parquet", path, "append")
    with cached(read_files(spark, "parquet", path).filter("n > 1")) as filtered_df:
        write_files(filtered_df, "parquet", path, "overwrite")
    assert_rows(read_files(spark, "parquet", path), [(2,)])


def test_parquet_read_merges_evolving_schemas(spark, frame, tmp_path):
    path = str(tmp_path / "out")
    write_files(frame([(1,)], "n int"), "parquet", path, "append")
    original_files = read_data_files(path)
    write_files(frame([(2, "new")], "n int, added string"), "parquet", path, "append")
    assert_rows(read_files(spark, "parquet", path), [(1, None), (2, "new")])
    assert original_files.items() <= read_data_files(path).items()


def test_schema_inference_detects_numeric_and_timestamp_ntz_types(
    spark, frame, tmp_path
):
    path = str(tmp_path / "out")
    rows = [(1, 0.5, at("2021-03-14 02:30:00.000001"))]
    source_df = frame(rows, "n int, x double, t timestamp_ntz")
    write_files(source_df, "csv", path, "append", sep=";", compression="gzip")
    inferred_df = read_files(spark, "csv", path, sep=";", inferSchema=True)
    assert inferred_df.dtypes == source_df.dtypes
    assert_rows(inferred_df, rows)


@pytest.mark.parametrize("file_format, mode", [("xlsx", "append"), ("csv", "replace")])
def test_rejects_unknown_formats_and_modes(frame, tmp_path, file_format, mode):
    with pytest.raises(InvalidSetting):
        write_files(frame([], "n int"), file_format, str(tmp_path / "out"), mode)


def test_csv_write_splits_large_partition_for_parallel_reads(spark, tmp_path):
    source_df = spark.range(0, 100_001, numPartitions=1).selectExpr(
        "id", *(f"'' c{n}" for n in range(19))
    )
    write_files(source_df, "csv", str(tmp_path / "out"), "append")
    assert sorted(
        text.count(b"\n") - 1 for text in read_data_files(tmp_path / "out").values()
    ) == [1, 100_000]
    result_df = read_files(spark, "csv", str(tmp_path / "out"), source_df.schema)
    assert result_df.count() == 100_001 and source_df.exceptAll(result_df).isEmpty()


def test_csv_write_respects_max_records_per_file(spark, tmp_path):
    df = spark.range(0, 6, numPartitions=1)
    write_files(df, "csv", str(tmp_path / "option"), "append", maxRecordsPerFile=3)
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", "2"):
        write_files(df, "csv", str(tmp_path / "session"), "append")
    assert [
        len(read_data_files(tmp_path / name)) for name in ("option", "session")
    ] == [2, 3]
