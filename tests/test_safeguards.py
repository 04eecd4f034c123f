"""Tests for unsafe names, lossy casts and partial failures, using synthetic inputs that trigger them."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tarnwell import TableSchema, read_files, write_files
from tarnwell.errors import InvalidSetting, SchemaViolation
from tarnwell.exports.configured import export_requests
from tarnwell.functions.sql import quote
from tarnwell.plans.ingest import load_csv_lines, get_quarantine_table
from tarnwell.sources.files import FILE_FORMATS
from tarnwell.sources.landing import count_json_fields, land_lines, parse_json_lines
from tarnwell.sources.schema import count_violations
from tests.comparison import assert_rows, at
from tests.samples import PERSON, SPINE_SCHEMA, START, with_failing_column

LINES_SCHEMA = "file_name string, line string"


@pytest.mark.parametrize(
    "kind, lossy, exact",
    [
        ("int", "19.99D", "19D"),
        ("decimal(12, 2)", "1.239BD", "1.230BD"),
        ("decimal(12, 2)", "'1.239'", "'1.2'"),
        ("date", "TIMESTAMP_NTZ '2022-01-01 00:00:01'", "TIMESTAMP_NTZ '2022-01-01'"),
        ("date", "'2022-01-01 09:30:00'", "'2022-1-1'"),
        ("double", "9007199254740993L", "7L"),
        ("boolean", "2", "1"),
        ("array<int>", "array(1.5D)", "array(1D, NULL)"),
        ("map<string, int>", "map('a', 1.5D)", "map('a', 1D)"),
    ],
)
def test_lossy_cast_is_rejected(spark, lake, kind, lossy, exact):
    table = lake.path_table("silver.rows", TableSchema(f"x {kind}"))
    df = spark.sql(f"SELECT explode(array({lossy}, {exact}, NULL)) AS x")
    assert_rows(count_violations(df, table.schema), [("failed_cast", "x", 1)])
    with pytest.raises(SchemaViolation, match="failed_cast x"):
        table.append(df)
    table.append(spark.sql(f"SELECT {exact} AS x"))
    assert table.read().count() == 1


def test_export_treats_aliases_as_literals_and_isolates_failed_requests(
    spark, frame, tmp_path
):
    aliases = ["${env:HOME}", "_corrupt_record"]
    config_template = '{"columns": {"f": "%s", "g": "%s"}, "sink": "%s"}'
    overlong_name = "x" * 300
    requests = [(overlong_name, config_template % ("a", "b", "csv"))]
    requests += [(sink, config_template % (*aliases, sink)) for sink in FILE_FORMATS]
    history = frame([("a", START, 1, 2)], f"{SPINE_SCHEMA}, f int, g int")
    exported_df = export_requests(
        frame(requests, "export_name string, config string"),
        history,
        PERSON,
        str(tmp_path),
    )
    assert_rows(
        exported_df,
        [
            (sink, "a", *cell)
            for sink in FILE_FORMATS
            for cell in zip(aliases, (1.0, 2.0))
        ],
    )
    assert [
        row.export_name for row in spark.read.json(str(tmp_path / "refused")).collect()
    ] == [overlong_name]
    with pytest.raises(InvalidSetting):
        quote(aliases[0])


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_failed_overwrite_preserves_existing_files(spark, frame, tmp_path, file_format):
    path = str(tmp_path / "part=1")
    old_df = frame([(1, 2)], "a int, b int")
    new_df = frame([(3, 4)], "a int, b int")
    write_files(old_df, file_format, path, "overwrite")
    with pytest.raises(Exception, match="made-up failure"):
        write_files(with_failing_column(new_df, "b"), file_format, path, "overwrite")
    assert_rows(read_files(spark, file_format, path, old_df.schema), [(1, 2)])
    write_files(new_df, file_format, path, "overwrite")
    assert_rows(read_files(spark, file_format, str(tmp_path), old_df.schema), [(3, 4)])


def test_duplicate_json_keys_in_undeclared_fields_are_accepted(frame):
    valid = [
        '{"id": 1, "trace": {"a": 1, "a": 2}}',
        '{"x": 1, "x": null, "id": 2, "tags": ["t"]}',
    ]
    invalid = [
        '{"id": "3", "x": 1, "x": 1}',
        '{"id": 4, "x": 1, "x": 1} {}',
        '{"id": 5, "x": 1, "x": NaN}',
    ]
    lines = frame([("f", line) for line in valid + invalid], LINES_SCHEMA)
    parsed_df = parse_json_lines(lines, TableSchema("id bigint, tags array<string>"))
    expected = [
        (1, None, None),
        (2, ["t"], None),
        (None, None, "bad_value"),
        *[(None, None, "not_an_object")] * 2,
    ]
    assert_rows(parsed_df.select("record.*", "reason"), expected)
    assert_rows(
        count_json_fields(lines), [("id", 3), ("trace", 1), ("x", 2), ("tags", 1)]
    )


def test_landing_preserves_empty_file_names_and_leading_byte_order_marks(lake, frame):
    lines = [
        ("", "\ufeff1"),
        ("a", "\ufeff2"),
        ("b", "\\\ufeff3"),
        ("__HIVE_DEFAULT_PARTITION__", "\\x"),
    ]
    load_csv_lines(
        lake,
        "bronze.rows",
        land_lines(frame(lines, LINES_SCHEMA), lake.path("in")),
        TableSchema("id int"),
    )
    assert_rows(
        get_quarantine_table(lake, "bronze.rows").read(),
        [(*line, "bad_value") for line in lines],
    )


def test_read_files_infers_json_schema(spark, tmp_path):
    Path(tmp_path, "a.json").write_text(
        '{"id": 1, "at": "2021-11-07T01:30:00.000001"}\n'
    )
    Path(tmp_path, "b.json").write_text('{"id": 2, "late": [0.5]}\n')
    df = read_files(spark, "json", str(tmp_path), inferTimestamp=True)
    assert df.dtypes == [
        ("at", "timestamp_ntz"),
        ("id", "bigint"),
        ("late", "array<double>"),
    ]
    assert_rows(df, [(at("2021-11-07 01:30:00.000001"), 1, None), (None, 2, [0.5])])
