"""Landing zone ingestion tests. All input lines, including malformed ones, are synthetic."""

import json

from tarnwell import TableSchema
from tarnwell.plans.ingest import load_csv_lines, load_json_lines, get_quarantine_table
from tarnwell.sources.landing import (
    count_json_fields,
    land_lines,
    parse_csv_lines,
    parse_json_lines,
    read_lines,
)
from tests.comparison import assert_rows, at

LINES_SCHEMA = "file_name string, line string"
CSV_SCHEMA = TableSchema("id bigint NOT NULL, t timestamp_ntz, n int, note string")
JSON = TableSchema(
    "id bigint NOT NULL, t timestamp_ntz, n int, name string, device struct<os: string>, "
    "tags array<string>, x double, flag boolean"
)


def collect_parse_results(parse, frame, lines, schema):
    parsed_df = parse(frame([("f", line) for line in lines], LINES_SCHEMA), schema)
    return {row.line: row.reason or tuple(row.record) for row in parsed_df.collect()}


def test_csv_lines_are_parsed_strictly(frame):
    long_note = 'a""b,' * 20_000
    expected = {
        "1,2021-03-14 02:30:00,-5,plain": (1, at("2021-03-14 02:30"), -5, "plain"),
        '"2",,"+7"," a, ""b"" "': (2, None, 7, ' a, "b" '),
        '3,"","",""': (3, None, None, None),
        "4,,, NULL\\": (4, None, None, " NULL\\"),
        '5,,,"a\\"': (5, None, None, "a\\"),
        '6,,,""""': (6, None, None, '"'),
        '6,,,""""""': (6, None, None, '""'),
        "7,,,a\rb\x00": (7, None, None, "a\rb\x00"),
        '7,,,"a\x00b"': (7, None, None, "a\x00b"),
        f'8,,,"{long_note}"': (8, None, None, long_note.replace('""', '"')),
        **dict.fromkeys(
            ["1,,", "1,,,,", '1,,,"open', '1,,,"a"b', " ", "x,y"], "field_count"
        ),
        **dict.fromkeys(
            ["x,,,", "1,,1.0,", "1,, 1,", "1,,2147483648,", ",,n/a,"], "bad_value"
        ),
        **dict.fromkeys(
            ["1,2021-02-30 00:00:00,,", "1,2021-02-03,,", "#1,,,"], "bad_value"
        ),
        **dict.fromkeys(["1,2021-02-03 24:00:00,,", "9" * 20 + ",,,"], "bad_value"),
        ",,1,x": "missing_required",
        ",,,": "missing_required",
    }
    assert (
        collect_parse_results(
            parse_csv_lines, frame, [*expected, "", "id,t,n,note"], CSV_SCHEMA
        )
        == expected
    )


def test_json_lines_are_parsed_strictly(frame):
    valid_fields = {
        "tags": ["a", None],
        "device": {"os": "é", "other": 1},
        "x": 1,
        "flag": False,
        "new": {},
    }
    invalid_fields = [
        *({"n": value} for value in ("1", 1.0, 2**31, True)),
        *({"name": value} for value in (1, ["a"], {})),
        *(
            {"t": value}
            for value in (
                "2021-02-30T00:00:00",
                "2021-02-03T00:00:00Z",
                "2021-02-03",
                5,
            )
        ),
        *({"tags": value} for value in ("a", [1], ["a", ["b"]], {})),
        *({"device": value} for value in ("phone", {"os": 1}, [])),
        {"x": "1"},
        {"flag": 0},
    ]
    malformed_lines = [
        '{"id":1',
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1}]',
        '{"id":1},2',
        "{'id':1}",
    ]
    expected = {
        json.dumps({"id": 1, **valid_fields}): (
            1,
            None,
            None,
            None,
            ("é",),
            ["a", None],
            1.0,
            False,
        ),
        ' {"t":"2021-03-14T02:30:00.000001","\\u0069d":2,"name":"","tags":[],"device":null} ': (
            (2, at("2021-03-14 02:30:00.000001"), None, "", None, [], None, None)
        ),
        **{json.dumps({"id": 1, **fields}): "bad_value" for fields in invalid_fields},
        **dict.fromkeys(
            [*malformed_lines, '[{"id":1}]', "null", "7", " "], "not_an_object"
        ),
        **dict.fromkeys(["{}", '{"id":null}', '{"ID":1}'], "missing_required"),
    }
    assert (
        collect_parse_results(parse_json_lines, frame, [*expected, ""], JSON)
        == expected
    )


def test_counts_non_null_top_level_json_fields(frame):
    lines = [
        '{"a":"","A":[],"never":null}',
        '{"a":0,"a.b":{"c":1}}',
        '{"cut":1',
        '[{"a":1}]',
        "",
    ]
    counts_df = count_json_fields(frame([("f", line) for line in lines], LINES_SCHEMA))
    assert_rows(counts_df, [("a", 2), ("A", 1), ("a.b", 1)])


def test_landed_lines_round_trip_unchanged(frame, tmp_path):
    lines = [("a b/c=1%.csv", " x\r "), ("007", ""), ("007", "é"), ("007", "é")]
    assert_rows(
        land_lines(frame(lines, LINES_SCHEMA), str(tmp_path / "landing")), lines
    )
    assert_rows(land_lines(frame([], LINES_SCHEMA), str(tmp_path / "landing")), [])


def test_file_ingestion_is_idempotent(spark, lake, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "week.csv").write_bytes(
        b"id,t,n,note\r\n1,,,\r\n1,,,\r\n1,,2,\r\nbad\nbad\n"
    )
    for _ in range(2):
        table = load_csv_lines(
            lake, "silver.rows", read_lines(spark, str(tmp_path / "in")), CSV_SCHEMA
        )
    assert_rows(table.read(), [(1, None, None, None), (1, None, 2, None)])
    assert_rows(
        get_quarantine_table(lake, "silver.rows").read(),
        [("week.csv", "bad", "field_count")] * 2,
    )


def test_reloading_corrected_file_replaces_its_rows_and_clears_its_quarantine(
    lake, frame
):
    initial_lines = [
        ("a", '{"id":1}'),
        ("a", '{"id":'),
        ("b", '{"id":3}'),
        ("b", '{"id":3}'),
        ("b", "?"),
    ]
    load_json_lines(lake, "silver.rows", frame(initial_lines, LINES_SCHEMA), JSON)
    corrected_df = frame([("a", '{"id":1}'), ("a", '{"id":2}')], LINES_SCHEMA)
    table = load_json_lines(lake, "silver.rows", corrected_df, JSON)
    assert_rows(table.read().select("id"), [(1,), (2,), (3,), (3,)])
    assert_rows(
        get_quarantine_table(lake, "silver.rows").read(), [("b", "?", "not_an_object")]
    )
