from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tarnwell import TableSchema, by_column, by_hash, by_month
from tarnwell.errors import AlreadyExists, InvalidSetting, NotFound, SchemaViolation
from tarnwell.sources.folders import Folder
from tarnwell.sources.schema import count_violations
from tests.comparison import assert_rows, read_data_files
from tests.samples import with_failing_column

ROW_SCHEMA = "k int, v string"
LAYOUTS = {
    "flat": [],
    "by key": [by_hash("k", 3)],
    "by value": [by_column("v")],
    "by both": [by_column("v"), by_hash("k", 2)],
}
STORED_ROWS = [(1, "x"), (2, "y")]


@pytest.fixture(params=LAYOUTS)
def keyed(request, lake, frame):
    table = lake.table(
        "silver.things", TableSchema(ROW_SCHEMA, ["k"], LAYOUTS[request.param])
    )
    table.append(frame(STORED_ROWS, ROW_SCHEMA))
    return table


def test_upsert_replaces_whole_rows_and_is_idempotent(keyed, frame):
    for _ in range(2):
        keyed.upsert(frame([(2, None), (3, "a/b=c%")], ROW_SCHEMA))
        assert_rows(keyed.read(), [(1, "x"), (2, None), (3, "a/b=c%")])
    keyed.upsert(frame([(2, "x")], ROW_SCHEMA), delete=frame([(3,)], "k bigint"))
    assert_rows(keyed.read(), [(1, "x"), (2, "x")])


def test_rejected_and_failed_writes_leave_table_unchanged(keyed, frame):
    files_before = read_data_files(keyed.path)
    with pytest.raises(SchemaViolation, match="duplicate_key k"):
        keyed.upsert(frame([(2, "p"), (2, "q"), (2, "q"), (5, "fine")], ROW_SCHEMA))
    with pytest.raises(SchemaViolation, match="null_required k"):
        keyed.upsert(frame([(None, "p")], ROW_SCHEMA).repartition(2))
    for write in (keyed.append, keyed.overwrite, keyed.upsert):
        with pytest.raises(Exception, match="made-up failure"):
            write(with_failing_column(keyed.read(), "v"))
    assert read_data_files(keyed.path) == files_before
    assert_rows(keyed.read(), STORED_ROWS)


def test_table_supports_self_overwrite_then_append(spark, keyed, frame):
    keyed.overwrite(keyed.read().filter("k = 2"))
    keyed.append(frame([("z", 3)], "v string, k bigint"))
    assert_rows(spark.table(keyed.name).select("k", "v"), [(2, "y"), (3, "z")])
    assert keyed.location().endswith("/test/silver/things.delta")


def test_upsert_rewrites_only_affected_partitions(lake, frame):
    columns = "k int, day date"
    days = [date(2021, month, 9) for month in (1, 2, 3)]
    table = lake.path_table(
        "silver.days", TableSchema(columns, ["k"], [by_month("day")])
    )
    table.append(frame([(1, days[0]), (2, days[1]), (3, days[1])], columns))
    january_files = read_data_files(f"{table.path}/day_month=2021-01-01")
    table.upsert(frame([(2, days[2])], columns))
    assert_rows(table.read(), [(1, days[0]), (2, days[2]), (3, days[1])])
    assert (
        january_files
        and read_data_files(f"{table.path}/day_month=2021-01-01") == january_files
    )


def test_overwrite_partitions_rejects_rows_outside_target_partitions(lake, frame):
    table = lake.table(
        "silver.things", TableSchema(ROW_SCHEMA, partition_by=[by_column("v")])
    )
    table.append(frame(STORED_ROWS, ROW_SCHEMA))
    with pytest.raises(SchemaViolation, match="another partition"):
        table.overwrite_partitions(frame([(3, "y")], ROW_SCHEMA), {("x",)})
    table.overwrite_partitions(frame([], ROW_SCHEMA), {("x",)})
    assert_rows(table.read(), [(2, "y")])


def test_append_missing_deduplication_is_null_safe(lake, frame):
    table = lake.table("silver.things", TableSchema(ROW_SCHEMA))
    table.append_missing(frame([(1, None), (1, None)], ROW_SCHEMA))
    table.append_missing(frame([(1, None), (1, "x")], ROW_SCHEMA))
    assert_rows(table.read(), [(1, None), (1, "x")])


@pytest.mark.parametrize(
    "columns", ["k bigint, v string", "k int", "k int, v string, extra int"]
)
def test_schema_inferred_from_first_write_is_enforced(lake, frame, columns):
    table = lake.path_table("bronze.things")
    table.append(frame(STORED_ROWS, ROW_SCHEMA))
    with pytest.raises(SchemaViolation):
        table.append(frame([], columns))


@pytest.mark.parametrize(
    "row, columns, problem",
    [
        (("one", "x"), "k string, v string", "failed_cast k"),
        ((2**40, "x"), "k bigint, v string", "failed_cast k"),
        ((1, None), ROW_SCHEMA, "null_required v"),
        ((1,), "k int", "missing_column v"),
        ((1, "x", 1), f"{ROW_SCHEMA}, w int", "extra_column w"),
    ],
)
def test_invalid_first_write_does_not_create_table(lake, frame, row, columns, problem):
    table = lake.table("silver.things", TableSchema("k int, v string NOT NULL"))
    with pytest.raises(SchemaViolation, match=problem):
        table.append(frame([row], columns).repartition(2))
    assert not table.exists()


def test_validation_ignores_rows_filtered_out_upstream(lake, frame):
    table = lake.table("silver.things", TableSchema("k int, v string NOT NULL"))
    df = frame([(1, "x"), (2, None)], ROW_SCHEMA).repartition(2)
    table.append(df.join(frame([(1,)], "k int"), "k"))
    assert_rows(table.read(), [(1, "x")])


def test_count_violations_reports_all_violation_types(frame):
    df = frame(
        [(1, 99, 0), (1, 100, 0), (1, -100, 0), (None, None, 0)], "k int, n int, w int"
    )
    schema = TableSchema("k int, n decimal(2, 0) NOT NULL, absent string", key=["k"])
    expected = [
        ("missing_column", "absent", 1),
        ("extra_column", "w", 1),
        ("null_required", "k", 1),
        ("null_required", "n", 1),
        ("failed_cast", "n", 2),
        ("duplicate_key", "k", 2),
    ]
    assert_rows(count_violations(df, schema), expected)


@pytest.mark.parametrize("backend", ["table", "path_table"])
@pytest.mark.parametrize("layout", ["flat", "by key"])
def test_creating_existing_table_raises_and_preserves_data(
    lake, frame, backend, layout
):
    table = getattr(lake, backend)(
        "silver.things", TableSchema(ROW_SCHEMA, ["k"], LAYOUTS[layout])
    )
    table.create()
    assert table.read().dtypes == [("k", "int"), ("v", "string")]
    table.write(frame([(9, "ignored")], ROW_SCHEMA), "ignore")
    table.append(frame(STORED_ROWS, ROW_SCHEMA))
    with pytest.raises(AlreadyExists):
        table.create()
    table.create(if_not_exists=True)
    assert_rows(table.read(), STORED_ROWS)


def test_environments_are_isolated(lake, frame):
    lake_without_namespace = replace(lake, namespace="")
    assert lake_without_namespace.table("silver.things").name == "test_silver.things"
    for environment, rows in (("prod", STORED_ROWS), ("dev", STORED_ROWS[:1])):
        replace(lake, environment=environment).table("silver.things").overwrite(
            frame(rows, ROW_SCHEMA)
        )
    assert_rows(
        replace(lake, environment="prod").table("silver.things").read(), STORED_ROWS
    )
    with pytest.raises(NotFound):
        lake.table("silver.things").read()
    with pytest.raises(InvalidSetting):
        replace(lake, environment="staging")
    with pytest.raises(InvalidSetting):
        lake.table("../silver.things")


def test_overwrite_rejects_table_registered_to_another_lake(lake, frame):
    lake.table("silver.things").append(frame(STORED_ROWS, ROW_SCHEMA))
    with pytest.raises(AlreadyExists):
        replace(lake, root=f"{lake.root}-2").table("silver.things").overwrite(
            frame([], ROW_SCHEMA)
        )
    assert_rows(lake.table("silver.things").read(), STORED_ROWS)


def test_missing_catalog_entry_is_restored_from_files(spark, lake, keyed):
    spark.sql(f"DROP TABLE {keyed.name}")
    assert_rows(lake.table("silver.things", keyed.schema).read(), STORED_ROWS)


def test_changing_partition_layout_requires_overwrite(spark, lake, frame):
    table = lake.table(
        "silver.things", TableSchema(ROW_SCHEMA, partition_by=[by_column("v")])
    )
    table.append(frame(STORED_ROWS, ROW_SCHEMA))
    spark.sql(f"DROP TABLE {table.name}")
    table_without_schema = lake.table("silver.things")
    with pytest.raises(SchemaViolation, match="partitioned by"):
        table_without_schema.append(frame(STORED_ROWS, ROW_SCHEMA))
    table_without_schema.overwrite(table_without_schema.read())
    assert table_without_schema.partition_columns() == []
    assert_rows(table_without_schema.read(), STORED_ROWS)


def test_append_missing_is_idempotent_after_interrupted_write(lake, frame, monkeypatch):
    schema = TableSchema(ROW_SCHEMA, ["k"], [by_column("k")])
    table = lake.table("silver.things", schema)
    table.append(frame(STORED_ROWS[:1], ROW_SCHEMA))
    monkeypatch.setattr(table, "_written", lambda df, partitions: None)
    table.append_missing(frame(STORED_ROWS, ROW_SCHEMA))

    reopened_table = lake.table("silver.things", schema)
    reopened_table.append_missing(frame(STORED_ROWS, ROW_SCHEMA))
    assert_rows(reopened_table.read(), STORED_ROWS)


def test_overwrite_rolls_back_on_failure_between_renames(lake, frame, monkeypatch):
    table = lake.table("silver.things")
    original_move_to = Folder.move_to
    table.append(frame(STORED_ROWS, ROW_SCHEMA))

    def fail_if_table_missing(folder, destination):
        if not Path(table.path).exists():
            raise OSError("made-up outage")
        original_move_to(folder, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_if_table_missing)
        table.overwrite(frame([], ROW_SCHEMA))
    assert_rows(lake.table("silver.things").read(), STORED_ROWS)


def test_delta_format_does_not_fall_back_to_parquet(lake, frame):
    table = replace(lake, lake_format="delta").path_table("bronze.things")
    try:
        table.append(frame(STORED_ROWS, ROW_SCHEMA))
    except Exception as error:
        assert "DATA_SOURCE_NOT_FOUND" in str(error) and not table.exists()
    else:
        assert Path(table.path, "_delta_log").exists()


def test_accessing_delta_table_as_parquet_raises(lake, frame):
    table = lake.path_table("bronze.things")
    table.append(frame(STORED_ROWS, ROW_SCHEMA))
    Path(table.path, "_delta_log").mkdir()
    with pytest.raises(InvalidSetting):
        table.read()
    with pytest.raises(InvalidSetting):
        table.append(frame(STORED_ROWS, ROW_SCHEMA))
