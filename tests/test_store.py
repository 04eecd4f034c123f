import math

import pytest

from tarnwell import Entity, Feature, FeatureCatalog, FeatureStore, Search, TargetStore
from tarnwell.errors import (
    AlreadyExists,
    FeatureConflict,
    InvalidSetting,
    SchemaViolation,
)
from tarnwell.jobs.bank import SCHEMAS
from tarnwell.operators.combine import diff_snapshots, merge_feature_groups
from tarnwell.operators.windows import snapshot_features
from tarnwell.store.catalog import CATALOG_SCHEMA, entries_from_specs
from tarnwell.store.declarations import declared_features
from tests.comparison import assert_rows, at, read_data_files
from tests.samples import (
    COUNT,
    EVENTS_SCHEMA,
    PERSON,
    SPINE_SCHEMA,
    with_failing_column,
)

OLD = at("2021-12-01")
NOW = at("2022-01-01")
NOON = at("2022-01-01 12:00")
HISTORY_ROWS = [
    ("a", OLD, 0, 5),
    ("a", NOW, 1, 10),
    ("b", NOW, 2, 20),
    ("b", NOON, 4, 40),
]


@pytest.fixture
def store(lake, frame):
    store = FeatureStore(lake, PERSON)
    store.publish(
        frame(HISTORY_ROWS, f"{SPINE_SCHEMA}, f int, g int"),
        [Feature("f", fill=-1), Feature("g")],
    )
    return store


@pytest.mark.parametrize("times", [None, [NOW]])
def test_merge_upserts_incoming_values_and_preserves_others(store, frame, times):
    original_files = read_data_files(f"{store.table.path}/timestamp_day=2021-12-01")
    for _ in range(2):
        store.merge(
            frame(
                [("b", NOW, None, 7), ("c", NOW, 3, 8)], f"{SPINE_SCHEMA}, f int, h int"
            ),
            times,
        )
    expected = [
        ("a", OLD, 0, 5, None),
        ("a", NOW, 1, 10, None),
        ("b", NOW, None, 20, 7),
        ("b", NOON, 4, 40, None),
        ("c", NOW, 3, None, 8),
    ]
    assert_rows(store.read(), expected)
    assert_rows(store.read_filled().filter("h = 7"), [("b", NOW, -1, 20, 7)])
    assert (
        original_files
        and read_data_files(f"{store.table.path}/timestamp_day=2021-12-01")
        == original_files
    )


@pytest.mark.parametrize("times", [None, [NOW]])
def test_invalid_merges_are_rejected_and_leave_store_unchanged(store, frame, times):
    invalid_inputs = [
        ([("a", NOW, 1)], "f bigint"),
        ([("a", NOW, 1)], "F int"),
        ([("a", NOW, 1), ("a", NOW, 1)], "new int"),
        ([(None, NOW, 1)], "f int"),
        ([("a", None, 1)], "f int"),
    ]
    for rows, column_ddl in invalid_inputs:
        with pytest.raises(SchemaViolation):
            store.merge(frame(rows, f"{SPINE_SCHEMA}, {column_ddl}"), times)
    with pytest.raises(SchemaViolation):
        store.merge(frame([("z", OLD, 1)], f"{SPINE_SCHEMA}, f int"), [NOW])
    with pytest.raises(Exception, match="made-up failure"):
        store.merge(with_failing_column(store.at(NOW), "f"), times)
    assert_rows(store.read(), HISTORY_ROWS)


def test_read_by_timestamp(store):
    assert_rows(store.at(NOW), HISTORY_ROWS[1:3])
    assert_rows(store.between(OLD, NOW), HISTORY_ROWS[:3])
    assert_rows(store.latest(), [HISTORY_ROWS[1], HISTORY_ROWS[3]])


def test_replace_drops_missing_keys_and_preserves_other_features(store, frame):
    store.replace(NOW, frame([("b", NOW, 9), ("c", NOW, 3)], f"{SPINE_SCHEMA}, f int"))
    store.replace(NOW, frame([("b", NOW, 8)], f"{SPINE_SCHEMA}, f int"))
    store.replace(OLD, frame([], f"{SPINE_SCHEMA}, f int, g int"))
    assert_rows(
        store.read(), [("a", NOW, None, 10), ("b", NOW, 8, 20), HISTORY_ROWS[3]]
    )


def test_reopened_store_keeps_original_partition_grain(lake, frame):
    FeatureStore(lake, PERSON, "month").merge(
        frame(HISTORY_ROWS, f"{SPINE_SCHEMA}, f int, g int")
    )
    reopened = FeatureStore(lake, PERSON, "day")
    assert reopened.grain == "month"
    assert_rows(reopened.at(NOON), HISTORY_ROWS[3:])


def test_change_grain_preserves_all_rows(store):
    store.change_grain("year")
    reopened = FeatureStore(store.lake, PERSON)
    assert reopened.grain == "year"
    assert_rows(reopened.between(OLD, NOON), HISTORY_ROWS)


def test_empty_store_keeps_original_partition_grain(lake, frame):
    FeatureStore(lake, PERSON, "month").merge(
        frame([], f"{SPINE_SCHEMA}, f int, g int")
    )
    reopened = FeatureStore(lake, PERSON, "day")
    reopened.merge(frame(HISTORY_ROWS, f"{SPINE_SCHEMA}, f int, g int"))
    assert_rows(reopened.read(), HISTORY_ROWS)


def test_reusing_deleted_feature_name_does_not_restore_values(store, frame, caplog):
    other_store = FeatureStore(store.lake, Entity("other", "id", "string"))
    other_store.publish(
        frame([("a", NOW, 1)], f"{SPINE_SCHEMA}, f int"), [Feature("f")]
    )
    assert store.delete_templates(["f"]) == ["f"]
    assert "Deleting features of person: f" in caplog.text
    assert_rows(
        store.catalog.read().select("entity", "feature"),
        [("person", "g"), ("other", "f")],
    )
    store.merge(frame([("a", NOW, "text")], f"{SPINE_SCHEMA}, f string"))
    assert_rows(
        store.read().select("g", "f"), [(5, None), (10, "text"), (20, None), (40, None)]
    )


def test_delete_with_empty_selection_is_noop(store):
    original_files = read_data_files(store.lake.root)
    assert store.delete_templates([]) == store.delete_templates(["F", "unknown"]) == []
    with pytest.raises(InvalidSetting):
        store.delete(["timestamp"])
    assert read_data_files(store.lake.root) == original_files


def test_publish_registers_all_feature_metadata(lake, frame):
    store = FeatureStore(lake, PERSON)
    store.publish(
        frame([("a", NOW, 1)], f"{SPINE_SCHEMA}, n_7d bigint"), [COUNT], ["7d"]
    )
    entry = (
        "person",
        "n_7d",
        "Rows in 7d",
        "n_{time_window}",
        "totals",
        "7d",
        "bigint",
        "0",
        ["a"],
    )
    assert_rows(store.catalog.read(), [entry])


def test_search_matches_all_filters_and_any_value_per_filter(lake, frame):
    catalog = FeatureCatalog(lake)
    assert catalog.search(Search()).isEmpty()
    entries = [
        ("person", "a", None, "t", "sales", "14d", None, None, ["money"]),
        ("person", "b", None, "t", "sales", "30d", None, None, ["money", None, "core"]),
        ("person", "c", None, "c", None, None, None, None, None),
        ("user", "d", None, "t", "Sales", "14d", None, None, ["core"]),
    ]
    catalog.load(frame(entries, CATALOG_SCHEMA.fields))
    searches = [
        (Search(templates=[], tags=[]), "abcd"),
        (Search("person", tags=["core", "absent"]), "b"),
        (Search(templates=["t"], time_windows=["14d", "90d"]), "ad"),
        (Search(categories=["sales"]), "ab"),
    ]
    for search, expected in searches:
        assert_rows(catalog.search(search).select("feature"), list(expected))


def make_spec(
    template,
    agg_func=None,
    value_col=None,
    filter_col=None,
    filter_value=None,
    fill=None,
):
    return (
        "person",
        template,
        "{time_window}/{time_window}",
        None,
        agg_func,
        value_col,
        filter_col,
        filter_value,
        fill,
        None,
    )


def test_feature_name_collision_resolves_to_first_template_in_sort_order(frame):
    specs = frame(
        [make_spec("x_{time_window}"), make_spec("x_1d")], SCHEMAS["feature_specs"]
    )
    entries = entries_from_specs(specs, ["1d", "2d"]).select(
        "feature", "description", "time_window"
    )
    assert_rows(
        entries,
        [("x_1d", "{time_window}/{time_window}", None), ("x_2d", "2d/2d", "2d")],
    )


def test_feature_specs_are_safe_from_sql_injection(frame):
    injection_payload = "x' OR '1'='1"
    specs = [
        make_spec(
            "a_{time_window}", "sum", "amount", "kind", injection_payload, fill="0.5"
        ),
        make_spec("b_{time_window}", "max", "amount", "kind", None, fill="NaN"),
        make_spec("c`.{time_window}", "count", "amount", "kind", "y", fill="7"),
        make_spec("d_{time_window}", "min", "amount", "kind", "x", fill="-1"),
        make_spec("skipped_kind_{time_window}", "median", "amount"),
        make_spec("skipped_input_{time_window}", "count", "kind"),
        make_spec("skipped_filter_{time_window}", "sum", "amount", "amount", "3"),
        make_spec("skipped_static", "sum", "amount"),
    ]
    events = frame([("a", OLD, 3, "x")], f"{EVENTS_SCHEMA}, kind string")
    features = declared_features(frame(specs, SCHEMAS["feature_specs"]), PERSON, events)
    result = snapshot_features(events, PERSON, "event_time", NOW, features, ["90d"])
    assert_rows(result, [("a", NOW, 0.5, None, 0, 3)])


def test_merge_feature_groups_keeps_union_of_keys(frame):
    left_df = frame([("a", NOW, 1), ("b", NOW, None)], f"{SPINE_SCHEMA}, f int")
    right_df = frame([("a", NOW, "x"), ("a", OLD, "y")], f"{SPINE_SCHEMA}, g string")
    expected = [("a", NOW, 1, "x"), ("b", NOW, None, None), ("a", OLD, None, "y")]
    assert_rows(merge_feature_groups([left_df, right_df], PERSON), expected)
    with pytest.raises(FeatureConflict):
        merge_feature_groups([left_df, right_df.withColumnRenamed("g", "F")], PERSON)
    with pytest.raises(Exception, match="more than once"):
        merge_feature_groups([left_df.union(left_df), right_df], PERSON).collect()


def test_diff_snapshots_uses_null_and_nan_safe_equality(frame):
    old_df = frame(
        [(1, None), (2, None), (3, math.nan), (4, 1.0), (5, None)], "k int, x double"
    )
    new_df = frame(
        [(1, None), (2, 0.0), (3, math.nan), (4, None), (6, None)], "k int, x double"
    )
    expected = [
        (2, "changed", 0.0),
        (4, "changed", None),
        (5, "removed", None),
        (6, "added", None),
    ]
    assert_rows(diff_snapshots(old_df, new_df, "k", ["x"]), expected)


@pytest.mark.parametrize("in_catalog", [True, False])
def test_target_tables(spark, lake, frame, in_catalog):
    targets = TargetStore(lake, PERSON, in_catalog)
    schema = f"{SPINE_SCHEMA}, target_id string"
    targets.set_up()
    assert spark.catalog.databaseExists(lake.scoped_name("feature_store")) == in_catalog
    targets.events.append(
        frame([("a", NOW, "buy"), ("a", NOW, "buy"), ("a", NOW, "Buy")], schema)
    )
    with pytest.raises(SchemaViolation):
        targets.events.append(frame([("b", NOW, "buy"), ("b", NOW, None)], schema))
    descriptions = [("buy", None), ("buy", "a"), ("buy", "b"), ("idle", None)]
    for _ in range(2):
        targets.describe(frame(descriptions, SCHEMAS["target_dictionary"]))
    with pytest.raises(AlreadyExists):
        targets.set_up()
    TargetStore(lake, Entity("second", "id"), in_catalog).set_up()
    expected = [
        ("buy", True, "b", 2, 1),
        ("Buy", False, None, 1, 1),
        ("idle", True, None, 0, 0),
    ]
    assert_rows(targets.usage(), expected)
