"""Incremental processing tests. Unrelated partitions are corrupted to verify that they are never read."""

import random
from datetime import timedelta

import pytest

from tarnwell import (
    Aggregate,
    Calendar,
    FeatureStore,
    TableSchema,
    TargetStore,
    by_hash,
    by_month,
)
from tarnwell.errors import InvalidSetting
from tarnwell.operators.combine import merge_cells, merge_few_cells
from tarnwell.plans.incremental import MonthlyLoad, PeriodHistory
from tarnwell.streaming.aggregates import maintain_window_features
from tarnwell.streaming.batches import StreamRun
from tarnwell.streaming.sessions import maintain_sessions, sessions_schema
from tarnwell.streaming.tables import upsert_latest
from tests.comparison import assert_rows, at, get_physical_plan
from tests.samples import EVENTS_SCHEMA, PERSON, SPINE_SCHEMA, START, make_features
from tests.settings import unreadable

JANUARY = at("2021-01-10")
FEBRUARY = at("2021-02-10")
MARCH = at("2021-03-10")


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Return a function that appends a batch of events and processes it with ``start_query(stream, run)``."""

    def process_batch(rows, start_query):
        frame(rows, EVENTS_SCHEMA).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(EVENTS_SCHEMA).parquet(str(tmp_path / "in"))
        start_query(stream, StreamRun(str(tmp_path / "progress"))).awaitTermination()

    return process_batch


def test_monthly_load_prunes_partitions_by_key(lake, frame):
    schema = "id bigint, arrived timestamp_ntz"
    table = lake.table(
        "silver.rows", TableSchema(schema, ["id"], [by_month("arrived")])
    )
    load = MonthlyLoad(table, "arrived", lake.path("progress"))
    april = at("2021-04-10")
    rows = [(1, JANUARY), (5, JANUARY), (10, FEBRUARY), (15, FEBRUARY), (20, MARCH)]
    load.run(frame(rows, schema))
    with unreadable(table.path, "*=2021-02-01"):
        load.run(frame([*rows, (5, april), (30, april)], schema))
    assert_rows(table.read(), [rows[0], *rows[2:], (5, april), (30, april)])


def test_small_upsert_skips_unaffected_buckets(lake, frame, deliver):
    table = lake.table(
        "silver.rows", TableSchema(EVENTS_SCHEMA, ["id"], [by_hash("id", 4)])
    )
    table.append(frame([(str(i), JANUARY, 0) for i in range(40)], EVENTS_SCHEMA))
    ((bucket,),) = table.partitions_of(frame([("7",)], "id string"))
    with unreadable(table.path, f"*=[!{bucket}]"):
        deliver(
            [("7", MARCH, 1)],
            lambda stream, run: upsert_latest(stream, table, ["event_time"], run),
        )
    assert_rows(table.read().selectExpr("count(*)", "sum(amount)"), [(40, 1)])


def test_batch_extends_long_session_without_reading_closed_sessions(lake, deliver):
    table = lake.table("silver.sessions", sessions_schema(PERSON))
    session_events = [
        ("a", JANUARY + timedelta(minutes=20 * step), 1) for step in range(300)
    ]

    def start_query(stream, run):
        return maintain_sessions(stream, table, "event_time", 30, run)

    deliver([("b", JANUARY, 1), *session_events[:-1]], start_query)
    with unreadable(table.path, "*=2021-01-10"):
        deliver([session_events[-1], (None, JANUARY, 1)], start_query)
    assert_rows(
        table.read(),
        [("b", JANUARY, JANUARY, 1), ("a", JANUARY, session_events[-1][1], 300)],
    )


def test_label_event_deduplication_reads_only_matching_month(lake, frame):
    events = [("a", JANUARY, "won"), ("a", MARCH, "won")]
    schema = f"{SPINE_SCHEMA}, target_id string"
    TargetStore(lake, PERSON, grain="month").events.append(frame(events, schema))
    reopened_table = TargetStore(lake, PERSON).events
    with unreadable(reopened_table.path, "*=2021-01-01"):
        reopened_table.append_missing(frame([events[1], ("b", MARCH, "won")], schema))
    assert reopened_table.read().count() == 3


@pytest.mark.parametrize("columns", ["f int, g int", "f int, h int"])
def test_merge_few_cells_does_not_shuffle_unchanged_rows(frame, columns):
    existing_df = frame(
        [("a", MARCH, 1, 2), ("b", MARCH, 3, 4)], f"{SPINE_SCHEMA}, f int, g int"
    )
    updates_df = frame(
        [("b", MARCH, None, 5), ("c", MARCH, 6, 7)], f"{SPINE_SCHEMA}, {columns}"
    )
    merged_df = merge_few_cells(existing_df, updates_df, PERSON.key)
    assert "LeftAnti, BuildRight" in get_physical_plan(merged_df)
    assert_rows(merged_df, merge_cells(existing_df, updates_df, PERSON.key).collect())


def test_streaming_rejects_exact_but_supports_approximate_distinct_counts(
    lake, deliver
):
    store = FeatureStore(lake, PERSON)
    calendar = Calendar.between("2021-11-02", "2021-11-02")

    def make_query_starter(agg_function):
        features = make_features(
            [Aggregate("sum", "amount"), Aggregate(agg_function, "amount")]
        )
        return lambda stream, run: maintain_window_features(
            stream, store, "event_time", calendar, features, run, ["7d"]
        )

    with pytest.raises(InvalidSetting, match="approx_count_distinct"):
        deliver(
            [("a", START, 1), ("a", START, 2)], make_query_starter("count_distinct")
        )
    deliver([("a", START, 2)], make_query_starter("approx_count_distinct"))
    assert_rows(store.read().drop(*PERSON.key), [(5, 2)])


@pytest.mark.usefixtures("either_route")
def test_period_history_handles_out_of_order_and_replayed_batches(lake, frame):
    rng = random.Random(3)
    times = [None, *(START + timedelta(hours=hour) for hour in range(70))]
    keys = ["a"] * 6 + ["b", None]
    values = ["x", "x", "X", None]
    changes = [
        (rng.choice(keys), rng.choice(times), serial, rng.choice(values))
        for serial in range(150)
    ]
    latest_values = {
        (key, time): value for key, time, _, value in changes if key and time
    }
    expected = []
    for (key, time), value in sorted(latest_values.items()):
        if expected and expected[-1][0] == key:
            if expected[-1][3] == value:
                continue
            expected[-1][2] = time
        expected.append([key, time, None, value])

    history = PeriodHistory(
        lake, "silver.periods", "id", "changed", "serial", ["value"], buckets=2
    )
    for offset in (1, 0, 1):
        history.apply(
            frame(
                changes[offset::2],
                "id string, changed timestamp_ntz, serial int, value string",
            )
        )
    assert_rows(history.read(), expected)
