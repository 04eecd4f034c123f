"""Each stream fails after writing its second micro-batch, so that batch is reprocessed on restart."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tarnwell import Calendar, FeatureStore, TableSchema, TargetStore, by_day, by_hash
from tarnwell.streaming.aggregates import (
    maintain_daily_totals,
    maintain_window_features,
)
from tarnwell.streaming.batches import StreamRun
from tarnwell.streaming.joins import (
    capture_targets,
    enrich_with_features,
    event_state_schema,
    validity_ranges,
)
from tarnwell.streaming.replay import Feed, replay
from tarnwell.streaming.sessions import maintain_sessions, sessions_schema
from tarnwell.streaming.tables import append_deduplicated, upsert_latest
from tests.comparison import assert_rows, at
from tests.samples import (
    BRUTE_FORCE,
    EVENTS_SCHEMA,
    PERSON,
    SPINE_SCHEMA,
    START,
    brute_force_sessions,
    brute_force_snapshots,
    make_features,
    random_events,
)


def after(**duration):
    return START + timedelta(**duration)


@pytest.fixture
def play(spark, frame, tmp_path):
    """Feed batches of rows to ``start_query(stream, run)``, restarting the stream for each batch."""
    processed_batch_ids = []

    class FailOnceStreamRun(StreamRun):
        def for_each_batch(self, stream, handler):
            def process_then_fail(batch_df, batch_id):
                assert batch_df.sparkSession is spark
                handler(batch_df, batch_id)
                processed_batch_ids.append(batch_id)
                if processed_batch_ids == [0, 1]:
                    raise OSError("made-up outage")

            return super().for_each_batch(stream, process_then_fail)

    def run_to_completion(schema, start_query):
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        queries = start_query(stream, FailOnceStreamRun(str(tmp_path / "progress")))
        for query in reversed(queries) if isinstance(queries, list) else [queries]:
            query.awaitTermination()

    def run_batches(batches, schema, start_query):
        for index, batch in enumerate(batches):
            frame(batch, schema).write.mode("append").parquet(str(tmp_path / "in"))
            if index == 1:
                with pytest.raises(StreamingQueryException, match="made-up outage"):
                    run_to_completion(schema, start_query)
            run_to_completion(schema, start_query)
        assert processed_batch_ids == [0, 1, *range(1, len(batches))]

    return run_batches


def test_append_deduplicates_across_batches(spark, lake, play):
    columns = "id string, event_time timestamp_ntz, amount int NOT NULL"
    table = lake.table(
        "bronze.rows",
        TableSchema(columns, ["id", "event_time"], [by_day("event_time")]),
    )
    first = ("a", START, 1)
    second = ("a", after(days=40), 2)
    invalid = ("b", START, None)
    batches = [[first, first], [second, invalid], [first, invalid]]
    play(
        batches,
        EVENTS_SCHEMA,
        lambda stream, run: append_deduplicated(stream, table, lake.path("bad"), run),
    )
    assert_rows(table.read(), [first, second])
    assert_rows(spark.read.parquet(lake.path("bad")), [(*invalid, 1), (*invalid, 2)])


def test_upsert_latest_ignores_stale_updates(lake, play):
    table = lake.table(
        "silver.rows", TableSchema(EVENTS_SCHEMA, ["id"], [by_hash("id", 2)])
    )
    latest_rows = [("a", after(days=2), None), ("b", START, 3)]
    batches = [
        [("a", START, 1), ("b", None, 2)],
        [*latest_rows, (None, START, 0)],
        [("a", after(days=1), 9)],
    ]
    play(
        batches,
        EVENTS_SCHEMA,
        lambda stream, run: upsert_latest(stream, table, ["event_time"], run),
    )
    assert_rows(table.read(), latest_rows)


def test_streaming_window_features_match_batch_results(lake, play):
    events = random_events(1)
    aggregates = list(BRUTE_FORCE)[:6]
    store = FeatureStore(lake, PERSON)
    calendar = Calendar.between("2021-11-06", "2021-11-20", "7d")
    features = make_features(aggregates)

    def start_query(stream, run):
        return maintain_window_features(
            stream, store, "event_time", calendar, features, run, ["9d"]
        )

    play([events[offset::3] for offset in range(3)], EVENTS_SCHEMA, start_query)
    assert_rows(
        store.read(), brute_force_snapshots(events, calendar.times, aggregates, [9])
    )
    assert store.catalog.read().count() == len(features)


def test_daily_totals_include_all_rows_within_allowed_lateness(spark, lake, play):
    epoch = at("1970-01-01")
    end_of_day = after(days=1, microseconds=-1)
    microsecond = timedelta(microseconds=1)
    cutoff = end_of_day + timedelta(days=3)
    invalid_rows = [
        ("a", at("2099-01-01"), 1, START),
        (None, START, 1, START),
        ("a", None, 1, START),
    ]
    late_row = ("a", end_of_day, 1, cutoff + microsecond)
    batches = [
        [("a", epoch, 1, epoch), ("a", START, 1, START), *invalid_rows],
        [("a", cutoff, 2, cutoff)],
        [("a", cutoff, 4, cutoff)],
        [("a", end_of_day, 8, cutoff), late_row],
    ]
    schema = TableSchema(
        "id string, event_date date, total bigint", ["id", "event_date"]
    )
    table = lake.table("silver.totals", schema)

    def start_query(stream, run):
        return maintain_daily_totals(
            stream,
            table,
            [F.sum("amount").alias("total")],
            key="id",
            time_column="event_time",
            arrival_column="arrived",
            lateness="3d",
            side_path=lake.path("side"),
            run=run,
        )

    play(batches, f"{EVENTS_SCHEMA}, arrived timestamp_ntz", start_query)
    assert_rows(
        table.read(),
        [("a", epoch.date(), 1), ("a", START.date(), 9), ("a", cutoff.date(), 6)],
    )
    assert_rows(spark.read.parquet(lake.path("side")), [*invalid_rows, late_row])


def test_late_events_merge_sessions_across_partitions(lake, play):
    rng = random.Random(2)
    noise_events = [
        ("b", after(days=5, minutes=rng.randrange(0, 900, 10)), 1) for _ in range(45)
    ]
    session_batches = [
        [("a", after(minutes=m), 1) for m in minutes]
        for minutes in ([-30, 30], [0], [-60, 0])
    ]
    batches = [session_batches[index] + noise_events[index::3] for index in range(3)]
    table = lake.table("silver.sessions", sessions_schema(PERSON))
    play(
        batches,
        EVENTS_SCHEMA,
        lambda stream, run: maintain_sessions(stream, table, "event_time", 30, run),
    )
    assert_rows(
        table.read(), brute_force_sessions(sum(batches, []), timedelta(minutes=30))
    )


@pytest.mark.usefixtures("either_route")
def test_events_are_enriched_exactly_once(spark, lake, frame, play):
    history_df = frame(
        [("a", START, 1), ("a", after(days=1), None)], f"{SPINE_SCHEMA}, f int"
    )
    ranges_df = validity_ranges(history_df, PERSON, {"timestamp": "found", "f": "f"})
    path = lake.path("enriched")
    expected = [
        ("a", after(microseconds=-1), 0, None, None),
        ("a", START, 0, START, 1),
        ("a", after(days=9), 0, after(days=1), None),
        *[("a", START, 0, START, 1)] * 100,
        ("a", None, 0, None, None),
        (None, START, 0, None, None),
    ]

    def start_query(stream, run):
        return enrich_with_features(stream, ranges_df, PERSON, "event_time", path, run)

    play(
        [[row[:3] for row in expected[offset::2]] for offset in range(2)],
        EVENTS_SCHEMA,
        start_query,
    )
    assert_rows(spark.read.parquet(path).drop("batch_id"), expected)


def test_capture_targets_joins_late_rows_from_either_stream(lake, play):
    target_store = TargetStore(lake, PERSON)
    state_table = lake.path_table(
        "silver.seen", event_state_schema(PERSON, by_day("timestamp"))
    )
    next_day = after(days=1)
    batches = [
        [
            ("cause first", START, True),
            ("effect first", next_day, False),
            ("tie", START, False),
        ],
        [("cause first", next_day, False), ("tie", START, True), (None, START, True)],
        [
            ("effect first", START, True),
            ("cause first", after(hours=5), True),
            (None, next_day, False),
        ],
    ]

    def start_query(stream, run):
        causes_df = stream.filter("cause")
        effects_df = stream.filter("NOT cause")
        return capture_targets(
            causes_df, effects_df, target_store, "won", 24, state_table, run
        )

    play(batches, f"{SPINE_SCHEMA}, cause boolean", start_query)
    expected = [("cause first", next_day, "won"), ("effect first", next_day, "won")]
    assert_rows(target_store.events.read(), expected)


@pytest.mark.parametrize("events", [random_events(3), [("a", None, 1)]])
def test_replay_delivers_rows_exactly_once_in_event_time_order(frame, tmp_path, events):
    feed = Feed(frame(events, EVENTS_SCHEMA), "event_time", str(tmp_path / "feed"))
    received_batches = []

    def start_query(run, stream):
        return run.for_each_batch(
            stream, lambda batch_df, _: received_batches.append(batch_df.collect())
        )

    for _ in range(2):
        replay([feed], start_query, str(tmp_path / "progress"), batches=4)
    assert_rows(sum(received_batches, []), events)
    times = sum(
        (
            sorted(row.event_time for row in rows if row.event_time)
            for rows in received_batches
        ),
        [],
    )
    assert len(received_batches) == 4 and times == sorted(times)
