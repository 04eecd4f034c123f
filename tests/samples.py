"""Small synthetic event datasets and brute-force reference implementations of their features."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error, spark_partition_id, when

from tarnwell import Aggregate, Entity, Feature

PERSON = Entity("person", "id", "string")
EVENTS_SCHEMA = "id string, event_time timestamp_ntz, amount int"
SPINE_SCHEMA = "id string, timestamp timestamp_ntz"
# The sampled days include the end of daylight saving time in the test session's time zone.
START = datetime(2021, 11, 1)

COUNT = Feature(
    "n_{time_window}", "Rows in {time_window}", Aggregate("count"), 0, "totals", ["a"]
)
TOTAL = Feature("sum_{time_window}", None, Aggregate("sum", "amount"), fill=0)

BRUTE_FORCE = {
    Aggregate("count"): len,
    Aggregate("count", "amount", "amount > 0"): lambda values: sum(
        v > 0 for v in known(values)
    ),
    Aggregate("sum", "amount"): lambda values: (
        sum(known(values)) if known(values) else None
    ),
    Aggregate("avg", "amount"): lambda v: (
        statistics.fmean(known(v)) if known(v) else None
    ),
    Aggregate("min", "amount"): lambda values: min(known(values), default=None),
    Aggregate("max", "amount"): lambda values: max(known(values), default=None),
    Aggregate("sum", "amount / 4"): lambda v: sum(known(v)) / 4 if known(v) else None,
    Aggregate("stddev", "amount"): lambda v: (
        statistics.stdev(known(v)) if known(v)[1:] else None
    ),
    Aggregate("count_distinct", "amount"): lambda values: len(set(known(values))),
    Aggregate("count_distinct", "amount", "amount < 0"): lambda v: len(
        {x for x in known(v) if x < 0}
    ),
    Aggregate("count_distinct", "amount > 1"): lambda values: len(
        {x > 1 for x in known(values)}
    ),
}


def known(values: list) -> list:
    return [value for value in values if value is not None]


def make_features(aggregates: list[Aggregate]) -> list[Feature]:
    return [
        Feature(f"f{i}_{{time_window}}", aggregate=agg)
        for i, agg in enumerate(aggregates)
    ]


def random_time(rng: random.Random) -> datetime:
    """Return a timestamp within a microsecond of a coarse grid, so ties and boundary cases are common."""
    offset = timedelta(
        hours=rng.randrange(0, 20 * 24, 12), minutes=rng.choice([0, 0, 20])
    )
    return START + offset + timedelta(microseconds=rng.choice([-1, 0, 0, 0, 1]))


def random_id(rng: random.Random) -> str:
    return rng.choice(["busy"] * 8 + list("abcdefg") + [""])


def random_events(seed: int, count: int = 200) -> list[tuple]:
    """Generate events with one hot key, duplicate rows, and nulls in every column."""
    rng = random.Random(seed)
    amounts = [None, -7, -1, 0, 1, 2, 3, 50, 2**31 - 1]
    events = [
        (random_id(rng), random_time(rng), rng.choice(amounts)) for _ in range(count)
    ]
    edge_cases = [
        (None, START, 5),
        ("busy", None, 5),
        ("busy", datetime(1969, 12, 31, 23), 5),
    ]
    return events + events[:10] + edge_cases


def random_spine(seed: int, count: int = 50) -> list[tuple]:
    rng = random.Random(seed)
    pairs = {(random_id(rng), random_time(rng)) for _ in range(count)}
    return sorted(pairs | {("stranger", START), ("busy", datetime(2001, 1, 1))})


def events_in_window(
    events: list[tuple], key: str, as_of: datetime, days: int
) -> list[tuple]:
    start = as_of - timedelta(days=days)
    return [
        event
        for event in events
        if event[0] == key and event[1] and start <= event[1] < as_of
    ]


def brute_force_row(
    events: list[tuple],
    key: str,
    as_of: datetime,
    aggregates: list[Aggregate],
    windows: list[int],
) -> tuple:
    amounts = [
        [event[2] for event in events_in_window(events, key, as_of, days)]
        for days in windows
    ]
    return (
        key,
        as_of,
        *(BRUTE_FORCE[agg](values) for agg in aggregates for values in amounts),
    )


def brute_force_snapshots(
    events: list[tuple],
    times: list[datetime],
    aggregates: list[Aggregate],
    windows: list[int],
) -> list[tuple]:
    return [
        brute_force_row(events, key, as_of, aggregates, windows)
        for key in known({event[0] for event in events})
        for as_of in times
        if events_in_window(events, key, as_of, max(windows))
    ]


def brute_force_sessions(events: list[tuple], gap: timedelta) -> list[tuple]:
    sessions = []
    for key, event_time in sorted(
        event[:2] for event in events if None not in event[:2]
    ):
        if sessions and sessions[-1][0] == key and event_time - sessions[-1][2] <= gap:
            sessions[-1] = (key, sessions[-1][1], event_time, sessions[-1][3] + 1)
        else:
            sessions.append((key, event_time, event_time, 1))
    return sessions


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Return a DataFrame with the same columns, where any task that evaluates ``column`` fails."""
    value = when(spark_partition_id() >= 0, raise_error("made-up failure")).otherwise(
        df[column]
    )
    return df.repartition(2).withColumn(column, value)
