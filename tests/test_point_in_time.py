import random
import statistics
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tarnwell import Aggregate, BeforeTargets
from tarnwell.operators.labels import filter_preceded_by, with_labels
from tarnwell.operators.point_in_time import (
    bitemporal_features,
    per_event_features,
    point_in_time_join,
    spine_features,
)
from tarnwell.operators.skew import HotKeys
from tarnwell.operators.timeline import as_of_join
from tests.comparison import assert_rows, at, get_physical_plan
from tests.samples import (
    BRUTE_FORCE,
    EVENTS_SCHEMA,
    PERSON,
    SPINE_SCHEMA,
    START,
    TOTAL,
    brute_force_row,
    make_features,
    events_in_window,
    random_events,
    random_spine,
    random_time,
)
from tests.settings import session_setting

TARGETS_SCHEMA = f"{SPINE_SCHEMA}, target_id string"


def test_targets_are_filtered_then_shifted_without_double_counting(frame):
    events = frame(
        [("a", at("2021-12-18"), 2), ("a", at("2021-12-17 23:59:59"), 4)], EVENTS_SCHEMA
    )
    targets = [
        ("a", at("2021-12-23"), "buy"),
        ("a", at("2021-12-23"), "churn"),
        ("a", at("2021-12-30"), "buy"),
        ("z", at("2021-12-30"), "buy"),
        ("a", at("2022-01-01"), "buy"),
    ]
    as_of = BeforeTargets(
        frame(targets, TARGETS_SCHEMA), "2021-12-23", "2022-01-01", "-5d"
    )
    expected = [
        ("a", at("2021-12-18"), 4),
        ("a", at("2021-12-25"), 6),
        ("z", at("2021-12-25"), 0),
    ]
    assert_rows(
        as_of.features(events, PERSON, "event_time", [TOTAL], ["14d"]), expected
    )


@pytest.mark.usefixtures("either_route")
def test_spine_features_match_brute_force(frame):
    events = random_events(3)
    spine = random_spine(4)
    aggregates = list(BRUTE_FORCE)
    inputs = frame(spine, SPINE_SCHEMA), frame(events, EVENTS_SCHEMA)
    result = spine_features(
        *inputs, PERSON, "event_time", make_features(aggregates), ["1d", "7d"]
    )
    assert_rows(
        result, [brute_force_row(events, *pair, aggregates, [1, 7]) for pair in spine]
    )


@pytest.mark.parametrize("width", ["1", "40"])
def test_spine_features_are_independent_of_shuffle_partition_count(spark, frame, width):
    events = random_events(17)
    spine = random_spine(18)
    aggregates = list(BRUTE_FORCE)[:3]
    inputs = (frame(spine, SPINE_SCHEMA), frame(events, EVENTS_SCHEMA))
    hot_keys = HotKeys("id", ("busy", "a"))
    with session_setting(spark, "spark.sql.shuffle.partitions", width):
        result = spine_features(
            *inputs, PERSON, "event_time", make_features(aggregates), ["2d"], hot_keys
        )
    assert_rows(
        result, [brute_force_row(events, *pair, aggregates, [2]) for pair in spine]
    )


@pytest.mark.usefixtures("either_route")
def test_per_event_features_match_brute_force(frame):
    events = random_events(16)
    aggregates = list(BRUTE_FORCE)[:4]
    features = make_features(aggregates)
    result = per_event_features(
        frame(events, EVENTS_SCHEMA), PERSON, "event_time", features, ["1d", "7d"]
    )
    spine = {event[:2] for event in events if None not in event[:2]}
    assert_rows(
        result, [brute_force_row(events, *pair, aggregates, [1, 7]) for pair in spine]
    )


@pytest.mark.usefixtures("either_route")
def test_point_in_time_join_matches_brute_force(frame):
    events = random_events(5, count=100)
    spine = random_spine(6, count=120)
    result = point_in_time_join(
        frame(spine, SPINE_SCHEMA),
        frame(events, EVENTS_SCHEMA),
        PERSON,
        "event_time",
        "1d",
    )
    expected = [
        (*pair, *event[1:])
        for pair in spine
        for event in events_in_window(events, *pair, 1) or [(None,) * 3]
    ]
    assert_rows(result, expected)


@pytest.mark.usefixtures("either_route")
def test_bitemporal_features_use_latest_version_before_as_of_time(frame):
    rng = random.Random(7)
    spine = random_spine(8)
    aggregates = list(BRUTE_FORCE)[:4]
    # Versions of a record may differ in id, time and amount. The data is skewed towards record 0.
    arrivals = {
        (max(0, rng.randrange(-50, 80)), random_time(rng)): event
        for event in random_events(9)
    }
    versions = [(*event, *arrival) for arrival, event in arrivals.items()]

    def get_events_as_of(as_of):
        visible = sorted(
            (arrived_at, record)
            for record, arrived_at in arrivals
            if arrived_at < as_of
        )
        return list(
            {
                record: arrivals[record, arrived_at] for arrived_at, record in visible
            }.values()
        )

    result = bitemporal_features(
        frame(spine, SPINE_SCHEMA),
        frame(
            versions + versions[:30],
            f"{EVENTS_SCHEMA}, record int, arrived timestamp_ntz",
        ),
        PERSON,
        "event_time",
        make_features(aggregates),
        ["2d", "9d"],
        record_key="record",
        arrival_column="arrived",
    )
    expected = [
        brute_force_row(get_events_as_of(t), key, t, aggregates, [2, 9])
        for key, t in spine
    ]
    assert_rows(result, expected)


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_takes_all_columns_from_same_version(frame, inclusive):
    versions = [(*event, serial) for serial, event in enumerate(random_events(10))]
    rows = random_spine(11) + [(None, START), ("busy", None), ("stranger", START)]

    def get_latest_version(key, as_of):
        cutoff = as_of and as_of + timedelta(microseconds=inclusive)
        candidates = (
            events_in_window(versions, key, cutoff, 99_999)
            if key is not None and as_of
            else []
        )
        return max(candidates, key=lambda v: (v[1], v[3]), default=(None,) * 4)[1:3]

    result = as_of_join(
        frame(rows, SPINE_SCHEMA),
        frame(versions, f"{EVENTS_SCHEMA}, serial int"),
        "id",
        col("timestamp"),
        "event_time",
        {"event_time": "found_at", "amount": "amount"},
        tie_break=["serial"],
        inclusive=inclusive,
    )
    assert_rows(result, [(*row, *get_latest_version(*row)) for row in rows])


@pytest.mark.usefixtures("either_route")
def test_labels_use_half_open_horizon(frame):
    spine = random_spine(12)
    targets = [
        (key, t, "churn" if n == 1 else f"t{n}")
        for key, t, n in random_events(13, count=80)
    ]

    def compute_labels(key, as_of):
        future_targets = events_in_window(targets, key, as_of + timedelta(days=2), 2)
        first_target = min(
            (target[1:] for target in future_targets), default=(None, None)
        )
        return any(target[2] == "churn" for target in future_targets), *first_target

    result = with_labels(
        frame(spine, SPINE_SCHEMA),
        frame(targets, TARGETS_SCHEMA),
        PERSON,
        "2d",
        {"left": "churn"},
    )
    assert_rows(result, [(*pair, *compute_labels(*pair)) for pair in spine])


@pytest.mark.parametrize("hours", [5, 24])
def test_filter_preceded_by_matches_brute_force(frame, hours):
    triggers = random_events(14, count=40)
    events = random_events(15, count=400)
    expected = [
        event
        for event in events
        if event[0] is not None
        and event[1]
        and any(
            event[1] - prior[1] <= timedelta(hours=hours)
            for prior in events_in_window(triggers, *event[:2], 1)
        )
    ]
    result = filter_preceded_by(
        frame(events, EVENTS_SCHEMA),
        frame(triggers, EVENTS_SCHEMA),
        "id",
        "event_time",
        hours,
    )
    assert_rows(result, expected)


def test_decimal_aggregates_are_exact_without_join(frame):
    amounts = [
        Decimal("9999999999.99"),
        Decimal("9999999999.98"),
        Decimal("9999999999.96"),
    ]
    rows = [
        ("a", START + timedelta(hours=hour), amount)
        for hour, amount in enumerate(amounts)
    ]
    events = frame(
        [("a", START - timedelta(days=9), -amounts[0]), *rows],
        EVENTS_SCHEMA[:-3] + "decimal(12, 2)",
    )
    spine = frame([("a", START + timedelta(days=1)), ("b", START)], SPINE_SCHEMA)
    features = make_features(
        [
            Aggregate(function, "amount")
            for function in ("sum", "avg", "stddev", "var_pop")
        ]
    )
    result = spine_features(spine, events, PERSON, "event_time", features, ["2d"])
    assert [dtype for _, dtype in result.dtypes[2:]] == [
        "decimal(22,2)",
        "decimal(16,6)",
        "double",
        "double",
    ]
    dispersion = float(statistics.stdev(amounts)), float(statistics.pvariance(amounts))
    assert_rows(
        result.drop(*PERSON.key),
        [(sum(amounts), round(sum(amounts) / 3, 6), *dispersion), (None,) * 4],
    )
    assert "Join" not in get_physical_plan(result)
