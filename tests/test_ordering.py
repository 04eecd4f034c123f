"""Tests for latest-row selection, ranks, quantiles and sessionization."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from tarnwell.operators.latest import latest_valid_values, latest_rows, latest_sequences
from tarnwell.operators.ranks import window_quantiles, with_percentile_rank
from tarnwell.operators.sessions import sessionize
from tarnwell.operators.skew import quantile_band
from tarnwell.operators.windows import with_windows
from tests.comparison import assert_rows, at
from tests.samples import (
    EVENTS_SCHEMA,
    PERSON,
    START,
    brute_force_sessions,
    events_in_window,
    known,
    random_events,
)

VERSIONS_SCHEMA = "k string, t int, serial int, x double"


def test_latest_rows_keeps_entire_row_and_orders_nulls_last(frame):
    df = frame(
        [("a", 1, 9, 1.0), ("a", 2, 1, 2.0), ("a", 2, 2, None), ("a", None, 99, 3.0)],
        VERSIONS_SCHEMA,
    )
    assert_rows(latest_rows(df, ["k"], ["t", "serial"]), [("a", 2, 2, None)])


def test_latest_sequences_are_newest_first_and_preserve_nulls(frame):
    df = frame(
        [("a", t, 0, x) for t, x in enumerate([1.0, 2.0, None, 4.0])], VERSIONS_SCHEMA
    )
    assert_rows(
        latest_sequences(df, ["k"], ["t"], 3, {"xs": "x"}), [("a", [4.0, None, 2.0])]
    )


def test_latest_valid_values_skip_null_and_nan(frame):
    df = frame(
        [("a", 1, 0, 0.0), ("a", 2, None, math.nan), ("b", 3, 7, None)], VERSIONS_SCHEMA
    )
    expected = [("a", 0.0, 1, 0, 1), ("b", None, None, 7, 3)]
    assert_rows(latest_valid_values(df, "k", "t", ["x", "serial"]), expected)


def test_quantile_bands_are_non_decreasing(frame):
    magnitudes = [5e-324, 1e-9, 0.999, 1.0, 1.001, 2.0**63, 1.7e308]
    values = sorted([0.0, *magnitudes, *(-magnitude for magnitude in magnitudes)])
    df = frame([(value,) for value in [None, *values]], "x double")
    bands = [row[0] for row in df.select(quantile_band(df, "x")).collect()]
    assert bands == sorted(bands) and len(set(bands)) > 10


@pytest.mark.usefixtures("either_route")
def test_percentile_ranks_match_brute_force(frame):
    rng = random.Random(1)
    values = [0] * 50 + [
        rng.randint(-3, 3) * 10_000 + rng.randrange(30) for _ in range(150)
    ]
    rows = [(rng.choice("aab"), value) for value in values]

    def compute_rank(group, value):
        peers = [other for row_group, other in rows if row_group == group]
        return sum(other < value for other in peers) / len(peers)

    result = with_percentile_rank(
        frame([*rows, ("a", None)], "g string, n int"), "n", {"rank": ["g"]}
    )
    assert_rows(
        result, [(*row, compute_rank(*row)) for row in rows] + [("a", None, None)]
    )


@pytest.mark.usefixtures("either_route")
def test_quantiles_match_numpy(frame):
    as_of, levels = at("2021-11-15"), {"low_{time_window}": 0, "mid_{time_window}": 0.5}
    levels |= {"high_{time_window}": 0.9, "top_{time_window}": 1.0}
    narrow_range_events = [("busy", at("2021-11-14"), 100_000 + n) for n in range(25)]
    events = (
        random_events(2) + narrow_range_events + [("blank", at("2021-11-14"), None)]
    )

    def compute_quantile(key, level, days):
        amounts = known(
            [event[2] for event in events_in_window(events, key, as_of, days)]
        )
        return float(np.quantile(amounts, level)) if amounts else None

    windowed_df = with_windows(
        frame(events, EVENTS_SCHEMA), PERSON, "event_time", as_of, ["1d", "12d"]
    )
    expected = [
        (
            key,
            as_of,
            *(
                compute_quantile(key, level, days)
                for level in levels.values()
                for days in (1, 12)
            ),
        )
        for key in known({event[0] for event in events})
        if events_in_window(events, key, as_of, 12)
    ]
    assert_rows(
        window_quantiles(windowed_df, PERSON, "amount", levels, ["1d", "12d"]), expected
    )


def test_sessions_match_brute_force(frame):
    rng = random.Random(3)
    offsets = (
        timedelta(
            minutes=rng.randrange(-900, 900, 10), microseconds=rng.choice([0, 0, 1])
        )
        for _ in range(150)
    )
    events = [(rng.choice(["a", "A", ""]), START + offset, 1) for offset in offsets]
    events += [(None, START, 1), ("a", None, 1)]
    result = sessionize(frame(events, EVENTS_SCHEMA), "id", "event_time", 30)
    assert_rows(result, brute_force_sessions(events, timedelta(minutes=30)))
