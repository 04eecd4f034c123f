import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from tarnwell import Aggregate, Calendar, Feature
from tarnwell.errors import FeatureConflict, InvalidSetting
from tarnwell.operators.activity import activity_stats, most_frequent
from tarnwell.operators.fill import fill_missing
from tarnwell.operators.windows import (
    calendar_features,
    snapshot_features,
    with_windows,
)
from tests.comparison import assert_rows, at
from tests.samples import (
    BRUTE_FORCE,
    COUNT,
    EVENTS_SCHEMA,
    PERSON,
    TOTAL,
    brute_force_snapshots,
    make_features,
    random_events,
)

NEW_YEAR = at("2022-01-01")


def test_window_includes_start_and_excludes_as_of_time(frame):
    events = [
        ("a", NEW_YEAR, 1),
        ("a", at("2021-12-18"), 2),
        ("a", at("2021-12-17 23:59:59.999999"), 4),
        ("a", at("2021-10-03"), 8),
        ("a", at("2021-10-02 23:59:59.999999"), 16),
        ("b", at("2021-11-15"), 32),
        ("c", at("2021-12-31"), None),
        ("d", at("2022-01-02"), 64),
    ]
    result = snapshot_features(
        frame(events, EVENTS_SCHEMA), PERSON, "event_time", NEW_YEAR, [COUNT, TOTAL]
    )
    assert result.columns[2:] == [
        "n_14d",
        "n_30d",
        "n_90d",
        "sum_14d",
        "sum_30d",
        "sum_90d",
    ]
    expected = [
        ("a", 1, 2, 3, 2, 6, 14),
        ("b", 0, 0, 1, 0, 0, 32),
        ("c", 1, 1, 1, 0, 0, 0),
    ]
    assert_rows(result.drop("timestamp"), expected)


def test_snapshot_features_match_brute_force(frame):
    events = random_events(1)
    as_of = at("2021-11-12 12:00")
    aggregates = list(BRUTE_FORCE)
    features = make_features(aggregates)
    result = snapshot_features(
        frame(events, EVENTS_SCHEMA),
        PERSON,
        "event_time",
        as_of,
        features,
        ["7d", "1d"],
    )
    assert_rows(result, brute_force_snapshots(events, [as_of], aggregates, [7, 1]))


@pytest.mark.parametrize("every", ["1d", "3d", "9d"])
@pytest.mark.parametrize(
    "kinds", [("count", "sum", "avg", "min", "max"), ("stddev", "count_distinct")]
)
def test_calendar_features_match_per_date_snapshots(frame, every, kinds):
    events = random_events(2)
    calendar = Calendar.between("2021-11-04", "2021-11-30", every)
    aggregates = [aggregate for aggregate in BRUTE_FORCE if aggregate.function in kinds]
    result = calendar_features(
        frame(events, EVENTS_SCHEMA),
        PERSON,
        "event_time",
        calendar,
        make_features(aggregates),
        ["1d", "7d"],
    )
    assert_rows(
        result, brute_force_snapshots(events, calendar.times, aggregates, [1, 7])
    )


def test_snapshot_supports_date_columns_and_custom_aggregates(frame):
    events_df = frame(
        [("a", date(2021, 12, day), day) for day in (17, 18, 31)],
        "id string, d date, n int",
    )
    feature = Feature(
        "first.n {time_window}", aggregate=Aggregate("min_by", "n, d", finish="-{}")
    )
    result = snapshot_features(events_df, PERSON, "d", NEW_YEAR, [feature], ["14d"])
    assert result.first().asDict() == {
        "id": "a",
        "timestamp": NEW_YEAR,
        "first.n 14d": -18,
    }


def test_snapshot_rejects_invalid_feature_definitions(frame):
    events_df = frame([], EVENTS_SCHEMA)
    with pytest.raises(FeatureConflict):
        snapshot_features(events_df, PERSON, "event_time", NEW_YEAR, [COUNT, COUNT])
    for features in (
        [],
        [Feature("static", aggregate=COUNT.aggregate)],
        [Feature("x_{time_window}")],
    ):
        with pytest.raises(InvalidSetting):
            snapshot_features(events_df, PERSON, "event_time", NEW_YEAR, features)


def test_fill_missing_only_fills_nulls_with_type_compatible_values(frame):
    df = frame(
        [(None,) * 5, (math.nan, 0, "", True, 1)],
        "x double, n int, s string, b boolean, m int",
    )
    filled_df = fill_missing(
        df, {"x": "0.5", "n": "0.5", "s": "it's ${env:HOME}\\", "b": False}
    )
    assert filled_df.dtypes == df.dtypes
    assert_rows(
        filled_df,
        [(0.5, None, "it's ${env:HOME}\\", False, None), (math.nan, 0, "", True, 1)],
    )


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(frame):
    day = at("2021-12-30")
    events_df = frame(
        [("a", day, n) for n in (2, 2, 1, 1, 3, None, None, None)], EVENTS_SCHEMA
    )
    windowed_df = with_windows(events_df, PERSON, "event_time", NEW_YEAR, ["1d", "7d"])
    mode_feature = Feature("top_{time_window}", fill=-1)
    share_feature = Feature("share_{time_window}")
    result = most_frequent(
        windowed_df, PERSON, col("amount"), mode_feature, share_feature, ["1d", "7d"]
    )
    assert_rows(result, [("a", NEW_YEAR, -1, 1, None, 0.4)])


def test_activity_stats_computes_active_days_and_longest_gap(frame):
    times = [
        at(text)
        for text in ("2021-01-01", "2021-01-01 23:00", "2021-01-09", "2021-01-10 01:00")
    ]
    events_df = frame(
        [("a", t, 1) for t in times] + [("b", times[0], 1), ("c", None, 1)],
        EVENTS_SCHEMA,
    )
    expected = [("a", times[-1], 3, 8), ("b", times[0], 1, None)]
    assert_rows(activity_stats(events_df, "id", "event_time"), expected)
