"""Compare the output of approximate aggregation jobs with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tarnwell import Aggregate, Calendar, Feature
from tarnwell.jobs.features import estimates
from tarnwell.jobs.monitoring.health import approx_feature_deciles
from tarnwell.operators.sketches import (
    approx_distinct,
    daily_sketches,
    rolling_distinct,
)
from tarnwell.operators.windows import snapshot_features
from tests.comparison import assert_rows, connect
from tests.samples import EVENTS_SCHEMA, PERSON, brute_force_snapshots, random_events

MERCHANT_WINDOWS_SQL = """
    SELECT merchant_id, days, count(*), count(DISTINCT account_id),
        coalesce(list(amount ORDER BY amount) FILTER (amount IS NOT NULL), [])
    FROM card_payments, (VALUES (14), (30), (90)) AS w(days)
    WHERE event_time >= TIMESTAMP '2022-01-01' - to_days(days) AND event_time < '2022-01-01'
        AND merchant_id IS NOT NULL
    GROUP BY ALL"""
CHANNEL_WINDOWS_SQL = """
    SELECT channel, as_of, days, count(DISTINCT account_id)
    FROM card_payments, (VALUES (14), (30), (90)) AS w(days),
        generate_series(TIMESTAMP '2021-12-01', TIMESTAMP '2022-01-01', INTERVAL 1 DAY) AS c(as_of)
    WHERE event_time >= as_of - to_days(days) AND event_time < as_of
        AND channel IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL"""


@pytest.fixture(scope="module")
def merchant_windows(data_dir):
    rows = connect(data_dir(0.1)).sql(MERCHANT_WINDOWS_SQL).fetchall()
    return {row[:2]: row[2:] for row in rows}


def assert_rank_error(estimate, values, quantile, relative_error):
    if not values:
        assert estimate is None
        return
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = relative_error * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_distinct_counts_per_merchant(spark, data_dir, merchant_windows):
    rows = estimates.approx_distinct_features(spark, data_dir(0.1)).collect()
    assert {(row.merchant_id, 90) for row in rows} == {
        key for key in merchant_windows if key[1] == 90
    }
    for row in rows:
        assert row.payments_90d == merchant_windows[row.merchant_id, 90][0]
        for days in (14, 30, 90):
            _, payers, amounts = merchant_windows.get(
                (row.merchant_id, days), (0, 0, [])
            )
            assert row[f"payers_{days}d"] == pytest.approx(payers, rel=0.05)
            assert row[f"amounts_{days}d"] == pytest.approx(len(set(amounts)), rel=0.05)


def test_quantiles_per_merchant(spark, data_dir, merchant_windows):
    for row in estimates.approx_amount_quantiles(spark, data_dir(0.1)).collect():
        for days in (14, 30, 90):
            amounts = merchant_windows.get((row.merchant_id, days), (0, 0, []))[2]
            assert row[f"amount_count_{days}d"] == len(amounts)
            assert_rank_error(row[f"p50_amount_{days}d"], amounts, 0.5, 0.01)
            assert_rank_error(row[f"p95_amount_{days}d"], amounts, 0.95, 0.01)


def test_rolling_active_accounts(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in connect(data_dir(0.01)).sql(CHANNEL_WINDOWS_SQL).fetchall()
    }
    rows = estimates.approx_rolling_active_accounts(spark, data_dir(0.01)).collect()
    assert sorted(row[:2] for row in rows) == sorted({key[:2] for key in exact})
    for row in rows:
        for days in (14, 30, 90):
            expected = exact.get((*row[:2], days), 0)
            assert row[f"active_accounts_{days}d"] == pytest.approx(expected, rel=0.05)


def test_feature_deciles(spark, data_dir):
    features_pdf = connect(data_dir(0.1)).sql("FROM stored_features").df()
    rows = approx_feature_deciles(spark, data_dir(0.1)).collect()
    assert len(rows) == 99
    for row in rows:
        values = features_pdf[row.feature].dropna().sort_values().tolist()
        assert row.value_count == len(values)
        assert_rank_error(row.boundary, values, row.decile / 10, 0.005)


def test_high_cardinality_sketch_is_accurate_and_ignores_duplicates_and_partitioning(
    spark,
):
    events_df = spark.range(300_000).selectExpr(
        "id AS n", "'a' AS id", "DATE '2021-12-31' AS day"
    )
    feature = Feature("n_{time_window}", aggregate=approx_distinct("n"))
    estimate, estimate_with_duplicates = (
        snapshot_features(df, PERSON, "day", "2022-01-01", [feature], ["1d"])
        .first()
        .n_1d
        for df in (events_df.coalesce(1), events_df.union(events_df).repartition(7))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(300_000, rel=0.03)


def test_rolling_estimates_are_exact_at_low_cardinality_and_zero_for_empty_windows(
    frame,
):
    events = random_events(1)
    calendar = Calendar.between("2021-11-15", "2021-11-30")
    sketches_df = daily_sketches(
        frame(events, EVENTS_SCHEMA), PERSON, "event_time", "amount"
    )
    non_null_events = [event for event in events if event[2] is not None]
    exact_agg = Aggregate("count_distinct", "amount")
    result_df = rolling_distinct(
        sketches_df, PERSON, calendar, "n_{time_window}", ["1d", "7d"]
    )
    assert_rows(
        result_df,
        brute_force_snapshots(non_null_events, calendar.times, [exact_agg], [1, 7]),
    )
