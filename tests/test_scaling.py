"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from tarnwell import Calendar, FeatureStore, TableSchema
from tarnwell.jobs import discover_jobs
from tarnwell.jobs.bank import (
    ACCOUNT,
    AS_OF,
    PAYMENTS,
    SPEND,
    current_payments,
    load_dataset,
)
from tarnwell.operators.point_in_time import point_in_time_join
from tarnwell.operators.ranks import cumulative_counts
from tarnwell.operators.skew import find_hot_keys, salted_join
from tarnwell.operators.timeline import RunningAggregate, fold_events, with_next_time
from tarnwell.operators.windows import calendar_features, snapshot_features
from tarnwell.sources.schema import enforce_schema
from tests.comparison import at, get_physical_plan
from tests.samples import PERSON, SPINE_SCHEMA
from tests.settings import session_setting


@pytest.fixture
def payments(spark, data_dir):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        yield load_dataset(spark, data_dir(0.001), "card_payments")


def test_validated_snapshot_uses_one_shuffle_with_column_pruning_and_predicate_pushdown(
    payments,
):
    df = snapshot_features(payments, ACCOUNT, "event_time", AS_OF, [PAYMENTS, SPEND])
    schema = TableSchema(
        "account_id bigint, timestamp timestamp_ntz", ACCOUNT.key, extensible=True
    )
    plan = get_physical_plan(enforce_schema(df, schema))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert "GreaterThanOrEqual(event_time,2021-10-03" in plan
    assert "LessThan(event_time,2022-01-01" in plan
    assert (
        "ReadSchema: struct<account_id:bigint,event_time:timestamp_ntz,amount:int>"
        in plan
    )


def test_backfill_scans_once_and_explodes_after_shuffle(payments):
    calendar = Calendar.between("2021-12-01", AS_OF)
    plan = get_physical_plan(
        calendar_features(payments, ACCOUNT, "event_time", calendar, [PAYMENTS, SPEND])
    )
    assert plan.count("FileScan") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )


def test_latest_rows_applies_window_group_limit_before_shuffle(payments):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(current_payments(payments)),
    )


def test_store_reads_use_partition_pruning(lake, frame):
    store = FeatureStore(lake, PERSON)
    store.merge(
        frame([("a", at(f"2022-01-0{day}")) for day in (1, 2, 3)], SPINE_SCHEMA)
    )
    for df in (store.at("2022-01-02"), store.between("2022-01-02", "2022-01-02 12:00")):
        assert len(df.collect()) == 1
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numPartitions").value() == 1


def test_find_hot_keys_returns_only_high_frequency_keys(spark):
    df = spark.range(300_000).select(
        expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS k")
    )
    assert find_hot_keys("k", df).values == (-1,)


@pytest.fixture
def lopsided(spark):
    """Yield data with a third of its rows on one key. Disable AQE and broadcast joins, which could mask skew."""
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield spark.range(90_000).selectExpr(
            "if(id % 3 = 0, -1, id div 30) AS k",
            "TIMESTAMP_NTZ '2021-01-01' + id * INTERVAL 1 MINUTE AS t",
            "id AS value",
            "1L AS n",
        )


def largest_task_share(df):
    partition_sizes = [
        row[1]
        for row in df.groupBy(spark_partition_id()).agg(count(df.columns[-1])).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_key_is_split_across_partitions(lopsided):
    hot_keys = find_hot_keys("k", lopsided)
    time_col = col("t")
    totals = lopsided.groupBy("k").agg(F.sum("n").alias("total"))
    assert largest_task_share(lopsided.join(totals, "k")) > 1 / 3
    results = [
        salted_join(lopsided, totals, hot_keys),
        fold_events(
            lopsided,
            lopsided,
            "k",
            time_col,
            time_col,
            {"earlier": RunningAggregate(F.sum, col("n"))},
        ),
        with_next_time(lopsided, "t", "next", hot_keys),
        cumulative_counts(lopsided, ["k"], "value", ["n"], hot_keys),
    ]
    assert max([largest_task_share(result) for result in results]) < 0.16


def test_narrow_value_range_and_event_burst_are_split_across_partitions(lopsided):
    narrow_range_df = lopsided.selectExpr(
        "0 AS k", "0.999D + value * 1e-9 AS value", "n"
    )
    assert (
        largest_task_share(cumulative_counts(narrow_range_df, ["k"], "value", ["n"]))
        < 0.25
    )
    burst = lopsided.selectExpr(
        "0 AS k",
        "TIMESTAMP_NTZ '2021-01-01' + value * INTERVAL 0.0001 SECOND AS t",
        "n",
    )
    result = fold_events(
        burst,
        burst,
        "k",
        col("t"),
        col("t"),
        {"earlier": RunningAggregate(F.sum, col("n"))},
    )
    assert largest_task_share(result) < 0.25


def test_spine_only_hot_key_is_split_across_partitions(lopsided):
    spine = lopsided.selectExpr("k AS account_id", "t AS timestamp")
    events = lopsided.filter("value % 900 = 0").selectExpr(
        "k AS account_id", "t AS event_time", "n"
    )
    assert (
        largest_task_share(
            point_in_time_join(spine, events, ACCOUNT, "event_time", "2d")
        )
        < 0.25
    )


@pytest.mark.parametrize(
    "name",
    [
        "arrival_aware_features",
        "feature_correlation",
        "feature_drift",
        "feature_target_relevance",
        "labelled_snapshots",
        "median_amount_features",
        "peer_rank_features",
        "per_payment_features",
        "point_in_time_join",
        "profile_at_target_time",
        "session_features",
        "windowed_aggregates",
    ],
)
def test_plan_avoids_cross_joins_single_partition_python_udfs_and_expand(
    spark, data_dir, name
):
    plan = get_physical_plan(discover_jobs()[name](spark, data_dir(0.1)))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Expand", plan)
