"""Sequence, rank and graph features that cannot be expressed as windowed aggregates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, datediff, expr, lit, when

from tarnwell.definitions import Aggregate, Feature
from tarnwell.functions.times import (
    DEFAULT_WINDOWS,
    Windows,
    in_range,
    parse_instant,
    parse_window,
    parse_windows,
    time_literal,
)
from tarnwell.functions.values import normalize_text
from tarnwell.jobs.bank import (
    ACCOUNT,
    AS_OF,
    SESSION_GAP_MINUTES,
    SPEND,
    VISITOR,
    current_payments,
    load_dataset,
)
from tarnwell.operators.activity import activity_stats
from tarnwell.operators.components import connected_components
from tarnwell.operators.latest import latest_sequences
from tarnwell.operators.ranks import with_percentile_rank
from tarnwell.operators.sessions import sessionize
from tarnwell.operators.skew import find_hot_keys, salted_join
from tarnwell.operators.windows import snapshot_features, with_as_of
from tarnwell.sources.scratch import materialize

SESSION_FEATURES = [
    Feature("sessions_{time_window}", "Sessions begun", Aggregate("count"), fill=0),
    Feature(
        "avg_session_visits_{time_window}",
        "Visits per session",
        Aggregate("avg", "events"),
    ),
]


def recency_features(
    spark: SparkSession, data_dir: str, *, as_of: str = AS_OF
) -> DataFrame:
    """Compute each account's last payment time, active days, longest inactivity gap and tenure.

    Uses the full history to capture dormancy that a 90-day window would miss. Gaps are measured between
    payment dates. Accounts without payments have 0 active days and nulls for the other activity metrics.
    """
    prior_payments = with_as_of(
        load_dataset(spark, data_dir, "card_payments"), ACCOUNT, "event_time", as_of
    )
    activity = activity_stats(prior_payments, "account_id", "event_time")
    as_of_date = time_literal(as_of).cast("date")
    accounts = load_dataset(spark, data_dir, "accounts")
    return accounts.join(activity, "account_id", "left").select(
        "account_id",
        time_literal(as_of).alias("timestamp"),
        col("last_event_at").alias("last_payment_at"),
        datediff(as_of_date, col("last_event_at").cast("date")).alias(
            "days_since_payment"
        ),
        coalesce("active_days", lit(0)).alias("active_days"),
        "longest_gap_days",
        when(col("opened_on") <= as_of_date, datediff(as_of_date, "opened_on")).alias(
            "tenure_days"
        ),
    )


def recent_sequence_features(
    spark: SparkSession, data_dir: str, *, as_of: str = AS_OF, length: int = 10
) -> DataFrame:
    """Collect the amounts and categories of each account's latest payments, newest first.

    The arrays feed sequence models, so nulls are preserved to keep them aligned. Payments are
    deduplicated to their latest version, and event time ties are broken by descending payment ID.
    """
    payments = current_payments(load_dataset(spark, data_dir, "card_payments"))
    prior_payments = with_as_of(payments, ACCOUNT, "event_time", as_of)
    sequence_columns = {"last_amounts": "amount", "last_categories": "category"}
    return latest_sequences(
        prior_payments,
        ACCOUNT.key,
        ["event_time", "payment_id"],
        length,
        sequence_columns,
    )


def peer_rank_features(
    spark: SparkSession, data_dir: str, *, as_of: str = AS_OF, window: str = "90d"
) -> DataFrame:
    """Compute each account's percentile rank by spend, overall and within its segment.

    A rank is the exact fraction of accounts with lower spend, so it is equal for ties and always below 1.
    Ranks stay comparable over time even when amounts drift. Accounts without payments have a spend of 0,
    and those without a segment are grouped under ``unknown``.
    """
    payments = load_dataset(spark, data_dir, "card_payments")
    account_spend = snapshot_features(
        payments, ACCOUNT, "event_time", as_of, [SPEND], [window]
    )
    spend_column = SPEND.name(parse_window(window))
    accounts = load_dataset(spark, data_dir, "accounts").join(
        account_spend, "account_id", "left"
    )
    accounts = accounts.select(
        "account_id",
        time_literal(as_of).alias("timestamp"),
        coalesce(normalize_text(col("segment")), lit("unknown")).alias("peer_group"),
        coalesce(spend_column, lit(0)).alias(spend_column),
    )
    rank_partitions = {"overall_rank": ["timestamp"], "peer_rank": ["peer_group"]}
    return with_percentile_rank(
        materialize(accounts, "account-spend"), spend_column, rank_partitions
    )


def session_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = AS_OF,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute session count and average visits per session for each visitor and window.

    A session ends after more than 30 minutes of inactivity and is assigned to the windows that contain
    its first visit. Redelivered visits are deduplicated.
    """
    # Look back one extra session gap to tell whether the first visit in the longest window starts a session.
    lookback = max(parse_windows(windows)).length + timedelta(
        minutes=SESSION_GAP_MINUTES
    )
    visits = (
        load_dataset(spark, data_dir, "web_visits")
        .filter(in_range(col("event_time"), parse_instant(as_of) - lookback, as_of))
        .select("visit_id", "visitor_id", "event_time")
        .distinct()
    )
    sessions = sessionize(visits, "visitor_id", "event_time", SESSION_GAP_MINUTES)
    return snapshot_features(
        sessions, VISITOR, "session_start", as_of, SESSION_FEATURES, windows
    )


def linked_account_groups(
    spark: SparkSession, data_dir: str, *, as_of: str = AS_OF, window: str = "90d"
) -> DataFrame:
    """Group accounts that share devices into households and sum each household's visits.

    Groups are the connected components of accounts linked by a shared non-empty visitor ID. Returns
    every account with its group's ID (the minimum account ID), size and distinct recent visit count.
    An unlinked account forms its own group.
    """
    accounts = load_dataset(spark, data_dir, "accounts").select("account_id")
    visits = with_as_of(
        load_dataset(spark, data_dir, "web_visits"), ACCOUNT, "event_time", as_of
    )
    account_devices = (
        visits.filter("visitor_id != ''").select("account_id", "visitor_id").distinct()
    )
    edges = salted_join(account_devices, accounts, find_hot_keys("account_id", visits))
    components = connected_components(edges, "account_id", "visitor_id")

    visit_feature = Feature(
        "visits_{time_window}", aggregate=Aggregate("count_distinct", "visit_id")
    )
    visit_column = visit_feature.name(parse_window(window))
    account_visits = snapshot_features(
        visits, ACCOUNT, "event_time", as_of, [visit_feature], [window]
    )
    members = accounts.join(components, "account_id", "left").withColumn(
        "group_id", coalesce("group_id", "account_id")
    )
    group_totals = (
        members.join(account_visits, "account_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            expr(f"nvl(sum({visit_column}), 0) AS group_{visit_column}"),
        )
    )
    hot_keys = find_hot_keys("group_id", components)
    return salted_join(members, group_totals, hot_keys).select(
        "account_id", *group_totals.columns
    )
