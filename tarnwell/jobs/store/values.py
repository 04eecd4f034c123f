"""Jobs that join, merge, fill and serve feature values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnwell.definitions import Aggregate, Feature, expand_features
from tarnwell.functions.times import parse_instant, parse_windows, time_literal
from tarnwell.jobs.bank import (
    ACCOUNT,
    AS_OF,
    SPEND,
    VISITS,
    get_or_seed_store,
    load_dataset,
)
from tarnwell.operators.combine import merge_feature_groups
from tarnwell.operators.fill import fill_features
from tarnwell.operators.latest import latest_valid_values
from tarnwell.operators.windows import snapshot_features
from tarnwell.plans.as_of import Snapshot
from tarnwell.sources.lake import Lake
from tarnwell.store.catalog import fill_from_catalog

MAX_AMOUNT = Feature(
    "max_amount_{time_window}", "Largest payment", Aggregate("max", "amount")
)
SEGMENT = Feature("segment", "Customer segment", fill="unknown", category="profile")


def feature_group_join(
    spark: SparkSession, data_dir: str, *, as_of: str = AS_OF, window: str = "30d"
) -> DataFrame:
    """Join payment features, profiles and two monthly visit snapshots into one row per key.

    The groups cover different accounts and timestamps, and every key is kept, as in a full outer join.
    Nulls are then filled with each feature's default; ``MAX_AMOUNT`` has none and stays null.
    """
    windows = parse_windows([window])
    previous_as_of = (parse_instant(as_of) - timedelta(days=1)).replace(day=1)
    payments = load_dataset(spark, data_dir, "card_payments")
    visits = load_dataset(spark, data_dir, "web_visits")
    previous_visits, current_visits = (
        snapshot_features(
            visits, ACCOUNT, "event_time", snapshot_time, [VISITS], windows
        )
        for snapshot_time in (previous_as_of, as_of)
    )
    profiles = load_dataset(spark, data_dir, "accounts").select("account_id", "segment")
    groups = [
        snapshot_features(
            payments, ACCOUNT, "event_time", as_of, [SPEND, MAX_AMOUNT], windows
        ),
        previous_visits.union(current_visits),
        Snapshot(as_of).stamp(profiles, ACCOUNT),
    ]
    columns = expand_features([SPEND, MAX_AMOUNT, VISITS, SEGMENT], windows)
    return fill_features(merge_feature_groups(groups, ACCOUNT), ACCOUNT, columns)


def feature_merge(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None, as_of: str = AS_OF
) -> DataFrame:
    """Upsert current segments and a new birth-year feature into the store, preserving other values.

    Incoming values, including nulls, overwrite those at the as-of time, and new accounts are inserted.
    Values that were never computed are null. Returns the merged features and two unchanged ones.
    """
    store = get_or_seed_store(lake or Lake.sandbox(spark), data_dir)
    profiles = load_dataset(spark, data_dir, "accounts").select(
        "account_id", "segment", "birth_year"
    )
    store.merge(Snapshot(as_of).stamp(profiles, ACCOUNT), times=[as_of])
    return store.read().select(
        *ACCOUNT.key, "segment", "birth_year", "risk_score", "login_count_30d"
    )


def feature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store and fill each feature's nulls with its catalog default.

    Nulls remain if the feature has no catalog entry, no default, or a default that does not match the
    column type. NaN, zero and empty strings are never replaced.
    """
    history = load_dataset(spark, data_dir, "stored_features")
    return fill_from_catalog(
        history, load_dataset(spark, data_dir, "feature_catalog"), ACCOUNT
    )


def latest_known_values(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = AS_OF,
    features: Sequence[str] = (
        "balance_avg_30d",
        "credit_use",
        "risk_score",
        "segment",
    ),
) -> DataFrame:
    """Return the latest non-missing value and its timestamp for each account and feature.

    Use this when a stale value is preferable to a missing one in the latest row. Null and NaN count as
    missing; zero and empty strings do not.
    """
    history = load_dataset(spark, data_dir, "stored_features")
    history_as_of = history.filter(col("timestamp") <= time_literal(as_of))
    return latest_valid_values(history_as_of, *ACCOUNT.key, features)
