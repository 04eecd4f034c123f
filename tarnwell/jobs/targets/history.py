"""Compute point-in-time features from raw history, as of shortly before each label event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnwell.definitions import Aggregate, Feature
from tarnwell.functions.times import (
    DEFAULT_WINDOWS,
    Windows,
    parse_window,
    shift_instant,
    time_literal,
)
from tarnwell.jobs.bank import (
    ACCOUNT,
    DECLINED,
    PAYMENTS,
    SPEND,
    TARGET_SHIFT,
    TARGETS_FROM,
    TARGETS_TO,
    VISITS,
    load_dataset,
    build_payment_stages,
)
from tarnwell.operators import point_in_time
from tarnwell.operators.skew import find_hot_keys
from tarnwell.operators.timeline import as_of_join
from tarnwell.plans.as_of import BeforeTargets
from tarnwell.plans.build import Checkpoints, FeatureGroup, build_features
from tarnwell.sources.lake import Lake
from tarnwell.store.features import FeatureStore

PROFILE_CHANGES = Feature(
    "changes_{time_window}", "Changes of profile", Aggregate("count")
)


def target_as_of_times(
    spark: SparkSession,
    data_dir: str,
    *,
    target_id: str | None = None,
    date_from: str = TARGETS_FROM,
    date_to: str = TARGETS_TO,
    shift: str = TARGET_SHIFT,
) -> DataFrame:
    """Return the spine of accounts and as-of times for the selected label events.

    Events are filtered to ``[date_from, date_to)`` by event time before the shift is applied. The
    result is deduplicated on account and timestamp.
    """
    targets_df = load_dataset(spark, data_dir, "account_targets")
    return BeforeTargets(targets_df, date_from, date_to, shift, target_id).spine(
        ACCOUNT
    )


def target_feature_job(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    target_id: str | None = None,
    date_from: str = TARGETS_FROM,
    date_to: str = TARGETS_TO,
    shift: str = TARGET_SHIFT,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute and store the standard features before each label event, without data leakage.

    Values match a snapshot taken at the shifted event time. Returns the feature store contents, with
    one row per distinct account and shifted time, including accounts with no payments.
    """
    targets_df = load_dataset(spark, data_dir, "account_targets")
    as_of = BeforeTargets(targets_df, date_from, date_to, shift, target_id)
    store = FeatureStore(lake or Lake.sandbox(spark), ACCOUNT, grain="year")
    build_features(
        store,
        build_payment_stages(load_dataset(spark, data_dir, "card_payments")),
        as_of,
        windows,
    )
    return store.read()


def checkpointed_build(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    target_id: str = "churn",
) -> DataFrame:
    """Build declined-payment and web-visit features for one target, with all three checkpoints enabled.

    Checkpoints truncate the query plan of a large build and limit the work lost on failure, without
    affecting the output. Returns the feature store contents.
    """
    groups = [
        FeatureGroup.windowed(
            load_dataset(spark, data_dir, "card_payments"), "event_time", [DECLINED]
        ),
        FeatureGroup.windowed(
            load_dataset(spark, data_dir, "web_visits"), "event_time", [VISITS]
        ),
    ]
    store = FeatureStore(lake or Lake.sandbox(spark), ACCOUNT, grain="year")
    checkpoints = Checkpoints(
        group_results=True, after_combining=True, before_merge=True
    )
    as_of = _build_target_as_of(spark, data_dir, target_id)
    build_features(store, {"warning_signs": groups}, as_of, checkpoints=checkpoints)
    return store.read()


def point_in_time_join(
    spark: SparkSession,
    data_dir: str,
    *,
    target_id: str | None = None,
    window: str = "90d",
) -> DataFrame:
    """Join each label event's as-of time to the account's payments in the lookback window.

    Use this as the input for custom features in target mode. A payment appears once for each as-of time
    whose window contains it. An as-of time with no matching payments appears once, with nulls.
    """
    as_of = _build_target_as_of(spark, data_dir, target_id)
    payments_df = load_dataset(spark, data_dir, "card_payments")
    history_df = as_of.reachable(payments_df, "event_time", [window]).select(
        "account_id", "payment_id", "event_time", "amount"
    )
    spine_df = as_of.spine(ACCOUNT)
    return point_in_time.point_in_time_join(
        spine_df, history_df, ACCOUNT, "event_time", window
    )


def arrival_aware_features(
    spark: SparkSession,
    data_dir: str,
    *,
    target_id: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute the standard features for each label event from data ingested before its as-of time.

    Late-arriving payments and later corrections are excluded to avoid training-serving skew. Each
    payment is counted once, using the latest version available at the as-of time.
    """
    max_as_of = time_literal(shift_instant(TARGETS_TO, TARGET_SHIFT))
    return point_in_time.bitemporal_features(
        _build_target_as_of(spark, data_dir, target_id).spine(ACCOUNT),
        load_dataset(spark, data_dir, "card_payments").filter(
            col("arrived_at") < max_as_of
        ),
        ACCOUNT,
        "event_time",
        [PAYMENTS, SPEND],
        windows,
        record_key="payment_id",
        arrival_column="arrived_at",
    )


def profile_at_target_time(
    spark: SparkSession,
    data_dir: str,
    *,
    target_id: str | None = None,
    window: str = "90d",
) -> DataFrame:
    """Look up each account's segment and consent before each label event in the change feed.

    Using the current profile would leak future data into training. Profile values all come from the
    latest change strictly before the as-of time. Also returns the number of changes in the window.
    """
    as_of = _build_target_as_of(spark, data_dir, target_id)
    change_feed_df = load_dataset(spark, data_dir, "account_updates")
    hot_keys = find_hot_keys("account_id", change_feed_df, as_of.targets)
    profile_columns = {name: name for name in ("changed_at", "segment", "consent")}
    updates_df = change_feed_df.select(
        "update_id", "account_id", *profile_columns
    ).distinct()
    change_counts_df = point_in_time.spine_features(
        as_of.spine(ACCOUNT),
        updates_df,
        ACCOUNT,
        "changed_at",
        [PROFILE_CHANGES],
        [window],
        hot_keys,
    )
    return as_of_join(
        change_counts_df,
        updates_df,
        "account_id",
        col("timestamp"),
        "changed_at",
        profile_columns,
        tie_break=["update_id"],
        inclusive=False,
        hot=hot_keys,
    ).select(*ACCOUNT.key, *profile_columns, PROFILE_CHANGES.name(parse_window(window)))


def _build_target_as_of(
    spark: SparkSession, data_dir: str, target_id: str | None
) -> BeforeTargets:
    targets_df = load_dataset(spark, data_dir, "account_targets")
    return BeforeTargets(targets_df, TARGETS_FROM, TARGETS_TO, TARGET_SHIFT, target_id)
