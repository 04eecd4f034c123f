"""Snapshot feature builds at a single as-of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwell.definitions import Aggregate, Entity, Feature
from tarnwell.exports.metadata import export_catalog
from tarnwell.functions.times import DEFAULT_WINDOWS, Windows, parse_window
from tarnwell.jobs.bank import (
    ACCOUNT,
    AS_OF,
    CATALOG_LAYOUT,
    MERCHANT,
    PAYMENTS,
    SPEND,
    VISITOR,
    VISITS,
    load_dataset,
)
from tarnwell.operators.skew import find_hot_keys, salted_join
from tarnwell.operators.windows import with_windows
from tarnwell.plans.as_of import Snapshot
from tarnwell.plans.build import FeatureGroup, Run, build_features
from tarnwell.sources.lake import Lake
from tarnwell.store.features import FeatureStore

SPEND_RATIOS = [
    Feature(
        "spend_change",
        "Daily spend over 14 days relative to 90 days",
        category="trends",
    ),
    Feature("spend_per_visit", "Spend per web visit over 30 days", category="trends"),
]
BROWSING_FEATURES = [
    VISITS,
    Feature(
        "pages_{time_window}",
        "Distinct pages over the past {time_window}",
        Aggregate("count_distinct", "url"),
        fill=0,
        category="browsing",
    ),
    Feature(
        "loan_visits_{time_window}",
        "Visits about loans over the past {time_window}",
        Aggregate("count", where="array_contains(tags, 'loans')"),
        fill=0,
        category="browsing",
    ),
    Feature(
        "phone_visits_{time_window}",
        "Visits from a phone over the past {time_window}",
        Aggregate("count", where="device.kind = 'phone'"),
        fill=0,
        category="browsing",
    ),
]
DECLINE_RATE = Feature(
    "decline_rate_{time_window}",
    "Share of payments declined over the past {time_window}",
    Aggregate("avg", "if(status = 'declined', 1, 0)"),
    category="settlement",
)
PAYERS = Feature(
    "payers_{time_window}",
    "Distinct payers over the past {time_window}",
    Aggregate("count_distinct", "account_id"),
    fill=0,
    category="totals",
)
EXPOSURE_FEATURES = [
    Feature(
        "merchants_{time_window}",
        "Distinct merchants paid over the past {time_window}",
        Aggregate("count"),
        category="exposure",
    ),
    Feature(
        "avg_decline_rate_{time_window}",
        "Mean decline rate of the merchants paid over the past {time_window}",
        Aggregate("avg", "decline_rate"),
        category="exposure",
    ),
    Feature(
        "min_payers_{time_window}",
        "Payers of the smallest merchant paid over the past {time_window}",
        Aggregate("min", "payers"),
        category="exposure",
    ),
]


def snapshot_feature_job(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    entity: Entity = ACCOUNT,
    time_column: str = "event_time",
    as_of: str = AS_OF,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Store and register payment count and spend for each trailing window.

    This is the standard feature job. All rows are counted, including duplicates and declines; null
    amounts contribute to the count but not to spend. Returns the feature table, with one row per entity
    that has a payment in the longest window.
    """
    store = FeatureStore(lake or Lake.sandbox(spark), entity)
    payments = load_dataset(spark, data_dir, "card_payments")
    group = FeatureGroup.windowed(payments, time_column, [PAYMENTS, SPEND])
    build_features(store, {"payments": [group]}, Snapshot(as_of), windows)
    return store.read()


def staged_build(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None, as_of: str = AS_OF
) -> DataFrame:
    """Build spend and visit features, derive ratios from the stored values and export the catalog.

    The first stage has one row per account found in either source, filling missing values with 0.
    A ratio is null when its denominator is 0. Returns the feature table.
    """

    def compute_ratios(run: Run) -> DataFrame:
        return run.stored().selectExpr(
            *run.entity.key,
            "try_divide(spend_14d / 14, spend_90d / 90) AS spend_change",
            "try_divide(spend_30d, visits_30d) AS spend_per_visit",
        )

    stages = {
        "activity": [
            FeatureGroup.windowed(
                load_dataset(spark, data_dir, "card_payments"), "event_time", [SPEND]
            ),
            FeatureGroup.windowed(
                load_dataset(spark, data_dir, "web_visits"), "event_time", [VISITS]
            ),
        ],
        "ratios": [FeatureGroup(SPEND_RATIOS, compute_ratios)],
    }
    store = FeatureStore(lake or Lake.sandbox(spark), ACCOUNT)
    build_features(store, stages, Snapshot(as_of))
    export_catalog(store.lake, store.catalog.read(), CATALOG_LAYOUT)
    return store.read()


def visitor_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    as_of: str = AS_OF,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Build the visitor feature store from deduplicated, nested web events.

    Visitors are a separate entity with case-sensitive string IDs; the empty string is a valid ID.
    Returns counts of visits, distinct pages, loan-related visits and phone visits per window.
    """
    visits = load_dataset(spark, data_dir, "web_visits")
    deduped_visits = visits.select(
        "visit_id", "visitor_id", "event_time", "url", "device", "tags"
    ).distinct()
    store = FeatureStore(lake or Lake.sandbox(spark), VISITOR)
    group = FeatureGroup.windowed(deduped_visits, "event_time", BROWSING_FEATURES)
    build_features(store, {"browsing": [group]}, Snapshot(as_of), windows)
    return store.read()


def merchant_exposure_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    as_of: str = AS_OF,
    window: str = "90d",
) -> DataFrame:
    """Store merchant features, then aggregate them over the merchants each account has paid.

    Decline rate and payer count are proxies for merchant risk. Returns one row per account with its
    merchant count and those merchants' mean decline rate and minimum payer count. Merchants are
    weighted equally, regardless of payment frequency.
    """
    lake = lake or Lake.sandbox(spark)
    time_window = parse_window(window)
    payments = load_dataset(spark, data_dir, "card_payments")
    merchant_store = FeatureStore(lake, MERCHANT)
    group = FeatureGroup.windowed(payments, "event_time", [DECLINE_RATE, PAYERS])
    build_features(
        merchant_store, {"merchants": [group]}, Snapshot(as_of), [time_window]
    )

    merchant_features = merchant_store.at(as_of).selectExpr(
        "merchant_id",
        f"{DECLINE_RATE.name(time_window)} AS decline_rate",
        f"{PAYERS.name(time_window)} AS payers",
    )
    recent_payments = with_windows(
        payments, ACCOUNT, "event_time", as_of, [time_window]
    )
    account_merchants = recent_payments.groupBy("account_id", "merchant_id").agg(
        F.max("event_time").alias("last_paid")
    )
    exposures = salted_join(
        account_merchants,
        merchant_features,
        find_hot_keys("merchant_id", recent_payments),
    )
    account_store = FeatureStore(lake, ACCOUNT)
    group = FeatureGroup.windowed(exposures, "last_paid", EXPOSURE_FEATURES)
    build_features(account_store, {"exposure": [group]}, Snapshot(as_of), [time_window])
    return account_store.read()
