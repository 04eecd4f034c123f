"""Feature builds that combine as-of modes or derive as-of times from the target store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from tarnwell.definitions import Aggregate, Entity, Feature
from tarnwell.functions.times import Calendar
from tarnwell.functions.values import finite_or_null
from tarnwell.jobs.bank import (
    ACCOUNT,
    AS_OF,
    TARGET_SHIFT,
    TARGETS_FROM,
    TARGETS_TO,
    load_dataset,
)
from tarnwell.plans.as_of import Backfill, BeforeTargets, Snapshot
from tarnwell.plans.build import FeatureGroup, Run, build_features
from tarnwell.sources.lake import Lake
from tarnwell.store.features import FeatureStore
from tarnwell.store.targets import TargetStore

MONEY_FEATURES = [
    Feature(
        "spend_{time_window}",
        "Money spent in {time_window}",
        Aggregate("sum", "money"),
        0,
    ),
    Feature(
        "max_amount_{time_window}",
        "Largest payment in {time_window}",
        Aggregate("max", "money"),
    ),
    Feature(
        "stddev_amount_{time_window}",
        "Payments' spread in {time_window}",
        Aggregate("stddev", "money"),
    ),
    Feature(
        "merchants_{time_window}",
        "Shops in {time_window}",
        Aggregate("count_distinct", "merchant_id"),
    ),
]
PEAK_DAY = Feature(
    "peak_day_spend_{time_window}", "Most cents spent on one day in {time_window}"
)
REPEAT_MERCHANTS = Feature(
    "repeat_merchants_{time_window}", "Shops revisited in {time_window}", fill=0
)

SUPPLIER = Entity("supplier", "supplier_id", time_column="as_of_date", time_type="date")
SUPPLIER_FEATURES = [
    Feature(
        "lines_{time_window}",
        "Order lines shipped in {time_window}",
        Aggregate("count"),
        0,
    ),
    Feature(
        "quantity_{time_window}",
        "Units shipped in {time_window}",
        Aggregate("sum", "quantity"),
        0,
    ),
]


def target_store_build(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    target_ids: Sequence[str] = ("fraud_report", "payment_declined"),
    date_from: str = TARGETS_FROM,
    date_to: str = TARGETS_TO,
    shift: str = TARGET_SHIFT,
) -> DataFrame:
    """Derive a label, load it into the target store and build monetary features for the given targets.

    In addition to the bank's label events, each account and timestamp with a declined payment becomes a
    ``payment_declined`` event. Monetary amounts use exact decimals. Returns the feature table, with one
    row per account and shifted as-of time, including accounts without payments.
    """
    lake = lake or Lake.sandbox(spark)
    payments = load_dataset(spark, data_dir, "card_payments")
    decline_events = payments.filter("status = 'declined'").selectExpr(
        "account_id", "event_time AS timestamp", "'payment_declined' AS target_id"
    )
    target_store = TargetStore(lake, ACCOUNT)
    target_store.set_up(if_not_exists=True)
    target_store.events.append_missing(
        load_dataset(spark, data_dir, "account_targets").union(decline_events.dropna())
    )

    decimal_payments = payments.withColumn(
        "money", expr("CAST(amount * 0.01BD AS decimal(12, 2))")
    )
    store = FeatureStore(lake, ACCOUNT, grain="year")
    as_of = BeforeTargets(
        target_store.events.read(), date_from, date_to, shift, target_ids
    )
    build_features(
        store,
        {
            "money": [
                FeatureGroup.windowed(decimal_payments, "event_time", MONEY_FEATURES)
            ]
        },
        as_of,
    )
    return store.read()


def handwritten_group_build(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    as_of: str = AS_OF,
    backfill_from: str = "2021-12-18",
) -> DataFrame:
    """Build the same custom feature group in snapshot, backfill and target modes.

    The features need two levels of aggregation, which a single ``Aggregate`` cannot express. Each mode
    writes to a separate feature store. Returns the union of all three with a ``mode`` column.
    """
    lake = lake or Lake.sandbox(spark)
    targets = load_dataset(spark, data_dir, "account_targets")
    payments = load_dataset(spark, data_dir, "card_payments")
    features = [PEAK_DAY, REPEAT_MERCHANTS]
    group = FeatureGroup.handwritten(
        payments, "event_time", features, _compute_shopping_features, by_entity=True
    )
    modes = {
        "snapshot": (Snapshot(as_of), "day"),
        "backfill": (Backfill(Calendar.between(backfill_from, as_of)), "month"),
        "target": (
            BeforeTargets(targets, TARGETS_FROM, TARGETS_TO, TARGET_SHIFT),
            "year",
        ),
    }
    results = []
    for mode, (as_of_spec, grain) in modes.items():
        mode_lake = replace(
            lake, root=f"{lake.root}/{mode}", namespace=f"{lake.namespace}{mode}"
        )
        store = FeatureStore(mode_lake, ACCOUNT, grain)
        build_features(store, {"habits": [group]}, as_of_spec)
        results.append(store.read().select(lit(mode).alias("mode"), "*"))
    return reduce(DataFrame.union, results)


def date_keyed_entity_build(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    as_of: str = "2001-01-01",
) -> DataFrame:
    """Store targets and features for suppliers, an entity with a custom date-typed time column.

    Each date on which a supplier shipped a line item that was later returned is a ``returned`` event.
    A target build and a snapshot build write to the same feature table, which is returned.
    """
    lake = lake or Lake.sandbox(spark)
    line_items = load_dataset(spark, data_dir, "lineitem").select(
        col("l_suppkey").alias("supplier_id"),
        col("l_shipdate").cast("date").alias("shipped_on"),
        finite_or_null(col("l_quantity")).alias("quantity"),
        "l_returnflag",
    )
    return_events = line_items.filter("l_returnflag = 'R'").selectExpr(
        "supplier_id", "shipped_on AS as_of_date", "'returned' AS target_id"
    )
    target_store = TargetStore(lake, SUPPLIER)
    target_store.set_up(if_not_exists=True)
    target_store.events.append_missing(return_events.dropna())

    store = FeatureStore(lake, SUPPLIER, grain="year")
    stages = {
        "shipments": [
            FeatureGroup.windowed(line_items, "shipped_on", SUPPLIER_FEATURES)
        ]
    }
    before_returns = BeforeTargets(
        target_store.events.read(), TARGETS_FROM, TARGETS_TO, TARGET_SHIFT
    )
    for as_of_spec in (before_returns, Snapshot(as_of)):
        build_features(store, stages, as_of_spec)
    return store.read()


def _compute_shopping_features(payments: DataFrame, run: Run) -> DataFrame:
    """Compute peak daily spend and the number of merchants paid on multiple days, per key and window."""
    day = col("event_time").cast("date")
    key = run.entity.key
    daily_sums = (
        F.sum(when(col(window.flag), col("amount"))).alias(window.label)
        for window in run.windows
    )
    peaks = (F.max(window.label).alias(PEAK_DAY.name(window)) for window in run.windows)
    peak_spend = payments.groupBy(*key, day).agg(*daily_sums).groupBy(*key).agg(*peaks)

    days = {
        window: when(col(window.flag) & col("merchant_id").isNotNull(), day)
        for window in run.windows
    }
    repeat_flags = (
        (F.min(days[window]) < F.max(days[window])).alias(window.label)
        for window in run.windows
    )
    repeat_counts = (
        count_if(window.label).alias(REPEAT_MERCHANTS.name(window))
        for window in run.windows
    )
    repeat_merchants = (
        payments.groupBy(*key, "merchant_id")
        .agg(*repeat_flags)
        .groupBy(*key)
        .agg(*repeat_counts)
    )
    return peak_spend.join(repeat_merchants, key)
