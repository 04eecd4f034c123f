"""Approximate features for large groups where exact distinct counts or sorts are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnwell.definitions import Aggregate, Entity, Feature
from tarnwell.functions.times import (
    DEFAULT_WINDOWS,
    Calendar,
    Windows,
    in_range,
    parse_windows,
)
from tarnwell.jobs.bank import AS_OF, MERCHANT, PAYMENTS, load_dataset
from tarnwell.operators.sketches import (
    approx_distinct,
    approx_quantiles,
    daily_sketches,
    rolling_distinct,
)
from tarnwell.operators.windows import snapshot_features
from tarnwell.sources.lake import Lake
from tarnwell.sources.partitions import by_month
from tarnwell.sources.schema import TableSchema

MERCHANT_REACH_FEATURES = [
    PAYMENTS,
    Feature(
        "payers_{time_window}",
        "Distinct payers, estimated",
        approx_distinct("account_id"),
    ),
    Feature(
        "amounts_{time_window}",
        "Distinct amounts, estimated",
        approx_distinct("amount"),
    ),
]
_MEDIAN, _HIGH = approx_quantiles("amount", [0.5, 0.95])
MERCHANT_AMOUNT_FEATURES = [
    Feature(
        "amount_count_{time_window}",
        "Payments with an amount",
        Aggregate("count", "amount"),
    ),
    Feature("p50_amount_{time_window}", "Median payment, estimated", _MEDIAN),
    Feature(
        "p95_amount_{time_window}", "95th percentile of payments, estimated", _HIGH
    ),
]

CHANNEL = Entity("channel", "channel", "string")
CHANNEL_SKETCHES_SCHEMA = TableSchema(
    "channel string, day date, sketch binary",
    key=["channel", "day"],
    partition_by=[by_month("day")],
)


def approx_distinct_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = AS_OF,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Estimate distinct payers and amounts per merchant and window.

    Large merchants have too many payers to count exactly in every window. Counts are exact up to 16,384
    values and have a standard error of 0.8% above that. Also returns the longest window's payment count.
    """
    payments = load_dataset(spark, data_dir, "card_payments")
    merchant_features = snapshot_features(
        payments, MERCHANT, "event_time", as_of, MERCHANT_REACH_FEATURES, windows
    )
    shorter_windows = sorted(parse_windows(windows))[:-1]
    return merchant_features.drop(*map(PAYMENTS.name, shorter_windows))


def approx_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = AS_OF,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Estimate the median and 95th percentile payment amount per merchant and window.

    Each estimate is an observed amount with a rank error of up to about 0.1%, or null if the window has
    no amounts. The accompanying counts are exact.
    """
    payments = load_dataset(spark, data_dir, "card_payments")
    return snapshot_features(
        payments, MERCHANT, "event_time", as_of, MERCHANT_AMOUNT_FEATURES, windows
    )


def approx_rolling_active_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    first: str = "2021-12-01",
    last: str = AS_OF,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Upsert daily account sketches per channel and use them to estimate rolling active accounts.

    Distinct counts are not additive across days, but sketches can be merged, so other dates and windows
    do not require rescanning the payments. Returns one row per channel and date.
    """
    calendar = Calendar.between(first, last)
    lookback_start = calendar.first - max(parse_windows(windows)).length
    payments = load_dataset(spark, data_dir, "card_payments")
    payments_in_range = payments.filter(
        in_range(col("event_time"), lookback_start, calendar.last)
    )
    table = (lake or Lake.sandbox(spark)).table(
        "silver.channel_sketches", CHANNEL_SKETCHES_SCHEMA
    )
    table.upsert(daily_sketches(payments_in_range, CHANNEL, "event_time", "account_id"))
    return rolling_distinct(
        table.read(), CHANNEL, calendar, "active_accounts_{time_window}", windows
    )
