"""Aggregates of card payments over trailing windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnwell.definitions import Aggregate, Feature
from tarnwell.functions.times import DEFAULT_WINDOWS, Instant, Windows, shift_instant
from tarnwell.functions.values import normalize_text
from tarnwell.jobs.bank import ACCOUNT, AS_OF, DECLINED, PAYMENTS, SPEND, load_dataset
from tarnwell.operators.activity import most_frequent
from tarnwell.operators.point_in_time import per_event_features
from tarnwell.operators.ranks import window_quantiles
from tarnwell.operators.windows import snapshot_features, with_windows

PAYMENT_STATS_FEATURES = [
    Feature("avg_amount_{time_window}", "Mean payment", Aggregate("avg", "amount")),
    Feature("min_amount_{time_window}", "Smallest payment", Aggregate("min", "amount")),
    Feature("max_amount_{time_window}", "Largest payment", Aggregate("max", "amount")),
    Feature(
        "stddev_amount_{time_window}",
        "Spread of payments",
        Aggregate("stddev", "amount"),
    ),
    Feature(
        "merchants_{time_window}",
        "Merchants paid",
        Aggregate("count_distinct", "merchant_id"),
    ),
    DECLINED,
]
TOP_CATEGORY = Feature(
    "top_category_{time_window}", "Most frequent category", fill="none"
)
TOP_SHARE = Feature(
    "top_share_{time_window}", "Share of payments in the most frequent category"
)
AMOUNT_QUANTILES = {"median_amount_{time_window}": 0.5, "p90_amount_{time_window}": 0.9}


def windowed_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = AS_OF,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute amount mean, min, max and stddev, distinct merchants and declines per account and window.

    Null amounts are ignored and refunds are treated as negative amounts. For an empty window, counts
    are 0 and the other aggregates are null.
    """
    payments = load_dataset(spark, data_dir, "card_payments")
    return snapshot_features(
        payments, ACCOUNT, "event_time", as_of, PAYMENT_STATS_FEATURES, windows
    )


def shifted_window_membership(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: str = AS_OF,
    shift: str = "-1d",
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Flag the windows that contain each recent payment, as input for custom features.

    The as-of time is the run date offset by ``shift``. Returns every payment row in the longest window
    that has a non-null account ID, with an ``in_<window>`` flag for each window.
    """
    payments = _load_payments_with_window_flags(
        spark, data_dir, shift_instant(run_date, shift), windows
    )
    flag_columns = payments.colRegex("`in_[0-9]+d`")
    return payments.select(
        "payment_id", *ACCOUNT.key, "event_time", "amount", flag_columns
    )


def favourite_category_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = AS_OF,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute each account's most frequent spending category and its share of payments per window.

    Categories are trimmed and case-normalized, and blank ones are ignored. Ties are broken by ascending
    category name. A window with no categories is filled with ``none``.
    """
    payments = _load_payments_with_window_flags(spark, data_dir, as_of, windows)
    return most_frequent(
        payments,
        ACCOUNT,
        normalize_text(col("category")),
        TOP_CATEGORY,
        TOP_SHARE,
        windows,
    )


def median_amount_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = AS_OF,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute the exact median and 90th percentile payment amount per account and window.

    Unlike the mean, these are robust to outliers. Quantiles use linear interpolation and are null for
    windows with no amounts.
    """
    payments = _load_payments_with_window_flags(spark, data_dir, as_of, windows)
    return window_quantiles(payments, ACCOUNT, "amount", AMOUNT_QUANTILES, windows)


def per_payment_features(
    spark: SparkSession, data_dir: str, *, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute point-in-time payment count and spend just before each payment, for fraud scoring.

    Returns one row per account and payment timestamp. Payments at that timestamp are excluded, so all
    features in an account's first row are 0.
    """
    payments = load_dataset(spark, data_dir, "card_payments")
    return per_event_features(
        payments, ACCOUNT, "event_time", [PAYMENTS, SPEND], windows
    )


def _load_payments_with_window_flags(
    spark: SparkSession, data_dir: str, as_of: Instant, windows: Windows
) -> DataFrame:
    payments = load_dataset(spark, data_dir, "card_payments")
    return with_windows(payments, ACCOUNT, "event_time", as_of, windows)
