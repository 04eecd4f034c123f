"""Feature jobs that apply the shared operators to retail customers and app users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from tarnwell.definitions import Aggregate, Entity, Feature, expand_features
from tarnwell.functions.strict_json import json_field, cast_json_value, with_json_object
from tarnwell.functions.times import DEFAULT_WINDOWS, Windows, parse_windows
from tarnwell.functions.values import finite_or_null
from tarnwell.jobs.bank import load_dataset
from tarnwell.operators.fill import fill_features
from tarnwell.operators.windows import snapshot_features

CUSTOMER = Entity("customer", "o_custkey")
ORDER = Entity("order", "l_orderkey")
ORDER_FEATURES = [
    Feature("orders_{time_window}", "Orders placed", Aggregate("count"), fill=0),
    Feature(
        "spend_{time_window}",
        "Value of orders placed",
        Aggregate("sum", "price"),
        fill=0,
    ),
]
LINES_SHIPPED = Feature(
    "shipped_lines_{time_window}", "Lines shipped", Aggregate("count"), fill=0
)

USER = Entity("user", "user_id")
USER_FEATURES = [
    Feature("events_{time_window}", "Events", Aggregate("count")),
    Feature(
        "purchase_value_{time_window}",
        "Value of purchases",
        Aggregate("sum", "value", where="event_type = 'purchase'"),
        fill=0,
    ),
    Feature(
        "max_k_{time_window}", "Greatest integer property k", Aggregate("max", "k")
    ),
]


def customer_order_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = "2001-01-01",
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Aggregate orders by order date and line items by ship date, per customer and window.

    Line items are attributed to their order's customer regardless of the order date; those without a
    matching order are dropped. Returns customers with an order or line item in the longest window.
    """
    time_windows = parse_windows(windows)
    orders = load_dataset(spark, data_dir, "orders").withColumn(
        "price", finite_or_null(col("o_totalprice"))
    )
    order_features = snapshot_features(
        orders, CUSTOMER, "o_orderdate", as_of, ORDER_FEATURES, time_windows
    )
    # Pre-aggregate line items so each order contributes one row to the join, regardless of its size.
    line_items = load_dataset(spark, data_dir, "lineitem")
    shipment_features = (
        snapshot_features(
            line_items, ORDER, "l_shipdate", as_of, [LINES_SHIPPED], time_windows
        )
        .join(
            orders.filter("o_custkey IS NOT NULL"),
            col("l_orderkey") == col("o_orderkey"),
        )
        .select(*CUSTOMER.key, *map(LINES_SHIPPED.name, time_windows))
    )
    feature_columns = expand_features([*ORDER_FEATURES, LINES_SHIPPED], time_windows)
    totals = (
        order_features.unionByName(shipment_features, allowMissingColumns=True)
        .groupBy(*CUSTOMER.key)
        .agg(*(F.sum(column.name).alias(column.name) for column in feature_columns))
    )
    return fill_features(totals, CUSTOMER, feature_columns)


def user_event_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = "2024-01-29",
    windows: Windows = ("1d", "7d", "14d"),
) -> DataFrame:
    """Compute event count, purchase value and the maximum of JSON property ``k`` per user and window.

    Non-finite values are excluded from purchase totals. ``k`` is used only when ``props`` is a JSON
    object and ``k`` is an unquoted 64-bit integer.
    """
    events = (
        with_json_object(
            load_dataset(spark, data_dir, "events"), col("props"), "properties", ["k"]
        )
        .withColumn("k", json_field(col("properties"), "k"))
        .withColumns(
            {
                "k": cast_json_value(col("k"), LongType()),
                "value": finite_or_null(col("value")),
            }
        )
    )
    return snapshot_features(events, USER, "ts", as_of, USER_FEATURES, windows)
