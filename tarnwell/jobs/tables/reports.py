"""Reports built from declarative sources, transformations and sinks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tarnwell.functions.times import month_start
from tarnwell.functions.values import normalize_text
from tarnwell.jobs.bank import current_payments, source
from tarnwell.plans.steps import FileDataset, TableDataset, save, transformation
from tarnwell.sources.files import FILE_FORMATS
from tarnwell.sources.lake import Lake


def chained_transformations(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write a report of approved payments by month and customer segment.

    Demonstrates chaining user-defined transformations. Payments are deduplicated to their latest version
    and grouped under ``unknown`` if the account or segment is missing. Returns the saved report.
    """
    lake = lake or Lake.sandbox(spark)
    latest_payments = transformation(source(data_dir, "card_payments"))(
        current_payments
    )

    @transformation(latest_payments)
    def filter_approved(payments: DataFrame) -> DataFrame:
        return payments.filter("status = 'approved' AND event_time IS NOT NULL")

    @transformation(filter_approved, source(data_dir, "accounts"))
    def with_segment(payments: DataFrame, accounts: DataFrame) -> DataFrame:
        # Pre-aggregate to one row per account and month so high-volume accounts do not skew the join.
        monthly_totals = payments.groupBy(
            "account_id", month_start(col("event_time")).alias("month_start")
        ).agg(count("*").alias("payments"), F.sum("amount").alias("spend"))
        segments = accounts.select(
            "account_id", normalize_text(col("segment")).alias("segment")
        )
        return monthly_totals.join(segments, "account_id", "left").fillna(
            {"segment": "unknown"}
        )

    @transformation(with_segment)
    def build_report(monthly_totals: DataFrame) -> DataFrame:
        return monthly_totals.groupBy("month_start", "segment").agg(
            F.sum("payments").alias("payments"),
            count("account_id").alias("account_count"),
            expr("nvl(sum(spend), 0) AS spend"),
        )

    sink = TableDataset("gold.monthly_segment_spend", mode="overwrite")
    build_report.run(lake, sink)
    return sink.load(lake)


def save_to_several_sinks(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Compute each account's daily web activity once and write it to four sinks.

    The sinks are CSV, JSON and Parquet directories and a catalog table, all with the same rows. Returns
    the union of all four as read back, with a ``sink`` column identifying each.
    """
    lake = lake or Lake.sandbox(spark)
    daily_visits = (
        source(data_dir, "web_visits")
        .load(lake)
        .filter("account_id IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("account_id", col("event_time").cast("date").alias("event_date"))
        .agg(count("*").alias("visits"), F.sum("dwell_ms").alias("dwell_ms"))
    )
    base_path = lake.path("extracts", "daily_visits")
    sinks = {
        **{
            name: FileDataset(
                name, f"{base_path}.{name}", daily_visits.schema, "overwrite"
            )
            for name in FILE_FORMATS
        },
        "table": TableDataset("gold.daily_visits", mode="overwrite"),
    }
    save(lake, daily_visits, *sinks.values())
    outputs = (
        sink.load(lake).select(lit(name).alias("sink"), "*")
        for name, sink in sinks.items()
    )
    return reduce(DataFrame.unionByName, outputs)
