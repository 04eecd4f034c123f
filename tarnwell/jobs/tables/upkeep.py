"""Catalog table maintenance: incremental updates, schema validation and retention."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tarnwell.functions.times import time_literal
from tarnwell.jobs.bank import SCHEMAS, load_dataset
from tarnwell.operators.latest import latest_rows
from tarnwell.plans.incremental import MonthlyLoad, PeriodHistory, monthly_batches
from tarnwell.sources.folders import Folder
from tarnwell.sources.lake import Lake
from tarnwell.sources.partitions import infer_bucket_count, by_month
from tarnwell.sources.schema import TableSchema, count_violations
from tarnwell.sources.scratch import checkpoint_root, materialize

logger = logging.getLogger(__name__)

ACCOUNT_TERMS_SCHEMA = TableSchema(
    "account_id bigint, segment string, credit_limit decimal(12, 2), consent boolean",
    key=["account_id"],
)
# Corrections arrive within weeks of the payment, so a batch rewrites only recent monthly partitions.
CURRENT_PAYMENTS_SCHEMA = TableSchema(
    SCHEMAS["card_payments"], key=["payment_id"], partition_by=[by_month("arrived_at")]
)
SETTLED_PAYMENTS_SCHEMA = TableSchema(
    """payment_id bigint NOT NULL, account_id bigint NOT NULL, event_time timestamp_ntz NOT NULL,
    amount decimal(5, 0) NOT NULL, merchant_id bigint, category string, channel string,
    status string, currency string""",
    key=["payment_id"],
)


def table_upsert(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Upsert each account's latest change into the account terms table.

    The latest change by timestamp, then update id, replaces the whole row, including with nulls.
    Reapplying the feed is idempotent. Returns the table.
    """
    table = (lake or Lake.sandbox(spark)).table(
        "silver.account_terms", ACCOUNT_TERMS_SCHEMA
    )
    columns = ACCOUNT_TERMS_SCHEMA.fields.names
    table.write(load_dataset(spark, data_dir, "accounts").select(*columns), "ignore")
    updates = load_dataset(spark, data_dir, "account_updates").filter(
        "account_id IS NOT NULL"
    )
    table.upsert(
        latest_rows(updates, ["account_id"], ["changed_at", "update_id"]).select(
            *columns
        )
    )
    return table.read()


def table_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    keep_from: str = "2021-10-03",
) -> DataFrame:
    """Drop feature history older than the retention cutoff, always keeping each account's latest row.

    The table is overwritten from its own rows and keeps its name and path; a failure leaves the old
    rows readable. Returns the table.
    """
    table = (lake or Lake.sandbox(spark)).table("silver.feature_history")
    table.write(load_dataset(spark, data_dir, "stored_features"), "ignore")
    history = table.read()
    is_recent = col("timestamp") >= time_literal(keep_from)
    latest_keys = history.groupBy("account_id").agg(
        F.max("timestamp").alias("timestamp")
    )
    latest_inactive = history.filter(~is_recent).join(
        latest_keys.filter(~is_recent), latest_keys.columns, "left_semi"
    )
    table.overwrite(history.filter(is_recent).unionByName(latest_inactive))
    return table.read()


def table_conform(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Validate raw payments against the settled payments schema and write them if they conform.

    Validation runs first, and any violation skips the entire write. Returns the violation counts.
    """
    payments = load_dataset(spark, data_dir, "card_payments")
    table = (lake or Lake.sandbox(spark)).table(
        "silver.settled_payments", SETTLED_PAYMENTS_SCHEMA
    )
    report = materialize(
        count_violations(payments, SETTLED_PAYMENTS_SCHEMA), "violations"
    )
    if report.filter("violations > 0").isEmpty():
        table.overwrite(payments)
    else:
        logger.warning("%s was not written, because rows break its schema", table.name)
    return report


def incremental_payment_load(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Upsert monthly batches of payment versions, stopping after one batch and then resuming.

    The resumed load relies only on the checkpoint and starts by reprocessing the last completed month.
    Returns the table, which holds each payment's latest version.
    """
    lake = lake or Lake.sandbox(spark)
    feed = load_dataset(spark, data_dir, "card_payments")

    def create_loader() -> MonthlyLoad:
        table = lake.table("silver.current_payments", CURRENT_PAYMENTS_SCHEMA)
        return MonthlyLoad(
            table, "arrived_at", lake.path("progress", "current_payments")
        )

    next(create_loader().batches(feed), None)
    resumed_loader = create_loader()
    resumed_loader.run(feed)
    resumed_loader.table.create(if_not_exists=True)
    return resumed_loader.table.read()


def account_history_table(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    bucket_rows: int = 100_000,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each account's segment and consent, batched by arrival month.

    A late change may split, merge or shift validity periods, which never overlap or leave gaps. Returns
    the table. A new table gets one hash bucket per ``bucket_rows`` changes in the feed.
    """
    lake = lake or Lake.sandbox(spark)
    feed = load_dataset(spark, data_dir, "account_updates")
    name = "silver.account_history"
    tracked_columns = ["segment", "consent"]
    partition_columns = lake.table(f"{name}_changes").partition_columns()
    num_buckets = (
        infer_bucket_count(partition_columns) or feed.count() // bucket_rows + 1
    )
    history = PeriodHistory(
        lake,
        name,
        "account_id",
        "changed_at",
        "update_id",
        tracked_columns,
        num_buckets,
    )
    for batch in [df for _, df in monthly_batches(feed, "arrived_at")] or [feed]:
        history.apply(batch)
    return history.read()


def read_table_by_environment(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write all accounts to prod and only consenting accounts to dev under the same table identifier.

    Returns each environment's accounts with the resolved table name and path.
    """
    # A plain catalog name maps to only one location, so this sandbox is scoped to the Spark application.
    root = f"{checkpoint_root(spark)}/lake-{spark.sparkContext.applicationId}"
    lake = lake or Lake(spark, root, "dev", "parquet")
    tables = {
        environment: replace(lake, environment=environment).table("silver.accounts")
        for environment in ("prod", "dev")
    }
    accounts = load_dataset(spark, data_dir, "accounts")
    tables["prod"].overwrite(accounts)
    tables["dev"].overwrite(accounts.filter("consent"))

    prefix = Folder(spark, lake.root).qualified_path
    prod_df, dev_df = (
        table.read().select(
            lit(environment).alias("environment"),
            "account_id",
            "segment",
            lit(table.name).alias("table_name"),
            lit(table.location().removeprefix(prefix)).alias("table_path"),
        )
        for environment, table in tables.items()
    )
    return prod_df.union(dev_df)
