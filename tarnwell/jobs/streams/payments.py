"""Streaming jobs that ingest, aggregate and enrich card payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from tarnwell.functions.times import Calendar
from tarnwell.jobs.bank import ACCOUNT, AS_OF, PAYMENTS, SPEND, load_dataset
from tarnwell.jobs.streams.feeds import replay_history
from tarnwell.sources.lake import Lake
from tarnwell.sources.partitions import by_month
from tarnwell.sources.schema import TableSchema
from tarnwell.store.features import FeatureStore
from tarnwell.streaming.aggregates import (
    maintain_daily_totals,
    maintain_window_features,
)
from tarnwell.streaming.batches import StreamRun
from tarnwell.streaming.joins import enrich_with_features, validity_ranges
from tarnwell.streaming.tables import append_deduplicated

PAYMENT_VERSIONS_SCHEMA = TableSchema(
    """payment_id bigint, account_id bigint NOT NULL, event_time timestamp_ntz NOT NULL,
    arrived_at timestamp_ntz, amount int, merchant_id bigint, category string, channel string,
    status string, note string""",
    key=["payment_id", "arrived_at"],
    partition_by=[by_month("arrived_at")],
)
DAILY_TOTALS_SCHEMA = TableSchema(
    "account_id bigint, event_date date, payments bigint, spend bigint",
    key=["account_id", "event_date"],
    partition_by=[by_month("event_date")],
)


def stream_payment_ingest(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None, batches: int = 3
) -> DataFrame:
    """Append each payment version exactly once and quarantine invalid rows.

    A row is invalid if its account or event time is null. Redeliveries are deduplicated with no time
    limit, while corrections are kept as additional versions. Returns the table.
    """
    lake = lake or Lake.sandbox(spark)
    table = lake.table("bronze.payment_versions", PAYMENT_VERSIONS_SCHEMA)

    def start_query(run: StreamRun, payments: DataFrame) -> StreamingQuery:
        return append_deduplicated(
            payments, table, lake.path("quarantine", "payment_versions"), run
        )

    feed = load_dataset(spark, data_dir, "card_payments")
    replay_history(lake, "payment_versions", [feed], start_query, batches)
    return table.read()


def stream_window_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    first: str = "2021-12-04",
    last: str = AS_OF,
    batches: int = 3,
) -> DataFrame:
    """Incrementally update the standard window features at weekly as-of times as payments arrive.

    Late rows are always included, so the returned store matches batch runs at the same as-of times.
    """
    lake = lake or Lake.sandbox(spark)
    store = FeatureStore(lake, ACCOUNT)
    calendar = Calendar.between(first, last, every="7d")

    def start_query(run: StreamRun, payments: DataFrame) -> StreamingQuery:
        return maintain_window_features(
            payments, store, "event_time", calendar, [PAYMENTS, SPEND], run
        )

    feed = load_dataset(spark, data_dir, "card_payments").select(
        "account_id", "event_time", "amount", "arrived_at"
    )
    replay_history(lake, "window_features", [feed], start_query, batches)
    return store.read()


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    lateness: str = "3d",
    batches: int = 3,
) -> DataFrame:
    """Aggregate on-time payments by account and day, and quarantine the rest.

    A payment is accepted if it has an account and arrived between its event time and ``lateness`` after
    it. This bound lets the stream evict state for old days. Returns the daily totals table.
    """
    lake = lake or Lake.sandbox(spark)
    table = lake.table("silver.daily_totals", DAILY_TOTALS_SCHEMA)

    def start_queries(run: StreamRun, payments: DataFrame) -> list[StreamingQuery]:
        return maintain_daily_totals(
            payments,
            table,
            [count("*").alias("payments"), expr("nvl(sum(amount), 0) AS spend")],
            key="account_id",
            time_column="event_time",
            arrival_column="arrived_at",
            lateness=lateness,
            side_path=lake.path("quarantine", "untimely_payments"),
            run=run,
        )

    feed = load_dataset(spark, data_dir, "card_payments")
    replay_history(lake, "daily_totals", [feed], start_queries, batches)
    return table.read()


def stream_feature_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    features: Sequence[str] = ("risk_score", "balance_avg_30d"),
    batches: int = 3,
) -> DataFrame:
    """Enrich each payment with stored features using a point-in-time join on its event time.

    Returns one row per input row, including duplicates. The features are null if the payment has no
    account or event time, or precedes the account's first feature row.
    """
    lake = lake or Lake.sandbox(spark)
    history = load_dataset(spark, data_dir, "stored_features")
    path = lake.path("enriched", "payments")
    column_aliases = {"timestamp": "feature_time", **{name: name for name in features}}
    ranges = validity_ranges(history, ACCOUNT, column_aliases)

    def start_query(run: StreamRun, payments: DataFrame) -> StreamingQuery:
        events = payments.drop("arrived_at")
        return enrich_with_features(events, ranges, ACCOUNT, "event_time", path, run)

    feed = load_dataset(spark, data_dir, "card_payments").select(
        "payment_id", "account_id", "event_time", "arrived_at"
    )
    replay_history(lake, "enriched_payments", [feed], start_query, batches)
    return spark.read.parquet(path).drop("batch_id")
