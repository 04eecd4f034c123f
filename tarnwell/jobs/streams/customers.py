"""Streaming jobs that maintain tables from account changes and web events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarnwell.jobs.bank import ACCOUNT, SESSION_GAP_MINUTES, VISITOR, load_dataset
from tarnwell.jobs.streams.feeds import replay_history
from tarnwell.sources.lake import Lake
from tarnwell.sources.partitions import infer_bucket_count, by_hash, by_month
from tarnwell.sources.schema import TableSchema
from tarnwell.store.targets import TargetStore
from tarnwell.streaming.batches import StreamRun
from tarnwell.streaming.joins import capture_targets, event_state_schema
from tarnwell.streaming.sessions import maintain_sessions, sessions_schema
from tarnwell.streaming.tables import upsert_latest


def stream_account_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    bucket_rows: int = 100_000,
    batches: int = 3,
) -> DataFrame:
    """Upsert account profiles from a change stream that may contain late or duplicate records.

    The latest change by timestamp, then update id, replaces the whole row, including with nulls. Returns
    the table, with a null update id for accounts that never changed. Each batch rewrites only the
    affected hash buckets; a new table gets one bucket per ``bucket_rows`` accounts.
    """
    lake = lake or Lake.sandbox(spark)
    accounts = load_dataset(spark, data_dir, "accounts")
    partition_columns = lake.table("silver.account_profiles").partition_columns()
    num_buckets = (
        infer_bucket_count(partition_columns) or accounts.count() // bucket_rows + 1
    )
    schema = TableSchema(
        "account_id bigint, update_id bigint, segment string, consent boolean, "
        "changed_at timestamp_ntz",
        key=["account_id"],
        partition_by=[by_hash("account_id", num_buckets)],
    )
    table = lake.table("silver.account_profiles", schema)
    initial_profiles = accounts.selectExpr(
        "account_id",
        "segment",
        "consent",
        "CAST(NULL AS bigint) AS update_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
    )
    table.write(initial_profiles, "ignore")

    def start_query(run: StreamRun, updates: DataFrame) -> StreamingQuery:
        changes = updates.select(*schema.fields.names)
        return upsert_latest(changes, table, ["changed_at", "update_id"], run)

    feed = load_dataset(spark, data_dir, "account_updates")
    replay_history(lake, "account_profiles", [feed], start_query, batches)
    return table.read().drop("changed_at")


def stream_visit_sessions(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None, batches: int = 3
) -> DataFrame:
    """Sessionize web visits into a table, merging sessions that a late event connects.

    A session ends after more than 30 minutes of inactivity. Late events are never dropped, and open
    sessions are included. Returns each session's start time, last event time and row count.
    """
    lake = lake or Lake.sandbox(spark)
    table = lake.table("silver.sessions", sessions_schema(VISITOR, "month"))

    def start_query(run: StreamRun, visits: DataFrame) -> StreamingQuery:
        return maintain_sessions(visits, table, "event_time", SESSION_GAP_MINUTES, run)

    feed = load_dataset(spark, data_dir, "web_visits").select(
        "visitor_id", "event_time", "arrived_at"
    )
    replay_history(lake, "sessions", [feed], start_query, batches)
    return table.read().withColumnRenamed("events", "visits")


def stream_target_capture(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    within_hours: int = 24,
    batches: int = 3,
) -> DataFrame:
    """Record a conversion label event when an approved payment follows an offer click.

    The payment must occur after the click by at most ``within_hours``, and either may arrive late.
    Returns the targets table, with one ``offer_converted`` event per account and payment time.
    """
    lake = lake or Lake.sandbox(spark)
    targets = TargetStore(lake, ACCOUNT, grain="month")
    state_table = lake.path_table(
        "silver.offer_sightings", event_state_schema(ACCOUNT, by_month("timestamp"))
    )

    def start_query(
        run: StreamRun, visits: DataFrame, payments: DataFrame
    ) -> StreamingQuery:
        key_exprs = ["account_id", "event_time AS timestamp"]
        clicks = visits.filter("event_type = 'offer_click'").selectExpr(*key_exprs)
        approved = payments.filter("status = 'approved'").selectExpr(*key_exprs)
        return capture_targets(
            clicks, approved, targets, "offer_converted", within_hours, state_table, run
        )

    common_columns = ["account_id", "event_time", "arrived_at"]
    feeds = [
        load_dataset(spark, data_dir, "web_visits").select(
            *common_columns, "event_type"
        ),
        load_dataset(spark, data_dir, "card_payments").select(
            *common_columns, "status"
        ),
    ]
    replay_history(lake, "conversions", feeds, start_query, batches)
    return targets.events.read()
