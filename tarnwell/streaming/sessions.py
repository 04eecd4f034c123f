"""Streaming sessionization with support for arbitrarily late events.

Spark's session windows either drop late events or keep every session in memory. This module uses
the sessions table as its state, and each micro-batch updates only the affected sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tarnwell.definitions import Entity
from tarnwell.operators.sessions import session_changes
from tarnwell.sources.folders import Folder
from tarnwell.sources.partitions import GRAINS
from tarnwell.sources.schema import TableSchema
from tarnwell.sources.tables import Table
from tarnwell.streaming.batches import StreamRun


def sessions_schema(entity: Entity, grain: str = "day") -> TableSchema:
    """Return the sessions table schema, partitioned by ``last_seen`` rather than session start."""
    return TableSchema(
        f"{entity.id_column} {entity.id_type}, session_start timestamp_ntz, "
        "last_seen timestamp_ntz, events bigint",
        key=[entity.id_column, "session_start"],
        partition_by=[GRAINS[grain]("last_seen")],
    )


def maintain_sessions(
    stream_df: DataFrame,
    table: Table,
    time_column: str,
    gap_minutes: int,
    run: StreamRun,
) -> StreamingQuery:
    """Incrementally update a ``sessions_schema`` table, merging sessions bridged by late events.

    Sessions that ended more than ``gap_minutes`` before a batch's earliest event cannot change,
    so earlier partitions are pruned.

    Adding events to sessions is not idempotent, so each batch's changes are staged in the checkpoint
    directory before being applied. A retried batch reapplies the staged changes.
    """
    spark = stream_df.sparkSession
    key = table.schema.key[0]
    staging_dir = Folder(spark, f"{run.checkpoint}/changes")
    table.create(if_not_exists=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cutoff_time = F.min(time_column) - lit(timedelta(minutes=gap_minutes))
        ((min_period,),) = table.partitions_of(
            batch_df.dropna().agg(cutoff_time.alias("last_seen"))
        )
        if min_period is None:
            return
        partition_filter = f"{table.schema.partition_by[0].name} >= '{min_period}'"
        changes_df = session_changes(
            table.read(partition_filter), batch_df, key, time_column, gap_minutes
        )
        marker = f"_batch_{batch_id}"
        if not (staging_dir / marker).exists():
            changes_df.write.mode("overwrite").parquet(staging_dir.path)
            staging_dir.mark(marker)
        changes_df = spark.read.schema(changes_df.schema).parquet(staging_dir.path)
        upserts_df = changes_df.filter("NOT superseded").drop("superseded")
        table.upsert(
            upserts_df,
            delete=changes_df.filter("superseded"),
            stored_in=partition_filter,
            unique=True,
        )

    return run.for_each_batch(stream_df.select(key, time_column), process_batch)
