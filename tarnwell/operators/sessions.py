"""Sessionize events by key using an inactivity gap.

Events are grouped into time buckets as wide as the gap. All events in a bucket belong to the same
session, so they are pre-aggregated to one row before sorting. This limits each key to one row per
bucket, even for high-volume keys such as crawlers.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, explode, floor, lit, when

from tarnwell.functions.sql import column
from tarnwell.functions.times import epoch_minutes


def sessionize(
    events: DataFrame, key: str, time_column: str, gap_minutes: int
) -> DataFrame:
    """Return one row per session with the key, ``session_start``, ``last_seen`` and ``events``."""
    partial_sessions = _with_merged_start(
        _aggregate_time_buckets(events, key, time_column, gap_minutes), key, gap_minutes
    )
    return partial_sessions.groupBy(key, col("_start").alias("session_start")).agg(
        *_session_aggregates()
    )


def session_changes(
    stored_sessions: DataFrame,
    events: DataFrame,
    key: str,
    time_column: str,
    gap_minutes: int,
) -> DataFrame:
    """Compute incremental changes to the stored sessions from new events.

    Returns new and updated sessions. Stored sessions that were merged into a session with an
    earlier start are also returned, flagged as ``superseded``.
    """
    gap = lit(timedelta(minutes=gap_minutes))
    buckets = _aggregate_time_buckets(events, key, time_column, gap_minutes)
    affected_ranges = buckets.groupBy(key).agg(
        (F.min("session_start") - gap).alias("_from"),
        (F.max("last_seen") + gap).alias("_to"),
    )
    merge_candidates = stored_sessions.join(affected_ranges, key).filter(
        "last_seen >= _from AND session_start <= _to"
    )
    partial_sessions = buckets.withColumn("_stored", lit(False)).unionByName(
        merge_candidates.drop("_from", "_to").withColumn("_stored", lit(True))
    )
    # When a stored session's start changes, also emit a tombstone so its old key is deleted.
    start_changed = col("_stored") & (col("session_start") != col("_start"))
    superseded_flags = when(start_changed, lit([False, True])).otherwise(lit([False]))
    start = when(col("superseded"), col("session_start")).otherwise(col("_start"))
    return (
        _with_merged_start(partial_sessions, key, gap_minutes)
        .withColumn("superseded", explode(superseded_flags))
        .groupBy(key, start.alias("session_start"), "superseded")
        .agg(*_session_aggregates(), bool_and("_stored").alias("_unchanged"))
        .filter("superseded OR NOT _unchanged")
        .drop("_unchanged")
    )


def _aggregate_time_buckets(
    events: DataFrame, key: str, time_column: str, gap_minutes: int
) -> DataFrame:
    event_time = column(time_column)
    return (
        events.filter(col(key).isNotNull() & event_time.isNotNull())
        .groupBy(key, floor(epoch_minutes(event_time) / gap_minutes).alias("_cell"))
        .agg(
            F.min(event_time).alias("session_start"),
            F.max(event_time).alias("last_seen"),
            count("*").alias("events"),
        )
        .drop("_cell")
    )


def _with_merged_start(
    partial_sessions: DataFrame, key: str, gap_minutes: int
) -> DataFrame:
    """Add ``_start``, the merged session's start, to each partial session. Inputs may overlap."""
    window_spec = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("last_seen").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("session_start") <= max_previous_end + lit(
        timedelta(minutes=gap_minutes)
    )
    with_starts = partial_sessions.withColumn(
        "_start", when(is_within_gap, None).otherwise(col("session_start"))
    )
    return with_starts.withColumn("_start", F.max("_start").over(window_spec))


def _session_aggregates() -> list[Column]:
    return [F.max("last_seen").alias("last_seen"), F.sum("events").alias("events")]
