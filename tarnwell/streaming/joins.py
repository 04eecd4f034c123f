"""Temporal joins for streams: point-in-time feature lookups and interval joins between streams."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from tarnwell.definitions import Entity
from tarnwell.operators.labels import filter_preceded_by
from tarnwell.operators.skew import find_hot_keys, prune_to_keys, salted_join
from tarnwell.operators.timeline import with_next_time
from tarnwell.sources.partitions import Partition
from tarnwell.sources.schema import TableSchema
from tarnwell.sources.scratch import materialize
from tarnwell.sources.tables import Table
from tarnwell.store.targets import TargetStore
from tarnwell.streaming.batches import StreamRun, write_batch


def validity_ranges(
    history_df: DataFrame, entity: Entity, aliases: Mapping[str, str]
) -> DataFrame:
    """Materialize a feature history with each row's validity range, for point-in-time lookups.

    ``aliases`` maps history columns to their names in the lookup output. The result can be reused
    across batches and runs, but must be rebuilt when the history changes.
    """
    key = entity.id_column
    feature_cols = (col(name).alias(alias) for name, alias in aliases.items())
    versions_df = history_df.select(
        key, col(entity.time_column).cast("timestamp_ntz").alias("_from"), *feature_cols
    )
    # Sort by end time so scans can use file statistics to skip expired rows.
    sorted_df = with_next_time(
        versions_df, "_from", "_to", find_hot_keys(key, versions_df)
    ).orderBy("_to")
    return materialize(sorted_df, "validity")


def enrich_with_features(
    stream_df: DataFrame,
    ranges_df: DataFrame,
    entity: Entity,
    time_column: str,
    path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Join each event to the feature values valid at its event time and append it to ``path``.

    Each micro-batch uses a single join and reads only the ``validity_ranges`` overlapping its time range.
    """
    key = entity.id_column
    event_time = col(time_column)

    def overlaps(start: Column, end: Column) -> Column:
        return (col("_from") <= end) & (col("_to").isNull() | (col("_to") > start))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_joinable = col(key).isNotNull() & event_time.isNotNull()
        events_df = batch_df.filter(is_joinable)
        bound_exprs = (
            agg_func(event_time).cast("string") for agg_func in (F.min, F.max)
        )
        *bounds, key_count = events_df.agg(
            *bound_exprs, approx_count_distinct(key)
        ).first()
        lookup_df = ranges_df.filter(
            overlaps(*(lit(bound).cast("timestamp_ntz") for bound in bounds))
        )
        lookup_df = prune_to_keys(lookup_df, events_df, key, key_count)
        hot_keys = find_hot_keys(key, events_df)
        joined_df = salted_join(
            events_df, lookup_df, hot_keys, "left", overlaps(event_time, event_time)
        ).drop("_from", "_to")
        write_batch(
            joined_df.unionByName(
                batch_df.filter(~is_joinable), allowMissingColumns=True
            ),
            path,
            batch_id,
        )

    return run.for_each_batch(stream_df, process_batch)


def event_state_schema(entity: Entity, partition: Partition) -> TableSchema:
    """The table in which ``capture_targets`` remembers events, partitioned by their time."""
    return TableSchema(
        f"{entity.key_schema}, is_cause boolean", partition_by=[partition]
    )


def capture_targets(
    causes_df: DataFrame,
    effects_df: DataFrame,
    target_store: TargetStore,
    target_id: str,
    within_hours: int,
    state_table: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Append a label event for each effect within ``within_hours`` after a cause for the same entity.

    Both streams must have the entity's ID and time columns. Either can be arbitrarily late, which
    would require unbounded state in a stream-stream join. Events are stored in ``state_table``
    instead, and each micro-batch is joined against nearby time partitions. Retries are idempotent.
    """
    entity = target_store.entity
    key, time_column = entity.key
    window_days = math.ceil(within_hours / 24)

    def tag_events(stream_df: DataFrame, is_cause: bool) -> DataFrame:
        return stream_df.select(*entity.key, lit(is_cause).alias("is_cause")).dropna()

    def match_effects(later_df: DataFrame, earlier_df: DataFrame) -> DataFrame:
        later_df = later_df.filter("NOT is_cause")
        earlier_df = earlier_df.filter("is_cause")
        return filter_preceded_by(later_df, earlier_df, key, time_column, within_hours)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        days_df = batch_df.select(col(time_column).cast("date").alias("day")).distinct()
        date_range = sequence(
            date_sub("day", window_days), date_add("day", window_days)
        )
        partitions = state_table.partitions_of(
            days_df.select(explode(date_range).alias(time_column))
        )
        state_df = state_table.read_partitions(partitions)
        matched_df = match_effects(
            batch_df, state_df.unionByName(batch_df)
        ).unionByName(match_effects(state_df, batch_df))
        target_store.events.append_missing(
            matched_df.select(*entity.key, lit(target_id).alias("target_id"))
        )
        state_table.append(batch_df, partitions)

    state_table.create(if_not_exists=True)
    return run.for_each_batch(
        tag_events(causes_df, True).union(tag_events(effects_df, False)), process_batch
    )
