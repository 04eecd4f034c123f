"""Streaming aggregations that merge updated results into a table after each micro-batch.

Running totals live in the state store, so batches emit absolute values and are safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from tarnwell.definitions import Feature, expand_features
from tarnwell.errors import InvalidSetting
from tarnwell.functions.sql import column
from tarnwell.functions.times import (
    DEFAULT_WINDOWS,
    Calendar,
    Windows,
    parse_window,
    parse_windows,
)
from tarnwell.operators.windows import (
    aggregate_windows,
    require_aggregates,
    with_calendar_windows,
)
from tarnwell.sources.tables import Table
from tarnwell.store.features import FeatureStore
from tarnwell.streaming.batches import StreamRun

_SECONDS_PER_DAY = 86_400


def maintain_window_features(
    stream_df: DataFrame,
    store: FeatureStore,
    time_column: str,
    calendar: Calendar,
    features: Sequence[Feature],
    run: StreamRun,
    windows: Windows = DEFAULT_WINDOWS,
) -> StreamingQuery:
    """Incrementally update window features at the calendar's as-of times, matching a batch run.

    Late events are never dropped. The state holds one row per entity ID and as-of time.
    Exact distinct counts are rejected because they would require keeping every value in state.
    """
    require_aggregates(features)
    if unsupported := [
        feature.template
        for feature in features
        if feature.aggregate.function == "count_distinct"
    ]:
        raise InvalidSetting(
            f"a stream cannot keep {', '.join(unsupported)} exactly; use approx_count_distinct"
        )
    entity = store.entity
    parsed_windows = parse_windows(windows)
    windowed_df = with_calendar_windows(
        stream_df, entity, time_column, calendar, parsed_windows
    )
    aggregated_df = aggregate_windows(windowed_df, entity, features, parsed_windows)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        store.merge(updates_df, unique=True, few=True)
        if batch_id == 0:
            store.catalog.register(
                entity,
                expand_features(features, parsed_windows),
                dict(updates_df.dtypes),
            )

    return run.for_each_batch(aggregated_df, process_batch)


def maintain_daily_totals(
    stream_df: DataFrame,
    table: Table,
    agg_exprs: Sequence[Column],
    *,
    key: str,
    time_column: str,
    arrival_column: str,
    lateness: str,
    side_path: str,
    run: StreamRun,
) -> list[StreamingQuery]:
    """Aggregate valid rows by key and ``event_date``, and write all other rows to ``side_path``.

    A row is valid if its key is non-null and it arrived between its event time and ``lateness``
    after it. The stream must be ordered by arrival time. Only valid rows advance the watermark,
    so a future-dated row cannot cause premature state eviction.
    """
    max_lateness = parse_window(lateness)
    event_time = column(time_column)
    arrival_time = column(arrival_column)
    valid_condition = col(key).isNotNull() & arrival_time.between(
        event_time, event_time + max_lateness.interval
    )
    is_valid = valid_condition.eqNullSafe(True)

    # Watermarks require a time-zone-aware timestamp and start at the Unix epoch. Counting days from
    # year 1 yields a timestamp that is after the epoch and independent of the session time zone.
    day_ordinal = datediff("event_date", expr(f"DATE '{date.min}'")).cast("bigint") + 1
    daily_df = (
        stream_df.filter(is_valid)
        .withColumn("event_date", event_time.cast("date"))
        .withColumn("_clock", timestamp_seconds(day_ordinal * _SECONDS_PER_DAY))
        .withWatermark("_clock", f"{max_lateness.days + 1} days")
        .groupBy(key, "event_date", "_clock")
        .agg(*agg_exprs)
        .drop("_clock")
    )

    def process_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table.upsert(updates_df, unique=True)

    return [
        run.child("totals").for_each_batch(daily_df, process_batch),
        run.child("side").to_folder(stream_df.filter(~is_valid), side_path),
    ]
