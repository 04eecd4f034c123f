"""Point-in-time correct features for per-entity as-of times.

A *spine* contains distinct, non-null (id, as-of time) pairs. Each pair produces one output row,
even if it has no history, computed only from events before its as-of time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from tarnwell.definitions import Entity, Feature
from tarnwell.functions.sql import column
from tarnwell.functions.times import (
    DEFAULT_WINDOWS,
    TimeWindow,
    Windows,
    epoch_days,
    parse_window,
    parse_windows,
)
from tarnwell.operators.rolling import EXTREMES, RollingAggregator, is_additive
from tarnwell.operators.skew import HotKeys, find_hot_keys, prune_to_keys
from tarnwell.operators.windows import (
    aggregate_windows,
    require_aggregates,
    require_distinct_time_columns,
    window_flags,
)
from tarnwell.sources.scratch import materialize

_MAX_PAIRED_TIMES = 32


def point_in_time_join(
    spine: DataFrame,
    events: DataFrame,
    entity: Entity,
    time_column: str,
    window: str | TimeWindow,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join each spine row to its entity's events in the lookback window.

    Spark cannot split skewed partitions on the right side of a left join, so hot keys use an inner
    join on id and day instead, unioned with their unmatched spine rows.
    """
    require_distinct_time_columns(entity, time_column)
    lookback = parse_window(window)
    key = entity.id_column
    as_of = col(entity.time_column)
    event_time = column(time_column)
    same_id = col(key) == col("_id")

    def in_window(timestamp: Column) -> Column:
        return (timestamp >= as_of - lookback.interval) & (timestamp < as_of)

    def left_join(spine_rows: DataFrame, event_rows: DataFrame) -> DataFrame:
        event_rows = event_rows.withColumnRenamed(key, "_id")
        return spine_rows.join(
            event_rows, same_id & in_window(event_time), "left"
        ).drop("_id")

    if hot is None:
        hot = find_hot_keys(key, spine, events)
    if not hot:
        return left_join(spine, events)

    hot_spine = spine.filter(hot.matches)
    hot_events = events.filter(hot.matches).withColumn("_day", epoch_days(event_time))
    days = sequence(epoch_days(as_of) - lookback.days, epoch_days(as_of))
    spine_by_day = hot_spine.withColumn("_day", explode(days))
    matched = (
        spine_by_day.join(hot_events, [key, "_day"])
        .filter(in_window(event_time))
        .drop("_day")
    )

    # Windows are at least a day long, so one that contains any event from a day also contains that
    # day's first or last event. This finds the matched spine rows without repeating the event join.
    day_bounds = hot_events.groupBy(key, "_day").agg(
        F.min(event_time).alias("_first"), F.max(event_time).alias("_last")
    )
    matched_spine = spine_by_day.join(day_bounds, [key, "_day"]).filter(
        in_window(col("_first")) | in_window(col("_last"))
    )
    unmatched = hot_spine.join(
        matched_spine.select(*entity.key).distinct(), entity.key, "left_anti"
    )

    non_hot_rows = left_join(spine.filter(~hot.matches), events.filter(~hot.matches))
    return non_hot_rows.unionByName(matched).unionByName(
        unmatched, allowMissingColumns=True
    )


def spine_features(
    spine: DataFrame,
    events: DataFrame,
    entity: Entity,
    time_column: str,
    features: Sequence[Feature],
    windows: Windows = DEFAULT_WINDOWS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute one feature row per spine row, with nulls filled by each feature's default.

    Additive aggregates (counts, plus sums, means and spreads of exact numeric types) need one sort
    regardless of how many as-of times an entity has. Min, max and distinct counts need a few more,
    so they use rolling aggregation only for entities with many as-of times or events; the rest use
    a point-in-time join. Any other aggregate needs that join for all entities, with hot keys
    partitioned by day.
    """
    time_windows = parse_windows(windows)
    key = entity.id_column
    require_aggregates(features)
    spine = spine.select(*entity.key)
    if hot is None:
        hot = find_hot_keys(key, spine, events)
    if all(is_additive(feature.aggregate, events) for feature in features):
        return RollingAggregator(events, entity, time_column, time_windows, hot).totals(
            spine, features
        )

    # The join yields up to (events * as-of times) rows per entity, so cap the as-of times it handles.
    spine_counts = spine.groupBy(key).count()
    heavy_keys = materialize(
        spine_counts.filter((col("count") > _MAX_PAIRED_TIMES) | hot.matches).select(
            key
        ),
        "busy",
    )
    if heavy_keys.isEmpty():
        return _aggregate_pairs(
            spine,
            RollingAggregator(events, entity, time_column, time_windows, hot),
            features,
        )
    light_aggregator = RollingAggregator(
        events.filter(~hot.matches), entity, time_column, time_windows, HotKeys(key)
    )
    light_rows = _aggregate_pairs(
        spine.join(heavy_keys, key, "left_anti"), light_aggregator, features
    )
    heavy_aggregator = RollingAggregator(
        prune_to_keys(events, heavy_keys, key), entity, time_column, time_windows, hot
    )
    return light_rows.unionByName(
        _compute_by_aggregate_kind(
            spine.join(heavy_keys, key, "left_semi"), heavy_aggregator, features
        )
    )


def per_event_features(
    events: DataFrame,
    entity: Entity,
    time_column: str,
    features: Sequence[Feature],
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute additive features as of each entity's event times, using only earlier events."""
    hot = find_hot_keys(entity.id_column, events)
    return RollingAggregator(
        events, entity, time_column, parse_windows(windows), hot
    ).totals_at_events(features)


def bitemporal_features(
    spine: DataFrame,
    versions: DataFrame,
    entity: Entity,
    time_column: str,
    features: Sequence[Feature],
    windows: Windows = DEFAULT_WINDOWS,
    *,
    record_key: str,
    arrival_column: str,
) -> DataFrame:
    """Compute additive features per spine row from data that *arrived* before its as-of time.

    Each record contributes the latest version that had arrived by then. Rows with the same record
    key and arrival time are treated as duplicates.
    """
    hot = find_hot_keys(entity.id_column, spine, versions)
    aggregator = RollingAggregator(
        versions, entity, time_column, parse_windows(windows), hot
    )
    record_id = column(record_key)
    arrival_time = column(arrival_column)
    return aggregator.totals_as_known(
        spine.select(*entity.key), features, record_id, arrival_time
    )


def _compute_by_aggregate_kind(
    spine: DataFrame, aggregator: RollingAggregator, features: Sequence[Feature]
) -> DataFrame:
    additive = [
        feature
        for feature in features
        if is_additive(feature.aggregate, aggregator.events)
    ]
    min_max = [
        feature for feature in features if feature.aggregate.function in EXTREMES
    ]
    distinct = [
        feature
        for feature in features
        if feature.aggregate.function == "count_distinct"
    ]
    remaining = [
        feature for feature in features if feature not in additive + min_max + distinct
    ]
    results = [aggregator.distinct_count(spine, feature) for feature in distinct]
    if additive:
        results.append(aggregator.totals(spine, additive))
    if min_max:
        results.append(aggregator.extremes(spine, min_max))
    if remaining:
        results.append(_aggregate_pairs(spine, aggregator, remaining))
    return reduce(lambda left, right: left.join(right, aggregator.entity.key), results)


def _aggregate_pairs(
    spine: DataFrame, aggregator: RollingAggregator, features: Sequence[Feature]
) -> DataFrame:
    entity = aggregator.entity
    time_column = aggregator.time_column
    time_windows = aggregator.spans
    joined = point_in_time_join(
        spine, aggregator.events, entity, time_column, max(time_windows), aggregator.hot
    )
    flagged_events = joined.withColumns(window_flags(entity, time_column, time_windows))
    return aggregate_windows(flagged_events, entity, features, time_windows)
