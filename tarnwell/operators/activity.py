"""Activity features: the most frequent value per window and active-day statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag, struct, try_divide, when

from tarnwell.definitions import Entity, Feature, expand_features
from tarnwell.functions.sql import column
from tarnwell.functions.times import DEFAULT_WINDOWS, Windows, parse_windows
from tarnwell.operators.fill import fill_features


def most_frequent(
    flagged_events: DataFrame,
    entity: Entity,
    value: Column,
    mode_feature: Feature,
    share_feature: Feature,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute each window's most frequent non-null value and its share of the non-null rows.

    ``flagged_events`` is the output of ``with_windows``. Ties go to the smallest value.
    """
    time_windows = parse_windows(windows)
    counts = (
        expr(f"count(_value) FILTER (WHERE {w.flag}) AS n_{w.label}")
        for w in time_windows
    )
    histogram = (
        flagged_events.withColumn("_value", value)
        .groupBy(*entity.key, "_value")
        .agg(*counts)
    )
    aggregates = []
    for window in time_windows:
        count = col(f"n_{window.label}")
        mode = F.min(when(count > 0, struct(-count, "_value")))
        aggregates.append(mode["_value"].alias(mode_feature.name(window)))
        aggregates.append(
            try_divide(F.max(count), F.sum(count)).alias(share_feature.name(window))
        )
    aggregated = histogram.groupBy(*entity.key).agg(*aggregates)
    return fill_features(
        aggregated, entity, expand_features([mode_feature, share_feature], time_windows)
    )


def activity_stats(events: DataFrame, key: str, time_column: str) -> DataFrame:
    """Compute ``last_event_at``, ``active_days`` and ``longest_gap_days`` per key.

    Gaps are measured between consecutive active dates. Events are aggregated by date first, so
    each window partition sorts at most one row per day.
    """
    event_time = column(time_column)
    daily_activity = (
        events.filter(col(key).isNotNull() & event_time.isNotNull())
        .groupBy(key, event_time.cast("date").alias("_date"))
        .agg(F.max(event_time).alias("_last"))
    )
    previous_date = lag("_date").over(Window.partitionBy(key).orderBy("_date"))
    return (
        daily_activity.withColumn("_gap", datediff("_date", previous_date))
        .groupBy(key)
        .agg(
            F.max("_last").alias("last_event_at"),
            F.count("*").alias("active_days"),
            F.max("_gap").alias("longest_gap_days"),
        )
    )
