"""Operators for deriving label events, building spines from them and joining labels to rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, struct, when

from tarnwell.definitions import Entity
from tarnwell.functions.sql import column, quote
from tarnwell.functions.times import (
    Instant,
    epoch_hours,
    in_range,
    parse_shift,
    parse_window,
)
from tarnwell.operators.skew import find_hot_keys
from tarnwell.operators.timeline import RunningAggregate, as_of_join, fold_events


def select_targets(
    targets: DataFrame,
    entity: Entity,
    date_from: Instant,
    date_to: Instant,
    target_id: str | Sequence[str] | None = None,
) -> DataFrame:
    """Return label events in ``[date_from, date_to)``, optionally filtered by target id(s)."""
    filtered = targets.filter(in_range(col(entity.time_column), date_from, date_to))
    target_ids = [target_id] if isinstance(target_id, str) else target_id
    return (
        filtered
        if target_ids is None
        else filtered.filter(col("target_id").isin(*target_ids))
    )


def target_spine(targets: DataFrame, entity: Entity, shift: str) -> DataFrame:
    """Build a spine of (id, shifted time) pairs, deduplicated to prevent join fan-out."""
    as_of = col(entity.time_column).cast("timestamp_ntz") + lit(parse_shift(shift))
    return (
        targets.select(entity.id_column, as_of.alias(entity.time_column))
        .dropna()
        .distinct()
    )


def features_before_targets(
    targets: DataFrame,
    history: DataFrame,
    entity: Entity,
    shift: str,
    feature_names: Sequence[str],
) -> DataFrame:
    """Join each distinct label event to the stored feature row as of its shifted time.

    The event's timestamp is returned as ``target_time`` and the feature row's as ``feature_time``.
    """
    key, time_column = entity.key
    events = targets.select(
        key, col(time_column).alias("target_time"), "target_id"
    ).distinct()
    as_of = col("target_time").cast("timestamp_ntz") + lit(parse_shift(shift))
    aliases = {time_column: "feature_time", **{name: name for name in feature_names}}
    hot = find_hot_keys(key, targets, history)
    return as_of_join(events, history, key, as_of, time_column, aliases, hot=hot)


def with_labels(
    df: DataFrame,
    targets: DataFrame,
    entity: Entity,
    horizon: str,
    labels: Mapping[str, str],
) -> DataFrame:
    """Label each row using the target events in ``[as-of time, as-of time + horizon)``.

    ``labels`` maps boolean output columns to their target ids. ``next_target_at`` and
    ``next_target_id`` identify the earliest event of any target. Ties go to the smallest id.
    """
    timestamp = col(entity.time_column).cast("timestamp_ntz")
    target_id = col("target_id")
    aggregates = {
        name: RunningAggregate(F.min, when(target_id == target, timestamp))
        for name, target in labels.items()
    }
    aggregates["_next"] = RunningAggregate(
        F.min, struct(timestamp.alias("at"), target_id.alias("id"))
    )
    with_next_events = fold_events(
        df,
        targets,
        entity.id_column,
        timestamp,
        timestamp,
        aggregates,
        forward=True,
        inclusive=True,
    )
    horizon_end = timestamp + parse_window(horizon).interval
    next_target = when(col("_next.at") < horizon_end, col("_next"))
    return with_next_events.select(
        *map(quote, df.columns),
        *(coalesce(col(name) < horizon_end, lit(False)).alias(name) for name in labels),
        next_target["at"].alias("next_target_at"),
        next_target["id"].alias("next_target_id"),
    )


def filter_preceded_by(
    events: DataFrame,
    triggers: DataFrame,
    key: str,
    time_column: str,
    within_hours: int,
) -> DataFrame:
    """Keep events that follow a trigger with the same key by at most ``within_hours``.

    Time is bucketed into intervals of that length. Only the first trigger in an event's bucket and
    the last in the previous bucket matter, so each event is compared with at most two rows
    regardless of the number of triggers.
    """
    event_time = column(time_column)
    bucket = floor(epoch_hours(event_time) / within_hours)
    upper_bound = F.max(event_time) + lit(timedelta(hours=within_hours))
    bounds = (
        triggers.groupBy(col(key).alias("_id"), bucket.alias("_own"))
        .agg(F.min(event_time).alias("_after"), upper_bound.alias("_until"))
        .withColumn("_cell", expr("explode(array(_own, _own + 1))"))
    )
    same_key_and_bucket = (col(key) == col("_id")) & (bucket == col("_cell"))
    in_bounds = (event_time > col("_after")) & (event_time <= col("_until"))
    return events.join(bounds, same_key_and_bucket & in_bounds, "left_semi")
