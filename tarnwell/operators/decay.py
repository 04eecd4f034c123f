"""Exponentially decayed scores, computed as a recurrence over calendar periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    try_element_at,
)

from tarnwell.definitions import Entity
from tarnwell.functions.sql import column
from tarnwell.functions.times import Calendar, in_range


def decayed_scores(
    events: DataFrame,
    entity: Entity,
    time_column: str,
    value_column: str,
    calendar: Calendar,
    decay_factor: float,
    previous_scores: DataFrame | None = None,
) -> DataFrame:
    """Compute the period ``total`` and decayed ``score`` for each entity and calendar time.

    Each period covers the step before its calendar time, and
    ``score = max(0, decay_factor * previous score + total)``. An entity's rows start at its first
    period with an event, or cover the whole calendar if ``previous_scores`` contains its id and
    ``score`` from one step before the calendar starts.

    Clamping at zero rules out a closed form, so periods are accumulated in order within one row per
    entity. The calendar length bounds that row's size, and all periods are computed in one scan.
    """
    key = entity.id_column
    event_time = column(time_column)
    in_calendar = in_range(event_time, calendar.first - calendar.step, calendar.last)
    period_totals = (
        events.filter(col(key).isNotNull() & in_calendar)
        .groupBy(key, (calendar.index_at(event_time) + 1).alias("step"))
        .agg(coalesce(F.sum(value_column), lit(0)).alias("total"))
        .selectExpr(key, "step", "struct(step, total) AS entry", "0D AS score")
    )
    if previous_scores is not None:
        initial_scores = previous_scores.selectExpr(key, "0 AS step", "score")
        period_totals = period_totals.unionByName(
            initial_scores, allowMissingColumns=True
        )
    per_entity = period_totals.groupBy(key).agg(
        F.min("step").alias("first_step"),
        F.max("score").alias("opening"),
        map_from_entries(collect_list("entry")).alias("totals"),
    )

    def total_at(step: Column) -> Column:
        return coalesce(try_element_at("totals", step), lit(0))

    def append_score(acc: Column, step: Column) -> Column:
        score = element_at(acc, -1) * decay_factor + total_at(step)
        return array_append(acc, greatest(score, lit(0.0)))

    period_count = len(calendar.times)
    steps = sequence("first_step", lit(period_count - 1))
    scores = F.slice(aggregate(steps, array("opening"), append_score), 2, period_count)
    step = col("first_step") + col("offset")
    return per_entity.select("*", posexplode(scores).alias("offset", "score")).select(
        key,
        calendar.time_at(step).alias(entity.time_column),
        total_at(step).alias("total"),
        "score",
    )
