"""Trailing-window features for a single as-of time or for every as-of time in a calendar.

All features and windows are computed in one aggregation. Partial aggregation reduces each entity
to one row per task before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, posexplode

from tarnwell.definitions import (
    Aggregate,
    Entity,
    Feature,
    FeatureColumn,
    expand_features,
)
from tarnwell.errors import InvalidSetting
from tarnwell.functions.sql import column, quote
from tarnwell.functions.times import (
    DEFAULT_WINDOWS,
    Calendar,
    Instant,
    TimeWindow,
    Windows,
    in_range,
    parse_windows,
    timestamp_array,
    time_literal,
)
from tarnwell.operators.fill import fill_features
from tarnwell.session import get_shuffle_partitions

# Aggregate functions that can be computed by merging daily partial aggregates.
_ROLLUP_FUNCTIONS = ("count", "sum", "avg", "min", "max")


def with_as_of(
    events: DataFrame, entity: Entity, time_column: str, as_of: Instant
) -> DataFrame:
    """Keep events with a non-null id that precede ``as_of``, and add the as-of time column."""
    require_distinct_time_columns(entity, time_column)
    is_eligible = col(entity.id_column).isNotNull() & (
        column(time_column) < time_literal(as_of)
    )
    return events.filter(is_eligible).withColumn(
        entity.time_column, time_literal(as_of)
    )


def window_flags(
    entity: Entity, time_column: str, windows: Windows = DEFAULT_WINDOWS
) -> dict[str, Column]:
    """Return a boolean ``in_<window>`` column per window. Events must precede their as-of time."""
    as_of = quote(entity.time_column)
    event_time = quote(time_column)
    return {
        window.flag: expr(f"{event_time} >= {as_of} - INTERVAL {window.days} DAYS")
        for window in parse_windows(windows)
    }


def with_windows(
    events: DataFrame,
    entity: Entity,
    time_column: str,
    as_of: Instant,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Return the events in the widest window, with the as-of time and window flags added.

    Both bounds of that window are pushed down to the scan.
    """
    as_of_df = with_as_of(events, entity, time_column, as_of)
    flagged_df = as_of_df.withColumns(window_flags(entity, time_column, windows))
    return flagged_df.filter(max(parse_windows(windows)).flag)


def with_calendar_windows(
    events: DataFrame,
    entity: Entity,
    time_column: str,
    calendar: Calendar,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Like ``with_windows``, but explode each event to every as-of time whose windows contain it."""
    require_distinct_time_columns(entity, time_column)
    time_windows = parse_windows(windows)
    event_time = column(time_column).cast("timestamp_ntz")
    # Do the date arithmetic once per event; the exploded rows only compare calendar indices.
    first_index = greatest(calendar.index_at(event_time) + 1, lit(0))
    last_indices = {
        f"_last_{w.label}": calendar.index_at(event_time + w.interval)
        for w in time_windows
    }
    num_times = expr(f"greatest(_last_{max(time_windows).label} - _first + 1, 0)")
    as_of_times = F.slice(timestamp_array(calendar.times), col("_first") + 1, num_times)
    flags = (f"_first + _offset <= _last_{w.label} AS {w.flag}" for w in time_windows)
    return (
        filter_to_calendar_range(
            events, entity, time_column, calendar, max(time_windows)
        )
        .drop(entity.time_column)
        .withColumns({"_first": first_index, **last_indices})
        .select("*", posexplode(as_of_times).alias("_offset", entity.time_column))
        .selectExpr("*", *flags)
        .drop("_first", "_offset", *last_indices)
    )


def aggregate_windows(
    flagged_df: DataFrame,
    entity: Entity,
    features: Sequence[Feature],
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Aggregate window-flagged events to one feature row per id and as-of time, and fill nulls."""
    outputs = windowed_columns(features, windows)
    return fill_features(_aggregate(flagged_df, entity.key, outputs), entity, outputs)


def snapshot_features(
    events: DataFrame,
    entity: Entity,
    time_column: str,
    as_of: Instant,
    features: Sequence[Feature],
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute features at one as-of time for entities with an event in the widest window."""
    outputs = windowed_columns(features, windows)
    flagged_df = with_windows(events, entity, time_column, as_of, windows)
    # Grouping by the id alone lets later joins and checks on the id reuse this shuffle.
    wide_df = _aggregate(flagged_df, [entity.id_column], outputs)
    return fill_features(
        wide_df.withColumn(entity.time_column, time_literal(as_of)), entity, outputs
    )


def calendar_features(
    events: DataFrame,
    entity: Entity,
    time_column: str,
    calendar: Calendar,
    features: Sequence[Feature],
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute a snapshot for every as-of time in a calendar, with a single scan of the events.

    Count, sum, avg, min and max are pre-aggregated to one row per entity and day. Those rows are
    exploded to their as-of times after the last shuffle, so the exploded rows are never shuffled.
    """
    widest_window = max(parse_windows(windows))
    aggregates = [
        output.feature.aggregate for output in windowed_columns(features, windows)
    ]
    if all(aggregate.function in _ROLLUP_FUNCTIONS for aggregate in aggregates):
        in_range_df = filter_to_calendar_range(
            events, entity, time_column, calendar, widest_window
        )
        events, features = _daily_rollup(in_range_df, entity, time_column, features)
    flagged_df = with_calendar_windows(events, entity, time_column, calendar, windows)
    return aggregate_windows(flagged_df, entity, features, windows)


def windowed_columns(
    features: Sequence[Feature], windows: Windows
) -> list[FeatureColumn]:
    """Validate that the features can be aggregated, and expand each to one column per window."""
    require_aggregates(features)
    return expand_features(features, parse_windows(windows))


def require_aggregates(features: Sequence[Feature]) -> None:
    if not features:
        raise InvalidSetting("there are no features to compute")
    for feature in features:
        if not (feature.is_windowed and feature.aggregate):
            raise InvalidSetting(
                f"{feature.template} needs a window placeholder and an aggregate"
            )


def require_distinct_time_columns(entity: Entity, time_column: str) -> None:
    if time_column.lower() == entity.time_column.lower():
        raise InvalidSetting(
            f"rename the event time: {time_column} is the as-of time's column"
        )


def filter_to_calendar_range(
    events: DataFrame,
    entity: Entity,
    time_column: str,
    calendar: Calendar,
    window: TimeWindow,
) -> DataFrame:
    """Keep events with a non-null id in the calendar's range, extended back by the window length."""
    is_in_range = in_range(
        column(time_column), calendar.first - window.length, calendar.last
    )
    return events.filter(col(entity.id_column).isNotNull() & is_in_range)


def _aggregate(
    flagged_df: DataFrame, key: list[str], outputs: list[FeatureColumn]
) -> DataFrame:
    agg_exprs, distinct_outputs = [], []
    for output in outputs:
        aggregate = output.feature.aggregate
        if aggregate.function == "count_distinct":
            distinct_outputs.append(output)
        else:
            agg_sql = aggregate.finished(aggregate.call(output.window.flag))
            agg_exprs.append(expr(f"{agg_sql} AS {quote(output.name)}"))
    agg_dfs = [flagged_df.groupBy(*key).agg(*agg_exprs)] if agg_exprs else []
    agg_dfs += (
        [_count_distinct(flagged_df, key, distinct_outputs)] if distinct_outputs else []
    )
    return reduce(lambda left, right: left.join(right, key), agg_dfs)


def _count_distinct(
    flagged_df: DataFrame, key: list[str], outputs: list[FeatureColumn]
) -> DataFrame:
    """Compute exact distinct counts for multiple expressions, windows and filters in one scan.

    Spark would expand every event once per count. The windows are nested, so it is enough to track
    the narrowest window containing each value, and events are expanded once per counted expression.
    """
    windows = sorted({output.window for output in outputs})
    narrowest_sql = (
        f"CASE {' '.join(f'WHEN {w.flag} THEN {w.days}' for w in windows)} END"
    )
    aggregates = [output.feature.aggregate for output in outputs]
    window_cols = {
        aggregate.where: f"_seen_{index}" for index, aggregate in enumerate(aggregates)
    }
    value_cols = {
        aggregate.value: f"_value_{index}" for index, aggregate in enumerate(aggregates)
    }
    min_window_exprs = (
        expr(Aggregate("min", narrowest_sql, where).call()).alias(name)
        for where, name in window_cols.items()
    )
    count_exprs = []
    for output, aggregate in zip(outputs, aggregates):
        in_window = f"{window_cols[aggregate.where]} <= {output.window.days}"
        count_sql = Aggregate("count", value_cols[aggregate.value]).call(in_window)
        count_exprs.append(expr(aggregate.finished(count_sql)).alias(output.name))
    copy_index = (
        explode(lit(list(range(len(value_cols))))) if len(value_cols) > 1 else lit(0)
    )
    value_exprs = (
        expr(f"if(_copy = {i}, {value}, NULL) AS {value_cols[value]}")
        for i, value in enumerate(value_cols)
    )
    distinct_df = (
        flagged_df.withColumn("_copy", copy_index)
        .groupBy(*key, *value_exprs)
        .agg(*min_window_exprs)
    )
    return distinct_df.groupBy(*key).agg(*count_exprs)


def _daily_rollup(
    events: DataFrame, entity: Entity, time_column: str, features: Sequence[Feature]
) -> tuple[DataFrame, list[Feature]]:
    """Return partial aggregates per entity and day, and the features rewritten to merge them."""
    partial_exprs, rollup_features = [], []
    for index, feature in enumerate(features):
        agg, alias = feature.aggregate, f"_daily_{index}"
        if agg.function == "avg":
            partials = {
                f"{alias}_{func}": replace(agg, function=func)
                for func in ("sum", "count")
            }
            merge_agg = _RollupMean("avg", alias, finish=agg.finish)
        elif agg.function == "count":
            partials, merge_agg = {alias: agg}, Aggregate(
                "sum", alias, finish=agg.finished("nvl({}, 0)")
            )
        else:
            partials, merge_agg = {alias: agg}, Aggregate(
                agg.function, alias, finish=agg.finish
            )
        partial_exprs += [
            expr(partial.call()).alias(name) for name, partial in partials.items()
        ]
        rollup_features.append(replace(feature, aggregate=merge_agg))
    day_start = column(time_column).cast("date").cast("timestamp_ntz")
    daily_df = events.groupBy(entity.id_column, day_start.alias("_day")).agg(
        *partial_exprs
    )
    # An explicit partition count stops AQE from coalescing partitions that are about to be exploded.
    daily_df = daily_df.repartition(
        get_shuffle_partitions(events.sparkSession), entity.id_column
    )
    return daily_df.withColumnRenamed("_day", time_column), rollup_features


class _RollupMean(Aggregate):
    """An event-level mean computed from the daily ``<value>_sum`` and ``<value>_count`` columns."""

    def call(self, condition: str = "true") -> str:
        total, count = (
            Aggregate("sum", f"{self.value}_{func}").call(condition)
            for func in ("sum", "count")
        )
        return f"try_divide({total}, {count})"
