"""Point-in-time aggregation of each key's events without a range join.

Probes (the rows to compute results for) and events are unioned into one sorted timeline per key,
and a running aggregate is evaluated at each probe. The cost is linear in both inputs, whereas a
range join's cost is their product.

A hot key's timeline is range-partitioned into slices that are sorted by separate tasks. Slice
boundaries are timestamp quantiles, so bursts are also distributed evenly. Hot key events are
pre-aggregated per timestamp, and each slice starts with a seed row aggregating all earlier slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_first,
    lead,
    lit,
    max_by,
    struct,
)

from tarnwell.functions.sql import quote
from tarnwell.operators.skew import HotKeys, find_hot_keys, quantile_band
from tarnwell.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A per-event value and an aggregate function that ignores nulls and can merge partial results."""

    merge: Callable[[Column], Column]
    value: Column


def fold_events(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: Column,
    event_time: Column,
    folds: Mapping[str, RunningAggregate],
    *,
    forward: bool = False,
    inclusive: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add aggregates of earlier events with the same key to each probe, or null if there are none.

    Args:
        forward: aggregate later events instead.
        inclusive: also include events at the probe's timestamp.
        hot: precomputed hot keys, if the caller has a cheaper way to find them than sampling both
            inputs.

    Events with a null key or time are ignored, and probes with either match no events. Probes with
    the same key and time go to a single task, so deduplicate them first if there can be very many.
    """
    aggs_by_alias = {f"_fold_{index}": agg for index, agg in enumerate(folds.values())}
    probe_rows = probes.withColumns(
        {"_time": probe_time.cast("timestamp_ntz"), "_probe": lit(True)}
    )
    event_rows = events.filter(col(key).isNotNull() & event_time.isNotNull()).select(
        key,
        event_time.cast("timestamp_ntz").alias("_time"),
        *(agg.value.alias(alias) for alias, agg in aggs_by_alias.items()),
    )
    if hot is None:
        hot = find_hot_keys(key, probe_rows, event_rows)

    sort_order = desc_nulls_first if forward else asc_nulls_first
    timeline = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    partition_columns = [key]
    if hot:
        timeline = _slice_timeline(
            materialize(timeline, "timeline"), aggs_by_alias, hot, sort_order
        )
        partition_columns = [key, "_slice"]

    # Events have a null _probe, and seed rows have a null _time as well.
    tie_order = asc_nulls_first("_probe") if inclusive else asc_nulls_last("_probe")
    running_window = (
        Window.partitionBy(*partition_columns)
        .orderBy(sort_order("_time"), tie_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_exprs = {
        alias: agg.merge(col(alias)).over(running_window)
        for alias, agg in aggs_by_alias.items()
    }
    output_columns = (
        col(alias).alias(name) for alias, name in zip(aggs_by_alias, folds)
    )
    result_df = timeline.withColumns(running_exprs).filter("_probe")
    return result_df.select(*map(quote, probes.columns), *output_columns)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    as_of_time: Column,
    version_time: str,
    column_mapping: Mapping[str, str],
    *,
    tie_break: Sequence[str] = (),
    inclusive: bool = True,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each row to the latest version of its key at or before ``as_of_time``.

    ``column_mapping`` maps columns of ``versions`` to output names. All values come from a single
    version, so nulls are not forward-filled from older versions. Unmatched rows get nulls.
    """
    version = struct(
        struct(version_time, *tie_break).alias("rank"),
        struct(*map(quote, column_mapping)).alias("values"),
    )
    latest_version_agg = {
        "_version": RunningAggregate(
            lambda candidate: max_by(candidate, candidate["rank"]), version
        )
    }
    joined_df = fold_events(
        df,
        versions,
        key,
        as_of_time,
        col(version_time),
        latest_version_agg,
        inclusive=inclusive,
        hot=hot,
    )
    output_columns = {
        alias: col("_version.values")[name] for name, alias in column_mapping.items()
    }
    return joined_df.withColumns(output_columns).drop("_version")


def with_next_time(
    df: DataFrame, time_column: str, output_column: str, hot: HotKeys
) -> DataFrame:
    """Add the next timestamp for each row's key (``hot.column``). Timestamps must be unique per key."""
    timestamp = col(time_column)
    window_spec = Window.partitionBy(hot.column).orderBy(timestamp)
    non_hot_df = df.filter(~hot.matches).withColumn(
        output_column, lead(timestamp).over(window_spec)
    )
    if not hot:
        return non_hot_df
    hot_df = df.filter(hot.matches)
    next_time_agg = {output_column: RunningAggregate(F.min, timestamp)}
    hot_result_df = fold_events(
        hot_df,
        hot_df,
        hot.column,
        timestamp,
        timestamp,
        next_time_agg,
        forward=True,
        hot=hot,
    )
    return non_hot_df.unionByName(hot_result_df)


def value_periods(
    changes: DataFrame, key: str, time_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 validity intervals, collapsing consecutive rows with equal ``value_columns``.

    Returns the key, ``valid_from``, ``valid_to`` and the value columns. Timestamps must be unique
    per key, and values are compared with null-safe equality.
    """
    hot = find_hot_keys(key, changes)
    valid_from = col("valid_from")
    states = changes.select(
        key,
        col(time_column).alias("valid_from"),
        struct(*value_columns).alias("_state"),
    )
    column_mapping = {"_state": "_before"}
    with_previous = as_of_join(
        states,
        states,
        key,
        valid_from,
        "valid_from",
        column_mapping,
        inclusive=False,
        hot=hot,
    )
    transitions = with_previous.filter("NOT _state <=> _before").drop("_before")
    intervals = with_next_time(transitions, "valid_from", "valid_to", hot)
    return intervals.select(key, "valid_from", "valid_to", "_state.*")


def _slice_timeline(
    timeline: DataFrame,
    aggs_by_alias: Mapping[str, RunningAggregate],
    hot: HotKeys,
    sort_order: Callable[[str], Column],
) -> DataFrame:
    """Add ``_slice`` and the seed rows. Materialize ``timeline`` first, as it is read several times."""
    key = hot.column
    is_hot_event = hot.matches & col("_probe").isNull()
    agg_exprs = [
        agg.merge(col(alias)).alias(alias) for alias, agg in aggs_by_alias.items()
    ]
    sliced = timeline.withColumn(
        "_slice", hot.slice(quantile_band(timeline.filter(hot.matches), "_time"))
    )
    timestamp_aggs = (
        sliced.filter(is_hot_event).groupBy(key, "_slice", "_time").agg(*agg_exprs)
    )
    slice_aggs = sliced.filter(hot.matches).groupBy(key, "_slice").agg(*agg_exprs)
    # This window processes only one row per slice, regardless of the key's event count.
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(sort_order("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = slice_aggs.withColumns(
        {
            alias: agg.merge(col(alias)).over(preceding_window)
            for alias, agg in aggs_by_alias.items()
        }
    )
    return (
        sliced.filter(~is_hot_event)
        .unionByName(timestamp_aggs, allowMissingColumns=True)
        .unionByName(seed_rows, allowMissingColumns=True)
    )
