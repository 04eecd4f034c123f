"""Approximate aggregates with bounded state, regardless of group size.

Distinct counts use theta sketches. They are exact below their capacity, and above it depend only
on the set of values, not on duplicates, row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import theta_sketch_agg

from tarnwell.definitions import Aggregate, Entity, Feature
from tarnwell.functions.sql import column
from tarnwell.functions.times import DEFAULT_WINDOWS, Calendar, Windows
from tarnwell.operators.windows import calendar_features

# 2**14 hashes: 128 KiB per stored sketch, and a relative standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14


def approx_distinct(value: str, where: str = "true") -> Aggregate:
    """Build an approximate distinct count of non-null values, which is 0 only if there are none."""
    arguments = f"{value}, {SKETCH_SIZE_LOG2}"
    return Aggregate("theta_sketch_agg", arguments, where, "theta_sketch_estimate({})")


def approx_quantiles(
    value: str, levels: Sequence[float], accuracy: int = 1000
) -> list[Aggregate]:
    """Build one aggregate per level, each returning an input value with rank error up to ``n / accuracy``.

    Spark computes the shared quantile summary once, which also keeps the results monotonic.
    """
    arguments = f"{value}, array({', '.join(map(str, levels))}), {accuracy}"
    return [
        Aggregate("percentile_approx", arguments, finish=f"{{}}[{index}]")
        for index in range(len(levels))
    ]


def daily_sketches(
    events: DataFrame, entity: Entity, time_column: str, value_column: str
) -> DataFrame:
    """Build one distinct-value ``sketch`` per entity and ``day``, to be stored and reused."""
    return (
        events.dropna(subset=[entity.id_column, time_column, value_column])
        .groupBy(entity.id_column, column(time_column).cast("date").alias("day"))
        .agg(theta_sketch_agg(value_column, SKETCH_SIZE_LOG2).alias("sketch"))
    )


def rolling_distinct(
    sketches: DataFrame,
    entity: Entity,
    calendar: Calendar,
    template: str,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Estimate distinct counts for each as-of time and window using only ``daily_sketches`` output."""
    arguments = f"sketch, {SKETCH_SIZE_LOG2}"
    union_agg = Aggregate(
        "theta_union_agg", arguments, finish="theta_sketch_estimate({})"
    )
    feature = Feature(template, aggregate=union_agg)
    return calendar_features(sketches, entity, "day", calendar, [feature], windows)
