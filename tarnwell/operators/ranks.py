"""Exact ranks and quantiles for groups of any size.

Rows are first counted per distinct value. The resulting histogram is range-partitioned into
quantile bands, and cumulative counts are computed within each band and across per-band subtotals.
This distributes a large group over many tasks even when its values are tightly clustered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from tarnwell.definitions import Entity, Feature
from tarnwell.functions.sql import quote
from tarnwell.functions.times import DEFAULT_WINDOWS, Windows, parse_windows
from tarnwell.operators.skew import HotKeys, find_hot_keys, quantile_band, salted_join
from tarnwell.sources.scratch import materialize


def cumulative_counts(
    histogram: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    count_columns: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``<count>_below`` (sum over smaller values) and ``<count>_total`` within each group.

    The histogram must have one row per group and value. Values must be finite or null, and nulls
    sort first. If ``hot`` is given, only those keys are split into bands; otherwise all groups are.
    """
    if hot is not None and not hot:
        return histogram.withColumns(
            _running_sums(
                count_columns, Window.partitionBy(*group_columns).orderBy(value_column)
            )
        )

    histogram = materialize(histogram, "histogram")
    band = quantile_band(
        histogram.filter(hot.matches) if hot else histogram, value_column
    )
    banded = histogram.withColumns(
        {"_band": hot.slice(band) if hot else band, "_side": lit(0)}
    )
    band_totals = (
        (banded.filter(hot.matches) if hot else banded)
        .groupBy(*group_columns, "_band")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumns(
            _running_sums(
                count_columns, Window.partitionBy(*group_columns).orderBy("_band")
            )
        )
    )
    # Add two boundary rows per band, holding the totals of all lower and all higher bands.
    lower_sql = ", ".join(f"{name}_below AS {name}" for name in count_columns)
    higher_sql = ", ".join(
        f"{name}_total - {name}_below - {name} AS {name}" for name in count_columns
    )
    boundary_rows = band_totals.selectExpr(
        *map(quote, group_columns),
        "_band",
        f"inline(array(struct(-1 AS _side, {lower_sql}), struct(1 AS _side, {higher_sql})))",
    )
    band_window = Window.partitionBy(*group_columns, "_band").orderBy(
        "_side", value_column
    )
    return (
        banded.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns(_running_sums(count_columns, band_window))
        .filter("_side = 0")
        .drop("_band", "_side")
    )


def with_percentile_rank(
    df: DataFrame, value_column: str, rank_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add the fraction of rows in the same group with a strictly smaller value, in ``[0, 1)``.

    ``rank_groups`` maps each output column to its grouping columns. Rows with a null value are
    excluded from the ranking and get a null rank.
    """
    ranked = df
    non_null_df = df.filter(col(value_column).isNotNull())
    for name, group_columns in rank_groups.items():
        histogram = non_null_df.groupBy(*group_columns, value_column).agg(
            count("*").alias("_n")
        )
        cumulative_df = cumulative_counts(
            histogram, group_columns, value_column, ["_n"]
        )
        # The join key can be skewed when many rows tie on one value, such as a spend of zero.
        join_key = struct(*group_columns, value_column).alias("_tie")
        rank_lookup = cumulative_df.select(
            join_key, expr("_n_below / _n_total").alias(name)
        )
        hot = find_hot_keys("_tie", df.select(join_key))
        ranked = salted_join(
            ranked.select("*", join_key), rank_lookup, hot, "left"
        ).drop("_tie")
    return ranked.select(*map(quote, [*df.columns, *rank_groups]))


def window_quantiles(
    flagged_df: DataFrame,
    entity: Entity,
    value_column: str,
    quantiles: Mapping[str, float],
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the non-null values in each window.

    ``flagged_df`` is the output of ``with_windows``, and ``quantiles`` maps name templates to levels.
    Avoids Spark's ``percentile``, which holds all of an entity's distinct values in one task's memory.
    """
    time_windows = parse_windows(windows)
    count_conditions = {
        f"n_{window.label}": f"{window.flag} AND _value IS NOT NULL"
        for window in time_windows
    }
    histogram = (
        flagged_df.withColumn("_value", col(value_column))
        .groupBy(*entity.key, "_value")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    hot = find_hot_keys(entity.id_column, flagged_df)
    ranked = cumulative_counts(
        histogram, entity.key, "_value", list(count_conditions), hot
    )
    quantile_exprs = (
        _interpolate_quantile(count_column, level).alias(Feature(template).name(window))
        for template, level in quantiles.items()
        for count_column, window in zip(count_conditions, time_windows)
    )
    return ranked.groupBy(*entity.key).agg(*quantile_exprs)


def _running_sums(
    count_columns: Sequence[str], window_spec: WindowSpec
) -> dict[str, Column]:
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums_below = {
        f"{name}_below": F.sum(name).over(running_window) - col(name)
        for name in count_columns
    }
    return sums_below | {
        f"{name}_total": F.sum(name).over(full_window) for name in count_columns
    }


def _interpolate_quantile(count_column: str, level: float) -> Column:
    position = f"{level!r}D * ({count_column}_total - 1)"

    def value_at(index: str) -> str:
        contains_index = f"{index} BETWEEN {count_column}_below AND {count_column}_below + {count_column} - 1"
        return f"max(CAST(_value AS DOUBLE)) FILTER (WHERE {contains_index})"

    lower = value_at(f"floor({position})")
    upper = value_at(f"ceil({position})")
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")
