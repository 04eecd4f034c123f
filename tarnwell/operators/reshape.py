"""Unpivot feature tables from wide to long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, stack
from pyspark.sql.types import NumericType

from tarnwell.definitions import Entity, Feature
from tarnwell.functions.sql import column, quote, text_sql
from tarnwell.functions.times import DEFAULT_WINDOWS, Windows, parse_windows


def numeric_features(df: DataFrame, entity: Entity) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in entity.key
    ]


def unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    name_column: str = "feature",
) -> DataFrame:
    """Unpivot ``value_columns`` into rows of column name and double ``value``, preserving nulls."""
    stack_args = (
        arg
        for name in value_columns
        for arg in (lit(name), column(name).cast("double"))
    )
    return df.select(
        *map(column, id_columns),
        stack(lit(len(value_columns)), *stack_args).alias(name_column, "value"),
    )


def unpivot_templates(
    df: DataFrame,
    id_columns: Sequence[str],
    features: Sequence[Feature],
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Unpivot each row into one row per ``feature_template``, with double ``value_<window>`` columns."""
    time_windows = parse_windows(windows)
    stack_args = []
    for feature in features:
        stack_args.append(text_sql(feature.template))
        stack_args += [
            f"CAST({quote(feature.name(window))} AS DOUBLE)" for window in time_windows
        ]
    aliases = ", ".join(
        ["feature_template", *(f"value_{window.label}" for window in time_windows)]
    )
    stack_sql = f"stack({len(features)}, {', '.join(stack_args)}) AS ({aliases})"
    return df.selectExpr(*map(quote, id_columns), stack_sql)
