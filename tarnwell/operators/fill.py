"""Null filling with per-feature default values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tarnwell.definitions import Entity, FeatureColumn, FillValue
from tarnwell.functions.sql import select_columns, quote, text_sql


def format_fill_value(value: FillValue) -> str | None:
    """Format a fill value as it is stored in the catalog."""
    if isinstance(value, bool):
        return str(value).lower()
    return None if value is None else str(value)


def fill_missing(df: DataFrame, defaults: Mapping[str, FillValue]) -> DataFrame:
    """Replace nulls with per-column defaults. Unlike ``fillna``, this leaves NaN unchanged.

    Each default is cast to its column's type. If the cast fails, the nulls are left in place.
    """

    def fill_sql(name: str, data_type: str) -> str:
        default = format_fill_value(defaults.get(name))
        if default is None:
            return quote(name)
        default_sql = f"try_cast({text_sql(default)} AS {data_type})"
        return f"coalesce({quote(name)}, {default_sql}) AS {quote(name)}"

    return df.selectExpr(*(fill_sql(name, data_type) for name, data_type in df.dtypes))


def fill_features(
    df: DataFrame, entity: Entity, columns: Sequence[FeatureColumn]
) -> DataFrame:
    """Select the key and feature columns in order, filling nulls with their declared defaults."""
    selected = select_columns(df, entity.key + [column.name for column in columns])
    return fill_missing(
        selected, {column.name: column.feature.fill for column in columns}
    )
