"""Operators for selecting the latest rows or values per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnan,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from tarnwell.errors import InvalidSetting
from tarnwell.functions.sql import column, quote
from tarnwell.functions.values import FLOATING_TYPES

# Spark's default threshold for pushing a rank limit below the shuffle (WindowGroupLimit).
_MAX_SEQUENCE_LENGTH = 1000


def latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ranked by ``order_by`` descending with nulls last."""
    return _latest_n_rows(df, key, order_by, 1).drop("_rank")


def latest_sequences(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    length: int,
    array_columns: Mapping[str, str],
) -> DataFrame:
    """Collect each key's latest ``length`` rows into arrays, newest first and preserving nulls.

    ``array_columns`` maps each output array column to its source column.
    """
    if not 1 <= length <= _MAX_SEQUENCE_LENGTH:
        raise InvalidSetting(
            f"a sequence holds 1 to {_MAX_SEQUENCE_LENGTH} values, not {length}"
        )
    item = struct(
        "_rank", *(column(source).alias(name) for name, source in array_columns.items())
    )
    items = sort_array(collect_list(item)).alias("_items")
    collected = _latest_n_rows(df, key, order_by, length).groupBy(*key).agg(items)
    return collected.select(
        *key, *(col("_items").getField(name).alias(name) for name in array_columns)
    )


def latest_valid_values(
    df: DataFrame, key: str, time_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return each column's latest non-null, non-NaN value per key, with its time as ``<name>_at``."""
    dtypes = dict(df.dtypes)
    aggregates = []
    for name in value_columns:
        is_valid = column(name).isNotNull()
        if dtypes[name] in FLOATING_TYPES:
            is_valid &= ~isnan(column(name))
        observed_at = when(is_valid, column(time_column))
        aggregates.append(max_by(column(name), observed_at).alias(name))
        aggregates.append(F.max(observed_at).alias(f"{name}_at"))
    return df.groupBy(key).agg(*aggregates)


def _latest_n_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    # Spark also applies the row_number limit before the shuffle (a partial WindowGroupLimit),
    # so each task shuffles at most `limit` rows per key regardless of its input size.
    window_spec = Window.partitionBy(*map(quote, key)).orderBy(
        *(column(name).desc_nulls_last() for name in order_by)
    )
    return df.withColumn("_rank", row_number().over(window_spec)).filter(
        f"_rank <= {limit}"
    )
