"""Hot key detection, plus skew-aware joins and partitioning."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tarnwell.functions.sql import all_of, quote, text_sql
from tarnwell.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.tarnwell.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
TASK_ROWS_SETTING = "spark.tarnwell.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# A key outside the 2,000 most frequent cannot account for more than 1/2,000 of the rows.
_MAX_HOT_KEYS = 2_000
_SAMPLED_ROWS_AT_THRESHOLD = 100
# Salts are hash-partitioned, so use several per partition to even out collisions.
_SALTS_PER_PARTITION = 16
_MAX_SALTS = 4_096
_MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys to distribute across tasks. The selection affects performance, never results.

    For a ``composite`` (struct) column, ``values`` holds the hashes of the keys.
    """

    column: str
    values: tuple[Any, ...] = ()
    composite: bool = False

    def __bool__(self) -> bool:
        return bool(self.values)

    @property
    def identity(self) -> Column:
        return xxhash64(self.column) if self.composite else col(self.column)

    @property
    def matches(self) -> Column:
        """A hot key predicate that is never null and supports pushdown for non-composite columns."""
        return col(self.column).isNotNull() & self.identity.isin(*self.values)

    def slice(self, bucket: Column) -> Column:
        """Return ``bucket`` for rows with a hot key and 0 for all other rows."""
        return when(self.matches, bucket).otherwise(0)


def find_hot_keys(key: str, *dfs: DataFrame) -> HotKeys:
    """Sample the key column to estimate which keys exceed ``spark.tarnwell.hotKeyRows`` rows."""
    keys = reduce(DataFrame.union, (df.select(key) for df in dfs))
    return find_hot_derived_keys(key, keys.filter(col(key).isNotNull()), lambda df: df)


def find_hot_derived_keys(
    key: str, df: DataFrame, derive_keys: Callable[[DataFrame], DataFrame]
) -> HotKeys:
    """Estimate hot keys in the output of ``derive_keys``, applying it only to the sampled rows."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / threshold)
    sampled_keys = derive_keys(df.sample(fraction, seed=0)).select(key)
    hot = HotKeys(
        key, composite=isinstance(sampled_keys.schema[0].dataType, StructType)
    )
    top_keys = (
        sampled_keys.groupBy(hot.identity)
        .agg(F.count("*").alias("_sampled"))
        .filter(col("_sampled") >= threshold * fraction)
        .orderBy(desc("_sampled"))
        .limit(_MAX_HOT_KEYS)
    )
    return replace(hot, values=tuple(row[0] for row in top_keys.collect()))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot: HotKeys,
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join distinct rows to a lookup table with one or a few rows per key, salting the hot keys.

    Adaptive query execution cannot split a skewed join whose other side was just aggregated by the
    same key, which is how lookup tables are usually built. ``how`` must be ``inner`` or ``left``,
    and ``extra_condition`` is an additional join predicate.
    """
    join_keys = [hot.column]
    if hot:
        num_salts = min(
            _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_SALTS
        )
        df = df.withColumn("_salt", hot.slice(expr(f"pmod(xxhash64(*), {num_salts})")))
        lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), hot.slice(lit(num_salts - 1))))
        )
        join_keys.append("_salt")
    if extra_condition is None:
        return df.join(lookup, join_keys, how).drop("_salt")
    lookup_aliases = {
        name: f"_looked_up_{index}" for index, name in enumerate(join_keys)
    }
    keys_match = all_of(
        col(name) == col(alias) for name, alias in lookup_aliases.items()
    )
    return df.join(
        lookup.withColumnsRenamed(lookup_aliases), keys_match & extra_condition, how
    ).drop("_salt", *lookup_aliases.values())


def shard_by_key(df: DataFrame, key: str, fanout: int = 1) -> list[DataFrame]:
    """Split ``df`` into shards with disjoint keys and repartition each according to its size.

    Each task gets about ``spark.tarnwell.taskRows`` rows, counting each input row ``fanout`` times.
    The first shard is partitioned by key, so further grouping within a key needs no shuffle. Hot
    keys, if any, form a second shard with round-robin partitioning.
    """
    hot = find_hot_keys(key, df)
    spark = df.sparkSession
    is_hot = hot.matches if hot else lit(False)
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    non_hot_partitions, hot_partitions = (
        max(count * fanout // rows_per_task + 1, spark.sparkContext.defaultParallelism)
        for count in df.agg(count_if(~is_hot), count_if(is_hot)).first()
    )
    non_hot_df = df.filter(~is_hot).repartition(non_hot_partitions, key)
    return (
        [non_hot_df, df.filter(is_hot).repartition(hot_partitions)]
        if hot
        else [non_hot_df]
    )


def prune_to_keys(
    df: DataFrame, keys_df: DataFrame, key: str, key_count: int | None = None
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` with a broadcast semi-join, if possible.

    This avoids shuffling irrelevant rows downstream. If ``keys_df`` has too many distinct keys to
    broadcast, ``df`` is returned unchanged, so callers must not rely on the filter for correctness.
    Pass ``key_count`` if an estimate of the distinct key count is already available.
    """
    if key_count is None:
        key_count = keys_df.agg(approx_count_distinct(key)).first()[0]
    if key_count > _MAX_BROADCAST_KEYS:
        return df
    return df.join(broadcast(keys_df.select(key).distinct()), key, "left_semi")


def quantile_band(df: DataFrame, column_name: str) -> Column:
    """Bucket a numeric or time column into numbered bands with roughly equal row counts.

    Band numbers never decrease as values increase, and nulls go in the first band. The boundaries
    are approximate, which only affects how balanced the bands are.
    """
    data_type = df.schema[column_name].dataType.simpleString()
    search_depth = min(
        _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession) - 1,
        _MAX_SALTS - 1,
    ).bit_length()
    levels = ", ".join(
        f"{index / 2**search_depth!r}D" for index in range(1, 2**search_depth)
    )
    quantiles_sql = f"CAST(approx_percentile({quote(column_name)}, array({levels}), {4 * 2**search_depth}) AS array<string>)"
    boundaries = df.selectExpr(quantiles_sql).first()[0]
    if boundaries is None:
        return lit(0)
    boundaries_sql = (
        f"CAST(array({', '.join(map(text_sql, boundaries))}) AS array<{data_type}>)"
    )
    strides = ", ".join(str(2**step) for step in reversed(range(search_depth)))
    bisect_sql = f"(_low, _stride) -> if({quote(column_name)} > {boundaries_sql}[_low + _stride - 1], _low + _stride, _low)"
    return expr(f"aggregate(array({strides}), 0, {bisect_sql})")
