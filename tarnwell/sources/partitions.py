"""Partition transforms, table layouts and partition pruning predicates."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tarnwell.functions.sql import quote, text_sql

# Identifies a partition by its column values as strings, with None for null.
PartitionId = tuple[str | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that are percent-encoded in Hive-style partition paths.
_ESCAPED_CODE_POINTS = [*range(1, 32), 127, *map(ord, "\"#%'*/:=?\\{[]^")]
_FOLDER_ESCAPES = {code: f"%{code:02X}" for code in _ESCAPED_CODE_POINTS}


@dataclass(frozen=True)
class Partition:
    """A partition column. If ``sql`` is set, it is derived from ``source`` and hidden from readers."""

    name: str
    source: str
    sql: str | None = None
    data_type: str | None = None


def by_column(column: str) -> Partition:
    return Partition(column, column)


def by_text(column: str) -> Partition:
    """Partition by a string column. Unlike ``by_column``, distinguish empty strings from null."""
    return Partition(
        f"{column}_text", column, f"concat('_', {quote(column)})", "string"
    )


def by_day(column: str) -> Partition:
    return Partition(f"{column}_day", column, f"CAST({quote(column)} AS DATE)", "date")


def by_month(column: str) -> Partition:
    return _by_period(column, "month")


def by_year(column: str) -> Partition:
    return _by_period(column, "year")


def by_hash(column: str, num_buckets: int) -> Partition:
    bucket_sql = f"pmod(xxhash64({quote(column)}), {num_buckets})"
    return Partition(f"{column}_bucket_of_{num_buckets}", column, bucket_sql, "bigint")


GRAINS = {"day": by_day, "month": by_month, "year": by_year}


def infer_grain(partition_columns: Sequence[str] | None, column: str) -> str | None:
    """Infer the time grain of ``column``, if any, from a table's partition column names."""
    return next(
        (
            grain
            for grain, transform in GRAINS.items()
            if partition_columns == [transform(column).name]
        ),
        None,
    )


def infer_bucket_count(partition_columns: Sequence[str] | None) -> int | None:
    """Infer the number of hash buckets, if any, from a table's partition column names."""
    counts = (
        name.rpartition("_bucket_of_")[2]
        for name in partition_columns or ()
        if "_bucket_of_" in name
    )
    return next(map(int, counts), None)


class PartitionLayout:
    """A table's partition columns, outermost first. Falsy for an unpartitioned table."""

    def __init__(self, specs: Sequence[Partition]):
        self.names = [spec.name for spec in specs]
        self.derived = [spec for spec in specs if spec.sql]
        self._sources = {spec.source for spec in specs}

    def __bool__(self) -> bool:
        return bool(self.names)

    def follows_from(self, columns: Sequence[str]) -> bool:
        """Return whether ``columns`` fully determine a row's partition."""
        return self._sources <= set(columns)

    def with_derived(self, df: DataFrame) -> DataFrame:
        derived_exprs = [f"{spec.sql} AS {quote(spec.name)}" for spec in self.derived]
        return df.selectExpr("*", *derived_exprs) if derived_exprs else df

    @property
    def id_sql(self) -> str:
        """The SQL expression for a row's ``PartitionId``. Empty strings map to the null partition."""
        value_exprs = (
            f"nullif(CAST({quote(name)} AS STRING), '')" for name in self.names
        )
        return f"array({', '.join(value_exprs)})"

    def among_sql(self, partition_ids: Collection[PartitionId]) -> str:
        """Build a predicate for these partitions, using only partition columns to allow pruning."""
        id_literals = sorted(
            f"array({', '.join(map(text_sql, partition_id))})"
            for partition_id in partition_ids
        )
        return (
            f"{self.id_sql} IN ({', '.join(id_literals)})" if id_literals else "false"
        )

    def folder_of(self, partition_id: PartitionId) -> str:
        """Return a partition's path relative to the table root."""
        return "/".join(
            f"{name.translate(_FOLDER_ESCAPES)}={(value or _NULL_PARTITION).translate(_FOLDER_ESCAPES)}"
            for name, value in zip(self.names, partition_id)
        )


def _by_period(column: str, period: str) -> Partition:
    period_start_sql = f"trunc(CAST({quote(column)} AS DATE), '{period}')"
    return Partition(f"{column}_{period}", column, period_start_sql, "date")
