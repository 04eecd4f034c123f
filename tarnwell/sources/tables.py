"""Path-based lake tables.

A write commits only if every row passes validation, and existing data stays readable if it fails.
Key-based writes rewrite only the affected partitions. Parquet has no cross-partition transactions,
so a table supports one writer at a time and every key-based write is idempotent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from tarnwell.errors import AlreadyExists, InvalidSetting, SchemaViolation
from tarnwell.functions.sql import select_columns, quote
from tarnwell.sources.files import WRITE_MODES, require_choice
from tarnwell.sources.folders import Folder
from tarnwell.sources.literals import literal_rows
from tarnwell.sources.partitions import PartitionLayout, PartitionId
from tarnwell.sources.schema import (
    TableSchema,
    enforce_schema,
    enforce_checks,
    reporting_violations,
    require_same_types,
    with_declared_types,
)
from tarnwell.sources.scratch import cached

LAKE_FORMATS = ("parquet", "delta")

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Writes to more partitions than this justify a shuffle to rebalance rows by partition.
_FILES_PER_TASK = 4
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    # Version 2 would publish the files of finished tasks even if the job then fails.
    "mapreduce.fileoutputcommitter.algorithm.version": "1",
}


class Table:
    """A path-based table with no catalog entry.

    ``lake_format`` has no fallback: ``delta`` fails if the Delta connector is missing.
    Without a declared schema, the first write defines the columns. The ``before_write`` hook
    receives the partitions that a write is about to modify, or None if it may modify any.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lake_format: str,
        schema: TableSchema | None = None,
    ):
        require_choice("the lake format", lake_format, LAKE_FORMATS)
        self.spark = spark
        self.path = path
        self.lake_format = lake_format
        self.schema = schema
        self.before_write: Callable[[set[PartitionId] | None], None] = (
            lambda partitions: None
        )
        self._folder = Folder(spark, path)
        self._layout = PartitionLayout(schema.partition_by if schema else ())
        self._key = list(schema.key) if schema else []

    def exists(self) -> bool:
        self._open()
        return self._folder.is_written() or self._has_log()

    def read(self, where: str | None = None) -> DataFrame:
        """Read the table. The SQL predicate ``where`` may reference hidden partition columns."""
        self._open()
        df = self._scan() if where is None else self._scan().filter(where)
        declared_columns = self.schema.fields.names if self.schema else []
        known_columns = {
            *declared_columns,
            *(spec.name for spec in self._layout.derived),
        }
        extra_columns = [name for name in df.columns if name not in known_columns]
        return select_columns(df, declared_columns + extra_columns)

    def read_partitions(self, partitions: set[PartitionId]) -> DataFrame:
        return self.read(self._layout.among_sql(partitions))

    def partitions_of(self, df: DataFrame) -> set[PartitionId]:
        """Return the partitions that ``df`` maps to. Only the partition source columns are needed."""
        return {tuple(row[0]) for row in self._partition_ids(df).distinct().collect()}

    def partition_columns(self) -> list[str] | None:
        """The columns that the stored table is partitioned by; None if nothing says so yet."""
        self._open()
        if self.lake_format == "delta" and self._has_log():
            return (
                self.spark.sql(f"DESCRIBE DETAIL delta.{quote(self.path)}")
                .first()
                .partitionColumns
            )
        columns, folder = [], self._folder
        while child := next(
            (name for name in folder.names() if name[0] not in "_."), None
        ):
            if "=" not in child:
                return columns
            columns.append(unquote(child.partition("=")[0]))
            folder /= child
        return columns or None

    def require_compatible(self, df: DataFrame) -> None:
        """Raise if the columns, types or partitioning are incompatible with the existing table."""
        partition_columns = self.partition_columns()
        if partition_columns not in (None, self._layout.names):
            raise SchemaViolation(
                f"the table is partitioned by {partition_columns}, which must be declared"
            )
        require_same_types(
            df, self.read(), bool(self.schema and self.schema.extensible)
        )

    def create(self, if_not_exists: bool = False) -> None:
        """Create an empty table with the declared schema. An existing table is never modified."""
        if self.schema is None:
            raise InvalidSetting("an empty table needs a declared schema")
        empty_df = literal_rows(self.spark, [], self.schema.fields)
        self.write(empty_df, "ignore" if if_not_exists else "errorifexists")

    def write(self, df: DataFrame, mode: str) -> None:
        """Write ``df`` using one of Spark's four save modes, or ``upsert``."""
        require_choice("the write mode", mode, (*WRITE_MODES, "upsert"))
        if mode == "upsert":
            self.upsert(df)
        elif mode == "overwrite":
            self.overwrite(df)
        elif mode == "append" or not self.exists():
            self.append(df)
        elif mode == "errorifexists":
            raise AlreadyExists(f"the table at {self.path} already exists")

    def append(self, df: DataFrame, partitions: set[PartitionId] | None = None) -> None:
        """Append rows, matching columns by name. The first append creates the table.

        Key uniqueness is checked only within ``df``; ``append_missing`` also checks existing rows.
        Passing a small set of target ``partitions`` skips the rebalance shuffle.
        """
        self._append(self._conformed(df), partitions)

    def append_missing(self, df: DataFrame) -> None:
        """Deduplicate by key and append only new keys, so replaying the input is idempotent.

        If the table has no key, entire rows are compared using null-safe equality.
        """
        df = self._typed(df)
        join_keys = self._key or df.columns
        partitions = None
        if self._layout and self._layout.follows_from(join_keys):
            partitions = self.partitions_of(df)
        new_df = df.dropDuplicates(join_keys)
        if self.exists():
            self._catch_up(partitions)
            existing_df = (
                self.read() if partitions is None else self.read_partitions(partitions)
            )
            equality_op = "=" if self._key else "<=>"
            join_condition = " AND ".join(
                f"new.{name} {equality_op} old.{name}" for name in map(quote, join_keys)
            )
            new_df = new_df.alias("new").join(
                existing_df.alias("old"), expr(join_condition), "left_anti"
            )
        self._append(self._conformed(new_df, unique=True), partitions)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema. ``df`` may be derived from this table."""
        if self.exists():
            self._replace_all(self._conformed(df))
        else:
            self._add(self._conformed(df))

    def drop_columns(self, columns: Collection[str]) -> None:
        """Drop these undeclared columns, if present, by rewriting every file without a shuffle."""
        if self.schema and set(columns) & set(self.schema.fields.names):
            raise InvalidSetting(
                "a table's declared columns, its key among them, cannot be dropped"
            )
        self._catch_up()
        existing_df = self.read()
        remaining_columns = [
            name for name in existing_df.columns if name not in columns
        ]
        if remaining_columns != existing_df.columns:
            self._replace_all(
                select_columns(existing_df, remaining_columns), gather=False
            )

    def upsert(
        self,
        df: DataFrame,
        *,
        delete: DataFrame | None = None,
        stored_in: str | None = None,
        unique: bool = False,
    ) -> None:
        """Replace entire rows with matching keys, insert the rest, and delete the keys in ``delete``.

        A source with null or duplicate keys is rejected. ``unique`` skips the duplicate check,
        for input that was just aggregated by key. ``stored_in`` is a SQL predicate on partition
        columns that prunes the key lookup; the caller guarantees that these keys exist in no
        other partition.
        """

        def replace_matches(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            unmatched_df = target_df.join(
                self._keys_of(df, delete), self._key, "left_anti"
            )
            return unmatched_df.unionByName(source_df, allowMissingColumns=True)

        self.merge(
            df, replace_matches, other_keys=delete, stored_in=stored_in, unique=unique
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: MergeFunction,
        *,
        other_keys: DataFrame | None = None,
        partitions: set[PartitionId] | None = None,
        stored_in: str | None = None,
        unique: bool = False,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(target_df, df)``.

        ``target_df`` contains all existing rows of the partitions affected by ``df`` or
        ``other_keys``. ``merge_fn`` may update or delete only rows with those keys, and must retain
        every key in ``df``. Passing ``partitions`` skips the scan for affected partitions.
        """
        if not self._key:
            raise InvalidSetting("merging into a table needs a schema with a key")
        source_df = self._conformed(df, partitions, unique)
        if not self.exists():
            self._add(source_df, partitions)
            return
        self._catch_up(partitions)
        self.require_compatible(source_df)
        if partitions is not None:
            merged_df = merge_fn(self.read_partitions(partitions), source_df)
            self._replace_partitions(merged_df, partitions, at_risk=set())
            return
        with cached(df):
            if self._layout:
                affected_partitions, at_risk = self._partitions_touched(
                    df, other_keys, stored_in
                )
                merged_df = merge_fn(
                    self.read_partitions(affected_partitions), source_df
                )
                self._replace_partitions(merged_df, affected_partitions, at_risk)
            else:
                self._replace_all(merge_fn(self.read(), source_df))

    def overwrite_partitions(self, df: DataFrame, partitions: set[PartitionId]) -> None:
        """Overwrite all the given partitions with ``df``, which may be derived from this table."""
        source_df = self._conformed(df, partitions)
        if not self.exists():
            self._add(source_df, partitions)
            return
        self._catch_up(partitions)
        self.require_compatible(source_df)
        with cached(df):
            self._replace_partitions(source_df, partitions, at_risk=partitions)

    def _open(self) -> None:
        self._folder.recover()
        # Treating a Delta table as plain Parquet would expose deleted rows and lose new writes.
        if self.lake_format == "parquet" and self._has_log():
            raise InvalidSetting(
                f"{self.path} is a Delta table, but the lake format is parquet"
            )

    def _has_log(self) -> bool:
        return (self._folder / "_delta_log").exists()

    def _keys_of(self, df: DataFrame, other_keys: DataFrame | None) -> DataFrame:
        keys_df = select_columns(self._typed(df), self._key)
        return (
            keys_df
            if other_keys is None
            else keys_df.union(select_columns(self._typed(other_keys), self._key))
        )

    def _partitions_touched(
        self, df: DataFrame, other_keys: DataFrame | None, stored_in: str | None
    ) -> tuple[set[PartitionId], set[PartitionId]]:
        """Return the partitions to rewrite and the subset of them that may become empty."""
        roles_df = self._partition_ids(df).selectExpr("*", "'gains' AS role")
        if not self._layout.follows_from(self._key):
            # A key may move between partitions, so look up its current one, reading only key columns.
            lookup_keys_df = self._keys_of(df, other_keys).selectExpr(
                "*", "'loses' AS _role"
            )
            existing_keys_df = self._partition_ids(
                self.read(stored_in), *self._key
            ).join(lookup_keys_df, self._key, "left")
            roles_df = roles_df.union(
                existing_keys_df.selectExpr("_partition", "nvl(_role, 'keeps')")
            )
        elif other_keys is not None:
            roles_df = roles_df.union(
                self._partition_ids(other_keys).selectExpr("*", "'loses'")
            )
        partitions_by_role = defaultdict(set)
        for partition_values, role in roles_df.distinct().collect():
            partitions_by_role[role].add(tuple(partition_values))
        known_non_empty = (
            partitions_by_role["gains"]
            if self._layout.follows_from(self._key)
            else partitions_by_role["keeps"]
        )
        return (
            partitions_by_role["gains"] | partitions_by_role["loses"],
            partitions_by_role["loses"] - known_non_empty,
        )

    def _partition_ids(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        partition_id_sql = f"{self._layout.id_sql} AS _partition"
        return self._layout.with_derived(self._typed(df)).selectExpr(
            partition_id_sql, *map(quote, extra_columns)
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return with_declared_types(df, self.schema)

    def _conformed(
        self,
        df: DataFrame,
        partitions: set[PartitionId] | None = None,
        unique: bool = False,
    ) -> DataFrame:
        df = enforce_schema(df, self.schema, unique) if self.schema else df
        if partitions is None:
            return df
        outside_partitions_sql = f"NOT {self._layout.among_sql(partitions)}"
        validated_df = enforce_checks(
            self._layout.with_derived(df),
            {"a row lies in another partition": outside_partitions_sql},
        )
        return select_columns(validated_df, df.columns)

    def _scan(self) -> DataFrame:
        reader = self.spark.read.format(self.lake_format)
        if self.schema and self.lake_format == "parquet":
            if self.schema.extensible:
                reader = reader.option("mergeSchema", True)
            else:
                hidden_column_defs = (
                    f"{quote(spec.name)} {spec.data_type}"
                    for spec in self._layout.derived
                )
                reader = reader.schema(
                    ", ".join([self.schema.fields.toDDL(), *hidden_column_defs])
                )
        return reader.load(self.path)

    def _writer(self, df: DataFrame, gather: bool) -> DataFrameWriter:
        partition_columns = self._layout.names
        df = self._layout.with_derived(df)
        if partition_columns and gather:
            # Rebalancing coalesces small partitions and splits large ones across tasks, producing
            # evenly sized files regardless of partition skew.
            df = df.hint("rebalance", *map(quote, partition_columns))
        return (
            df.write.format(self.lake_format)
            .partitionBy(*partition_columns)
            .options(**_WRITE_OPTIONS)
        )

    def _append(
        self, df: DataFrame, partitions: set[PartitionId] | None = None
    ) -> None:
        if self.exists():
            self.require_compatible(df)
            df = df if self.schema else select_columns(df, self.read().columns)
        self._add(df, partitions)

    @reporting_violations()
    def _add(self, df: DataFrame, partitions: set[PartitionId] | None = None) -> None:
        self.before_write(partitions)
        self._writer(df, _has_many_partitions(partitions)).mode("append").option(
            "mergeSchema", True
        ).save(self.path)
        self._written(df, partitions)

    @reporting_violations()
    def _replace_all(self, df: DataFrame, gather: bool = True) -> None:
        self.before_write(None)
        writer = self._writer(df, gather)
        if self.lake_format == "delta":
            writer.mode("overwrite").option("overwriteSchema", True).save(self.path)
        else:
            self._folder.replace(writer.save)
        self._written(df, None, replaced=True)

    @reporting_violations()
    def _replace_partitions(
        self, df: DataFrame, partitions: set[PartitionId], at_risk: set[PartitionId]
    ) -> None:
        self.before_write(partitions)
        writer = self._writer(df, _has_many_partitions(partitions)).mode("overwrite")
        if self.lake_format == "delta":
            partition_filter = self._layout.among_sql(partitions)
            writer.options(replaceWhere=partition_filter, mergeSchema=True).save(
                self.path
            )
        else:
            empty_partitions = at_risk - self.partitions_of(df) if at_risk else set()
            # Dynamic partition overwrite stages files and swaps directories only on job commit. It
            # skips partitions that receive no rows, so those are overwritten with an empty file.
            writer.option("partitionOverwriteMode", "dynamic").save(self.path)
            for partition_id in empty_partitions:
                empty_df = literal_rows(self.spark, [], df.schema).drop(
                    *self._layout.names
                )
                empty_df.write.parquet(
                    f"{self.path}/{self._layout.folder_of(partition_id)}", "overwrite"
                )
        self._written(df, partitions)

    def _catch_up(self, partitions: set[PartitionId] | None = None) -> None:
        """Hook called before a write that must see every row in ``partitions`` (all, if None)."""

    def _written(
        self, df: DataFrame, partitions: set[PartitionId] | None, replaced: bool = False
    ) -> None:
        """Hook called after files are written. A no-op for tables without a catalog entry."""


def _has_many_partitions(partitions: set[PartitionId] | None) -> bool:
    return partitions is None or len(partitions) > _FILES_PER_TASK
