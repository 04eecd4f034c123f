"""Lake tables that are registered in the Spark catalog."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnwell.errors import AlreadyExists, NotFound
from tarnwell.functions.sql import quote, text_sql
from tarnwell.sources.folders import Folder
from tarnwell.sources.partitions import PartitionId
from tarnwell.sources.schema import TableSchema
from tarnwell.sources.tables import Table


class CatalogTable(Table):
    """An external table at a fixed path, whose catalog entry is synced after every write.

    A table registered under the same name at another location is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        path: str,
        lake_format: str,
        schema: TableSchema | None = None,
    ):
        super().__init__(spark, path, lake_format, schema)
        self.name = f"{database}.{table}"
        self._database = database
        self._sql_name = f"{quote(database)}.{quote(table)}"
        self._is_ours = False

    def exists(self) -> bool:
        """Return whether the table exists, registering it if it has files but no catalog entry."""
        has_files = super().exists()
        if self._is_registered():
            return True
        if has_files:
            self._register(
                super()._scan().schema, self.partition_columns() or self._layout.names
            )
        return has_files

    def location(self) -> str:
        """Return the table location recorded in the catalog."""
        return Folder(self.spark, self._entry()["location"]).qualified_path

    def partition_columns(self) -> list[str] | None:
        columns = super().partition_columns()
        if columns is None and self._is_registered():
            return self._entry().get("partition_columns", [])
        return columns

    def _entry(self) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self._sql_name} AS JSON").first()[0]
        )

    def _is_registered(self) -> bool:
        if not self.spark.catalog.tableExists(self._sql_name):
            return False
        if not self._is_ours and self.location() != self._folder.qualified_path:
            raise AlreadyExists(
                f"{self.name} is registered at {self.location()}, not {self.path}"
            )
        self._is_ours = True
        return True

    def _scan(self) -> DataFrame:
        if not (self._is_ours or self.exists()):
            raise NotFound(f"there is no table {self.name} at {self.path}")
        return self.spark.table(self._sql_name)

    def _catch_up(self, partitions: set[PartitionId] | None = None) -> None:
        # An earlier run may have stopped after writing a partition but before registering it.
        if self._layout and self.partition_columns() == self._layout.names:
            self._refresh(self._layout.names, partitions)

    def _written(
        self, df: DataFrame, partitions: set[PartitionId] | None, replaced: bool = False
    ) -> None:
        written_df = self._layout.with_derived(df)
        if not self._is_registered():
            self._register(written_df.schema, self._layout.names)
        elif self.lake_format == "parquet":
            self._update_entry(written_df, partitions, replaced)

    def _update_entry(
        self, written_df: DataFrame, partitions: set[PartitionId] | None, replaced: bool
    ) -> None:
        catalog_dtypes = dict(self.spark.table(self._sql_name).dtypes)
        if replaced and (
            catalog_dtypes != dict(written_df.dtypes)
            or self._entry().get("partition_columns", []) != self._layout.names
        ):
            # The catalog only supports adding columns. Dropping an external table keeps its files.
            self.spark.sql(f"DROP TABLE {self._sql_name}")
            self._register(written_df.schema, self._layout.names)
            return
        new_columns = StructType(
            [field for field in written_df.schema if field.name not in catalog_dtypes]
        )
        if new_columns.fields:
            columns_ddl = new_columns.toNullable().toDDL()
            self.spark.sql(f"ALTER TABLE {self._sql_name} ADD COLUMNS ({columns_ddl})")
        self._refresh(self._layout.names, partitions)

    def _register(self, fields: StructType, partition_columns: list[str]) -> None:
        create_database(self.spark, self._database, self.path.rpartition("/")[0])
        definition = f"USING {self.lake_format}"
        if self.lake_format == "parquet":
            definition = f"({fields.toNullable().toDDL()}) {definition}"
            if partition_columns:
                definition += (
                    f" PARTITIONED BY ({', '.join(map(quote, partition_columns))})"
                )
        location = text_sql(self._folder.qualified_path)
        self.spark.sql(
            f"CREATE TABLE {self._sql_name} {definition} LOCATION {location}"
        )
        self._is_ours = True
        self._refresh(partition_columns)

    def _refresh(
        self, partition_columns: list[str], partitions: set[PartitionId] | None = None
    ) -> None:
        """Register ``partitions`` in the catalog. Without them, discovery lists the whole table."""
        if partition_columns and self.lake_format == "parquet":
            if partitions is None or any(None in values for values in partitions):
                self.spark.sql(f"REPAIR TABLE {self._sql_name} SYNC PARTITIONS")
                return
            existing = [
                values
                for values in partitions
                if (self._folder / self._layout.folder_of(values)).exists()
            ]
            if existing:
                specs = " ".join(
                    _partition_spec(partition_columns, values) for values in existing
                )
                self.spark.sql(
                    f"ALTER TABLE {self._sql_name} ADD IF NOT EXISTS {specs}"
                )
        self.spark.catalog.refreshTable(self._sql_name)


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Create a database at ``path`` unless one with that name already exists."""
    location = text_sql(Folder(spark, path).qualified_path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION {location}")


def _partition_spec(names: list[str], values: PartitionId) -> str:
    assignments = ", ".join(
        f"{quote(name)} = {text_sql(value)}" for name, value in zip(names, values)
    )
    return f"PARTITION ({assignments})"
