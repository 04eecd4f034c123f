"""Data lake environments and the naming convention that isolates them."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tarnwell.errors import InvalidSetting
from tarnwell.sources.catalog_tables import CatalogTable, create_database
from tarnwell.sources.files import require_choice
from tarnwell.sources.schema import TableSchema
from tarnwell.sources.scratch import checkpoint_root
from tarnwell.sources.tables import LAKE_FORMATS, Table

ENVIRONMENTS = ("dev", "test", "rc", "prod")

_IDENTIFIER = re.compile(r"([a-z0-9_]+)\.([a-z0-9_]+)")


@dataclass(frozen=True)
class Lake:
    """Resolves ``database.table`` identifiers to environment-specific catalog names and paths.

    In ``prod``, ``silver.accounts`` is the catalog table ``prod_silver.accounts`` with its files
    at ``<root>/prod/silver/accounts.delta``. Both lake formats use the ``.delta`` suffix. A
    ``namespace`` is appended to database names, so that several lakes can share one catalog.
    """

    spark: SparkSession
    root: str
    environment: str
    lake_format: str
    namespace: str = ""

    def __post_init__(self) -> None:
        require_choice("the environment", self.environment, ENVIRONMENTS)
        require_choice("the lake format", self.lake_format, LAKE_FORMATS)

    @classmethod
    def sandbox(
        cls, spark: SparkSession, environment: str = "dev", lake_format: str = "parquet"
    ) -> Lake:
        """Return a new, empty lake in the shared checkpoint directory, isolated from other runs."""
        namespace = uuid.uuid4().hex[:12]
        root = f"{checkpoint_root(spark)}/lake-{namespace}"
        return cls(spark, root, environment, lake_format, namespace)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), self.environment, *parts])

    def scoped_name(self, name: str) -> str:
        """Qualify a database or exported table name with the environment and namespace."""
        return "_".join(filter(None, [self.environment, name, self.namespace]))

    def create_database(self, name: str) -> None:
        create_database(self.spark, self.scoped_name(name), self.path(name))

    def table(self, identifier: str, schema: TableSchema | None = None) -> CatalogTable:
        """Resolve ``database.table`` to this environment's catalog table, which may not exist yet."""
        database, table = _split_identifier(identifier)
        path = self.table_path(identifier)
        return CatalogTable(
            self.spark,
            self.scoped_name(database),
            table,
            path,
            self.lake_format,
            schema,
        )

    def path_table(self, identifier: str, schema: TableSchema | None = None) -> Table:
        """Return the path-based table for this identifier, bypassing the catalog."""
        return Table(self.spark, self.table_path(identifier), self.lake_format, schema)

    def table_path(self, identifier: str) -> str:
        database, table = _split_identifier(identifier)
        return self.path(database, f"{table}.delta")


def _split_identifier(identifier: str) -> tuple[str, str]:
    match = _IDENTIFIER.fullmatch(identifier)
    if not match:
        raise InvalidSetting(
            f"expected database.table in lower case, not {identifier!r}"
        )
    return match[1], match[2]
