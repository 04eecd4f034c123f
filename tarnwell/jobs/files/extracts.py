"""CSV, JSON and Parquet extracts. Each job writes an extract, then reads it back and returns it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnwell.errors import AlreadyExists
from tarnwell.functions.times import time_literal
from tarnwell.jobs.bank import load_dataset
from tarnwell.jobs.safeguards import must_raise
from tarnwell.sources.files import read_files, write_files
from tarnwell.sources.lake import Lake

SECOND_BATCH_FROM = "2021-12-01"


class _Extract:
    """A source dataset and the output directory for its extract."""

    def __init__(self, lake: Lake, data_dir: str, name: str, file_format: str):
        self.rows = load_dataset(lake.spark, data_dir, name)
        self.file_format = file_format
        self.path = lake.path("extracts", f"{name}.{file_format}")

    def write(
        self,
        mode: str,
        condition: Column | str = "true",
        partition_by: Sequence[str] = (),
    ) -> None:
        write_files(
            self.rows.filter(condition), self.file_format, self.path, mode, partition_by
        )

    def read(self) -> DataFrame:
        return read_files(
            self.rows.sparkSession, self.file_format, self.path, self.rows.schema
        )

    def append_by_arrival(self, cutoff: str) -> DataFrame:
        self.write("append", col("arrived_at") < time_literal(cutoff))
        self.write("append", col("arrived_at") >= time_literal(cutoff))
        return self.read()

    def write_once(self, second_batch_filter: str) -> DataFrame:
        """Archive all rows, verify that a second batch is rejected, and write it to a separate directory."""
        self.write("errorifexists")
        self.write("ignore", second_batch_filter)
        with must_raise(AlreadyExists):
            self.write("errorifexists", second_batch_filter)
        write_files(
            self.rows.filter(second_batch_filter),
            self.file_format,
            f"{self.path}.later",
            "ignore",
        )
        return self.read()


def csv_append(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    cut: str = SECOND_BATCH_FROM,
) -> DataFrame:
    """Append payments to a CSV directory in two batches, preserving precision, whitespace and newlines.

    Rows that arrived before ``cut`` create the directory and the rest are appended. Nulls, empty
    strings and strings that look like null markers remain distinct.
    """
    extract = _Extract(lake or Lake.sandbox(spark), data_dir, "card_payments", "csv")
    return extract.append_by_arrival(cut)


def json_append(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    cut: str = SECOND_BATCH_FROM,
) -> DataFrame:
    """Append nested web events to a JSON directory in two batches, preserving nested nulls.

    Rows that arrived before ``cut`` create the directory and the rest are appended. A null struct or
    array remains distinct from one that is empty or contains nulls.
    """
    extract = _Extract(lake or Lake.sandbox(spark), data_dir, "web_visits", "json")
    return extract.append_by_arrival(cut)


def csv_overwrite(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Overwrite a CSV extract of English documents with all documents.

    The first extract is fully replaced. Quotes and newlines are preserved in strings of any length.
    """
    extract = _Extract(lake or Lake.sandbox(spark), data_dir, "documents", "csv")
    extract.write("overwrite", "lang = 'en'")
    extract.write("overwrite")
    return extract.read()


def json_overwrite(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Overwrite a JSON extract of consenting accounts with all accounts.

    The first extract is fully replaced. Decimal precision and leading zeros in postcodes are preserved.
    """
    extract = _Extract(lake or Lake.sandbox(spark), data_dir, "accounts", "json")
    extract.write("overwrite", "consent")
    extract.write("overwrite")
    return extract.read()


def parquet_overwrite(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Overwrite payments partitioned by status with non-declined payments, leaving no stale partitions.

    The ``declined`` partition is removed even though the new data has no rows for it. Rows with a null
    status are kept, and an empty status is read back as null because both use the default partition.
    """
    extract = _Extract(
        lake or Lake.sandbox(spark), data_dir, "card_payments", "parquet"
    )
    extract.write("overwrite", partition_by=["status"])
    extract.write("overwrite", "NOT status <=> 'declined'", partition_by=["status"])
    return extract.read()


def csv_ignore_errorifexists(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Archive label events as CSV and verify that create-only save modes leave the archive unchanged.

    A second write is a no-op in ``ignore`` mode and raises in ``errorifexists`` mode.
    Returns the archive, which contains all input rows.
    """
    extract = _Extract(lake or Lake.sandbox(spark), data_dir, "account_targets", "csv")
    return extract.write_once("target_id = 'churn'")


def json_ignore_errorifexists(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Archive account updates as JSON and verify that create-only save modes leave the archive unchanged.

    A second write is a no-op in ``ignore`` mode and raises in ``errorifexists`` mode.
    Returns the archive, which contains all input rows.
    """
    extract = _Extract(lake or Lake.sandbox(spark), data_dir, "account_updates", "json")
    return extract.write_once("consent")


def parquet_ignore_errorifexists(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Archive web events as Parquet and verify that create-only save modes leave the archive unchanged.

    A second write is a no-op in ``ignore`` mode and raises in ``errorifexists`` mode.
    Returns the archive, which contains all input rows.
    """
    extract = _Extract(lake or Lake.sandbox(spark), data_dir, "web_visits", "parquet")
    return extract.write_once("account_id IS NOT NULL")
