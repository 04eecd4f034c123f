"""Jobs for path-based tables stored in the lake's table format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnwell.errors import AlreadyExists
from tarnwell.functions.times import time_literal
from tarnwell.jobs.bank import AS_OF, load_dataset
from tarnwell.jobs.safeguards import must_raise
from tarnwell.sources.lake import Lake


def lake_overwrite(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Overwrite the web events table in place, dropping duplicates and rows with a null event time.

    The cleaned rows are fully written before they replace the table, so a failure leaves the existing
    data readable. Returns the table, with one row per visit.
    """
    table = (lake or Lake.sandbox(spark)).path_table("bronze.web_visits")
    table.write(load_dataset(spark, data_dir, "web_visits"), "ignore")
    table.overwrite(table.read("event_time IS NOT NULL").dropDuplicates(["visit_id"]))
    return table.read()


def lake_ignore_errorifexists(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Archive the feature history and verify that ``ignore`` and ``errorifexists`` leave it unchanged.

    The rejected rows are written to a separate table instead.
    """
    lake = lake or Lake.sandbox(spark)
    table = lake.path_table("archive.features")
    history = load_dataset(spark, data_dir, "stored_features")
    latest_snapshot = history.filter(col("timestamp") == time_literal(AS_OF))
    table.write(history, "errorifexists")
    table.write(latest_snapshot, "ignore")
    with must_raise(AlreadyExists):
        table.write(latest_snapshot, "errorifexists")
    lake.path_table("archive.later_features").write(latest_snapshot, "ignore")
    return table.read()
