"""Create and load the label event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnwell.errors import AlreadyExists
from tarnwell.jobs.bank import ACCOUNT, load_dataset
from tarnwell.jobs.safeguards import must_raise
from tarnwell.sources.lake import Lake
from tarnwell.store.targets import TargetStore


def target_store_setup(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Create and load the account targets table, and verify that a second setup raises ``AlreadyExists``.

    The database is created if it does not exist. The table starts empty, has three non-nullable
    columns and does not deduplicate events. Returns the table contents.
    """
    store = TargetStore(lake or Lake.sandbox(spark), ACCOUNT)
    store.set_up()
    store.events.append(load_dataset(spark, data_dir, "account_targets"))
    with must_raise(AlreadyExists):
        store.set_up()
    return store.events.read()


def target_dictionary_setup(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Create and load path-based target dictionary and event tables, and report target usage.

    Returns every target id in either table, with its description, event count and account count, so
    both undocumented and unused targets can be identified.
    """
    store = TargetStore(lake or Lake.sandbox(spark), ACCOUNT, in_catalog=False)
    store.set_up()
    store.describe(load_dataset(spark, data_dir, "target_dictionary"))
    store.events.append(load_dataset(spark, data_dir, "account_targets"))
    return store.usage()
