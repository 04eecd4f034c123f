"""Jobs that search for, register and delete features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tarnwell.functions.times import DEFAULT_WINDOWS, Windows
from tarnwell.jobs.bank import (
    ACCOUNT,
    get_or_seed_catalog,
    get_or_seed_store,
    load_dataset,
)
from tarnwell.monitoring.inventory import build_inventory
from tarnwell.sources.lake import Lake
from tarnwell.store.catalog import Search, entries_from_specs, run_searches

SAVED_SEARCHES = {
    "core": Search("account", tags=["core"]),
    "contact": Search(
        "account",
        templates=["login_count_{time_window}", "support_calls_{time_window}"],
        time_windows=["30d", "90d"],
    ),
    "narrow": Search(
        "account",
        templates=["balance_avg_{time_window}", "credit_use"],
        categories=["balances", "credit"],
        time_windows=["14d"],
        tags=["money", "risk"],
    ),
    "visitor": Search("visitor"),
}


def catalog_search(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Mapping[str, Search] = SAVED_SEARCHES,
) -> DataFrame:
    """Run saved catalog searches that filter by entity, template, category, window and tag.

    An entry must pass every filter in a search by exactly matching any one of that filter's values.
    Returns one row per search and matching entry.
    """
    matches = run_searches(load_dataset(spark, data_dir, "feature_catalog"), searches)
    return matches.drop("dtype", "fill_value", "tags")


def feature_register(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Register the declared features in the catalog, one entry per template and window.

    This makes them discoverable before they are built. Entries are upserted by entity and name,
    leaving all others unchanged. Returns the full catalog.
    """
    catalog = get_or_seed_catalog(lake or Lake.sandbox(spark), data_dir)
    catalog.load(
        entries_from_specs(load_dataset(spark, data_dir, "feature_specs"), windows)
    )
    return catalog.read().drop("dtype")


def feature_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    templates: Sequence[str] = ("support_calls_{time_window}", "credit_use"),
) -> DataFrame:
    """Delete account features by template from the store and catalog, and list the remaining ones.

    The names are logged as a warning first, and an empty selection is a no-op. Returns every remaining
    catalog entry or store column, with its registration status and non-null count.
    """
    lake = lake or Lake.sandbox(spark)
    store = get_or_seed_store(lake, data_dir)
    catalog = get_or_seed_catalog(lake, data_dir)
    store.delete_templates(templates)
    return build_inventory(store.read(), catalog.read(), ACCOUNT)
