"""Feature builds driven by declarations in the feature spec table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnwell.definitions import Entity
from tarnwell.functions.times import DEFAULT_WINDOWS, Windows, parse_windows
from tarnwell.jobs.bank import (
    ACCOUNT,
    AS_OF,
    TARGET_SHIFT,
    TARGETS_FROM,
    TARGETS_TO,
    load_dataset,
)
from tarnwell.operators.reshape import unpivot_templates
from tarnwell.plans.as_of import AsOf, BeforeTargets, Snapshot
from tarnwell.plans.build import FeatureGroup, build_features
from tarnwell.sources.lake import Lake
from tarnwell.sources.literals import literal_rows
from tarnwell.store.declarations import declared_features
from tarnwell.store.features import FeatureStore


def declared_feature_build(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    entity: Entity = ACCOUNT,
    as_of: str = AS_OF,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Build an entity's declared features into a wide feature table and unpivot them by template.

    To add a feature, add a row to ``feature_specs``; specs that cannot be computed from card payments
    are skipped. Returns one row per entity ID and template, with a value column for each window.
    """
    store = FeatureStore(lake or Lake.sandbox(spark), entity)
    return _build_declared_features(store, data_dir, Snapshot(as_of), windows).drop(
        entity.time_column
    )


def declared_target_build(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    target_id: str = "churn",
    date_from: str = TARGETS_FROM,
    date_to: str = TARGETS_TO,
    shift: str = TARGET_SHIFT,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Build point-in-time values of the declared account features before each event of a target.

    This lets a model's training table and its serving snapshots share the same feature definitions.
    Returns one row per account, as-of time and template.
    """
    store = FeatureStore(lake or Lake.sandbox(spark), ACCOUNT, grain="year")
    targets = load_dataset(spark, data_dir, "account_targets")
    return _build_declared_features(
        store,
        data_dir,
        BeforeTargets(targets, date_from, date_to, shift, target_id),
        windows,
    )


def _build_declared_features(
    store: FeatureStore, data_dir: str, as_of: AsOf, windows: Windows
) -> DataFrame:
    spark, entity = store.lake.spark, store.entity
    payments = load_dataset(spark, data_dir, "card_payments")
    features = declared_features(
        load_dataset(spark, data_dir, "feature_specs"), entity, payments
    )
    if not features:
        value_schema = ", ".join(
            f"value_{window.label} double" for window in parse_windows(windows)
        )
        return literal_rows(
            spark, [], f"{entity.key_schema}, feature_template string, {value_schema}"
        )
    group = FeatureGroup.windowed(payments, "event_time", features)
    build_features(store, {"declared": [group]}, as_of, windows)
    return unpivot_templates(as_of.stored(store), entity.key, features, windows)
