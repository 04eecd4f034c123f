"""Reconciliation of catalog entries against feature store columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from tarnwell.definitions import Entity
from tarnwell.functions.sql import quote, text_sql


def build_inventory(
    history: DataFrame, catalog_entries: DataFrame, entity: Entity
) -> DataFrame:
    """List every catalog entry and store column with ``in_catalog`` and ``filled_cells``.

    ``filled_cells`` counts non-null values. It is null for entries that have no column in this
    entity's store.
    """
    feature_names = [name for name in history.columns if name not in entity.key]
    counts_sql = ", ".join(
        f"{text_sql(name)}, count({quote(name)})" for name in feature_names
    )
    store_features = history.agg(
        expr(f"CAST(map({counts_sql}) AS map<string, bigint>) AS counts")
    ).select(
        lit(entity.name).alias("entity"),
        explode("counts").alias("feature", "filled_cells"),
    )
    catalog_features = catalog_entries.selectExpr("entity", "feature", "true AS listed")
    return (
        catalog_features.unionByName(store_features, allowMissingColumns=True)
        .groupBy("entity", "feature")
        .agg(
            expr("count(listed) > 0 AS in_catalog"),
            F.max("filled_cells").alias("filled_cells"),
        )
    )
