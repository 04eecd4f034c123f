"""Storage for an entity's label events and the target dictionary shared by all entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tarnwell.definitions import Entity
from tarnwell.sources.files import require_choice
from tarnwell.sources.lake import Lake
from tarnwell.sources.partitions import GRAINS, infer_grain
from tarnwell.sources.schema import TableSchema
from tarnwell.store import FEATURE_DATABASE

DICTIONARY_SCHEMA = TableSchema(
    "target_id string NOT NULL, description string", key=["target_id"]
)


class TargetStore:
    """Manages the ``events`` and ``dictionary`` tables, as catalog or path-based tables.

    If ``grain`` is set, a new events table is partitioned by that period, so appends deduplicate
    against the affected partitions only. An existing table keeps its partitioning.
    """

    def __init__(
        self,
        lake: Lake,
        entity: Entity,
        in_catalog: bool = True,
        grain: str | None = None,
    ):
        open_table = lake.table if in_catalog else lake.path_table
        identifier = f"{FEATURE_DATABASE}.targets_{entity.name}"
        partition_columns = open_table(identifier).partition_columns()
        grain = (
            grain
            if partition_columns is None
            else infer_grain(partition_columns, entity.time_column)
        )
        if grain is not None:
            require_choice("the grain", grain, tuple(GRAINS))
        partition_spec = [GRAINS[grain](entity.time_column)] if grain else []
        schema = TableSchema(
            f"{entity.key_schema}, target_id string NOT NULL",
            partition_by=partition_spec,
        )
        self.lake = lake
        self.entity = entity
        self.in_catalog = in_catalog
        self.events = open_table(identifier, schema)
        self.dictionary = open_table(
            f"{FEATURE_DATABASE}.target_dictionary", DICTIONARY_SCHEMA
        )

    def set_up(self, if_not_exists: bool = False) -> None:
        """Create the entity's empty events table. By default, fail if it exists, leaving it intact.

        The database and dictionary are shared, so they are created only if missing.
        """
        if self.in_catalog:
            self.lake.create_database(FEATURE_DATABASE)
        self.events.create(if_not_exists)
        self.dictionary.create(if_not_exists=True)

    def describe(self, descriptions_df: DataFrame) -> None:
        """Upsert target descriptions, keeping the maximum non-null description for duplicate IDs."""
        deduplicated_df = descriptions_df.groupBy("target_id").agg(
            F.max("description").alias("description")
        )
        self.dictionary.upsert(deduplicated_df)

    def usage(self) -> DataFrame:
        """Return dictionary membership and event and entity counts for each target in either table."""
        counts_df = (
            self.events.read()
            .groupBy("target_id")
            .agg(
                count("*").alias("events"),
                count_distinct(self.entity.id_column).alias("ids"),
            )
        )
        dictionary_df = self.dictionary.read().withColumn("listed", lit(True))
        return dictionary_df.join(counts_df, "target_id", "full").selectExpr(
            "target_id",
            "listed IS NOT NULL AS listed",
            "description",
            "nvl(events, 0) AS event_count",
            f"nvl(ids, 0) AS {self.entity.name}_count",
        )
