"""Feature storage: one wide table per entity, keyed by ID and as-of time."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tarnwell.definitions import Entity, Feature, expand_features
from tarnwell.functions.sql import select_columns, quote
from tarnwell.functions.times import (
    DEFAULT_WINDOWS,
    Instant,
    Windows,
    parse_instant,
    parse_windows,
    time_literal,
)
from tarnwell.operators.combine import merge_cells, merge_few_cells
from tarnwell.sources.catalog_tables import CatalogTable
from tarnwell.sources.files import require_choice
from tarnwell.sources.folders import Folder
from tarnwell.sources.lake import Lake
from tarnwell.sources.partitions import GRAINS, PartitionId, infer_grain
from tarnwell.sources.schema import TableSchema, enforce_schema
from tarnwell.sources.scratch import collect_bounded
from tarnwell.store import FEATURE_DATABASE
from tarnwell.store.catalog import (
    MAX_FEATURES,
    FeatureCatalog,
    Search,
    fill_from_catalog,
)
from tarnwell.store.latest import LatestRows

logger = logging.getLogger(__name__)


class FeatureStore:
    """Manages an entity's feature table and its catalog entries.

    The table is partitioned by as-of time, so a run rewrites only the partitions it computed.
    ``grain`` applies when the table is created: use ``day`` for daily snapshots, and ``month`` or
    ``year`` for sparse or irregular as-of times, which would otherwise create many small partitions.
    """

    def __init__(self, lake: Lake, entity: Entity, grain: str = "day"):
        self.lake = lake
        self.entity = entity
        self.catalog = FeatureCatalog(lake)
        self._identifier = f"{FEATURE_DATABASE}.features_{entity.name}"
        self.grain = (
            infer_grain(
                lake.table(self._identifier).partition_columns(), entity.time_column
            )
            or grain
        )
        self.table, self._latest = self._tables_by(self.grain)

    def read(self) -> DataFrame:
        return self.table.read()

    def read_filled(self) -> DataFrame:
        """Read all rows, filling nulls with each feature's registered default."""
        return fill_from_catalog(self.read(), self.catalog.read(), self.entity)

    def at(self, *times: Instant) -> DataFrame:
        """Read the rows at exactly the given as-of times, using partition pruning."""
        return self.table.read_partitions(self._partitions(times)).filter(
            self._is_at(times)
        )

    def between(self, start: Instant, end: Instant) -> DataFrame:
        """Read the rows from ``start`` to ``end`` inclusive, using partition pruning."""
        partition_column = self.table.schema.partition_by[0].name
        partition_filter = f"{partition_column} BETWEEN '{self._period(start)}' AND '{self._period(end)}'"
        as_of = col(self.entity.time_column)
        return self.table.read(partition_filter).filter(
            as_of.between(*map(time_literal, (start, end)))
        )

    def latest(self) -> DataFrame:
        """Return the full row with the latest as-of time for each entity ID.

        The result is materialized in the lake and refreshed incrementally from partitions written
        since the last call. This requires all writes to go through a ``FeatureStore``.
        """
        return self._latest.read()

    def times_with(self, feature_name: str, times: Sequence[datetime]) -> set[datetime]:
        """Return the subset of ``times`` at which the feature has a non-null value."""
        if not self.table.exists() or feature_name not in self.read().columns:
            return set()
        times_df = (
            self.at(*times)
            .filter(col(feature_name).isNotNull())
            .select(self.entity.time_column)
        )
        return {row[0] for row in times_df.distinct().collect()}

    def merge(
        self,
        df: DataFrame,
        times: Sequence[Instant] | None = None,
        unique: bool = False,
        few: bool = False,
    ) -> None:
        """Upsert feature values, including nulls, leaving other rows and columns unchanged.

        Null keys, duplicate keys and type changes to existing features are rejected. Passing the
        input's as-of ``times`` lets it be computed, validated and merged in a single Spark query.
        Set ``unique`` if the keys are known to be unique. Set ``few`` if the input is much smaller
        than the partitions it updates, such as a streaming micro-batch.
        """
        self.table.merge(
            df,
            partial(merge_few_cells if few else merge_cells, key=self.entity.key),
            partitions=None if times is None else self._partitions(times),
            unique=unique,
        )

    def publish(
        self,
        df: DataFrame,
        features: Sequence[Feature],
        windows: Windows = DEFAULT_WINDOWS,
        times: Sequence[Instant] | None = None,
    ) -> None:
        """Merge computed features into the table and register them in the catalog."""
        columns = expand_features(features, parse_windows(windows))
        self.merge(df, times)
        self.catalog.register(self.entity, columns, dict(df.dtypes))

    def replace(self, as_of: Instant | Sequence[Instant], df: DataFrame) -> None:
        """Overwrite all values of the features in ``df`` at one or more as-of times.

        Unlike ``merge``, this clears those features for keys missing from ``df``, and deletes
        their rows unless they hold other feature values.
        """
        times = [as_of] if isinstance(as_of, Instant) else as_of
        partitions = self._partitions(times)
        key = self.entity.key
        if self.table.exists():
            df = enforce_schema(df, self.table.schema, unique=True)
            self.table.require_compatible(df)
            existing_df = self.table.read_partitions(partitions)
            is_replaced = self._is_at(times)
            other_cols = [
                name for name in existing_df.columns if name not in df.columns
            ]
            if other_cols:
                has_others = " OR ".join(
                    f"{quote(name)} IS NOT NULL" for name in other_cols
                )
                df = merge_cells(
                    select_columns(
                        existing_df.filter(is_replaced).filter(has_others),
                        key + other_cols,
                    ),
                    df,
                    key,
                )
            df = existing_df.filter(~is_replaced).unionByName(
                df, allowMissingColumns=True
            )
        self.table.overwrite_partitions(df, partitions)

    def delete_templates(self, templates: Sequence[str]) -> list[str]:
        """Delete the features registered under the given templates and return their names.

        An empty list deletes nothing, even though an empty search filter matches everything.
        """
        if not templates:
            return []
        matched_df = self.catalog.search(Search(self.entity.name, templates)).select(
            "feature"
        )
        feature_names = sorted(
            row.feature for row in collect_bounded(matched_df, MAX_FEATURES, "features")
        )
        self.delete(feature_names)
        return feature_names

    def delete(self, feature_names: Sequence[str]) -> None:
        """Drop features from the table, then the catalog, so an interrupted delete can be retried.

        All data files are rewritten; otherwise old values would reappear if a name were reused.
        """
        if not feature_names:
            return
        logger.warning(
            "Deleting features of %s: %s. Their values stay readable in %s until that folder is expired",
            self.entity.name,
            ", ".join(feature_names),
            Folder(self.lake.spark, self.table.path).versions.path,
        )
        if self.table.exists():
            self.table.drop_columns(feature_names)
        self.catalog.remove(self.entity, feature_names)

    def change_grain(self, grain: str) -> None:
        """Rewrite the table at a new partition grain, for example when monthly runs become daily."""
        table, latest = self._tables_by(grain)
        table.overwrite(self.read())
        self.table, self._latest, self.grain = table, latest, grain

    def _tables_by(self, grain: str) -> tuple[CatalogTable, LatestRows]:
        require_choice("the grain", grain, tuple(GRAINS))
        partition = GRAINS[grain](self.entity.time_column)
        schema = TableSchema(
            self.entity.key_schema, self.entity.key, [partition], extensible=True
        )
        table = self.lake.table(self._identifier, schema)
        latest_path = self.lake.path(FEATURE_DATABASE, f"latest_{self.entity.name}")
        return table, LatestRows(table, self.entity, latest_path)

    def _period(self, as_of: Instant) -> str:
        day = parse_instant(as_of).date()
        period_starts = {
            "day": day,
            "month": day.replace(day=1),
            "year": day.replace(month=1, day=1),
        }
        return period_starts[self.grain].isoformat()

    def _partitions(self, times: Sequence[Instant]) -> set[PartitionId]:
        return {(self._period(as_of),) for as_of in times}

    def _is_at(self, times: Sequence[Instant]) -> Column:
        return col(self.entity.time_column).isin(*map(time_literal, times))
