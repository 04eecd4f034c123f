"""Snapshot of the latest row per entity ID, refreshed incrementally from changed partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tarnwell.definitions import Entity
from tarnwell.operators.latest import latest_rows
from tarnwell.sources.folders import Folder
from tarnwell.sources.partitions import PartitionId
from tarnwell.sources.tables import Table

_CHANGED, _EVERYTHING = "_changed_", "everything"


class LatestRows:
    """A Parquet folder with the latest rows of a ``history`` that is partitioned by as-of period.

    Before a write, the history leaves an empty file in the folder for each period that it changes.
    A refresh folds those periods in and replaces the folder, which drops the notes with it. So a
    run that stops at any point leaves either current rows or the notes that say what is missing.
    """

    def __init__(self, history: Table, entity: Entity, path: str):
        self._history = history
        self._entity = entity
        self._folder = Folder(history.spark, path)
        history.before_write = self._note

    def read(self) -> DataFrame:
        """Return the snapshot after applying any changes to the history since the last call."""
        self._folder.recover()
        changed_periods = {
            name.removeprefix(_CHANGED)
            for name in self._folder.names()
            if name.startswith(_CHANGED)
        }
        if _EVERYTHING in changed_periods or not self._folder.is_written():
            self._folder.replace(self._latest_of(self._history.read()).write.parquet)
        elif changed_periods:
            self._folder.replace(self._folded(changed_periods).write.parquet)
        return self._stored()

    def _note(self, partitions: set[PartitionId] | None) -> None:
        self._folder.recover()
        if self._folder.exists():
            for (period,) in [(_EVERYTHING,)] if partitions is None else partitions:
                self._folder.mark(f"{_CHANGED}{period}")

    def _folded(self, periods: set[str]) -> DataFrame:
        key, time_column = self._entity.key
        snapshot_df = self._stored()
        updates_df = self._history.read_partitions({(period,) for period in periods})
        is_stale = (
            expr(self._history.schema.partition_by[0].sql).cast("string").isin(*periods)
        )
        candidates_df = snapshot_df.filter(~is_stale).unionByName(updates_df)
        # Rescan the full history only for entities whose latest row was deleted.
        is_superseded = expr(
            f"new.{key} = old.{key} AND new.{time_column} >= old.{time_column}"
        )
        deleted_df = (
            snapshot_df.filter(is_stale)
            .alias("old")
            .join(updates_df.alias("new"), is_superseded, "left_anti")
        )
        if not deleted_df.isEmpty():
            candidates_df = candidates_df.unionByName(
                self._history.read().join(deleted_df, key, "left_semi")
            )
        return self._latest_of(candidates_df)

    def _latest_of(self, df: DataFrame) -> DataFrame:
        return latest_rows(df, [self._entity.id_column], [self._entity.time_column])

    def _stored(self) -> DataFrame:
        return self._history.spark.read.schema(self._history.read().schema).parquet(
            self._folder.path
        )
