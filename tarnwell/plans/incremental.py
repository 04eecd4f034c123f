"""Incremental jobs that resume from persisted progress."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col
from pyspark.sql.types import IntegralType, StructType

from tarnwell.definitions import Feature
from tarnwell.functions.sql import column
from tarnwell.functions.times import (
    Calendar,
    Instant,
    TimeWindow,
    in_range,
    month_start,
    time_literal,
)
from tarnwell.operators.decay import decayed_scores
from tarnwell.operators.latest import latest_rows
from tarnwell.operators.timeline import value_periods
from tarnwell.sources.folders import Folder
from tarnwell.sources.lake import Lake
from tarnwell.sources.partitions import PartitionLayout, by_hash, by_month
from tarnwell.sources.schema import TableSchema
from tarnwell.sources.scratch import cached
from tarnwell.sources.tables import Table
from tarnwell.store.features import FeatureStore


def monthly_batches(
    feed: DataFrame, arrival_column: str, start: Instant = date.min
) -> Iterator[tuple[date, DataFrame]]:
    """Yield ``(month, batch)`` in order for each calendar month with arrivals at or after ``start``."""
    arrival_time = column(arrival_column)
    pending_df = feed.filter(arrival_time >= time_literal(start))
    for month in sorted(
        row[0]
        for row in pending_df.select(month_start(arrival_time)).distinct().collect()
    ):
        yield month, feed.filter(
            in_range(arrival_time, month, (month + timedelta(days=31)).replace(day=1))
        )


@dataclass(frozen=True)
class MonthlyLoad:
    """Upsert a feed of row versions into a keyed table, one arrival month at a time.

    Completed months are checkpointed under ``progress_path``. A new run reprocesses the last
    completed month, because more rows may have arrived in it and the upsert is idempotent.

    If the table is partitioned by arrival month and has an integer key, each checkpoint also stores
    the month's min and max key. A batch then reads only the partitions whose range contains one of
    its keys. This load must be the only writer to those partitions.
    """

    table: Table
    arrival_column: str
    progress_path: str

    def run(self, feed: DataFrame) -> list[date]:
        """Load all pending months and return them."""
        return list(self.batches(feed))

    def batches(self, feed: DataFrame) -> Iterator[date]:
        """Load the pending months in order, yielding each once it is written and checkpointed."""
        checkpoint_dir = Folder(feed.sparkSession, self.progress_path)
        markers = [name.split("_") for name in checkpoint_dir.names()]
        resume_from = max((marker[0] for marker in markers), default=date.min)
        for month, batch in monthly_batches(feed, self.arrival_column, resume_from):
            latest_df = latest_rows(batch, self.table.schema.key, [self.arrival_column])
            self.table.upsert(
                latest_df, stored_in=self._may_hold(batch, month, markers), unique=True
            )
            markers.append([month.isoformat(), *map(str, self._key_range(month))])
            checkpoint_dir.mark("_".join(markers[-1]))
            yield month

    @property
    def _ranged_key(self) -> str | None:
        schema = self.table.schema
        key = self.table.schema.key[0]
        is_monthly = list(schema.partition_by) == [by_month(self.arrival_column)]
        return (
            key
            if is_monthly and isinstance(schema.fields[key].dataType, IntegralType)
            else None
        )

    def _key_range(self, month: date) -> tuple[int, ...]:
        if not (key := self._ranged_key):
            return ()
        return tuple(
            self.table.read_partitions({(month.isoformat(),)})
            .agg(F.min(key), F.max(key))
            .first()
        )

    def _may_hold(
        self, batch: DataFrame, month: date, markers: list[list[str]]
    ) -> str | None:
        """Build a predicate that prunes completed months whose key range contains no batch keys."""
        ranges = [
            marker
            for marker in markers
            if len(marker) == 3 and marker[0] < month.isoformat()
        ]
        if not (ranges and self._ranged_key):
            return None
        match_exprs = (
            bool_or(column(self._ranged_key).between(int(low), int(high)))
            for _, low, high in ranges
        )
        matched_months = {
            marker[0]
            for marker, matched in zip(ranges, batch.agg(*match_exprs).first())
            if matched
        }
        pruned_partitions = {
            (marker[0],) for marker in ranges if marker[0] not in matched_months
        }
        return f"NOT {PartitionLayout(self.table.schema.partition_by).among_sql(pruned_partitions)}"


@dataclass(frozen=True)
class PeriodHistory:
    """An SCD Type 2 history of each key's ``values`` that handles late and duplicate changes.

    A change with the same values as its predecessor starts no new period, but may do so if a late
    change falls between them. The table ``<identifier>_changes`` therefore keeps the deduplicated
    change log, from which each batch rebuilds the periods of its keys. Both tables are hash
    partitioned by key, and both writes are idempotent.
    """

    lake: Lake
    identifier: str
    key: str
    time_column: str
    tie_break: str
    values: Sequence[str]
    buckets: int

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch of changes, keeping the row with the highest ``tie_break`` per key and time."""
        change_key = [self.key, self.time_column]
        valid_df = batch.dropna(subset=change_key).select(
            *change_key, self.tie_break, *self.values
        )
        changes_table = self._table(
            f"{self.identifier}_changes", valid_df.schema, change_key
        )

        def deduplicate(*dfs: DataFrame) -> DataFrame:
            return latest_rows(
                reduce(DataFrame.unionByName, dfs), change_key, [self.tie_break]
            )

        def replace_periods(existing_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
            return existing_df.join(batch_keys, self.key, "left_anti").unionByName(
                rebuilt_df
            )

        with cached(valid_df.select(self.key).distinct()) as batch_keys:
            affected_partitions = changes_table.partitions_of(batch_keys)
            changes_table.merge(
                deduplicate(valid_df),
                deduplicate,
                partitions=affected_partitions,
                unique=True,
            )
            changes_df = changes_table.read_partitions(affected_partitions).join(
                batch_keys, self.key, "left_semi"
            )
            periods_df = value_periods(
                changes_df, self.key, self.time_column, self.values
            )
            periods_table = self._table(
                self.identifier, periods_df.schema, [self.key, "valid_from"]
            )
            periods_table.merge(
                periods_df, replace_periods, partitions=affected_partitions, unique=True
            )

    def read(self) -> DataFrame:
        """Return the key, ``valid_from``, ``valid_to`` (exclusive; null if current) and the values."""
        periods_df = self.lake.table(self.identifier).read()
        return periods_df.select(self.key, "valid_from", "valid_to", *self.values)

    def _table(self, identifier: str, fields: StructType, key: list[str]) -> Table:
        return self.lake.table(
            identifier, TableSchema(fields, key, [by_hash(self.key, self.buckets)])
        )


@dataclass(frozen=True)
class DecayingScore:
    """A stored, exponentially decaying score: ``retention`` * previous score + the period's total."""

    store: FeatureStore
    total: Feature
    score: Feature
    retention: float

    def advance(
        self, events: DataFrame, time_column: str, value: str, calendar: Calendar
    ) -> None:
        """Publish scores from the first missing period onward, reading only those periods' events."""
        entity = self.store.entity
        period = TimeWindow(calendar.step.days)
        column_names = {
            "total": self.total.name(period),
            "score": self.score.name(period),
        }
        completed_times = self.store.times_with(column_names["score"], calendar.times)
        start = next(
            (as_of for as_of in calendar.times if as_of not in completed_times), None
        )
        if start is None:
            return
        previous_df = None
        if start > calendar.first:
            last_snapshot = self.store.at(start - calendar.step)
            previous_df = last_snapshot.select(
                entity.id_column, col(column_names["score"]).alias("score")
            )
            previous_df = previous_df.dropna()
        pending_calendar = replace(calendar, first=start)
        scores_df = decayed_scores(
            events,
            entity,
            time_column,
            value,
            pending_calendar,
            self.retention,
            previous_df,
        )
        features = [self.total, self.score]
        self.store.publish(
            scores_df.withColumnsRenamed(column_names),
            features,
            [period],
            pending_calendar.times,
        )
