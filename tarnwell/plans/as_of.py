"""As-of time strategies. The same feature groups can be built with any of the three."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, explode

from tarnwell.definitions import Entity, Feature
from tarnwell.functions.sql import column
from tarnwell.functions.times import (
    Calendar,
    Instant,
    Windows,
    in_range,
    parse_windows,
    shift_instant,
    timestamp_array,
    time_literal,
)
from tarnwell.operators.labels import select_targets, target_spine
from tarnwell.operators.point_in_time import point_in_time_join, spine_features
from tarnwell.operators.skew import HotKeys, shard_by_key, find_hot_keys, prune_to_keys
from tarnwell.operators.windows import (
    calendar_features,
    snapshot_features,
    window_flags,
    with_calendar_windows,
    with_windows,
    filter_to_calendar_range,
)
from tarnwell.store.features import FeatureStore


class AsOf(ABC):
    """A set of as-of times and the most efficient strategy for computing features at them."""

    @property
    def times(self) -> Sequence[Instant] | None:
        """The as-of times, or ``None`` if they cannot be determined without reading data."""
        return None

    @abstractmethod
    def features(
        self,
        events: DataFrame,
        entity: Entity,
        time_column: str,
        features: Sequence[Feature],
        windows: Windows,
    ) -> DataFrame:
        """Compute trailing-window features at these as-of times."""

    @abstractmethod
    def windowed_rows(
        self, events: DataFrame, entity: Entity, time_column: str, windows: Windows
    ) -> DataFrame:
        """Return each event once for every as-of time whose widest window contains it.

        Each row has the as-of time in the entity's time column, and a flag such as ``in_14d`` per
        window. A required as-of time with no events gets one row of nulls with all flags false.
        """

    def windowed_shares(
        self, events: DataFrame, entity: Entity, time_column: str, windows: Windows
    ) -> list[DataFrame]:
        """Shard ``windowed_rows`` to bound task size, keeping each entity's rows together."""
        return shard_by_key(
            self.windowed_rows(events, entity, time_column, windows), entity.id_column
        )

    @abstractmethod
    def stamp(self, attributes: DataFrame, entity: Entity) -> DataFrame:
        """Expand static attributes from one row per id to one row per id and as-of time."""

    @abstractmethod
    def stored(self, store: FeatureStore) -> DataFrame:
        """Read the stored features at these as-of times."""


@dataclass(frozen=True)
class Snapshot(AsOf):
    """A single as-of time for all entities."""

    moment: Instant

    @property
    def times(self) -> Sequence[Instant]:
        return [self.moment]

    def features(
        self,
        events: DataFrame,
        entity: Entity,
        time_column: str,
        features: Sequence[Feature],
        windows: Windows,
    ) -> DataFrame:
        return snapshot_features(
            events, entity, time_column, self.moment, features, windows
        )

    def windowed_rows(
        self, events: DataFrame, entity: Entity, time_column: str, windows: Windows
    ) -> DataFrame:
        return with_windows(events, entity, time_column, self.moment, windows)

    def stamp(self, attributes: DataFrame, entity: Entity) -> DataFrame:
        return attributes.withColumn(entity.time_column, time_literal(self.moment))

    def stored(self, store: FeatureStore) -> DataFrame:
        return store.at(self.moment)


@dataclass(frozen=True)
class Backfill(AsOf):
    """A snapshot for every as-of time in a calendar."""

    calendar: Calendar

    @property
    def times(self) -> Sequence[Instant]:
        return self.calendar.times

    def features(
        self,
        events: DataFrame,
        entity: Entity,
        time_column: str,
        features: Sequence[Feature],
        windows: Windows,
    ) -> DataFrame:
        return calendar_features(
            events, entity, time_column, self.calendar, features, windows
        )

    def windowed_rows(
        self, events: DataFrame, entity: Entity, time_column: str, windows: Windows
    ) -> DataFrame:
        return with_calendar_windows(
            events, entity, time_column, self.calendar, windows
        )

    def windowed_shares(
        self, events: DataFrame, entity: Entity, time_column: str, windows: Windows
    ) -> list[DataFrame]:
        """Shard the events before exploding them to their as-of times."""
        widest_window = max(parse_windows(windows))
        times = self.calendar.times
        in_range_df = filter_to_calendar_range(
            events, entity, time_column, self.calendar, widest_window
        )
        fan_out = sum(time <= times[0] + widest_window.length for time in times)
        shards = shard_by_key(in_range_df, entity.id_column, fan_out)
        return [
            self.windowed_rows(shard, entity, time_column, windows) for shard in shards
        ]

    def stamp(self, attributes: DataFrame, entity: Entity) -> DataFrame:
        return attributes.withColumn(
            entity.time_column, explode(timestamp_array(self.times))
        )

    def stored(self, store: FeatureStore) -> DataFrame:
        return store.at(*self.times)


@dataclass(frozen=True, eq=False)
class BeforeTargets(AsOf):
    """Per-entity as-of times: label event times in ``[date_from, date_to)``, offset by ``shift``.

    ``targets`` is usually ``TargetStore.events.read()``, and ``target_id`` selects one or more targets.
    """

    targets: DataFrame
    date_from: Instant
    date_to: Instant
    shift: str = "-5d"
    target_id: str | Sequence[str] | None = None

    def spine(self, entity: Entity) -> DataFrame:
        return target_spine(self._chosen(entity), entity, self.shift)

    def reachable(
        self, events: DataFrame, time_column: str, windows: Windows
    ) -> DataFrame:
        """Keep the events that could fall in any window. The filter is pushed down to the scan."""
        start = (
            shift_instant(self.date_from, self.shift)
            - max(parse_windows(windows)).length
        )
        return events.filter(
            in_range(
                column(time_column), start, shift_instant(self.date_to, self.shift)
            )
        )

    def features(
        self,
        events: DataFrame,
        entity: Entity,
        time_column: str,
        features: Sequence[Feature],
        windows: Windows,
    ) -> DataFrame:
        history, hot_keys = self._history(events, entity, time_column, windows)
        return spine_features(
            self.spine(entity),
            history,
            entity,
            time_column,
            features,
            windows,
            hot_keys,
        )

    def windowed_rows(
        self, events: DataFrame, entity: Entity, time_column: str, windows: Windows
    ) -> DataFrame:
        history, hot_keys = self._history(events, entity, time_column, windows)
        widest_window = max(parse_windows(windows))
        flags = window_flags(entity, time_column, windows)
        joined_df = point_in_time_join(
            self.spine(entity), history, entity, time_column, widest_window, hot_keys
        )
        return joined_df.withColumns(
            {name: flag.eqNullSafe(True) for name, flag in flags.items()}
        )

    def stamp(self, attributes: DataFrame, entity: Entity) -> DataFrame:
        return self.spine(entity).join(attributes, entity.id_column, "left")

    def stored(self, store: FeatureStore) -> DataFrame:
        stored_df = store.between(
            shift_instant(self.date_from, self.shift),
            shift_instant(self.date_to, self.shift),
        )
        return stored_df.join(self.spine(store.entity), store.entity.key, "left_semi")

    def _chosen(self, entity: Entity) -> DataFrame:
        return select_targets(
            self.targets, entity, self.date_from, self.date_to, self.target_id
        )

    def _history(
        self, events: DataFrame, entity: Entity, time_column: str, windows: Windows
    ) -> tuple[DataFrame, HotKeys]:
        """Return events pruned by the selected targets' ids and actual time range, and the hot keys."""
        targets = self._chosen(entity)
        key = entity.id_column
        label_time = col(entity.time_column).cast("timestamp_ntz")
        first, last, num_ids = targets.agg(
            F.min(label_time), F.max(label_time), approx_count_distinct(key)
        ).first()
        narrowed = replace(
            self, date_from=first or self.date_to, date_to=last or self.date_to
        )
        history = prune_to_keys(
            narrowed.reachable(events, time_column, windows), targets, key, num_ids
        )
        return history, find_hot_keys(key, targets, history)
