"""Entity, aggregate and feature definitions.

Definitions hold SQL strings rather than Column objects, so they can be declared as module
constants, compared and loaded from tables without an active SparkSession.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from tarnwell.errors import FeatureConflict, InvalidSetting
from tarnwell.functions.times import TimeWindow

WINDOW_PLACEHOLDER = "{time_window}"

FillValue = str | int | float | bool | None


@dataclass(frozen=True)
class Entity:
    """An entity type that features are computed for. Feature rows are keyed by id and as-of time.

    ``time_type`` is ``timestamp_ntz``, or ``date`` for an entity with daily granularity. Tables for
    a ``date`` entity reject as-of times other than midnight.
    """

    name: str
    id_column: str
    id_type: str = "bigint"
    time_column: str = "timestamp"
    time_type: str = "timestamp_ntz"

    def __post_init__(self) -> None:
        if self.time_type not in ("timestamp_ntz", "date"):
            raise InvalidSetting(
                f"an entity's time is a timestamp_ntz or a date, not {self.time_type!r}"
            )

    @property
    def key(self) -> list[str]:
        return [self.id_column, self.time_column]

    @property
    def key_schema(self) -> str:
        return f"{self.id_column} {self.id_type} NOT NULL, {self.time_column} {self.time_type} NOT NULL"


@dataclass(frozen=True)
class Aggregate:
    """An aggregation over the events in a time window.

    Attributes:
        function: the name of any Spark SQL aggregate function, or ``count_distinct``.
        value: the function's arguments as SQL. With the default, ``count`` counts rows.
        where: a SQL predicate applied to events in addition to the window filter.
        finish: a SQL post-processing expression, with ``{}`` as the placeholder for the result.
    """

    function: str
    value: str = "1"
    where: str = "true"
    finish: str = "{}"

    def call(self, condition: str = "true") -> str:
        """Return the aggregate SQL with ``condition`` as an extra filter, without applying ``finish``."""
        return f"{self.function}({self.value}) FILTER (WHERE ({condition}) AND ({self.where}))"

    def finished(self, result: str) -> str:
        return self.finish.replace("{}", f"({result})")


@dataclass(frozen=True)
class Feature:
    """A feature definition, expanded per time window if its template contains ``{time_window}``.

    ``fill`` replaces missing values; ``None`` leaves them null. A feature without an aggregate
    only provides metadata for a column computed by custom code. ``stored_as`` overrides the column
    name template when ``template`` is not suitable as a column name.
    """

    template: str
    description: str | None = None
    aggregate: Aggregate | None = None
    fill: FillValue = None
    category: str | None = None
    tags: Sequence[str] | None = ()
    stored_as: str | None = None

    @property
    def is_windowed(self) -> bool:
        return WINDOW_PLACEHOLDER in self.template

    def name(self, window: TimeWindow | None) -> str:
        return _render_template(self.stored_as or self.template, window)

    def describe(self, window: TimeWindow | None) -> str | None:
        return self.description and _render_template(self.description, window)


@dataclass(frozen=True)
class FeatureColumn:
    """One stored column of a feature."""

    feature: Feature
    window: TimeWindow | None

    @property
    def name(self) -> str:
        return self.feature.name(self.window)


def expand_features(
    features: Iterable[Feature], windows: Sequence[TimeWindow]
) -> list[FeatureColumn]:
    """Expand feature definitions into columns, in feature order and then window order."""
    columns = [
        FeatureColumn(feature, window)
        for feature in features
        for window in (windows if feature.is_windowed else [None])
    ]
    validate_unique_names(column.name for column in columns)
    return columns


def validate_unique_names(names: Iterable[str]) -> None:
    """Raise ``FeatureConflict`` on duplicate names. Case-insensitive, like Spark column names."""
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise FeatureConflict(
            f"features defined more than once: {', '.join(sorted(duplicates))}"
        )


def _render_template(template: str, window: TimeWindow | None) -> str:
    return template.replace(WINDOW_PLACEHOLDER, window.label) if window else template
