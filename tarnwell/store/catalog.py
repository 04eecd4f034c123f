"""Feature catalog: a searchable metadata table with one row per entity and feature."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    min_by,
    replace,
    struct,
    when,
)

from tarnwell.definitions import WINDOW_PLACEHOLDER, Entity, FeatureColumn
from tarnwell.functions.sql import all_of, text_sql
from tarnwell.functions.times import DEFAULT_WINDOWS, Windows, parse_windows
from tarnwell.operators.fill import fill_missing, format_fill_value
from tarnwell.sources.lake import Lake
from tarnwell.sources.literals import literal_rows
from tarnwell.sources.schema import TableSchema
from tarnwell.sources.scratch import collect_bounded
from tarnwell.store import FEATURE_DATABASE

# Limit on the names and declarations collected to the driver; far above any practical table width.
MAX_FEATURES = 20_000

CATALOG_SCHEMA = TableSchema(
    "entity string, feature string, description string, feature_template string NOT NULL, "
    "category string, time_window string, dtype string, fill_value string, tags array<string>",
    key=["entity", "feature"],
)


@dataclass(frozen=True)
class Search:
    """Catalog search filters. An entry must match at least one value of every given filter.

    Omitted or empty filters are ignored. Matching is exact, and nulls never match.
    """

    entity: str | None = None
    templates: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    time_windows: Sequence[str] | None = None
    tags: Sequence[str] | None = None

    @property
    def condition(self) -> Column:
        filters = {
            "entity": self.entity and [self.entity],
            "feature_template": self.templates,
            "category": self.categories,
            "time_window": self.time_windows,
        }
        predicates = [
            col(name).isin(*values) for name, values in filters.items() if values
        ]
        if self.tags:
            predicates.append(arrays_overlap("tags", lit(list(self.tags))))
        return all_of(predicates)


class FeatureCatalog:
    """Reads and writes a lake's feature catalog table."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self.table = lake.table(f"{FEATURE_DATABASE}.catalog", CATALOG_SCHEMA)

    def read(self) -> DataFrame:
        if self.table.exists():
            return self.table.read()
        return literal_rows(self._spark, [], CATALOG_SCHEMA.fields)

    def search(self, search: Search) -> DataFrame:
        return self.read().filter(search.condition)

    def load(self, entries_df: DataFrame) -> None:
        """Upsert catalog entries by entity and feature."""
        self.table.upsert(entries_df)

    def register(
        self,
        entity: Entity,
        columns: Sequence[FeatureColumn],
        dtypes: Mapping[str, str],
    ) -> None:
        """Upsert the feature columns' metadata and data types, skipping the write if unchanged."""
        entries = [
            (
                entity.name,
                column.name,
                column.feature.describe(column.window),
                column.feature.template,
                column.feature.category,
                column.window and column.window.label,
                dtypes[column.name],
                format_fill_value(column.feature.fill),
                None if column.feature.tags is None else list(column.feature.tags),
            )
            for column in columns
        ]
        if self.table.exists():
            existing_df = self.table.read().filter(
                _matches_features(entity, [column.name for column in columns])
            )
            existing_entries = collect_bounded(
                existing_df, len(entries), "entries for these features"
            )
            if sorted(map(tuple, existing_entries)) == sorted(entries):
                return
        self.load(literal_rows(self._spark, entries, CATALOG_SCHEMA.fields).coalesce(1))

    def remove(self, entity: Entity, feature_names: Sequence[str]) -> None:
        self.table.overwrite(
            self.read().filter(~_matches_features(entity, feature_names))
        )


def run_searches(entries_df: DataFrame, searches: Mapping[str, Search]) -> DataFrame:
    """Run several searches in one pass, returning one row per ``search_name`` and matching entry."""
    matched_names = array(
        *(when(search.condition, name) for name, search in searches.items())
    )
    return entries_df.select(
        explode(array_compact(matched_names)).alias("search_name"), "*"
    )


def fill_from_catalog(
    df: DataFrame, entries_df: DataFrame, entity: Entity
) -> DataFrame:
    """Fill nulls in each feature column with the default from its catalog entry."""
    feature_names = [name for name in df.columns if name not in entity.key]
    matched_df = entries_df.filter(_matches_features(entity, feature_names))
    defaults = collect_bounded(
        matched_df.select("feature", "fill_value"), len(feature_names), "defaults"
    )
    return fill_missing(df, {row.feature: row.fill_value for row in defaults})


def entries_from_specs(
    specs_df: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Expand feature declarations into catalog entries, leaving the unknown ``dtype`` null.

    Duplicate features are resolved by keeping the entry whose template sorts first.
    """

    def render_template(template_column: str) -> Column:
        label = coalesce("time_window", lit(WINDOW_PLACEHOLDER))
        return replace(template_column, lit(WINDOW_PLACEHOLDER), label)

    labels = lit([window.label for window in parse_windows(windows)])
    is_windowed = col("feature_template").contains(WINDOW_PLACEHOLDER)
    entries_df = specs_df.withColumn(
        "time_window", explode_outer(when(is_windowed, labels))
    )
    entries_df = entries_df.withColumns(
        {
            "feature": render_template("feature_template"),
            "description": render_template("description_template"),
            "dtype": lit(None).cast("string"),
        }
    )
    first_entry = min_by(
        struct(*CATALOG_SCHEMA.fields.names), "feature_template"
    ).alias("entry")
    return entries_df.groupBy(*CATALOG_SCHEMA.key).agg(first_entry).select("entry.*")


def _matches_features(entity: Entity, feature_names: Sequence[str]) -> Column:
    names_sql = ", ".join(map(text_sql, feature_names))
    return expr(
        f"entity = {text_sql(entity.name)} AND array_contains(array({names_sql}), feature)"
    )
