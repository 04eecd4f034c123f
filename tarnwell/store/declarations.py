"""Table-driven feature declarations, which let authors add features without writing code."""

from __future__ import annotations

import hashlib
import logging
import math
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tarnwell.definitions import WINDOW_PLACEHOLDER, Aggregate, Entity, Feature
from tarnwell.functions.sql import quote, text_sql
from tarnwell.functions.values import INTEGER_TYPES
from tarnwell.sources.scratch import collect_bounded
from tarnwell.store.catalog import MAX_FEATURES

logger = logging.getLogger(__name__)

AGGREGATE_KINDS = ("count", "count_distinct", "sum", "avg", "min", "max")

_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_UNSAFE_NAME_CHARS = re.compile(r"[^a-z0-9_]")
_WINDOW_LABEL = re.compile(r"[0-9]d")


def declared_features(
    specs_df: DataFrame, entity: Entity, events_df: DataFrame
) -> list[Feature]:
    """Build the entity's declared features, logging and skipping any not computable from the events.

    Each declaration applies ``agg_kind`` to an integer ``input_column``. If it names a string
    ``filter_column``, only events where that column equals ``filter_value`` are aggregated.
    """
    entity_specs_df = specs_df.filter(col("entity") == entity.name)
    dtypes = dict(events_df.dtypes)
    features = []
    for spec in collect_bounded(entity_specs_df, MAX_FEATURES, "feature declarations"):
        if _is_computable(spec, dtypes):
            features.append(_feature_from_spec(spec))
        else:
            logger.info("Skipping the declaration of %s", spec.feature_template)
    return sorted(features, key=lambda feature: feature.template)


def _is_computable(spec: Row, dtypes: Mapping[str, str]) -> bool:
    return (
        WINDOW_PLACEHOLDER in spec.feature_template
        and spec.agg_kind in AGGREGATE_KINDS
        and dtypes.get(spec.input_column) in INTEGER_TYPES
        and (spec.filter_column is None or dtypes.get(spec.filter_column) == "string")
    )


def _feature_from_spec(spec: Row) -> Feature:
    predicate = "true"
    if spec.filter_column is not None:
        predicate = f"{quote(spec.filter_column)} = {text_sql(spec.filter_value)}"
    fill = (spec.fill_value or "").strip()
    if not (_NUMBER.fullmatch(fill) and math.isfinite(float(fill))):
        fill = None
    # The type depends only on the aggregate and fits any fill value, so editing a fill never changes the schema.
    result_template = (
        "{}" if spec.agg_kind.startswith("count") else "CAST({} AS DOUBLE)"
    )
    aggregate = Aggregate(
        spec.agg_kind, quote(spec.input_column), predicate, result_template
    )
    template = spec.feature_template
    description = spec.description_template
    return Feature(
        template,
        description,
        aggregate,
        fill,
        spec.category,
        spec.tags,
        _safe_column_template(template),
    )


def _safe_column_template(template: str) -> str | None:
    """Return a sanitized, hash-suffixed template if the name is unsafe or could collide, else None.

    Spark column names are case-insensitive and restrict some characters. The result depends only on
    this template, so adding a declaration never renames an existing column.
    """
    parts = template.split(WINDOW_PLACEHOLDER)
    if not any(
        _UNSAFE_NAME_CHARS.search(part) or _WINDOW_LABEL.search(part) for part in parts
    ):
        return None
    sanitized = WINDOW_PLACEHOLDER.join(
        _UNSAFE_NAME_CHARS.sub("_", part.lower()) for part in parts
    )
    return f"{sanitized}_{hashlib.sha256(template.encode()).hexdigest()[:8]}"
