"""Config-driven exports of the latest features. Each export is defined by a JSON config such as::

    {"columns": {"risk_score": "score"},
     "filter": [{"feature": "credit_use", "op": "<", "value": 0.4}],
     "sink": "csv"}

Configs are untrusted input, so their values are never interpolated into SQL or paths unescaped.
"""

from __future__ import annotations

import json
import logging
import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any
from urllib.parse import quote as percent_encode

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, when

from tarnwell.definitions import Entity
from tarnwell.errors import InvalidSetting, TarnwellError
from tarnwell.exports.serving import exportable_rows
from tarnwell.functions.sql import all_of, column
from tarnwell.operators.reshape import numeric_features, unpivot
from tarnwell.session import bind_to_session, clone_session
from tarnwell.sources.files import FILE_FORMATS, read_files, require_choice, write_files
from tarnwell.sources.literals import literal_rows
from tarnwell.sources.scratch import cached, collect_bounded, materialize

logger = logging.getLogger(__name__)

MAX_REQUESTS = 10_000

_COMPARISONS = {">=": operator.ge, "<": operator.lt, "=": operator.eq}


@dataclass(frozen=True)
class Condition:
    feature: str
    op: str
    value: int | float

    @property
    def holds(self) -> Column:
        return _COMPARISONS[self.op](column(self.feature), self.value)


@dataclass(frozen=True)
class ExportConfig:
    """A validated export config: feature-to-alias mapping, filter conditions and output format."""

    columns: Mapping[str, str]
    conditions: Sequence[Condition]
    sink: str

    @classmethod
    def parse(
        cls, config_json: str | None, entity: Entity, features: Collection[str]
    ) -> ExportConfig:
        """Parse a JSON config and validate it against ``features``. Raise ``InvalidSetting`` if invalid."""
        try:
            config = json.loads(
                config_json or "",
                parse_int=_number,
                parse_constant=_reject_json_constant,
            )
        except (ValueError, RecursionError) as error:
            raise InvalidSetting(f"the document is not JSON: {error}") from None
        _require(isinstance(config, dict), "the document is not an object")

        columns = config.get("columns")
        _require(
            isinstance(columns, dict) and bool(columns),
            "columns must be a non-empty object",
        )
        aliases = list(columns.values())
        _require(
            all(isinstance(alias, str) and alias for alias in aliases),
            "aliases must be texts",
        )
        names = [entity.id_column, *aliases]
        _require(
            len(set(names)) == len(names),
            f"aliases must be distinct, and not {names[0]}",
        )

        filter_specs = [] if config.get("filter") is None else config["filter"]
        _require(isinstance(filter_specs, list), "filter must be a list")
        conditions = [_parse_condition(spec) for spec in filter_specs]
        unknown = {*columns, *(condition.feature for condition in conditions)} - set(
            features
        )
        _require(
            not unknown,
            f"not numeric features of the store: {', '.join(sorted(unknown))}",
        )
        require_choice("sink", config.get("sink"), FILE_FORMATS)
        return cls(columns, conditions, config["sink"])

    @property
    def selects(self) -> Column:
        """Predicate for rows that match all conditions. Null values never match."""
        return all_of(condition.holds for condition in self.conditions)

    def write(self, df: DataFrame, entity: Entity, path: str) -> DataFrame:
        """Write the extract, then read it back and return it unpivoted to id, ``alias`` and ``value``."""
        if self._needs_exact_case(entity):
            case_sensitive_df = bind_to_session(
                df, clone_session(df.sparkSession, {"spark.sql.caseSensitive": "true"})
            )
            return bind_to_session(
                materialize(self._write(case_sensitive_df, entity, path), "extract"),
                df.sparkSession,
            )
        return self._write(df, entity, path)

    def _needs_exact_case(self, entity: Entity) -> bool:
        names = [entity.id_column, *self.columns.values()]
        return len({name.lower() for name in names}) < len(names)

    def _write(self, df: DataFrame, entity: Entity, path: str) -> DataFrame:
        aliased_columns = (
            column(feature).alias(alias) for feature, alias in self.columns.items()
        )
        export_df = df.filter(self.selects).select(entity.id_column, *aliased_columns)
        write_files(export_df, self.sink, path, "overwrite")
        written_df = read_files(df.sparkSession, self.sink, path, export_df.schema)
        return unpivot(
            written_df, [entity.id_column], list(self.columns.values()), "alias"
        )


def run_export(
    config_json: str, history_df: DataFrame, entity: Entity, path: str
) -> DataFrame:
    """Run a single export from a JSON config string."""
    config = ExportConfig.parse(
        config_json, entity, numeric_features(history_df, entity)
    )
    return config.write(exportable_rows(history_df, entity), entity, path)


def parse_requests(
    requests_df: DataFrame, history_df: DataFrame, entity: Entity
) -> tuple[dict[str, ExportConfig], dict[str, str]]:
    """Parse ``(export_name, config)`` rows into valid configs and validation errors, keyed by name."""
    features = numeric_features(history_df, entity)
    configs_df = requests_df.select("export_name", "config")
    configs, errors = {}, {}
    for name, config_json in collect_bounded(
        configs_df, MAX_REQUESTS, "export requests"
    ):
        try:
            configs[name] = ExportConfig.parse(config_json, entity, features)
        except InvalidSetting as error:
            logger.warning("Skipping export %r: %s", name, error)
            errors[name] = str(error)
    return configs, errors


def preview_requests(
    requests_df: DataFrame, history_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return each request's row count (``matches``) or validation error (``refusal``) in one pass."""
    configs, errors = parse_requests(requests_df, history_df, entity)
    matched_exports = array(
        *(when(config.selects, name) for name, config in configs.items())
    )
    matches_df = exportable_rows(history_df, entity).select(
        explode(matched_exports.cast("array<string>")).alias("export_name"),
        lit(1).alias("matches"),
    )
    status_rows = [(name, 0, None) for name in configs] + [
        (name, None, reason) for name, reason in errors.items()
    ]
    return (
        literal_rows(
            history_df.sparkSession,
            status_rows,
            "export_name string, matches int, refusal string",
        )
        .unionByName(matches_df.dropna(), allowMissingColumns=True)
        .groupBy("export_name")
        .agg(F.sum("matches").alias("matches"), F.max("refusal").alias("refusal"))
    )


def export_requests(
    requests_df: DataFrame, history_df: DataFrame, entity: Entity, path: str
) -> DataFrame:
    """Export each valid request to its own directory and report invalid ones in ``<path>/refused``.

    A failed write is also reported there; its previous extract is preserved and the other exports
    continue. The latest records are computed once for all requests. Returns the exported data as
    rows of ``export_name``, id, ``alias`` and ``value``.
    """
    spark = history_df.sparkSession
    configs, errors = parse_requests(requests_df, history_df, entity)
    schema = f"export_name string, {entity.id_column} {entity.id_type}, alias string, value double"
    written_dfs = [literal_rows(spark, [], schema)]
    with cached(exportable_rows(history_df, entity)) as latest_df:
        # Force evaluation so that a store read error fails the whole job rather than each request.
        latest_df.count()
        for name, config in configs.items():
            try:
                written_df = config.write(
                    latest_df, entity, f"{path}/export-{percent_encode(name, safe='')}"
                )
            except (
                PySparkException,
                Py4JJavaError,
                TarnwellError,
                OSError,
                UnicodeError,
            ) as error:
                logger.exception("The export %r failed", name)
                errors[name] = f"the write failed with {type(error).__name__}"
            else:
                written_dfs.append(
                    written_df.select(lit(name).alias("export_name"), "*")
                )
    errors_df = literal_rows(spark, errors.items(), "export_name string, reason string")
    write_files(errors_df, "json", f"{path}/refused", "overwrite")
    return reduce(DataFrame.unionByName, written_dfs)


def _parse_condition(spec: Any) -> Condition:
    _require(isinstance(spec, dict), "every filter entry must be an object")
    feature = spec.get("feature")
    op = spec.get("op")
    value = spec.get("value")
    _require(isinstance(feature, str), "every filter entry must name a feature")
    _require(
        type(value) in (int, float), "every filter entry must have a numeric value"
    )
    require_choice("op", op, tuple(_COMPARISONS))
    return Condition(feature, op, value)


def _number(text: str) -> int | float:
    """Parse a JSON integer, falling back to float if it is too large for Spark's bigint."""
    return int(text) if abs(float(text)) < 2**63 else float(text)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a number")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidSetting(message)
