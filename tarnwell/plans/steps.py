"""Declarative sources and sinks, connected by user-defined transformation steps.

Steps only compose DataFrames. The pipeline is a single Spark plan that runs when it is saved.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tarnwell.sources.files import read_files, write_files
from tarnwell.sources.lake import Lake
from tarnwell.sources.schema import TableSchema
from tarnwell.sources.scratch import cached
from tarnwell.sources.tables import Table


@dataclass(frozen=True, eq=False)
class FileDataset:
    """A CSV, JSON or Parquet directory. ``mode`` and ``partition_by`` apply when it is a sink."""

    file_format: str
    path: str
    schema: StructType | str | None = None
    mode: str = "errorifexists"
    partition_by: Sequence[str] = ()
    options: Mapping[str, Any] = field(default_factory=dict)

    def load(self, lake: Lake) -> DataFrame:
        return read_files(
            lake.spark, self.file_format, self.path, self.schema, **self.options
        )

    def save(self, lake: Lake, df: DataFrame) -> None:
        write_files(
            df,
            self.file_format,
            self.path,
            self.mode,
            self.partition_by,
            **self.options,
        )


@dataclass(frozen=True, eq=False)
class TableDataset:
    """A lake table identified by an environment-independent name. ``mode`` also accepts ``upsert``."""

    identifier: str
    schema: TableSchema | None = None
    mode: str = "errorifexists"
    in_catalog: bool = True

    def load(self, lake: Lake) -> DataFrame:
        return self._table(lake).read()

    def save(self, lake: Lake, df: DataFrame) -> None:
        self._table(lake).write(df, self.mode)

    def _table(self, lake: Lake) -> Table:
        return (lake.table if self.in_catalog else lake.path_table)(
            self.identifier, self.schema
        )


Dataset = FileDataset | TableDataset


@dataclass(frozen=True, eq=False)
class Step:
    """A DataFrame transformation and the upstream steps or datasets that supply its arguments."""

    function: Callable[..., DataFrame]
    inputs: Sequence[Step | Dataset]
    cache: bool = False

    def run(self, lake: Lake, *sinks: Dataset) -> None:
        """Evaluate each step once, write the result to the sinks, then unpersist cached steps."""
        with ExitStack() as cache_stack:
            results: dict[Step | Dataset, DataFrame] = {}

            def evaluate(node: Step | Dataset) -> DataFrame:
                if node in results:
                    return results[node]
                if isinstance(node, Step):
                    df = node.function(*map(evaluate, node.inputs))
                    results[node] = (
                        cache_stack.enter_context(cached(df)) if node.cache else df
                    )
                else:
                    results[node] = node.load(lake)
                return results[node]

            save(lake, evaluate(self), *sinks)


def transformation(
    *inputs: Step | Dataset, cache: bool = False
) -> Callable[[Callable[..., DataFrame]], Step]:
    """Decorate a function as a ``Step``. Set ``cache`` if multiple downstream steps read its result."""
    return lambda function: Step(function, inputs, cache)


def save(lake: Lake, df: DataFrame, *sinks: Dataset) -> None:
    """Write the DataFrame to every sink, computing it only once."""
    with cached(df) if len(sinks) > 1 else nullcontext():
        for sink in sinks:
            sink.save(lake, df)
