"""The command line: run a ready-made job, or search, delete and export a lake's features."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tarnwell.definitions import Entity
from tarnwell.errors import TarnwellError
from tarnwell.exports.configured import run_export
from tarnwell.jobs import discover_jobs
from tarnwell.jobs.bank import ENTITIES
from tarnwell.session import build_session
from tarnwell.sources.lake import ENVIRONMENTS, Lake
from tarnwell.sources.tables import LAKE_FORMATS
from tarnwell.store.catalog import FeatureCatalog, Search
from tarnwell.store.features import FeatureStore


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tarnwell").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        options.action(_create_lake(spark, options), options).show(
            options.show, truncate=60
        )
    except TarnwellError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(lake: Lake, options: Namespace) -> DataFrame:
    job_kwargs = {name: getattr(options, name) for name in _flags(options.job)}
    if "lake" in inspect.signature(options.job).parameters:
        job_kwargs["lake"] = lake
    return options.job(lake.spark, options.data, **job_kwargs)


def _search_features(lake: Lake, options: Namespace) -> DataFrame:
    filters = (
        options.templates,
        options.categories,
        options.time_windows,
        options.tags,
    )
    return (
        FeatureCatalog(lake)
        .search(Search(options.entity, *filters))
        .orderBy("entity", "feature")
    )


def _delete_features(lake: Lake, options: Namespace) -> DataFrame:
    store = FeatureStore(lake, options.entity)
    store.delete_templates(options.templates)
    return store.catalog.search(Search(options.entity.name)).orderBy("feature")


def _export_features(lake: Lake, options: Namespace) -> DataFrame:
    history_df = FeatureStore(lake, options.entity).read()
    return run_export(options.document, history_df, options.entity, options.to)


def _create_lake(spark: SparkSession, options: Namespace) -> Lake:
    if options.lake is None:
        return Lake.sandbox(spark, options.environment, options.lake_format)
    return Lake(spark, options.lake, options.environment, options.lake_format)


def _entity(text: str) -> Entity:
    """A bank entity by name, or any other as ``name:id_column[:id_type[:time_column[:time_type]]]``."""
    return ENTITIES.get(text) or Entity(*text.split(":"))


def _flags(job: Callable) -> dict[str, dict[str, Any]]:
    """Map each job parameter that can be set from the CLI to its ``add_argument`` options."""
    flags = {}
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if isinstance(default, tuple):
            flags[name] = {"default": default, "nargs": "+"}
        elif isinstance(default, Entity):
            flags[name] = {"default": default.name, "type": _entity}
        elif parameter.annotation == "str | None":
            flags[name] = {"default": None}
        elif isinstance(default, (str, int, float)) and name != "environment":
            flags[name] = {"default": default, "type": type(default)}
    return flags


def _build_parser() -> ArgumentParser:
    def add_command(
        subparsers: Any, name: str, summary: str, action: Callable
    ) -> ArgumentParser:
        parser = subparsers.add_parser(
            name, help=summary.splitlines()[0], description=summary
        )
        parser.set_defaults(action=action)
        parser.add_argument(
            "--lake", required=action is not _run_job, help="the lake's root folder"
        )
        parser.add_argument("--environment", choices=ENVIRONMENTS, default="dev")
        parser.add_argument("--lake-format", choices=LAKE_FORMATS, default="parquet")
        parser.add_argument(
            "--master", help="the Spark master, unless the launcher sets it"
        )
        parser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        return parser

    root_parser = ArgumentParser(prog="tarnwell", description=__doc__)
    commands = root_parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = commands.add_parser(
        "run", help="Run a job; without --lake, in a fresh sandbox."
    )
    job_commands = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        parser = add_command(job_commands, name, inspect.getdoc(job), _run_job)
        parser.set_defaults(job=job)
        parser.add_argument(
            "--data", required=True, help="the folder of input datasets"
        )
        for flag, flag_kwargs in _flags(job).items():
            parser.add_argument(
                f"--{flag.replace('_', '-')}",
                help="default: %(default)s",
                **flag_kwargs,
            )

    search_parser = add_command(
        commands, "search", "Search the feature catalog.", _search_features
    )
    search_parser.add_argument("--entity")
    for flag in ("--templates", "--categories", "--time-windows", "--tags"):
        search_parser.add_argument(flag, nargs="+")

    delete_parser = add_command(
        commands, "delete", "Delete features by template.", _delete_features
    )
    delete_parser.add_argument("--templates", nargs="+", required=True)

    export_parser = add_command(
        commands,
        "export",
        "Export the latest features as a document says.",
        _export_features,
    )
    export_parser.add_argument(
        "--document", required=True, help="the export's JSON document"
    )
    export_parser.add_argument(
        "--to", required=True, help="the folder to write or replace"
    )

    for parser in (delete_parser, export_parser):
        parser.add_argument(
            "--entity", type=_entity, required=True, help=_entity.__doc__
        )
    return root_parser
