"""Idempotent ingestion of raw lines into typed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tarnwell.sources.lake import Lake
from tarnwell.sources.landing import (
    QUARANTINE_SCHEMA,
    select_valid_records,
    parse_csv_lines,
    parse_json_lines,
    select_rejected_lines,
)
from tarnwell.sources.schema import TableSchema
from tarnwell.sources.scratch import cached
from tarnwell.sources.tables import Table


def get_quarantine_table(lake: Lake, identifier: str) -> Table:
    """Return the table of lines rejected when loading ``identifier``."""
    return lake.table(f"{identifier}_quarantine", QUARANTINE_SCHEMA)


def load_csv_lines(
    lake: Lake, identifier: str, lines: DataFrame, schema: TableSchema
) -> Table:
    """Append distinct records that are not already in the table, and quarantine invalid lines."""
    table = lake.table(identifier, schema)
    with cached(parse_csv_lines(lines, schema)) as parsed_df:
        write_quarantine(get_quarantine_table(lake, identifier), parsed_df)
        table.append_missing(select_valid_records(parsed_df).drop("file_name"))
    return table


def load_json_lines(
    lake: Lake,
    identifier: str,
    lines: DataFrame,
    schema: TableSchema,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Table:
    """Write all valid records, including duplicates, and quarantine invalid lines.

    Duplicates are legitimate here, so reloads are detected by source file: rows keep their
    ``file_name``, which ``transform`` must preserve, and overwrite earlier rows from that file.
    """
    with cached(parse_json_lines(lines, schema)) as parsed_df:
        write_quarantine(get_quarantine_table(lake, identifier), parsed_df)
        records = transform(select_valid_records(parsed_df))
        table_schema = TableSchema(
            records.schema, partition_by=QUARANTINE_SCHEMA.partition_by
        )
        table = lake.table(identifier, table_schema)
        table.overwrite_partitions(records, table.partitions_of(parsed_df))
    return table


def write_quarantine(quarantine: Table, parsed_df: DataFrame) -> None:
    """Overwrite each parsed file's quarantined lines, so reloading a corrected file clears them."""
    quarantine.overwrite_partitions(
        select_rejected_lines(parsed_df), quarantine.partitions_of(parsed_df)
    )
