"""Streaming appends and upserts into lake tables.

Each micro-batch is compared with the target table, so the queries are stateless and need no
watermark: duplicates and stale updates are detected no matter how late they arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import StreamingQuery

from tarnwell.functions.sql import all_of, column
from tarnwell.operators.latest import latest_rows
from tarnwell.sources.tables import Table
from tarnwell.streaming.batches import StreamRun, write_batch


def append_deduplicated(
    stream_df: DataFrame, table: Table, quarantine_path: str, run: StreamRun
) -> StreamingQuery:
    """Append rows deduplicated by the table's key, and quarantine rows with nulls in required columns.

    If the table is partitioned by part of its key, only the affected partitions are checked.
    """
    schema = table.schema
    required_columns = [
        field.name for field in schema.fields if schema.is_required(field)
    ]
    is_valid = all_of(column(name).isNotNull() for name in required_columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df.filter(~is_valid), quarantine_path, batch_id)
        table.append_missing(batch_df.filter(is_valid))

    return run.for_each_batch(stream_df, process_batch)


def upsert_latest(
    stream_df: DataFrame, table: Table, order_by: Sequence[str], run: StreamRun
) -> StreamingQuery:
    """Upsert the latest row per key, ranked by the ``order_by`` columns, which must be in the table.

    Each micro-batch reads only the affected partitions, in a single scan.
    """
    key = list(table.schema.key)

    def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        version = struct(
            struct(*order_by).alias("rank"), struct(*existing_df.columns).alias("row")
        )
        old_df = existing_df.select(*key, version.alias("_old"))
        new_df = updates_df.select(*key, version.alias("_new"))
        latest_row = expr(
            "if(_old IS NULL OR _new.rank >= _old.rank, _new.row, _old.row) AS row"
        )
        return old_df.join(new_df, key, "full").select(latest_row).select("row.*")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(
            latest_rows(batch_df.dropna(subset=key), key, order_by),
            merge_latest,
            unique=True,
        )

    return run.for_each_batch(stream_df, process_batch)
