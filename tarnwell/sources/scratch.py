"""Checkpointing, caching and size-limited collection of intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from tarnwell.errors import InvalidSetting
from tarnwell.session import bind_to_session, is_local_mode, clone_session
from tarnwell.sources.folders import Folder

_COALESCE_CACHED_PARTITIONS_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise InvalidSetting(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarnwell-"))
    return sc.getCheckpointDir()


def materialize(
    rows: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Truncate lineage by writing the rows to the checkpoint directory and reading them back.

    The result survives executor loss. Parquet also provides size statistics for join planning
    and supports column pruning. Spark removes the step's shuffle files as soon as the write
    finishes, so a long job only needs enough disk for its largest step.
    ``options`` are passed to Spark's Parquet writer.
    """
    spark = rows.sparkSession
    path = Folder(spark, checkpoint_root(spark)).new_temporary(prefix).path
    writer = bind_to_session(
        rows, clone_session(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})
    ).write
    writer.options(**options or {}).mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. An existing cache is left unchanged."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    # Allow coalescing: by default a cache keeps even tiny shuffle partitions, and each becomes a file.
    bind_to_session(
        rows,
        clone_session(rows.sparkSession, {_COALESCE_CACHED_PARTITIONS_SETTING: "true"}),
    ).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect settings or metadata to the driver, raising if there are more than ``limit`` rows."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise InvalidSetting(f"more than {limit} {description}")
    return collected_rows
