"""Helpers for starting streaming queries and processing micro-batches with ``foreachBatch``."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarnwell.session import bind_to_session, clone_session, get_shuffle_partitions
from tarnwell.sources.files import write_files
from tarnwell.sources.scratch import cached


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it processes
    the available data and terminates, and the next run resumes from the checkpoint. Spark fixes
    ``state_partitions`` on the first run; it defaults to the session's shuffle partition count.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def child(self, name: str) -> StreamRun:
        """Return settings with a checkpoint subdirectory for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def to_folder(self, stream_df: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet directory with exactly-once semantics."""
        return self._writer(stream_df).format("parquet").start(path)

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch's new or updated rows (cached) and batch ID.

        The query runs in a cloned session, which has its own table metadata cache and, for stateful
        queries, no adaptive query execution. A global temp view passes each batch to the original
        session. Use the returned query to manage the stream; the original session does not list it.
        """
        spark = stream_df.sparkSession
        view_name = f"batch_{uuid.uuid4().hex}"
        qualified_view_name = (
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )

        def process_in_original_session(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.createOrReplaceGlobalTempView(view_name)
            try:
                with cached(spark.table(qualified_view_name)) as cached_df:
                    process_batch(cached_df, batch_id)
            finally:
                spark.catalog.dropGlobalTempView(view_name)

        conf_overrides = {
            "spark.sql.shuffle.partitions": str(
                self.state_partitions or get_shuffle_partitions(spark)
            ),
            # A no-data micro-batch would only evict state, which the next batch does anyway.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        isolated_df = bind_to_session(stream_df, clone_session(spark, conf_overrides))
        return (
            self._writer(isolated_df)
            .outputMode("update")
            .foreachBatch(process_in_original_session)
            .start()
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)


def write_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own Parquet partition, overwriting it if the batch is retried."""
    write_files(batch_df, "parquet", f"{path}/batch_id={batch_id}", "overwrite")
