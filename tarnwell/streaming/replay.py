"""Replay historical data through a streaming job for backfills or testing."""

from __future__ import annotations

import logging
from bisect import bisect_left
from collections.abc import Callable, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import StreamingQuery

from tarnwell.functions.sql import column
from tarnwell.functions.times import time_literal
from tarnwell.session import get_shuffle_partitions
from tarnwell.sources.files import write_files
from tarnwell.sources.folders import Folder
from tarnwell.streaming.batches import StreamRun

logger = logging.getLogger(__name__)

# Takes a StreamRun and one streaming DataFrame per feed, and starts the job's query or queries.
QueryStarter = Callable[..., StreamingQuery | Sequence[StreamingQuery]]

_ROWS_PER_STATE_PARTITION = 100_000
_MIN_STATE_PARTITIONS = 4


class Feed:
    """Delivers a DataFrame to a streaming source directory in batches, in order of arrival."""

    def __init__(self, df: DataFrame, arrival_column: str, path: str):
        self.spark = df.sparkSession
        self._rows = df
        self._arrival = column(arrival_column)
        self._waiting = Folder(self.spark, f"{path}/waiting")
        self._delivered = Folder(self.spark, f"{path}/delivered")

    def prepare(self, batches: int) -> int:
        """Split the rows by arrival date into similarly sized batches and stage them in one write.

        Rows with a null arrival time go in the first batch. Previously staged batches are reused,
        so an interrupted replay can resume. Returns the number of rows with an arrival time.
        """
        daily_counts = (
            self._rows.groupBy(self._arrival.cast("date")).count().dropna().collect()
        )
        daily_counts = sorted(daily_counts) or [(date.max, 0)]
        cumulative_counts = list(accumulate(count for _, count in daily_counts))
        thresholds = (
            cumulative_counts[-1] * index / batches for index in range(1, batches)
        )
        bounds = (
            time_literal(daily_counts[bisect_left(cumulative_counts, threshold)][0])
            for threshold in thresholds
        )
        batch_index = sum(
            (when(self._arrival >= bound, 1).otherwise(0) for bound in bounds), lit(0)
        )
        batched_df = self._rows.withColumn("delivery", batch_index)
        if (self._delivered / "_prepared").exists():
            logger.warning(
                "Resuming the replay into %s with its earlier batches",
                self._delivered.path,
            )
        else:
            write_files(
                batched_df, "parquet", self._waiting.path, "overwrite", ["delivery"]
            )
            self._delivered.mark("_prepared")
        return cumulative_counts[-1]

    def deliver(self, batch_index: int) -> None:
        """Move a staged batch into the source directory so all its files appear at once."""
        staged_dir = self._waiting / f"delivery={batch_index}"
        target_dir = self._delivered / str(batch_index)
        if target_dir.exists():
            return
        if not staged_dir.exists():
            self._rows.limit(0).write.parquet(staged_dir.path)
        staged_dir.move_to(target_dir)

    def stream(self) -> DataFrame:
        """Read the source directory as a stream, using the input DataFrame's schema."""
        reader = self.spark.readStream.schema(self._rows.schema)
        return reader.parquet(self._delivered.path, recursiveFileLookup=True)


def replay(
    feeds: Sequence[Feed],
    start_queries: QueryStarter,
    checkpoint: str,
    batches: int = 3,
) -> None:
    """Deliver the feeds one batch at a time, running the job to completion after each delivery.

    The job is restarted for each batch, so every batch after the first relies only on the
    checkpoint to resume.
    """
    row_count = sum(feed.prepare(batches) for feed in feeds)
    # Each state partition writes files on every batch, so use fewer partitions for small inputs.
    num_partitions = max(_MIN_STATE_PARTITIONS, row_count // _ROWS_PER_STATE_PARTITION)
    run = StreamRun(
        checkpoint,
        state_partitions=min(num_partitions, get_shuffle_partitions(feeds[0].spark)),
    )
    for batch_index in range(batches):
        for feed in feeds:
            feed.deliver(batch_index)
        started = start_queries(run, *(feed.stream() for feed in feeds))
        queries = started if isinstance(started, Sequence) else [started]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
