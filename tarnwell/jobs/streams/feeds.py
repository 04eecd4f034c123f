"""Replay the bank's datasets as streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarnwell.sources.lake import Lake
from tarnwell.streaming.replay import Feed, QueryStarter, replay


def replay_history(
    lake: Lake,
    job_name: str,
    inputs: Sequence[DataFrame],
    start_query: QueryStarter,
    batches: int,
) -> None:
    """Replay inputs to ``start_query(run, *streams)`` in ``arrived_at`` order, checkpointing to the lake."""
    job_dir = lake.path("streams", job_name)
    feeds = [
        Feed(df, "arrived_at", f"{job_dir}/feed-{index}")
        for index, df in enumerate(inputs)
    ]
    replay(feeds, start_query, f"{job_dir}/progress", batches)
