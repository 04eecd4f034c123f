"""Streaming jobs, run here by replaying historical data in arrival order.

A replayed batch spans months, so these jobs partition their tables by month. A live stream with
short micro-batches passes tables partitioned ``by_day`` to the same functions.
"""
