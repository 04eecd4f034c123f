"""Context managers that temporarily override shared session config or make data files unreadable."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original)


@contextmanager
def unreadable(table_path: str, folders: str) -> Iterator[None]:
    """Temporarily zero out the data files in matching directories and assert they are not rewritten."""
    contents = {
        file: file.read_bytes() for file in Path(table_path).glob(f"{folders}/part-*")
    }
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    assert set(Path(table_path).glob(f"{folders}/part-*")) == set(contents)
    for file, content in contents.items():
        file.write_bytes(content)
