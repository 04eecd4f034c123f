"""Run NumPy code over documents in size-bounded blocks, passing other columns through unchanged."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnwell.operators.skew import find_hot_keys, salted_join
from tarnwell.sources.folders import Folder
from tarnwell.sources.scratch import checkpoint_root

# Working arrays use about 20x a block's text size; this limit preserves CPU cache locality.
BLOCK_BYTES = 1 << 20
# Fixed per-row overhead, so that blocks of empty strings are also bounded.
_ROW_BYTES = 64

Columns = Sequence[pa.Array | np.ndarray | list]

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to Python workers, regardless of where the driver imported it from."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = Folder(spark, checkpoint_root(spark)).new_temporary("library")
    sc.addPyFile(folder.put(f"{folder.path.rpartition('/')[2]}.zip", buffer.getvalue()))
    _contexts_with_library.add(sc)


def get_utf8_texts(
    block: pa.RecordBatch | pa.Table, column: str = "text"
) -> list[bytes]:
    """Return a text column as UTF-8 byte strings, treating nulls as empty."""
    return [
        text or b"" for text in block.column(column).cast(pa.large_binary()).to_pylist()
    ]


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks that exceed ``block_bytes`` by at most one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch.column(column))
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
            + _ROW_BYTES
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    fields: StructType | str,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields columns as arrays or lists, in schema order."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_text_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    fields: str,
    passthrough: Sequence[str],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block and return the ``passthrough`` columns plus the computed ``fields``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches, block_bytes):
            yield [*(block.column(name) for name in passthrough), *func(block)]

    return map_batches(
        df,
        process_batches,
        StructType([*df.select(*passthrough).schema, *StructType.fromDDL(fields)]),
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, salting hot keys. ``df`` should be cheap to rescan."""
    return salted_join(df, lookup_df, find_hot_keys(key, df), how)


def pack(
    documents: DataFrame, top_level: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Keep the ``top_level`` columns and nest the rest in an ``others`` struct to avoid name collisions."""
    names = [name.lower() for name in documents.columns]
    renamed_df = documents.toDF(
        *(name if name in top_level else f"_{i}" for i, name in enumerate(names))
    )
    nested_columns = [name for name in renamed_df.columns if name not in top_level] or [
        lit(0).alias("none")
    ]
    return renamed_df.select(*top_level, struct(*nested_columns).alias("others"))


def unpack(packed_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Reverse ``pack``. Columns added after packing come last and replace originals with the same name."""
    packed_fields = packed_df.schema["others"].dataType.names
    top_level = [
        name.lower()
        for i, name in enumerate(documents.columns)
        if f"_{i}" not in packed_fields
    ]
    added_columns = [
        name for name in packed_df.columns if name not in (*top_level, "others")
    ]
    restored_columns = [
        col(name.lower() if name.lower() in top_level else f"others._{i}").alias(name)
        for i, name in enumerate(documents.columns)
        if name.lower() not in added_columns
    ]
    return packed_df.select(*restored_columns, *added_columns)


def apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or rewrites text, and return exactly the input columns."""
    return unpack(
        transform(pack(documents)).select("doc_id", "text", "others"), documents
    )
