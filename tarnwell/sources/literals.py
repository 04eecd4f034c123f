"""Build small DataFrames from in-memory settings or metadata."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Embed rows in the query plan, so their size is known and no Python worker is started."""
    nullable_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    records = [dict(zip(nullable_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(nullable_schema)), nullable_schema
    )
