"""Test helpers for comparing Spark results with DuckDB queries and plain Python values."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def assert_rows(actual: DataFrame | list, expected: list) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding differences."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    assert len(rows) == len(expected), f"{len(rows)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert tuple(got) == tuple(wanted) or _is_close(
            got, wanted
        ), f"{got} != {wanted}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query."""
    expected_table = connect(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(
        expected_table.schema, prefer_timestamp_ntz=True
    )
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    assert_rows(_to_tuples(actual_df.toArrow()), _to_tuples(expected_table))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_data_files(path: str) -> dict[str, bytes]:
    """Return the contents of all data files under ``path``, keyed by relative path."""
    return {
        str(file.relative_to(path)): file.read_bytes()
        for file in Path(path).rglob("part-*")
    }


def _to_tuples(arrow_table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row) -> tuple[str, str]:
    values = [tuple(value) if isinstance(value, tuple) else value for value in row]
    non_floats = [value for value in values if not isinstance(value, float)]
    rounded_floats = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    return repr(non_floats), repr(rounded_floats)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
