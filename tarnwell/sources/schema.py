"""Table schema declarations, validation and enforcement.

Parquet does not enforce NOT NULL or key constraints, so they are validated against the data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from tarnwell.errors import SchemaViolation
from tarnwell.functions.sql import select_columns, quote, text_sql
from tarnwell.sources.literals import literal_rows
from tarnwell.sources.partitions import Partition

_REPORT_SCHEMA = "rule string, column_name string, violations bigint"
_FAILED_CHECK = re.compile(r"failed check <(.*?)>")


@dataclass(frozen=True)
class TableSchema:
    """A table's columns, primary key and partitioning.

    Attributes:
        columns: a ``StructType`` or DDL string. ``NOT NULL`` makes a column required.
        key: the primary key columns, which are implicitly required.
        partition_by: the table's partition columns.
        extensible: whether writes may add undeclared columns to the table (schema evolution).
    """

    columns: StructType | str
    key: Sequence[str] = ()
    partition_by: Sequence[Partition] = ()
    extensible: bool = False

    @cached_property
    def fields(self) -> StructType:
        return (
            StructType.fromDDL(self.columns)
            if isinstance(self.columns, str)
            else self.columns
        )

    def is_required(self, field: StructField) -> bool:
        return not field.nullable or field.name in self.key


def count_violations(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Report ``(rule, column_name, violations)`` for every applicable rule in a single pass.

    The rules are ``missing_column``, ``extra_column``, ``null_required``, ``failed_cast`` for
    columns that need casting, and ``duplicate_key`` (row count minus distinct key count). A cast
    also fails if it is lossy, such as rounding a number or dropping a time component.
    """
    count_exprs = dict.fromkeys(_column_violations(df, schema), "1L")
    count_exprs |= {
        check: f"count_if({sql})" for check, sql in _row_checks(df, schema).items()
    }
    if schema.key and set(schema.key) <= set(df.columns):
        key_sql = ", ".join(_cast(schema.fields[name]) for name in schema.key)
        count_exprs["duplicate_key", ", ".join(schema.key)] = (
            f"count(*) - count(DISTINCT struct({key_sql}))"
        )
    if not count_exprs:
        return literal_rows(df.sparkSession, [], _REPORT_SCHEMA)
    totals_df = df.selectExpr(
        "count(*)", *(f"{sql} AS n{i}" for i, sql in enumerate(count_exprs.values()))
    )
    stack_args = (
        f"'{rule}', {text_sql(name)}, n{i}"
        for i, (rule, name) in enumerate(count_exprs)
    )
    return totals_df.selectExpr(
        f"stack({len(count_exprs)}, {', '.join(stack_args)}) AS (rule, column_name, violations)"
    )


def enforce_schema(
    df: DataFrame, schema: TableSchema, unique: bool = False
) -> DataFrame:
    """Validate ``df`` and conform it to the declared column order and types, matching by name.

    Missing and extra columns raise immediately. Values are validated lazily, which avoids an extra
    pass over the data: the first invalid row fails the job, so its write never commits.
    Set ``unique`` to skip the duplicate key check when keys are known to be unique.
    """
    violations = [f"{rule} {name}" for rule, name in _column_violations(df, schema)]
    if violations:
        raise SchemaViolation(
            "rows do not fit the declared schema: " + ", ".join(violations)
        )
    checks = {" ".join(check): sql for check, sql in _row_checks(df, schema).items()}
    ordered_columns = dict.fromkeys(schema.fields.names + df.columns)
    typed_df = select_columns(
        with_declared_types(enforce_checks(df, checks), schema), ordered_columns
    )
    if unique or not schema.key:
        return typed_df
    # The window needs no shuffle if the data is already partitioned by key. Otherwise the limit
    # also applies before the shuffle, so a hot key fails the check without overloading one task.
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(map(quote, schema.key))} ORDER BY true)"
    numbered_df = typed_df.selectExpr("*", f"{row_number_sql} AS _copy").filter(
        "_copy <= 2"
    )
    return enforce_checks(
        numbered_df, {f"duplicate_key {', '.join(schema.key)}": "_copy > 1"}
    ).drop("_copy")


def with_declared_types(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Cast the declared columns present in ``df`` without validation. Failed casts return null."""
    casts = {field.name: expr(_cast(field)) for field in _fields_to_cast(df, schema)}
    return df.withColumns(casts) if casts else df


def enforce_checks(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Add a filter that fails the job if a row matches any of the named SQL conditions."""
    if not checks:
        return df
    when_clauses = " ".join(
        f"WHEN {condition} THEN raise_error({text_sql(f'failed check <{name}>')})"
        for name, condition in checks.items()
    )
    # The ELSE branch is always true but nondeterministic, which prevents predicate pushdown.
    # If pushed towards the scan, the check would run on rows that earlier steps filter out.
    return df.filter(f"CASE {when_clauses} ELSE spark_partition_id() >= 0 END")


@contextmanager
def reporting_violations() -> Iterator[None]:
    """Re-raise job failures caused by ``enforce_checks`` as ``SchemaViolation``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = _FAILED_CHECK.search(str(error))
        if match and "USER_RAISED_EXCEPTION" in str(error):
            raise SchemaViolation(f"rows were refused: {match[1]}") from None
        raise


def require_same_types(
    source_df: DataFrame, target_df: DataFrame, extensible: bool
) -> None:
    """Raise if a column's type or name casing differs or, unless extensible, the column sets do."""
    target_types = dict(target_df.dtypes)
    source_types = dict(source_df.dtypes)
    lowercase_target_names = {name.lower() for name in target_types}
    violations = [
        f"{name} is {target_types[name]}, not {source_types[name]}"
        for name in target_types
        if name in source_types and target_types[name] != source_types[name]
    ]
    violations += [
        f"{name} is stored in another case"
        for name in source_types
        if name not in target_types and name.lower() in lowercase_target_names
    ]
    if not extensible:
        violations += [
            f"{name} is on one side only"
            for name in sorted(target_types.keys() ^ source_types.keys())
        ]
    if violations:
        raise SchemaViolation(
            "rows do not fit the stored table: " + ", ".join(violations)
        )


def _column_violations(df: DataFrame, schema: TableSchema) -> list[tuple[str, str]]:
    declared_columns = schema.fields.names
    actual_columns = df.columns
    violations = [
        ("missing_column", name)
        for name in declared_columns
        if name not in actual_columns
    ]
    if not schema.extensible:
        violations += [
            ("extra_column", name)
            for name in actual_columns
            if name not in declared_columns
        ]
    return violations


def _row_checks(df: DataFrame, schema: TableSchema) -> dict[tuple[str, str], str]:
    """Map each ``(rule, column)`` pair to a SQL predicate that matches violating rows."""
    checks = {
        ("null_required", field.name): f"{quote(field.name)} IS NULL"
        for field in schema.fields
        if field.name in df.columns and schema.is_required(field)
    }
    for field in _fields_to_cast(df, schema):
        cast_failed_sql = f"{_cast(field)} IS NULL OR {_lossy_cast_sql(field, df.schema[field.name].dataType)}"
        checks["failed_cast", field.name] = (
            f"{quote(field.name)} IS NOT NULL AND ({cast_failed_sql})"
        )
    return checks


def _lossy_cast_sql(field: StructField, source_type: DataType) -> str:
    """Build a SQL predicate for casts that succeed but change the value, e.g. by truncation."""
    column_sql = quote(field.name)
    target_type = field.dataType
    # A value has many string representations, so compare parsed values instead of round-tripping.
    if isinstance(source_type, StringType) and isinstance(target_type, DateType):
        return f"nvl(try_cast({column_sql} AS timestamp_ntz) != CAST({_cast(field)} AS timestamp_ntz), false)"
    if isinstance(source_type, StringType) and isinstance(target_type, DecimalType):
        max_scale_type = (
            f"decimal(38, {38 - target_type.precision + target_type.scale})"
        )
        return " OR ".join(
            f"try_cast({column_sql} AS {wider_type}) != {_cast(field)}"
            for wider_type in (max_scale_type, "double")
        )
    if isinstance(source_type, (StringType, NullType)) or isinstance(
        target_type, StringType
    ):
        return "false"
    round_trip_sql = f"try_cast({_cast(field)} AS {source_type.simpleString()})"
    if "map<" in source_type.simpleString():
        return f"NOT to_json({round_trip_sql}) <=> to_json({column_sql})"
    return f"NOT {round_trip_sql} <=> {column_sql}"


def _fields_to_cast(df: DataFrame, schema: TableSchema) -> list[StructField]:
    actual_types = dict(df.dtypes)
    return [
        field
        for field in schema.fields
        if field.name in actual_types
        and actual_types[field.name] != field.dataType.simpleString()
    ]


def _cast(field: StructField) -> str:
    return f"try_cast({quote(field.name)} AS {field.dataType.simpleString()})"
