"""Land raw text files, parse them against a declared schema and quarantine invalid lines.

Files are read as lines and parsed with column expressions. This splits large files across tasks,
stops a malformed line from corrupting adjacent records, and preserves its raw text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    from_csv,
    lit,
    nullif,
    regexp_replace,
    struct,
    substr,
    when,
)

from tarnwell.functions.sql import all_of, quote
from tarnwell.functions.strict_json import (
    json_entries,
    json_field,
    json_matches_type,
    cast_json_value,
    with_json_object,
)
from tarnwell.functions.strict_text import (
    CSV_QUOTE_OPTIONS,
    has_csv_field_count,
    strict_cast,
)
from tarnwell.sources.folders import Folder
from tarnwell.sources.literals import literal_rows
from tarnwell.sources.partitions import by_text
from tarnwell.sources.schema import TableSchema

_LINES_SCHEMA = "file_name string, line string"
QUARANTINE_SCHEMA = TableSchema(
    f"{_LINES_SCHEMA}, reason string", partition_by=[by_text("file_name")]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as ``(file_name, line)`` rows."""
    return spark.read.text(path).selectExpr("_metadata.file_name", "value AS line")


def land_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write ``(file_name, line)`` rows as text files and read them back.

    The output is partitioned by file name, so no single task has to write a whole file.
    """
    spark = lines.sparkSession
    # Partition values cannot be empty, and the reader strips a leading byte order mark (BOM) from
    # each part file. Prefix every file name and escape a line's leading BOM with a backslash.
    escaped_df = lines.select(
        concat(lit("_"), "file_name").alias("file_name"),
        regexp_replace("line", r"\A(?=\\*+\uFEFF)", r"\\").alias("line"),
    )
    writer = escaped_df.write.mode("overwrite").partitionBy("file_name")
    writer.option("partitionOverwriteMode", "static").text(path, lineSep="\n")
    if not any("=" in name for name in Folder(spark, path).names()):
        # Empty input creates no partition directories, so Spark cannot discover ``file_name``.
        return literal_rows(spark, [], _LINES_SCHEMA)
    return (
        spark.read.schema(_LINES_SCHEMA)
        .text(path, lineSep="\n")
        .select(
            substr("file_name", lit(2)).alias("file_name"),
            regexp_replace("line", r"\A\\(?=\\*+\uFEFF)", "").alias("line"),
        )
    )


def parse_csv_lines(lines: DataFrame, schema: TableSchema) -> DataFrame:
    """Parse CSV lines, adding a typed ``record`` and a rejection ``reason`` (null if valid).

    Headers and empty lines are dropped, and empty fields become null. The reason is the first
    failed check, in order: ``field_count``, ``bad_value``, ``missing_required``.
    """
    column_names = schema.fields.names
    line = col("line")
    # Prepend an empty field so that the parser does not strip a leading BOM.
    string_schema = ", ".join(
        f"{quote(name)} string" for name in ["_opening", *column_names]
    )
    csv_struct = from_csv(
        concat(lit(","), line), string_schema, {**CSV_QUOTE_OPTIONS, "lineSep": "\n"}
    )
    # Use a generator because the optimizer would inline a projection into every filter that uses it.
    parsed_df = lines.filter(~line.isin("", ",".join(column_names))).withColumn(
        "_parsed", explode(array(csv_struct))
    )
    raw_values = {name: nullif(col("_parsed")[name], lit("")) for name in column_names}
    typed_values = [
        strict_cast(raw_values[field.name], field.dataType) for field in schema.fields
    ]
    type_checks = [
        raw.isNull() | col("record")[name].isNotNull()
        for name, raw in raw_values.items()
    ]
    return _classify(
        parsed_df,
        schema,
        typed_values,
        type_checks,
        "field_count",
        has_csv_field_count(line, len(column_names)),
    )


def parse_json_lines(lines: DataFrame, schema: TableSchema) -> DataFrame:
    """Parse JSON lines, adding a typed ``record`` and a rejection ``reason`` (null if valid).

    Empty lines are dropped, missing fields become null and undeclared ones are ignored. The reason
    is the first failed check, in order: ``not_an_object``, ``bad_value``, ``missing_required``.
    """
    json_df = with_json_object(
        lines.filter("line != ''"), col("line"), "_parsed", schema.fields.names
    )
    json_object = col("_parsed")
    fields_by_alias = {f"_{field.name}_json": field for field in schema.fields}
    parsed_df = json_df.withColumns(
        {alias: json_field(json_object, f.name) for alias, f in fields_by_alias.items()}
    )
    typed_values = [
        cast_json_value(col(alias), field.dataType)
        for alias, field in fields_by_alias.items()
    ]
    type_checks = [
        json_matches_type(col(alias), f.dataType, col("record")[f.name])
        for alias, f in fields_by_alias.items()
    ]
    return _classify(
        parsed_df,
        schema,
        typed_values,
        type_checks,
        "not_an_object",
        json_object.isNotNull(),
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the declared columns and source ``file_name`` of each valid record."""
    return parsed_df.filter("reason IS NULL").select("record.*", "file_name")


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines as rows matching ``QUARANTINE_SCHEMA``."""
    return parsed_df.filter("reason IS NOT NULL").select("file_name", "line", "reason")


def count_json_fields(lines: DataFrame) -> DataFrame:
    """Count the lines with a non-null value for each top-level JSON field.

    No schema is inferred, so field names can be unlimited in number and can differ only in case.
    """
    non_null_entries = F.filter(
        json_entries(col("line")), lambda entry: entry.value.isNotNull()
    )
    field_names_df = lines.select(
        explode(array_distinct(non_null_entries.key)).alias("field_name")
    )
    return field_names_df.groupBy("field_name").agg(count("*").alias("filled_lines"))


def _classify(
    lines: DataFrame,
    schema: TableSchema,
    typed_values: Iterable[Column],
    type_checks: Iterable[Column],
    malformed_reason: str,
    is_well_formed: Column,
) -> DataFrame:
    record = struct(
        *(value.alias(name) for name, value in zip(schema.fields.names, typed_values))
    )
    required_columns = [
        field.name for field in schema.fields if schema.is_required(field)
    ]
    reason = (
        when(~is_well_formed, malformed_reason)
        .when(~all_of(type_checks), "bad_value")
        .when(
            ~all_of(col("record")[name].isNotNull() for name in required_columns),
            "missing_required",
        )
    )
    typed_df = lines.withColumn("record", record)
    return typed_df.select("file_name", "line", "record", reason.alias("reason"))
