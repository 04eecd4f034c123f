"""Read and write CSV, JSON and Parquet directories, with defaults for lossless round trips.

Spark's defaults truncate timestamps to milliseconds, trim CSV whitespace, conflate empty strings
with null and split records at quoted newlines. Any default here can be overridden by a Spark option.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnwell.errors import AlreadyExists, InvalidSetting
from tarnwell.functions.sql import select_columns, quote
from tarnwell.functions.strict_text import CSV_QUOTE_OPTIONS
from tarnwell.session import bind_to_session, clone_session
from tarnwell.sources.folders import Folder
from tarnwell.sources.schema import enforce_checks, reporting_violations

FILE_FORMATS = ("csv", "json", "parquet")
WRITE_MODES = ("append", "overwrite", "ignore", "errorifexists")

_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_DIALECT = {
    "header": True,
    **CSV_QUOTE_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT | _TIMESTAMP_FORMATS,
    "json": _TIMESTAMP_FORMATS,
    "parquet": {},
}
_READ_OPTIONS = {
    # Null is written as an empty field and an empty string as "". The reader only distinguishes
    # them if nullValue is some other string, so use a random sentinel that no file contains.
    "csv": _CSV_DIALECT
    | {"multiLine": True, "enforceSchema": False, "nullValue": uuid.uuid4().hex},
    "json": {},
    "parquet": {"mergeSchema": True},
}
# Multiline CSV files cannot be split across tasks, so cap the number of values per file.
_CSV_VALUES_PER_FILE = 2_000_000


def require_choice(setting_name: str, value: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise InvalidSetting(
            f"{setting_name} must be one of {', '.join(choices)}, not {value!r}"
        )


def read_files(
    spark: SparkSession,
    file_format: str,
    path: str,
    schema: StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Read a file or directory into a DataFrame.

    If ``schema`` is omitted, it is inferred from all files, and timestamps without a time zone become
    ``timestamp_ntz``. If it is given, CSV headers must match it. Each CSV file is read by one task
    because records may span lines; if they do not, pass ``multiLine=False`` to make files splittable.
    """
    require_choice("the file format", file_format, FILE_FORMATS)
    options = _READ_OPTIONS[file_format] | options
    reader = spark.read.format(file_format).options(**options)
    if schema is None and file_format == "parquet":
        return reader.load(path)
    if schema is None:
        ntz_session = clone_session(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"})
        return bind_to_session(
            ntz_session.read.format(file_format).options(**options).load(path), spark
        )
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if "columnNameOfCorruptRecord" not in options:
        # Treat a declared column with the same name as Spark's corrupt record column as ordinary data.
        reader = reader.option("columnNameOfCorruptRecord", f"_{uuid.uuid4().hex}")
    return select_columns(reader.schema(fields).load(path), fields.names)


@reporting_violations()
def write_files(
    rows: DataFrame,
    file_format: str,
    path: str,
    mode: str,
    partition_by: Sequence[str] = (),
    **options: Any,
) -> None:
    """Write a DataFrame to a directory without a shuffle.

    ``append`` adds files and ``overwrite`` replaces the whole directory, including subdirectories.
    If the directory exists, ``ignore`` is a no-op and ``errorifexists`` raises ``AlreadyExists``.

    An overwrite is staged next to the target, so it can read from the target and a failure leaves
    the old files in place. They are also retained after a successful write; see ``Folder.replace``.

    CSV output is split into files of at most two million values, unless ``maxRecordsPerFile`` is
    passed as an option or set on the session.
    """
    require_choice("the file format", file_format, FILE_FORMATS)
    require_choice("the write mode", mode, WRITE_MODES)
    if file_format == "csv" and "nullValue" not in options:
        first_col, *other_cols = (
            name for name in rows.columns if name not in partition_by
        )
        if not other_cols:
            rows = enforce_checks(
                rows,
                {"a lone null would be an empty line": f"{quote(first_col)} IS NULL"},
            )
    defaults = _WRITE_OPTIONS[file_format]
    if (
        file_format == "csv"
        and int(rows.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")) <= 0
    ):
        defaults = defaults | {
            "maxRecordsPerFile": _CSV_VALUES_PER_FILE // max(len(rows.columns), 1)
        }
    writer = (
        rows.write.format(file_format)
        .mode(mode)
        .partitionBy(*partition_by)
        .options(partitionOverwriteMode="static", **defaults)
        .options(**options)
    )
    folder = Folder(rows.sparkSession, path)
    folder.recover()
    try:
        if mode == "overwrite" and folder.exists():
            folder.replace(writer.save)
        else:
            writer.save(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_ALREADY_EXISTS":
            raise AlreadyExists(f"{path} already exists") from error
        raise
