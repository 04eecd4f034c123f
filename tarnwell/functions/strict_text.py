"""Strict string casting and CSV line validation.

Spark's readers and casts are permissive: they trim whitespace, accept partial timestamps and pad
short lines. Loads that must report malformed input need stricter checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DateType, IntegralType, TimestampNTZType

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
SQL_TIMESTAMP_PATTERN = f"{_DATE_PATTERN} {_TIME_PATTERN}"
ISO_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?"

# CSV options for quotes escaped by doubling. Without the second, Spark drops NUL from quoted fields.
CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def strict_cast(
    text: Column, data_type: DataType, time_pattern: str = SQL_TIMESTAMP_PATTERN
) -> Column:
    """Cast a string to ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, IntegralType):
        pattern = "[+-]?[0-9]+"
    elif isinstance(data_type, DateType):
        pattern = _DATE_PATTERN
    elif isinstance(data_type, TimestampNTZType):
        pattern = time_pattern
    else:
        return text.try_cast(data_type)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def has_csv_field_count(line: Column, count: int) -> Column:
    """Check that a line has exactly ``count`` fields, each unquoted or quoted with inner quotes doubled."""
    return line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{count - 1}}}\z"
    )
