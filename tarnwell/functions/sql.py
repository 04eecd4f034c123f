"""Helpers for safely using untrusted identifiers and string literals in Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tarnwell.errors import InvalidSetting

# The dollar sign is escaped because Spark substitutes ${...} in SQL text.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a SQL identifier so it is interpreted literally, including dots and spaces.

    Names containing ``${`` are rejected because Spark substitutes variables even inside backticks.
    ``column`` and ``select_columns`` accept any name.
    """
    if "${" in name:
        raise InvalidSetting(f"{name!r} cannot be used as a name in SQL")
    return _quote_identifier(name)


def text_sql(value: str | None) -> str:
    """Return an escaped SQL string literal, or a string-typed NULL for ``None``."""
    return "CAST(NULL AS STRING)" if value is None else f"'{value.translate(_ESCAPES)}'"


def column(name: str) -> Column:
    """Return a top-level column by its literal name."""
    return col(_quote_identifier(name))


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, in the given order."""
    names = list(names)
    return df if names == df.columns else df.select(*map(_quote_identifier, names))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(and_, conditions, lit(True))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
