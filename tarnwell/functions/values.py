"""Column expressions for cleaning numeric and string values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, nullif, trim, when

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number.cast("double")) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null, preserving the data type."""
    return when(is_finite(number), number)


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase a string, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))
