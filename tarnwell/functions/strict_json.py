"""Strict JSON parsing and type checking, built on Spark's variant type.

Unlike ``from_json``, these expressions do not coerce numbers to strings, coerce quoted numbers to
numbers or ignore trailing content.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    forall,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    schema_of_variant,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tarnwell.errors import InvalidSetting
from tarnwell.functions.sql import all_of
from tarnwell.functions.strict_text import ISO_TIMESTAMP_PATTERN, strict_cast

_END_SENTINEL = secrets.randbits(59)
_OBJECT_START_PATTERN = r"\A\s*\{"
_UNPARSED_FIELD = f"_unread_{_END_SENTINEL}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TEMPORAL_TYPES = (DateType, TimestampNTZType)
# Variant types accepted for each family of declared Spark types.
_ACCEPTED_VARIANT_TYPES = {
    StringType: "STRING",
    BooleanType: "BOOLEAN",
    IntegralType: "BIGINT",
    FractionalType: "BIGINT|DECIMAL|DOUBLE",
}


def with_json_object(
    df: DataFrame, text: Column, name: str, keys: Sequence[str]
) -> DataFrame:
    """Parse ``text`` into the variant column ``name``, retaining at least the given ``keys``.

    The result is null unless the text is exactly one JSON object. Duplicate top-level keys use the
    last value. Duplicate nested keys fail the parse only if they occur under one of ``keys``.
    """
    # The parser stops after the first value. To detect trailing content, wrap the text in an array
    # whose second element is a random sentinel that the input cannot spoof.
    wrapped = try_parse_json(concat(lit("["), text, lit(f",{_END_SENTINEL}]")))
    # Variants do not allow duplicate keys, so fall back to parsing only the requested keys.
    schema = StructType([StructField(key, VariantType()) for key in keys]).add(
        _UNPARSED_FIELD, "string"
    )
    projected = from_json(
        text,
        schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": _UNPARSED_FIELD},
    )
    is_parsable = json_entries(text).isNotNull() & projected[_UNPARSED_FIELD].isNull()
    sentinel = lit(_END_SENTINEL).cast("variant")
    fallback = when(
        is_parsable, to_variant_object(array(to_variant_object(projected), sentinel))
    )
    parsed = when(text.rlike(_OBJECT_START_PATTERN), coalesce(wrapped, fallback))
    # Use a generator to parse only once: the optimizer would inline a projection into every filter.
    parsed_df = df.withColumn(name, explode(array(parsed)))
    is_fully_parsed = try_variant_get(name, "$[1]", "bigint") == _END_SENTINEL
    return parsed_df.withColumn(
        name, when(is_fully_parsed, try_variant_get(name, "$[0]", "variant"))
    )


def json_entries(text: Column) -> Column:
    """Return top-level ``key``/``value`` string pairs, or null unless ``text`` is exactly one JSON object."""
    wrapped = concat(lit("["), text, lit(f',{{"mark":{_END_SENTINEL}}}]'))
    objects = array(
        from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    )
    fully_parsed = F.filter(
        objects, lambda pair: get(pair, 1)["mark"] == str(_END_SENTINEL)
    )
    return when(
        text.rlike(_OBJECT_START_PATTERN), map_entries(get(get(fully_parsed, 0), 0))
    )


def json_field(document: Column, name: str) -> Column:
    """Extract a top-level field as a variant by its literal name."""
    return try_variant_get(document, f'$["{name}"]', "variant")


def cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``; mismatched scalars become null. See also ``json_matches_type``."""
    if isinstance(data_type, (StructType, ArrayType)):
        return try_variant_get(value, "$", data_type.simpleString())
    if isinstance(data_type, _TEMPORAL_TYPES):
        return strict_cast(
            cast_json_value(value, StringType()), data_type, ISO_TIMESTAMP_PATTERN
        )
    for base_type, type_pattern in _ACCEPTED_VARIANT_TYPES.items():
        if isinstance(data_type, base_type):
            return when(
                _has_variant_type(value, type_pattern), value.try_cast(data_type)
            )
    raise InvalidSetting(
        f"JSON fields cannot be declared as {data_type.simpleString()}"
    )


def json_matches_type(
    value: Column, data_type: DataType, converted: Column | None = None
) -> Column:
    """Check recursively that a variant is missing, null or matches ``data_type``. Never returns null.

    ``converted`` is the result of ``cast_json_value``, if the caller already has it in a column.
    """
    if isinstance(data_type, StructType):
        field_checks = (
            json_matches_type(json_field(value, field.name), field.dataType)
            for field in data_type
        )
        matches_type = _has_variant_type(value, "OBJECT") & all_of(field_checks)
    elif isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        matches_type = elements.isNotNull() & forall(
            elements, lambda element: json_matches_type(element, data_type.elementType)
        )
    else:
        matches_type = (
            cast_json_value(value, data_type) if converted is None else converted
        ).isNotNull()
    return value.isNull() | is_variant_null(value) | matches_type


def _has_variant_type(value: Column, type_pattern: str) -> Column:
    return schema_of_variant(value).rlike(rf"\A(?:{type_pattern})")
