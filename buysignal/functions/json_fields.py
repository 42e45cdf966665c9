"""Strict JSON parsing. Each field keeps its JSON type, and an invalid field does not affect the others.

Spark's parsers stop after the first value and ignore trailing content. To accept only a single complete value,
the input is parsed as the first element of an array whose second element holds a checksum of the input.
The checksum is parsed as the second element only if the input has no trailing content.

Parser limits still apply: input with a number of over 1,000 digits, or nested about 1,000 levels deep,
is treated as invalid JSON, even if the offending value is under a key that was not requested.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    json_object_keys,
    lit,
    schema_of_variant,
    substring_index,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

from buysignal.functions.barriers import pushdown_barrier
from buysignal.functions.numbers import finite_or_null, parse_decimal, parse_integer

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(
    df: DataFrame, text: Column, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct column with one variant per key. It is null unless the text is a single UTF-8 JSON object.

    Other keys are ignored. For duplicate keys, the last value is used.
    """
    fields = "".join(f"`{key}`: VARIANT, " for key in keys)
    parsed = _parse_wrapped_json(
        text, '{"_seal":', "}", f"STRUCT<{fields}_seal: BIGINT>"
    )
    is_valid = get(output_col, 1)["_seal"] == xxhash64(text)
    return df.withColumn(output_col, pushdown_barrier(parsed)).withColumn(
        output_col, when(is_valid, get(output_col, 0))
    )


def with_json_array(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Add an array column with one variant per element. It is null unless the text is a single JSON array."""
    parsed = _parse_wrapped_json(text, "[", "]", "ARRAY<VARIANT>")
    is_valid = json_integer(get(get(output_col, 1), 0)) == xxhash64(text)
    return df.withColumn(output_col, pushdown_barrier(parsed)).withColumn(
        output_col, when(is_valid, get(output_col, 0))
    )


def is_absent(field: Column) -> Column:
    """Check whether the field is missing or a JSON null."""
    return field.isNull() | is_variant_null(field)


def is_unreadable(field: Column, text: Column, key: str) -> Column:
    """Check whether the key exists in the JSON object ``text`` but its value cannot be parsed as a variant.

    This happens when a nested object has duplicate keys. The field is then null, just as for a missing key.
    """
    return when(
        field.isNull() & text.like("%{%{%"), array_contains(json_object_keys(text), key)
    ).eqNullSafe(True)


def json_string(field: Column) -> Column:
    """Extract a JSON string; null for any other type."""
    return when(schema_of_variant(field) == "STRING", _cast_variant(field, "string"))


def json_integer(field: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits; null for anything else, including ``7.0`` and ``"7"``."""
    return when(schema_of_variant(field) == "BIGINT", _cast_variant(field, "bigint"))


def json_number(field: Column) -> Column:
    """Extract any JSON number as a double; null for any other type."""
    type_name = substring_index(schema_of_variant(field), "(", 1)
    return when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), _cast_variant(field, "double")
    )


def parse_json_integer(field: Column) -> Column:
    """Parse a 64-bit integer in the formats clients send: ``7``, ``7.0`` or ``"7"``, but not ``7.5`` or ``true``.

    Numbers with an exponent or over 38 digits are also rejected, because the parser rounds them to doubles and
    the exact value cannot be recovered.
    """
    type_name = schema_of_variant(field)
    when_bigint = when(type_name == "BIGINT", _cast_variant(field, "bigint"))
    return when_bigint.when(
        type_name != "DOUBLE", parse_integer(_cast_variant(field, "string"))
    )


def parse_json_number(field: Column) -> Column:
    """Parse a finite number, quoted or unquoted; null for anything else."""
    return coalesce(
        finite_or_null(json_number(field)), parse_decimal(json_string(field))
    )


def _parse_wrapped_json(
    text: Column, prefix: str, suffix: str, element_type: str
) -> Column:
    checksum = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["),
        try_validate_utf8(text),
        lit("," + prefix),
        checksum,
        lit(suffix + "]"),
    )
    return from_json(wrapped, f"ARRAY<{element_type}>", _STRICT_JSON_OPTIONS)


def _cast_variant(field: Column, data_type: str) -> Column:
    return try_variant_get(field, "$", data_type)
