"""Strict, typed JSON parsing for request bodies, messages, metadata and log payloads.

Spark's JSON functions ignore trailing text and coerce every value to a string. Validation needs to know whether the
input is exactly one complete object and whether a value is ``"7"`` or ``7``, so values are parsed as variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    is_variant_null,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"

_END_SENTINEL = "_end_of_text"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Group 1 captures everything up to the next number outside a string; group 2 captures that number.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def with_parsed_json(df: DataFrame, source_col: str, *keys: str) -> DataFrame:
    """Add a ``json`` struct with a variant per top-level key; null unless ``source_col`` is exactly one JSON object."""
    schema = ArrayType(
        StructType([StructField(key, VariantType()) for key in (*keys, _END_SENTINEL)])
    )
    # Wrapping the input in an array forces the parser to read past the object, exposing trailing text. The final
    # sentinel element holds a hash of the input, so the input cannot pass validation by closing the array itself.
    checksum = xxhash64(source_col)
    wrapped = from_json(
        concat(
            lit("["), source_col, lit(f',{{"{_END_SENTINEL}":'), checksum, lit("}]")
        ),
        schema,
        _STRICT_JSON_OPTIONS,
    )
    # The generator blocks predicate pushdown, so each input is parsed once however many filters reference it.
    parsed = df.withColumn("json", explode(array(wrapped)))
    is_single_object = (
        try_cast_variant(get("json", 1)[_END_SENTINEL], "bigint") == checksum
    )
    return parsed.withColumn("json", when(is_single_object, get("json", 0)))


def is_variant_type(value: Column | str, *type_names: str) -> Column:
    """Check whether a variant has one of the given types, such as STRING, OBJECT or ARRAY; null if it is absent."""
    return schema_of_variant(value).rlike(f"^({'|'.join(type_names)})")


def is_number(value: Column | str) -> Column:
    """Check whether a variant is a JSON number."""
    return is_variant_type(value, "BIGINT", "DECIMAL", "DOUBLE")


def is_missing(value: Column | str) -> Column:
    """Check whether a key is absent or holds JSON null."""
    return isnull(value) | is_variant_null(value)


def member(value: Column | str, key: str) -> Column:
    """Return the variant under ``key`` in a nested object, or SQL null if the key is absent."""
    return try_variant_get(value, f"$.{key}", "variant")


def try_cast_variant(value: Column | str, data_type: str) -> Column:
    """Cast a variant of any type to ``data_type``, returning null if the cast fails."""
    return try_variant_get(value, "$", data_type)


def string(value: Column | str) -> Column:
    """Return the decoded value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", try_cast_variant(value, "string"))


def variant_to_long(value: Column | str) -> Column:
    """Return the value of a JSON integer that fits in 64 bits, or null for anything else."""
    return when(schema_of_variant(value) == "BIGINT", try_cast_variant(value, "bigint"))


def parse_numbers_as_strings(source_col: str, schema: str) -> Column:
    """Parse ``source_col``, preserving each number's original text so that ``12.50`` keeps its trailing zero."""
    return from_json(
        regexp_replace(source_col, _NEXT_NUMBER, '$1"$2"'), schema, _STRICT_JSON_OPTIONS
    )


def text(value: Column | str, raw_number: Column) -> Column:
    """Convert JSON to a string, keeping nulls and using ``raw_number`` for numbers (see `parse_numbers_as_strings`)."""
    return when(is_number(value), raw_number).otherwise(
        try_cast_variant(value, "string")
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialise the columns as a JSON object with one key per column, including nulls."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
