"""Strictly typed access to JSON stored in VARIANT columns.

Spark's casts coerce between types, such as the number 7 and the string "7". Loads must distinguish
them, so each reader here returns null on a type mismatch.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from loadwright.functions.columns import MICROSECOND_TIMESTAMP_OPTIONS, bind_once

Reader = Callable[[Column], Column]

# JSON writer options that preserve null fields and microsecond precision.
LOSSLESS_JSON_OPTIONS = {"ignoreNullFields": "false"} | MICROSECOND_TIMESTAMP_OPTIONS


def parse_complete_json(text: Column, data_type: str = "variant") -> Column:
    """Parse `text` and cast it to `data_type`. Return null unless it is exactly one JSON value.

    `try_parse_json` ignores trailing content. To detect it, the text is wrapped in an array with
    its own hash as a sentinel, which must parse as the second element. Valid JSON that has
    duplicate keys or exceeds the parser's limits also returns null; see `exact_parsing`.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return bind_once(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", data_type),
        ),
    )


def quote_long_integers(text: Column) -> Column:
    """Quote integers in JSON text that would lose precision in a VARIANT."""
    long_integer = r"-?[1-9][0-9]{38,}+(?![.eE]|\s*:)"
    other_token = rf'"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{long_integer})[-+.eE0-9]++'
    quoted = regexp_replace(text, rf"\G((?:{other_token})*+)({long_integer})", '$1"$2"')
    return when(text.rlike("[0-9]{39}"), quoted).otherwise(text)


def get_field(value: Column, path: str) -> Column:
    """Return the VARIANT at a dotted path, or null if the key or any parent is missing."""
    subscripts = "".join(f'["{key}"]' for key in path.split("."))
    return try_variant_get(value, f"${subscripts}", "variant")


def is_missing(value: Column) -> Column:
    """Return whether a value is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the JSON type name: object, array, string, boolean, null or number."""
    return bind_once(
        schema_of_variant(value),
        lambda schema: when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.isNotNull(), "number"),
    )


def as_text(value: Column) -> Column:
    """Read a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_text_or_digits(value: Column) -> Column:
    """Read a JSON string or number as a string."""
    return when(json_type(value).isin("string", "number"), value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Read a JSON integer that fits in 64 bits. `1.0` and `1e2` are not treated as integers."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Read any JSON number as a double."""
    return when(json_type(value) == "number", value.try_cast("double"))


def as_boolean(value: Column) -> Column:
    """Read a JSON boolean."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_list(value: Column) -> Column:
    """Read a JSON array as an array of VARIANT values."""
    return value.try_cast("array<variant>")


def as_text_list(value: Column) -> Column:
    """Read a JSON array containing only strings and nulls."""
    is_string_array = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return when(is_string_array, value.try_cast("array<string>"))


def list_reader(element_reader: Reader) -> Reader:
    """Build a JSON array reader that applies `element_reader` to each element."""
    return lambda value: transform(as_list(value), element_reader)
