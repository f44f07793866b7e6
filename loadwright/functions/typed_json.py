"""Parse JSON against a schema without coercing between JSON types.

Two paths produce the same values. `parse_conforming` is the fast path: one `from_json` pass that
returns null for ambiguous input. `cast_strict` handles any value, but reads a VARIANT field by
field at several times the cost. Callers try the fast path and fall back for the few remaining rows.
"""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    exists,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from loadwright.functions import json_values
from loadwright.functions.columns import bind_once, quote_identifier
from loadwright.functions.json_values import get_field, is_missing

_READERS = {
    "string": json_values.as_text,
    "bigint": json_values.as_integer,
    "boolean": json_values.as_boolean,
    "array<string>": json_values.as_text_list,
    "variant": lambda value: value,
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    "maxStringLen": str(2**31 - 1),
}

# Matches non-string JSON values after `from_json` has coerced them into a string field.
_NON_STRING_JSON_PATTERN = (
    r"(?s)\A(?:true|false|\[.*\]|\{\s*(?:\".*)?\}|-?(?:0|[1-9]\d*+)(?:[.eE].*)?)\z"
)


def build_record_type(paths: Iterable[str], leaf_type: str) -> str:
    """Build a DDL struct type with a `leaf_type` field at each dotted path."""
    child_paths = defaultdict(list)
    for path in paths:
        name, _, rest = path.partition(".")
        child_paths[name] += [rest] if rest else []
    fields = [
        f"{quote_identifier(name)}: {build_record_type(rest, leaf_type) if rest else leaf_type}"
        for name, rest in child_paths.items()
    ]
    return f"struct<{', '.join(fields)}>"


def parse_conforming(text: Column, schema: StructType) -> Column:
    """Parse one complete JSON object. Return null unless it unambiguously matches `schema`."""
    # `from_json` ignores trailing content, so append a sentinel to detect it. The sentinel is the
    # input's own hash, which the input cannot forge.
    text_hash = xxhash64(text)
    wrapped = concat(
        lit('{"pair": ['), text, lit(', {"seal mark": '), text_hash, lit("}]}")
    )
    element_schema = StructType(list(schema)).add("seal mark", "long")
    wrapper_schema = (
        StructType().add("pair", ArrayType(element_schema)).add("fault", "string")
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        value, sentinel = (get(parsed["pair"], i) for i in (0, 1))
        is_complete = parsed["fault"].isNull() & (sentinel["seal mark"] == text_hash)
        return when(is_complete & ~_may_have_coerced_strings(value, schema), value)

    return bind_once(
        from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def cast_strict(value: Column, schema: DataType) -> Column:
    """Cast a VARIANT to `schema`. A type mismatch nulls only the affected field."""
    if not isinstance(schema, StructType):
        return _READERS[schema.simpleString()](value)
    return struct(
        *[
            cast_strict(get_field(value, field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )


def has_type_mismatch(value: Column, schema: DataType) -> Column:
    """Return whether `cast_strict` would turn any non-null field into null."""
    if not isinstance(schema, StructType):
        return ~is_missing(value) & cast_strict(value, schema).isNull()
    return _any(
        has_type_mismatch(get_field(value, field.name), field.dataType)
        for field in schema
    )


def _may_have_coerced_strings(value: Column, schema: DataType) -> Column:
    """Return whether any string in a parsed value may have been coerced from another JSON type."""
    if isinstance(schema, StructType):
        return _any(
            _may_have_coerced_strings(value[field.name], field.dataType)
            for field in schema
        )
    if isinstance(schema, ArrayType):
        return value.isNotNull() & exists(
            value, lambda item: _may_have_coerced_strings(item, schema.elementType)
        )
    if isinstance(schema, StringType):
        return value.isNotNull() & value.rlike(_NON_STRING_JSON_PATTERN)
    return lit(False)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
