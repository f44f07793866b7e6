"""Python fallback parsers for the few inputs that Spark cannot parse.

Spark returns null both for malformed input and for valid input with duplicate keys, deep nesting or
very long values. These inputs are reparsed here and the requested fields are returned as plain
JSON. If that still exceeds Spark's limits, the job fails instead of marking the input as malformed.
"""

import ast
import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

# VARIANT numbers have at most 38 digits of precision, so longer literals add no information.
_MAX_NUMBER_LENGTH = 100


class Number(str):
    """A JSON number stored as its original text."""


def load_json(text: str):
    """Parse strict JSON, preserving numbers as text. Raise `ValueError` on invalid input."""

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text, parse_int=Number, parse_float=Number, parse_constant=reject_constant
    )


def project_json(text: Column, schema: DataType) -> Column:
    """Return JSON with only the fields in `schema`, or null if `text` is not one JSON value."""

    def project(raw_json: str) -> str | None:
        try:
            return _serialize_projected(load_json(raw_json), schema)
        except ValueError:
            return None

    return _apply_to_non_null(project, StringType(), text)


def parse_literal_to_json(literal: Column, schema: DataType) -> Column:
    """Convert a Python literal to a struct of full (`json`) and projected (`wanted`) JSON.

    Return null if the literal is invalid or not JSON-serializable.
    """

    def convert(text: str) -> dict | None:
        try:
            full_json = json.dumps(ast.literal_eval(text), allow_nan=False)
        except (SyntaxError, ValueError, TypeError):
            return None
        return {
            "json": full_json,
            "wanted": _serialize_projected(load_json(full_json), schema),
        }

    return _apply_to_non_null(
        convert, StructType().add("json", "string").add("wanted", "string"), literal
    )


def _apply_to_non_null(
    func: Callable, return_type: DataType, text_col: Column
) -> Column:
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def parse_exactly(batch: pa.Array) -> pa.Array:
        encoded = batch.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        values = [
            func(text.decode(errors="replace")) if text else None for text in encoded
        ]
        return pa.array(values, arrow_type)

    return parse_exactly(text_col)


def _serialize_projected(value, schema: DataType) -> str:
    """Serialize the parts of `value` selected by `schema` as JSON.

    VARIANT selects the entire value. Unexpected arrays and objects are written as `[]` and `{}`.
    """
    is_variant = isinstance(schema, VariantType)
    if isinstance(value, dict):
        field_types = (
            {field.name: field.dataType for field in schema}
            if isinstance(schema, StructType)
            else {}
        )
        members = [
            f"{json.dumps(name)}:{_serialize_projected(member, field_types.get(name, schema))}"
            for name, member in value.items()
            if is_variant or name in field_types
        ]
        return f"{{{','.join(members)}}}"
    if isinstance(value, list):
        if isinstance(schema, ArrayType):
            return f"[{','.join([_serialize_projected(item, schema.elementType) for item in value])}]"
        return f"[{','.join([_serialize_projected(item, schema) for item in value if is_variant])}]"
    if isinstance(value, Number):
        return (
            value
            if len(value) <= _MAX_NUMBER_LENGTH
            else str(float(value)).replace("inf", "1e999")
        )
    return json.dumps(value)
