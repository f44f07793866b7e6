"""General helpers for referencing columns and building expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    hour,
    length,
    lit,
    make_dt_interval,
    transform,
    when,
)

# Spark formats timestamps with millisecond precision by default.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_identifier(name))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return transform(array(value), func)[0]


def int_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array from one JSON string, avoiding a literal expression per element."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def first_matching_label(cases: dict[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(*[when(condition, label) for label, condition in cases.items()])


def strip_quotes(text: Column) -> Column:
    """Remove the first and last characters of a string."""
    return text.substr(lit(2), length(text) - 2)


def hour_start(moment: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour without converting through the session time zone."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(moment)
    )


def is_http_success(status: Column) -> Column:
    """Return whether an HTTP status is 2xx. A null status indicates a timeout and returns false."""
    return coalesce(status.between(200, 299), lit(False))
