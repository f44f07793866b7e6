"""Serialize and deserialize records between typed columns and text formats."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    from_json,
    isnotnull,
    isnull,
    length,
    lit,
    parse_json,
    struct,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, StructType

from loadwright.functions.array_literals import from_array_literal, to_array_literal
from loadwright.functions.columns import bind_once, named
from loadwright.functions.exact_parsing import parse_literal_to_json
from loadwright.functions.json_values import (
    LOSSLESS_JSON_OPTIONS,
    Reader,
    parse_complete_json,
)
from loadwright.functions.python_literals import literal_to_json
from loadwright.functions.typed_json import build_record_type
from loadwright.operators.projections import compute_once

# Wrapper text that a database client prints around the single value of a `json_agg` query.
DUMP_PREFIX = "[RealDictRow([('json_agg', "
DUMP_SUFFIX = ")])]"


def parse_json_payloads(
    df: DataFrame, column: str, schema: str | StructType
) -> DataFrame:
    """Parse the JSON object in `column` with `schema` and add its fields as top-level columns."""
    parsed = from_json(named(column), schema)
    return (
        compute_once(df, {"_payload": parsed})
        .select("*", "_payload.*")
        .drop("_payload")
    )


def read_fields(df: DataFrame, fields: Mapping[str, tuple[str, Reader]]) -> DataFrame:
    """Replace `record`, a struct of VARIANT values, with typed columns given as (path, reader)."""
    values = {
        name: reader(col(f"record.{path}")) for name, (path, reader) in fields.items()
    }
    return df.withColumns(values).drop("record")


def rows_to_json(
    df: DataFrame, columns: Sequence[str] | None = None, pretty: bool = False
) -> DataFrame:
    """Serialize `columns` (default: all) to a JSON object in `doc`, keeping nulls at every level."""
    record = struct(*[named(name) for name in columns or df.columns])
    return df.withColumn(
        "doc", to_json(record, LOSSLESS_JSON_OPTIONS | {"pretty": str(pretty).lower()})
    )


def encode_array_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode string arrays as array literals so they can be written to delimited files."""
    return df.withColumns({name: to_array_literal(named(name)) for name in columns})


def decode_array_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode array literals into string arrays."""
    return df.withColumns({name: from_array_literal(named(name)) for name in columns})


def repair_repr_dumps(
    dumps: DataFrame, column: str = "dump", paths: Iterable[str] = ()
) -> DataFrame:
    """Recover records from `repr` dumps of query results, regardless of their schema.

    Adds `outcome` (repaired, no_rows or unreadable) and, for repaired dumps, a strict `json` string
    and `results`: one struct per record, holding the VARIANT value at each of `paths`.
    Standard `repr` output is converted in the JVM; other syntax falls back to Python's parser.
    """
    dump = named(column)
    is_repaired = col("results").isNotNull()
    is_wrapped = dump.startswith(DUMP_PREFIX) & dump.endswith(DUMP_SUFFIX)
    inner_length = length(dump) - len(DUMP_PREFIX) - len(DUMP_SUFFIX)
    literal = when(is_wrapped, dump.substr(lit(len(DUMP_PREFIX) + 1), inner_length))
    # The cast turns every element that is not a record into null.
    schema = f"array<{build_record_type(paths, 'variant')}>"
    elements = coalesce(
        "_parsed", try_variant_get(parse_json("_exact.wanted"), "$", schema)
    )
    records = bind_once(elements, lambda array: when(forall(array, isnotnull), array))
    outcome = (
        when(is_repaired, "repaired")
        .when(dump == f"{DUMP_PREFIX}None{DUMP_SUFFIX}", "no_rows")
        .otherwise("unreadable")
    )
    json_df = compute_once(dumps, {"json": bind_once(literal, literal_to_json)})
    parsed_df = compute_once(
        json_df, {"_parsed": parse_complete_json(col("json"), schema)}
    )
    fallback_parse = parse_literal_to_json(
        when(isnull("_parsed"), literal), DataType.fromDDL(schema)
    )
    json_text = when(is_repaired, coalesce("_exact.json", "json"))
    results_df = compute_once(
        parsed_df.withColumn("_exact", fallback_parse), {"results": records}
    )
    return results_df.withColumns({"outcome": outcome, "json": json_text}).drop(
        "_parsed", "_exact"
    )
