"""Opening service responses of the form `{"results": [record, ...]}`.

Responses are rows with an HTTP `status` and a text `body`. One faulty record never spoils its
neighbours, nor one faulty field its record.
"""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    get,
    inline,
    isnull,
    lit,
    parse_json,
    posexplode,
    raise_error,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from loadwright.functions.columns import (
    bind_once,
    first_matching_label,
    is_http_success,
)
from loadwright.functions.exact_parsing import project_json
from loadwright.functions.json_values import as_list, get_field
from loadwright.functions.typed_json import (
    has_type_mismatch,
    parse_conforming,
    cast_strict,
)

USABLE_OUTCOMES = ("ok", "empty")


def validate_envelope(
    responses: DataFrame,
    record: str = "variant",
    key: str = "results",
    strict: bool = False,
) -> DataFrame:
    """Add each response's `outcome` and, if that is ok or empty, its list of `results`.

    The outcome is the first that applies of http_error, no_body, malformed, no_results, not_a_list,
    empty and ok. With `strict`, an unusable response fails the job instead of being labelled. Of a
    repeated key the last value counts, and a body's size never changes its outcome.

    `record` is the SQL type of the list's elements. A field whose JSON type differs is null, and
    sets the response's `wrong_types`. A VARIANT, at any level, takes whatever is there.
    """
    application = responses.sparkSession.sparkContext.applicationId
    certain, doubtful, opened = _build_parse_expressions(record, key, application)
    judged = responses.select("*", certain).select("*", doubtful).select("*", opened)
    judged = judged.drop("_certain", "_doubtful")
    return _require_outcome(judged, USABLE_OUTCOMES) if strict else judged


def first_result(envelopes: DataFrame, strict: bool = False) -> DataFrame:
    """Replace `results` by its first `record`: null if there is none, or an error with `strict`."""
    if strict:
        envelopes = _require_outcome(envelopes, ("ok",))
    return envelopes.withColumn("record", get("results", 0)).drop("results")


def explode_results(envelopes: DataFrame) -> DataFrame:
    """One row per element of `results`, with its `position` from 0 and the `record` itself."""
    element = posexplode("results").alias("position", "record")
    return envelopes.select("*", element).drop("results")


@lru_cache
def _build_parse_expressions(
    record: str, key: str, application: str
) -> tuple[Column, Column, Column]:
    """The quick parse, the exact one of the bodies that it leaves, and the reading of either.

    The expressions are slow to build, so they are kept for as long as their `application` runs.
    """
    kind = DataType.fromDDL(record)
    succeeded = is_http_success(col("status"))
    body = when(succeeded, col("body"))

    def opened(
        results: Column, wrong_types: Column, refusals: dict[str, Column]
    ) -> Column:
        outcome = first_matching_label(
            refusals | {"empty": size(results) == 0, "ok": lit(True)}
        )
        return struct(
            outcome.alias("outcome"),
            results.alias("results"),
            wrong_types.alias("wrong_types"),
        )

    def carefully(document: Column) -> Column:
        elements = as_list(get_field(document, key))
        return opened(
            transform(elements, lambda element: cast_strict(element, kind)),
            exists(elements, lambda element: has_type_mismatch(element, kind)),
            {
                "http_error": ~succeeded,
                "no_body": body.isNull() | (body == ""),
                "malformed": document.isNull(),
                "no_results": get_field(document, key).isNull(),
                "not_a_list": elements.isNull(),
            },
        )

    envelope = StructType().add(key, ArrayType(kind))
    certain = struct(parse_conforming(body, envelope)[key].alias("_certain"))
    doubtful = project_json(when(isnull("_certain"), body), envelope).alias("_doubtful")
    either = when(
        isnull("_certain"), bind_once(parse_json("_doubtful"), carefully)
    ).otherwise(opened(col("_certain"), lit(False), {}))
    # As generators, the parses are not copied into every filter that mentions their results.
    return inline(array(certain)), doubtful, inline(array(either))


def _require_outcome(envelopes: DataFrame, allowed: tuple[str, ...]) -> DataFrame:
    # The guard is a filter because an unused column would be pruned and never fire.
    refusal = raise_error(concat(lit("unusable response: "), col("outcome")))
    return envelopes.filter(
        when(col("outcome").isin(*allowed), True).otherwise(refusal)
    )
