"""Parsing and validation of air-quality API responses, and the city table schema."""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    desc,
    posexplode,
    transform,
    when,
)

from loadwright.functions.columns import first_matching_label
from loadwright.operators.aggregations import last_per_key
from loadwright.operators.constraints import TableSpec
from loadwright.operators.envelopes import USABLE_OUTCOMES, validate_envelope
from loadwright.operators.numbering import with_serial_id
from loadwright.session import run_concurrently
from loadwright.sinks.folders import quarantine_responses
from loadwright.sinks.inbox import screen_arrivals
from loadwright.sinks.tables import Table
from loadwright.sources.datasets import read_for_parsing, read_table

CITY_TYPES = {
    "city": "string",
    "country": "string",
    "count": "int",
    "parameters": "array<string>",
}
CITY_COLUMNS = tuple(CITY_TYPES)
REQUIRED_COLUMNS = ("city", "country", "count")

# `count` is parsed as bigint but stored as int, to distinguish an overflow from a missing value.
CITY_RECORD_SCHEMA = (
    "struct<city: string, country: string, count: bigint, parameters: array<string>>"
)

CITIES = TableSpec(
    {"id": "bigint"} | CITY_TYPES, key=("id",), required=REQUIRED_COLUMNS
)

# Sort columns that order a city's records from oldest to latest.
RECENCY_ORDER = ("fetched_at", "response_id", "position")


def city_problem(city: Column) -> Column:
    """Return the city table constraint that a parsed record violates, or null if it is valid."""
    return first_matching_label(
        {f"null_{name}": city[name].isNull() for name in REQUIRED_COLUMNS}
        | {"count_overflow": city["count"].try_cast("int").isNull()}
    )


def parse_city_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into a typed `cities` array and rename `country` to `requested`."""
    envelopes = validate_envelope(responses, CITY_RECORD_SCHEMA)
    return envelopes.withColumnsRenamed({"country": "requested", "results": "cities"})


def screen_responses(responses: DataFrame) -> DataFrame:
    """Validate each response, adding its parsed `cities` and a rejection `reason` if invalid.

    One invalid record rejects the whole response, as it would fail a bulk load. The body is
    retained only for rejected responses, so that they can be quarantined.
    """
    reason = coalesce(
        when(~col("outcome").isin(*USABLE_OUTCOMES), col("outcome")),
        array_min(transform("cities", city_problem)),
        when(col("wrong_types"), "bad_parameters"),
    )
    validated = (
        parse_city_responses(responses)
        .withColumn("reason", reason)
        .drop("outcome", "wrong_types")
    )
    return validated.withColumn("body", when(col("reason").isNotNull(), col("body")))


def screen_answers(responses: DataFrame) -> DataFrame:
    """Validate as in `screen_responses`, also exposing the requested country as `country`."""
    return screen_responses(responses).withColumn("country", col("requested"))


def filter_valid_responses(validated: DataFrame) -> DataFrame:
    """Return the responses that passed validation."""
    return validated.filter("reason is null").drop("reason", "status", "body")


def read_deduplicated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read responses and deduplicate by `response_id` before parsing, while rows are smaller."""
    return read_table(spark, data_dir, "city_responses").dropDuplicates(["response_id"])


def read_validated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate all responses, including duplicates, for jobs that deduplicate by key."""
    return screen_responses(read_for_parsing(spark, data_dir, "city_responses"))


def sync_response_table(
    spark: SparkSession, data_dir: str, out_dir: str, country: str | None = None
) -> Table:
    """Validate and append new responses for one or all countries, and return the table."""
    path = f"{out_dir}/screened/cities"
    country_filter = None
    if country is not None:
        path = f"{path}-{quote(country, safe='')}"
        country_filter = col("country") == country
    return screen_arrivals(
        spark, data_dir, "city_responses", screen_responses, path, country_filter
    )


def explode_cities(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode valid responses into one row per city, with `position` and `passthrough_cols`."""
    exploded = responses.select(
        *passthrough_cols, posexplode("cities").alias("position", "listed")
    )
    city_cols = [
        col("listed")[name].try_cast(dtype).alias(name)
        for name, dtype in CITY_TYPES.items()
    ]
    return exploded.select(*passthrough_cols, "position", *city_cols)


def load_latest_cities(
    spark: SparkSession, data_dir: str, out_dir: str, country: str
) -> DataFrame | None:
    """Return cities with serial ids from a country's latest run date with a valid response.

    Each of the country's responses is validated once, and quarantined if invalid. Returns None if
    there is no valid response.
    """
    validated = sync_response_table(spark, data_dir, out_dir, country).read()
    latest_run, _ = run_concurrently(
        spark,
        lambda: filter_valid_responses(validated)
        .select("run_date")
        .orderBy(desc("run_date"))
        .first(),
        lambda: quarantine_responses(validated, out_dir, "city_responses"),
    )
    if latest_run is None:
        return None
    latest_responses = filter_valid_responses(validated).filter(
        col("run_date") == latest_run.run_date
    )
    pages = last_per_key(latest_responses, ["page"], ["fetched_at", "response_id"])
    return CITIES.conform(
        with_serial_id(explode_cities(pages, "page"), ["page", "position"])
    )
