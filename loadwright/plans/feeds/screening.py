"""Jobs that validate and profile the user and city responses before loading."""

from collections.abc import Callable
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, struct, transform, when

from loadwright.functions.json_values import is_missing
from loadwright.functions.typed_json import build_record_type
from loadwright.operators.constraints import check_not_null
from loadwright.operators.envelopes import (
    USABLE_OUTCOMES,
    explode_results,
    first_result,
    validate_envelope,
)
from loadwright.operators.profiling import profile_leaf_fields
from loadwright.operators.projections import union_batches
from loadwright.plans.cities.records import REQUIRED_COLUMNS
from loadwright.plans.users.records import USER_PATHS
from loadwright.sinks.folders import publish
from loadwright.sources.datasets import read_for_parsing, read_table
from loadwright.storage import resolve_output_path

# Maps each feed name to its response table.
FEEDS = {"users": "user_responses", "cities": "city_responses"}

_RESPONSE_COLUMNS = ("response_id", "fetched_at", "status", "body")


def envelope_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each response envelope and return its outcome.

    A single write partitions the responses, with their outcome and raw body, into accepted and
    quarantined directories.
    """
    is_usable = col("outcome").isin(*USABLE_OUTCOMES)
    validated = validate_envelope(
        _read_deduplicated_responses(spark, data_dir, *FEEDS), record="struct<>"
    ).select(
        "feed",
        *_RESPONSE_COLUMNS,
        "outcome",
        array_size("results").alias("records"),
        when(is_usable, "accepted").otherwise("quarantined").alias("folder"),
    )
    published = publish(
        validated,
        f"{resolve_output_path(spark, out_dir)}/responses",
        partition_by=["folder"],
    )
    return published.select("feed", "response_id", "outcome", "records")


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NOT NULL violations per required column in the candidate user and city records.

    Records are reduced to presence flags before deduplication to avoid shuffling response bodies.
    """

    def count_violations(
        feed: str, paths: dict[str, str], extract_records: Callable
    ) -> DataFrame:
        responses = read_for_parsing(spark, data_dir, FEEDS[feed])
        flags = (
            validate_envelope(responses, build_record_type(paths.values(), "variant"))
            .filter("outcome = 'ok'")
            .select("response_id", _build_presence_flags(paths).alias("results"))
            .distinct()
        )
        violations = check_not_null(
            extract_records(flags).select("record.*"), list(paths)
        )
        return violations.select(lit(feed).alias("target"), "*")

    return union_batches(
        count_violations("users", USER_PATHS, first_result),
        count_violations(
            "cities", {name: name for name in REQUIRED_COLUMNS}, explode_results
        ),
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's flattened fields and JSON types, with first and last seen dates."""
    records = explode_results(
        validate_envelope(_read_deduplicated_responses(spark, data_dir, *FEEDS))
    )
    dated_records = records.withColumn("day", col("fetched_at").cast("date"))
    return profile_leaf_fields(dated_records, ["feed"], "day")


def _build_presence_flags(paths: dict[str, str]) -> Column:
    """Map each record in `results` to a flat struct: true where a path has a value, else null."""

    def build_flag(record: Column, path: str) -> Column:
        return when(~is_missing(reduce(getitem, path.split("."), record)), True)

    return transform(
        "results",
        lambda record: struct(
            *[build_flag(record, path).alias(name) for name, path in paths.items()]
        ),
    )


def _read_deduplicated_responses(
    spark: SparkSession, data_dir: str, *feeds: str
) -> DataFrame:
    """Read the responses for the given feeds, deduplicated by feed and response ID."""
    responses = [
        read_table(spark, data_dir, FEEDS[feed]).select(
            lit(feed).alias("feed"), *_RESPONSE_COLUMNS
        )
        for feed in feeds
    ]
    return union_batches(*responses).dropDuplicates(["feed", "response_id"])
