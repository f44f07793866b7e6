"""Streaming jobs that merge landed responses into the user and city tables."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators.constraints import TableSpec
from loadwright.plans.cities import records as cities
from loadwright.plans.users import records as users
from loadwright.session import cached
from loadwright.sinks.folders import quarantine_responses
from loadwright.sinks.loads import merge_by_order
from loadwright.sinks.tables import Table
from loadwright.sources.datasets import stream_for_parsing
from loadwright.storage import resolve_output_path
from loadwright.streaming.runner import run_micro_batches

ARRIVAL_ORDER = ("landed_at", "response_id")

LATEST_CITIES = TableSpec(
    cities.CITY_TYPES
    | {"fetched_at": "timestamp_ntz", "response_id": "bigint", "position": "int"},
    key=("country", "city"),
    required=cities.REQUIRED_COLUMNS,
)


def user_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge the earliest record for each email into the user table and return the table.

    Records are ordered by `landed_at`, not by batch, so file order does not matter.
    The table's initial users have a null `landed_at`, so they sort first and are never overwritten.
    """
    output_path = resolve_output_path(spark, out_dir)
    table = users.open_user_table(spark, data_dir, output_path)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(users.screen_responses(batch_df)) as validated_df:
            quarantine_responses(validated_df, output_path, "user_responses")
            merge_by_order(
                users.extract_valid_users(validated_df),
                table,
                ARRIVAL_ORDER,
                keep="first",
            )

    responses_df = stream_for_parsing(
        spark, data_dir, "user_responses", files_per_batch
    )
    run_micro_batches(responses_df, f"{output_path}/progress/users", process_batch)
    return table.read().select(*users.USER_COLUMNS)


def city_latest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest record for each city. A late response never overwrites a newer one."""
    output_path = resolve_output_path(spark, out_dir)
    table = Table(spark, f"{output_path}/latest_cities", LATEST_CITIES)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(cities.screen_responses(batch_df)) as validated_df:
            quarantine_responses(validated_df, output_path, "city_responses")
            cities_df = cities.explode_cities(
                cities.filter_valid_responses(validated_df), "fetched_at", "response_id"
            )
            merge_by_order(cities_df, table, cities.RECENCY_ORDER, keep="last")

    responses_df = stream_for_parsing(
        spark, data_dir, "city_responses", files_per_batch
    )
    run_micro_batches(
        responses_df, f"{output_path}/progress/latest_cities", process_batch
    )
    return table.read().select("country", "city", "count", "parameters", "fetched_at")
