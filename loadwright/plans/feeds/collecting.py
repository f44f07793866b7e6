"""Daily ingestion from the live services into the response tables.

These are the only jobs that write to the data directory. Subsequent loads pick up the new
responses. Rerunning for the same runs or date only sends requests that have no usable response yet,
so a rerun recovers from an outage. Each attempt is stored as a separate response.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.plans.cities import records as cities
from loadwright.plans.feeds.requests import build_city_requests, build_user_requests
from loadwright.plans.users import records as users
from loadwright.sinks.folders import append_missing
from loadwright.sources.attempts import AttemptLog
from loadwright.sources.datasets import SCHEMAS
from loadwright.sources.http import HttpService


def collect_users(
    spark: SparkSession,
    data_dir: str,
    *,
    service: HttpService,
    first_run: int,
    runs: int = 1,
    slots: int = len(users.SLOTS),
) -> DataFrame:
    """Call the user service `slots` times per new run and append to `user_responses`."""
    requests = build_user_requests(spark, first_run, runs, slots)
    return _fetch_and_append(
        requests, service, users.screen_responses, data_dir, "user_responses"
    )


def collect_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    service: HttpService,
    run_date: date,
    countries: Sequence[str] = ("PT",),
    pages: int = 1,
) -> DataFrame:
    """Fetch each country's cities from the air-quality service and append to `city_responses`."""
    requests = build_city_requests(spark, [run_date], countries, pages)
    paged_service = replace(service, parameters=("country", "page"))
    return _fetch_and_append(
        requests, paged_service, cities.screen_answers, data_dir, "city_responses"
    )


def _fetch_and_append(
    requests: DataFrame,
    service: HttpService,
    validator: Callable,
    data_dir: str,
    table: str,
) -> DataFrame:
    """Land the responses and append those missing from the table. Return all landed responses."""
    log = AttemptLog(requests, service, validator, f"{data_dir}/landing/{table}")
    log.ask_until_usable()
    responses = log.responses().select(*StructType.fromDDL(SCHEMAS[table]).names)
    append_missing(responses, f"{data_dir}/{table}.parquet", ["response_id"])
    return responses
