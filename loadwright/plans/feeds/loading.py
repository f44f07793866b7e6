"""End-to-end ingestion from a service to its target table: fetch, land, validate and load.

Each job uses `service` or the stored connection `conn_id`. If neither is provided, it replays the
responses in the data directory: a request's nth attempt returns its nth recorded response.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadwright.operators.aggregations import last_per_key
from loadwright.operators.numbering import with_serial_id
from loadwright.plans.cities import records as cities
from loadwright.plans.feeds.fetching import (
    CITY_REQUEST_KEY,
    USER_REQUEST_KEY,
    get_landing_path,
    build_replay_service,
)
from loadwright.plans.feeds.requests import build_city_requests, build_user_requests
from loadwright.plans.users import records as users
from loadwright.sinks.folders import quarantine_responses
from loadwright.sinks.loads import ensure_table, keyed_append
from loadwright.sinks.tables import Table
from loadwright.sources.attempts import AttemptLog
from loadwright.sources.connections import build_service_from_connection
from loadwright.sources.datasets import read_connection, read_table
from loadwright.sources.http import HttpService, Service
from loadwright.storage import materialize, resolve_output_path

FETCHED_USERS = replace(users.USERS, columns=users.USERS.columns | {"load_pass": "int"})
FETCHED_CITIES = replace(
    cities.CITIES,
    columns=cities.CITIES.columns | {"run_date": "date", "attempts": "int"},
)


def user_fetch_to_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: HttpService | None = None,
    conn_id: str | None = None,
    endpoint: str = "api/",
    first_run: int | None = None,
    runs: int = 1,
) -> DataFrame:
    """Fetch five users per run into the user table, retrying failed requests in a second pass.

    After each pass, users from complete runs are appended, taking the record with the lowest run
    and slot for each new email. If `first_run` is omitted, the runs in the data directory are used.
    """
    output_path = resolve_output_path(spark, out_dir)
    if first_run is None:
        requests = read_table(spark, data_dir, "user_responses").select(
            USER_REQUEST_KEY
        )
    else:
        requests = build_user_requests(spark, first_run, runs)
    live_service = service or _resolve_service(spark, data_dir, conn_id, endpoint)
    client = live_service or build_replay_service(
        spark, data_dir, "user_responses", USER_REQUEST_KEY
    )
    log = _create_attempt_log(
        requests, client, users.screen_responses, output_path, "user_attempts"
    )
    stored_users = read_table(spark, data_dir, "stored_users")
    table = ensure_table(spark, f"{output_path}/users", FETCHED_USERS, stored_users)

    def load_users(responses: DataFrame, load_pass: int) -> DataFrame:
        aggregated_runs = materialize(users.aggregate_runs(responses))
        candidates = users.extract_users_from_complete_runs(aggregated_runs).withColumn(
            "load_pass", lit(load_pass)
        )
        keyed_append(candidates, table, "skip", USER_REQUEST_KEY)
        return aggregated_runs

    log.ask_once()
    load_users(log.answers().filter("attempts = 1"), load_pass=1)
    log.ask_until_usable()
    aggregated_runs = load_users(log.answers(), load_pass=2)
    users.write_incomplete_runs(
        users.get_pending_runs(log.history(), aggregated_runs, output_path), output_path
    )
    return table.read().select(*users.USER_COLUMNS, *USER_REQUEST_KEY, "load_pass")


def city_fetch_to_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: HttpService | None = None,
    conn_id: str | None = None,
    endpoint: str = "v2/cities",
    run_dates: Sequence[date] = (),
    countries: Sequence[str] = ("PT",),
    pages: int = 1,
) -> DataFrame:
    """Fetch the city lists, retry requests with no valid response and rebuild the city table.

    Each requested page uses its latest valid response by run date, so an outage leaves the page
    unchanged. If `run_dates` is empty, the requests in the data directory are used.
    """
    output_path = resolve_output_path(spark, out_dir)
    if run_dates:
        requests = build_city_requests(spark, run_dates, countries, pages)
    else:
        requests = read_table(spark, data_dir, "city_responses").select(
            CITY_REQUEST_KEY
        )
    if live_service := service or _resolve_service(spark, data_dir, conn_id, endpoint):
        client = replace(live_service, parameters=("country", "page"))
    else:
        client = build_replay_service(
            spark, data_dir, "city_responses", CITY_REQUEST_KEY
        )
    log = _create_attempt_log(
        requests, client, cities.screen_answers, output_path, "city_attempts"
    )
    log.ask_until_usable()
    quarantine_responses(log.answers(), output_path, "city_responses")

    page_key = ["country", "page"]
    valid_responses = cities.filter_valid_responses(log.history()).join(
        requests, page_key, "left_semi"
    )
    latest = last_per_key(valid_responses, page_key, ["run_date"])
    city_records = cities.explode_cities(
        latest, "requested", "page", "run_date", "attempts"
    )
    table = Table(spark, f"{output_path}/fetched_cities", FETCHED_CITIES)
    table.replace(with_serial_id(city_records, ["requested", "page", "position"]))
    return table.read()


def _create_attempt_log(
    requests: DataFrame, service: Service, validator: Callable, out_dir: str, name: str
) -> AttemptLog:
    return AttemptLog(
        requests, service, validator, get_landing_path(out_dir, service, name)
    )


def _resolve_service(
    spark: SparkSession, data_dir: str, conn_id: str | None, endpoint: str
) -> HttpService | None:
    return (
        build_service_from_connection(
            read_connection(spark, data_dir, conn_id), endpoint
        )
        if conn_id
        else None
    )
