"""Jobs that send DataFrames of requests to the services and land the raw responses.

Each job calls the live `service` if one is provided. Otherwise it replays the responses in the data
directory, which exercises the same fetch, retry and landing logic without network access.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import UTC, date, datetime
from hashlib import sha256
from urllib.request import Request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from loadwright.operators.aggregations import first_per_key, last_per_key
from loadwright.operators.projections import union_batches
from loadwright.operators.records import parse_json_payloads
from loadwright.session import run_concurrently
from loadwright.sources.connections import RegisteredServices
from loadwright.sources.datasets import read_table
from loadwright.sources.http import (
    Answer,
    HttpService,
    RecordedService,
    Service,
    land_answers,
    send,
)
from loadwright.storage import resolve_output_path

CITY_REQUEST_KEY = ["run_date", "country", "page"]
USER_REQUEST_KEY = ["run_id", "slot"]
RECORDING_ORDER = ["fetched_at", "response_id"]

_ECHOED_HEADERS = {"auth_digest": "Authorization", "key_digest": "X-API-Key"}


def http_city_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: HttpService | None = None,
) -> DataFrame:
    """Fetch the city list once per date, country and page, and land responses of any status."""
    responses = _read_recordings(spark, data_dir, "city_responses", CITY_REQUEST_KEY)
    if service:
        client = replace(service, parameters=("country", "page"), max_attempts=1)
    else:
        client = _build_recorded_service(
            last_per_key(responses, CITY_REQUEST_KEY, RECORDING_ORDER)
        )
    return _land_responses(
        responses.select(*CITY_REQUEST_KEY), client, out_dir, "cities"
    ).drop("attempts")


def http_user_fanout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: HttpService | None = None,
) -> DataFrame:
    """Send every run's user requests in parallel, retry failures and land each final response."""
    requests = read_table(spark, data_dir, "user_responses").select(*USER_REQUEST_KEY)
    client = service or build_replay_service(
        spark, data_dir, "user_responses", USER_REQUEST_KEY
    )
    return _land_responses(requests, client, out_dir, "users")


def fetch_first_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: HttpService | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Smoke-test the city service with one request per country and date, without pagination.

    `run_date` defaults to today in UTC. Responses landed for other dates are retained.
    """
    day = lit(run_date or datetime.now(UTC).date())
    responses = _read_recordings(spark, data_dir, "city_responses", CITY_REQUEST_KEY)
    if service:
        client = replace(service, parameters=("country",), max_attempts=1)
    else:
        latest = last_per_key(
            responses.filter("page = 1"), ["country"], RECORDING_ORDER
        )
        client = _build_recorded_service(latest.withColumn("run_date", day))
    requests = responses.select(day.alias("run_date"), "country")
    landed = _land_responses(requests, client, out_dir, "first_pages")
    return landed.filter(col("run_date") == day).drop("run_date")


def fetch_users_once(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: HttpService | None = None,
) -> DataFrame:
    """Send every user request once, without retries, and land the first responses."""
    responses = _read_recordings(spark, data_dir, "user_responses", USER_REQUEST_KEY)
    if service:
        client = replace(service, max_attempts=1)
    else:
        client = _build_recorded_service(
            first_per_key(responses, USER_REQUEST_KEY, RECORDING_ORDER)
        )
    return _land_responses(
        responses.select(*USER_REQUEST_KEY), client, out_dir, "first_answers"
    )


def live_api_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    users: HttpService | None = None,
    cities: HttpService | None = None,
    timeout: float = 10.0,
) -> DataFrame:
    """Call both services concurrently, land the responses and count requests by final status.

    `source` indicates whether a feed was fetched live or replayed because no service was provided.
    """
    output_path = resolve_output_path(spark, out_dir)

    def land_feed(feed: str, job: Callable, service: HttpService | None) -> DataFrame:
        responses = job(
            spark, data_dir, output_path, service and replace(service, timeout=timeout)
        )
        source = "live" if service else "replayed"
        return responses.withColumns({"feed": lit(feed), "source": lit(source)})

    landed = run_concurrently(
        spark,
        lambda: land_feed("users", http_user_fanout, users),
        lambda: land_feed("cities", http_city_fetch, cities),
    )
    outcomes = union_batches(*landed).groupBy("feed", "source", "status", "succeeded")
    return outcomes.agg(count("*").alias("requests"))


def http_connection_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint: str = "api/",
    headers: Mapping[str, str] | None = None,
    live: bool = False,
) -> DataFrame:
    """Call each stored HTTP connection once with its login and API key, and land the responses.

    If `live` is set, return the responses. Otherwise no request leaves the cluster: a stub echoes
    the requested `url` and digests of the two auth headers. Connections without a host are skipped
    and returned with `sent` set to false.
    """
    connections = read_table(spark, data_dir, "service_connections").filter(
        "conn_type = 'http'"
    )
    services = RegisteredServices(
        connections, endpoint, headers or {}, send if live else _echo
    )
    path = f"{resolve_output_path(spark, out_dir)}/{'landed' if live else 'replayed'}/connections"
    requests = connections.filter(col("host") != "").select("conn_id")
    landed = land_answers(
        requests.withColumn("endpoint", lit(endpoint)), services, path
    )
    responses = landed.filter(col("endpoint") == endpoint).withColumn("sent", lit(True))
    columns = ["status", "body"] if live else ["url", *_ECHOED_HEADERS]
    if not live:
        responses = parse_json_payloads(
            responses, "body", ", ".join(f"{c} string" for c in columns)
        )
    all_connections = connections.select("conn_id").join(responses, "conn_id", "left")
    return all_connections.select("conn_id", "sent", *columns).fillna({"sent": False})


def build_replay_service(
    spark: SparkSession, data_dir: str, table: str, request: list[str]
) -> Service:
    """Build a stub service that replays a table's deduplicated responses in recorded order."""
    return _build_recorded_service(
        _read_recordings(spark, data_dir, table, request).dropDuplicates(
            ["response_id"]
        )
    )


def get_landing_path(out_dir: str, service: Service, name: str) -> str:
    """Return the landing path, isolating replays so they cannot be mistaken for live responses."""
    return f"{out_dir}/{'replayed' if isinstance(service, RecordedService) else 'landed'}/{name}"


def _echo(request: Request, timeout: float) -> Answer:
    payload = {"url": request.full_url}
    for name, header in _ECHOED_HEADERS.items():
        value = request.get_header(header.capitalize())
        payload[name] = value and sha256(value).hexdigest()
    return Answer(200, json.dumps(payload))


def _land_responses(
    requests: DataFrame, service: Service, out_dir: str | None, name: str
) -> DataFrame:
    """Land the responses and return them without `fetched_at`, which varies between replays."""
    path = get_landing_path(
        resolve_output_path(requests.sparkSession, out_dir), service, name
    )
    return land_answers(requests, service, path).drop("fetched_at")


def _build_recorded_service(recordings: DataFrame) -> RecordedService:
    return RecordedService(recordings, RECORDING_ORDER)


def _read_recordings(
    spark: SparkSession, data_dir: str, table: str, request: list[str]
) -> DataFrame:
    return read_table(spark, data_dir, table).select(
        *request, *RECORDING_ORDER, "status", "body"
    )
