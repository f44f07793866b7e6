"""Test daily fetches after the initial run. All hosts, credentials and keys are fictitious."""

from datetime import date
from urllib.request import Request
from loadwright.plans.feeds.fetching import fetch_first_pages, http_connection_fetch
from loadwright.plans.feeds.loading import city_fetch_to_table, user_fetch_to_table
from loadwright.plans.feeds.sql import HTTP_CONNECTION_FETCH
from loadwright.sources.connections import build_service_from_connection
from tests.support import assert_matches_sql, get_data_file_mtimes, write_tables

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
CONNECTION = {"host": "a.invalid", "port": 81, "login": "me", "password": "made-up"}
CONNECTION |= {"conn_id": "a", "conn_type": "http", "extra": '{"token": "made-up é"}'}


def test_stored_connection_sends_credentials_without_forwarding_on_redirect():
    requests: list[Request] = []
    service = build_service_from_connection(
        CONNECTION,
        "/api/",
        {"X-Team": "b"},
        transport=lambda request, _: requests.append(request),
    )
    next(service.attempts({}))
    assert requests[0].full_url == "http://a.invalid:81/api/"
    assert requests[0].unredirected_hdrs == {
        "X-team": b"b",
        "Authorization": b"Basic bWU6bWFkZS11cA==",
        "X-api-key": "made-up é".encode(),
    }
    assert "made-up" not in repr(service)


def test_edge_case_connections_are_used_verbatim_and_secrets_are_not_stored(
    spark, tmp_path, out
):
    overrides = [{"host": host} for host in ("", None, " a,[b#c\n", "ü?/")]
    overrides += [
        {"extra": extra} for extra in ('{"token": 7}', '{"token": ""}', "[]", "{", None)
    ]
    overrides += [{"login": ""}, {"password": None}, {"port": 0}, {"conn_type": "HTTP"}]
    rows = [
        CONNECTION | override | {"conn_id": str(n)}
        for n, override in enumerate(overrides)
    ]
    data_dir = write_tables(tmp_path / "data", service_connections=rows)
    assert_matches_sql(
        http_connection_fetch(spark, data_dir, out), data_dir, HTTP_CONNECTION_FETCH
    )
    stored = str(spark.read.parquet(*map(str, get_data_file_mtimes(out))).collect())
    assert "made-up" not in stored and "Basic" not in stored
