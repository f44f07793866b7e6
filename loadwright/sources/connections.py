"""Call the HTTP services in a connection registry, each with its own login and API key."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loadwright.functions.exact_parsing import load_json
from loadwright.sources.http import Answer, HttpService, Transport, basic_login, send


def build_service_from_connection(
    connection: Mapping,
    endpoint: str,
    headers: Mapping[str, str] | None = None,
    **options,
) -> HttpService:
    """Build an `HttpService` for an endpoint of a stored connection, using its host verbatim.

    The connection's credentials are sent as `Authorization`, and the `token` in its `extra` JSON
    as `X-API-Key`. `options` are passed to `HttpService`.
    """
    auth_headers = {}
    if connection["login"]:
        auth_headers["Authorization"] = basic_login(
            connection["login"], connection["password"]
        )
    if token := _parse_token(connection["extra"]):
        auth_headers["X-API-Key"] = token
    port = f":{connection['port']}" if connection["port"] else ""
    url = f"http://{connection['host']}{port}/{endpoint.lstrip('/')}"
    return HttpService(url, headers=dict(headers or {}) | auth_headers, **options)


@dataclass(frozen=True)
class RegisteredServices:
    """Routes each request to the service identified by its `conn_id`.

    Credentials are joined to a request just before it is sent, so they are never stored with it.
    """

    connections: DataFrame
    endpoint: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = send
    tasks: int = 16
    threads: int = 8
    wave_size: int = 100_000
    max_series: int = 1

    def prepare(self, requests_df: DataFrame, pass_number: int) -> DataFrame:
        return self.resume(requests_df.withColumn("earlier", lit(0)))

    def resume(self, requests_df: DataFrame) -> DataFrame:
        joined_df = requests_df.join(self.connections, "conn_id").withColumn(
            "more", lit(False)
        )
        return joined_df.repartition(self.tasks, "conn_id")

    @property
    def attempts(self) -> Callable[[dict], Iterator[Answer]]:
        return partial(_call_once, self.endpoint, self.headers, self.transport)


def _call_once(
    endpoint: str, headers: Mapping[str, str], transport: Transport, connection: dict
) -> Iterator[Answer]:
    service = build_service_from_connection(
        connection, endpoint, headers, max_attempts=1, transport=transport
    )
    return service.attempts(connection)


def _parse_token(extra: str | None) -> str | None:
    try:
        settings = load_json(extra or "")
    except ValueError:
        return None
    token = settings.get("token") if isinstance(settings, dict) else None
    return token if type(token) is str else None
