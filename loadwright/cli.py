"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args

from loadwright.plans.chores import outputs, payloads, views
from loadwright.plans.cities import analyses as city_analyses
from loadwright.plans.cities import loads as city_loads
from loadwright.plans.clinical import analyses, exports, loads, patterns, reports
from loadwright.plans.database import extracts, transfers
from loadwright.plans.database import loads as database_loads
from loadwright.plans.feeds import collecting, fetching, loading, screening
from loadwright.plans.search import documents
from loadwright.plans.training import classifiers, verdicts
from loadwright.plans.users import audits
from loadwright.plans.users import loads as user_loads
from loadwright.session import build_session
from loadwright.sinks.search_index import SearchCluster
from loadwright.sources.database import Database
from loadwright.sources.http import HttpService, basic_login
from loadwright.streaming import clinical, ingest, monitors

JOB_MODULES = (
    *(reports, analyses, exports, loads, patterns),
    *(
        user_loads,
        audits,
        city_loads,
        city_analyses,
        collecting,
        fetching,
        loading,
        screening,
    ),
    *(documents, transfers, extracts, database_loads, verdicts, classifiers),
    *(clinical, ingest, monitors),
    *(views, payloads, outputs),
)

# Excluded from console output but retained in saved results.
SENSITIVE_COLUMNS = ("password", "extra", "body")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadwright").setLevel(logging.INFO)
    job = options.pop("job")
    output_path = options.pop("save")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result_df = job(build_session(job.__name__, spark_conf), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.drop(*SENSITIVE_COLUMNS).show(truncate=40)


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions in `JOB_MODULES` that can be invoked from the command line."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="loadwright", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                _unwrap_optional_type(parameter)
            )
            if argparse_kwargs:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=required,
                    default=None if required else parameter.default,
                    help=(
                        None
                        if required or parameter.default is None
                        else "default: %(default)s"
                    ),
                    **argparse_kwargs,
                )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="a new folder for the result"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser


def _is_job(function: Callable) -> bool:
    first, *rest = inspect.signature(function).parameters.values()
    return first.name == "spark" and all(
        _unwrap_optional_type(parameter) in _ARGPARSE_KWARGS_BY_TYPE
        or parameter.default is not parameter.empty
        for parameter in rest
    )


def _unwrap_optional_type(parameter: inspect.Parameter):
    """Return the parameter's type annotation without `| None`."""
    if isinstance(parameter.annotation, UnionType):
        return next(
            arg for arg in get_args(parameter.annotation) if arg is not NoneType
        )
    return parameter.annotation


def _database(url: str) -> Database:
    """Build a `Database`, reading credentials from env vars to keep them out of process lists."""
    credentials = {
        name: os.getenv(f"LOADWRIGHT_DATABASE_{name.upper()}")
        for name in ("user", "password")
    }
    return Database(url, {name: value for name, value in credentials.items() if value})


def _service(url: str) -> HttpService:
    user, password, api_key = (
        os.getenv(f"LOADWRIGHT_SERVICE_{name}")
        for name in ("USER", "PASSWORD", "API_KEY")
    )
    headers = {
        "Authorization": user and basic_login(user, password),
        "X-API-Key": api_key,
    }
    return HttpService(
        url, headers={name: value for name, value in headers.items() if value}
    )


def _search_cluster(hosts: str) -> SearchCluster:
    return SearchCluster(
        hosts,
        login=os.getenv("LOADWRIGHT_SEARCH_USER"),
        password=os.getenv("LOADWRIGHT_SEARCH_PASSWORD"),
    )


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "*"},
    Sequence[date]: {"nargs": "*", "type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    HttpService: {"type": _service, "metavar": "URL"},
    Database: {"type": _database, "metavar": "JDBC_URL"},
    SearchCluster: {"type": _search_cluster, "metavar": "HOST,HOST"},
}
