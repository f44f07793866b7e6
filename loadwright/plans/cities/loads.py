"""Jobs that rebuild the city table from API responses and bulk load delivered files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators.aggregations import last_per_key
from loadwright.operators.numbering import with_serial_id
from loadwright.operators.records import decode_array_columns, encode_array_columns
from loadwright.plans.cities.deliveries import SEPARATOR, append_files, judge_lines
from loadwright.plans.cities.records import (
    CITIES,
    CITY_COLUMNS,
    filter_valid_responses,
    explode_cities,
    load_latest_cities,
    sync_response_table,
    read_deduplicated_responses,
    screen_responses,
)
from loadwright.sinks.delimited import delimited_export
from loadwright.sinks.folders import quarantine_responses
from loadwright.sinks.loads import bulk_load_csv
from loadwright.sinks.tables import Table
from loadwright.sources.datasets import read_for_parsing
from loadwright.storage import resolve_output_path

CITIES_WITH_RUN_DATE = replace(CITIES, columns=CITIES.columns | {"run_date": "date"})
CITIES_WITH_FILE_ID = replace(CITIES, columns=CITIES.columns | {"file_id": "bigint"})


def city_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, country: str = "PT"
) -> DataFrame:
    """Rebuild the city table directly from one country's latest run date with a valid response.

    If there is no valid response, leave the table unchanged and return an empty DataFrame.
    """
    output_path = resolve_output_path(spark, out_dir)
    table = Table(spark, f"{output_path}/cities", CITIES)
    cities = load_latest_cities(spark, data_dir, output_path, country)
    if cities is None:
        return table.read().limit(0)
    table.replace(cities)
    return table.read()


def city_table_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, country: str = "PT"
) -> DataFrame:
    """Rebuild one country's city table via a staging file that a database could also bulk load.

    The staged rows are validated before they overwrite the table. If there is no valid response,
    leave the table unchanged and return an empty DataFrame.
    """
    output_path = resolve_output_path(spark, out_dir)
    table = Table(spark, f"{output_path}/cities", CITIES)
    staging = f"{output_path}/staging/cities"
    cities = load_latest_cities(spark, data_dir, output_path, country)
    if cities is None:
        return table.read().limit(0)
    delimited_export(encode_array_columns(cities, ["parameters"]), staging, SEPARATOR)
    bulk_load_csv(
        staging, table, cities.columns, SEPARATOR, replace=True, multiline=True
    )
    return table.read()


def city_refresh_all_countries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the city table from the latest valid response for each country and page."""
    output_path = resolve_output_path(spark, out_dir)
    validated = sync_response_table(spark, data_dir, output_path).read()
    quarantine_responses(validated, output_path, "city_responses")
    page_key = ["requested", "page"]
    pages = last_per_key(
        filter_valid_responses(validated),
        page_key,
        ["run_date", "fetched_at", "response_id"],
    )
    cities = with_serial_id(
        explode_cities(pages, *page_key, "run_date"), [*page_key, "position"]
    )
    table = Table(spark, f"{output_path}/all_cities", CITIES_WITH_RUN_DATE)
    table.replace(cities)
    return table.read()


def city_staging_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cities from all valid responses to staging files and return the exported rows."""
    cities = explode_cities(
        filter_valid_responses(
            screen_responses(read_deduplicated_responses(spark, data_dir))
        )
    ).select(*CITY_COLUMNS)
    path = f"{resolve_output_path(spark, out_dir)}/staging/all_cities"
    exported = delimited_export(
        encode_array_columns(cities, ["parameters"]), path, SEPARATOR
    )
    return decode_array_columns(exported, ["parameters"])


def staging_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staging file line by field position and flag invalid lines."""
    return judge_lines(read_for_parsing(spark, data_dir, "city_staging"))


def city_bulk_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each delivered file atomically, continuing serial ids from the highest existing id.

    The load is idempotent: each row stores its source file id, so no file is loaded twice.
    """
    output_path = resolve_output_path(spark, out_dir)
    table = Table(spark, f"{output_path}/delivered_cities", CITIES_WITH_FILE_ID)
    lines = read_for_parsing(spark, data_dir, "city_staging")
    append_files(lines, table, output_path)
    return table.read().drop("file_id")
