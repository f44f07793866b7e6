"""Single-table export and load jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from loadwright.operators.constraints import TableSpec
from loadwright.operators.projections import union_batches
from loadwright.operators.records import rows_to_json
from loadwright.plans.chores.views import public_connections
from loadwright.plans.cities.deliveries import append_files, judge_lines, without_files
from loadwright.plans.cities.records import CITIES
from loadwright.plans.training import verdicts
from loadwright.plans.users.records import USER_COLUMNS, open_user_table
from loadwright.sinks.daily import DailyTable, daily_backfill
from loadwright.sinks.delimited import (
    csv_export,
    csv_export_indexed,
    delimited_export,
    multi_export,
)
from loadwright.sinks.loads import keyed_append
from loadwright.sinks.search_index import bulk_export
from loadwright.sinks.tables import Table
from loadwright.sources.datasets import SCHEMAS, read_stream, read_table, table_scan
from loadwright.sources.delimited import record_scan
from loadwright.storage import materialize, resolve_output_path
from loadwright.streaming.runner import incremental_ingest

CONNECTION_DIRECTORY = TableSpec(
    {"conn_id": "string", "conn_type": "string", "host": "string", "port": "int"},
    key=("conn_id",),
)

FIRST_REPORTS = TableSpec(
    {
        "run_id": "bigint",
        "model": "string",
        "accuracy": "double",
        "reported_at": "timestamp_ntz",
    },
    key=("run_id", "model"),
    required=("reported_at",),
)


def export_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "model_metrics",
) -> DataFrame:
    """Export an input table as CSV with a header."""
    path = f"{resolve_output_path(spark, out_dir)}/{table}"
    return csv_export(table_scan(spark, data_dir, table), path)


def export_connection_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the connections, without secrets, as CSV with a row index."""
    path = f"{resolve_output_path(spark, out_dir)}/connection_list"
    return csv_export_indexed(public_connections(spark, data_dir), path, ["conn_id"])


def stage_stored_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the stored users as headerless staging files for another database's bulk loader."""
    users = read_table(spark, data_dir, "stored_users").select(*USER_COLUMNS)
    return delimited_export(
        users, f"{resolve_output_path(spark, out_dir)}/staging/stored_users", ","
    )


def export_training_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the three training reports under one directory and return their row counts."""
    reports = {
        "run_verdicts": verdicts.model_run_verdicts(spark, data_dir),
        "best_models": verdicts.best_model_per_run(spark, data_dir),
        "daily_summary": verdicts.model_daily_summary(spark, data_dir),
    }
    row_counts = [
        df.agg(lit(name).alias("report"), count("*").alias("row_count"))
        for name, df in multi_export(
            reports, resolve_output_path(spark, out_dir)
        ).items()
    ]
    return union_batches(*row_counts)


def index_run_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each training run's verdict as a search document keyed by run id."""
    docs = rows_to_json(verdicts.model_run_verdicts(spark, data_dir))
    path = f"{resolve_output_path(spark, out_dir)}/bulk/verdicts"
    exported = bulk_export(docs.withColumnRenamed("run_id", "doc_id"), path, "verdicts")
    return exported.drop("doc_type")


def create_user_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the user table from the stored users if it does not exist, and return its rows."""
    table = open_user_table(spark, data_dir, resolve_output_path(spark, out_dir))
    return table.read().select(*USER_COLUMNS)


def refresh_connection_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the connections table if the new rows satisfy its constraints."""
    table = Table(
        spark,
        f"{resolve_output_path(spark, out_dir)}/connections",
        CONNECTION_DIRECTORY,
    )
    table.replace(read_table(spark, data_dir, "service_connections"))
    return table.read()


def follow_new_connections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest newly landed files into the connections table."""
    output_path = resolve_output_path(spark, out_dir)
    table = Table(spark, f"{output_path}/connections", CONNECTION_DIRECTORY)
    stream = CONNECTION_DIRECTORY.conform(
        read_stream(spark, data_dir, "service_connections")
    )
    incremental_ingest(stream, table, f"{output_path}/progress/connections")
    return table.read()


def append_first_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the first score that each model reported in each run, skipping retries."""
    table = Table(
        spark, f"{resolve_output_path(spark, out_dir)}/first_reports", FIRST_REPORTS
    )
    scores = read_table(spark, data_dir, "model_metrics")
    keyed_append(scores, table, "skip", order_by=["reported_at", "accuracy"])
    return table.read()


def load_city_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each city file in `data_dir` atomically, assigning serial ids.

    Every file is either loaded into the table or has its invalid lines quarantined.
    """
    output_path = resolve_output_path(spark, out_dir)
    spec = TableSpec(
        CITIES.columns | {"file_id": "string"}, CITIES.key, CITIES.required
    )
    table = Table(spark, f"{output_path}/cities_from_files", spec)
    append_files(record_scan(spark, data_dir), table, output_path)
    return table.read().drop("file_id")


def read_city_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse city files in `data_dir` by field position. An invalid file gives one `refused` row."""
    lines = materialize(judge_lines(record_scan(spark, data_dir)))
    invalid_lines = lines.filter("outcome != 'ok'")
    rejected_files = invalid_lines.select(
        "file_id", lit("refused").alias("outcome")
    ).distinct()
    return union_batches(
        without_files(lines, invalid_lines).drop("line_no"), rejected_files
    )


def backfill_daily_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Backfill every complete day that is missing from the daily scores table."""
    scores = read_table(spark, data_dir, "model_metrics")
    path = f"{resolve_output_path(spark, out_dir)}/scores_by_day"
    target = DailyTable(spark, path, f"day date, {SCHEMAS['model_metrics']}")
    min_ts, max_ts = scores.agg(F.min("reported_at"), F.max("reported_at")).first()
    if min_ts:
        daily_backfill(
            scores, "reported_at", target, min_ts.date(), as_of or max_ts.date()
        )
    return target.read()
