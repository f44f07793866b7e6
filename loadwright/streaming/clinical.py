"""Streaming jobs that update the clinical reports and the patient index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from loadwright.operators.aggregations import total_by_dimension
from loadwright.operators.constraints import TableSpec
from loadwright.operators.records import parse_json_payloads, rows_to_json
from loadwright.plans.clinical.links import (
    CATARACT,
    filter_by_disease,
    read_diseases,
    read_patients,
    build_aggregates_by_sex,
)
from loadwright.session import clone_session
from loadwright.sinks.loads import add_counts
from loadwright.sinks.search_index import DOCUMENTS_PER_FILE, bulk_entries, bulk_scan
from loadwright.sinks.tables import Table
from loadwright.sources.datasets import read_stream, stream_for_parsing
from loadwright.storage import resolve_output_path
from loadwright.streaming.runner import SMALL_STATE_CONFIG, run_micro_batches

# The row for unknown diseases has a null ID, so the report has no primary key.
DISEASE_REPORT = TableSpec(
    {
        "disease_id": "bigint",
        "name": "string",
        "diagnoses": "bigint",
        "last_recorded_at": "timestamp_ntz",
    }
)

DAILY_BY_SEX = TableSpec(
    {"day": "date"}
    | dict.fromkeys(["females", "males", "others", "late_rows"], "bigint"),
    key=("day",),
)


def disease_counts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain diagnosis counts per disease. The streaming state is one count per disease ID."""
    output_path = resolve_output_path(spark, out_dir)
    report_table = Table(spark, f"{output_path}/disease_report", DISEASE_REPORT)
    counts_df = (
        read_stream(
            clone_session(spark, SMALL_STATE_CONFIG),
            data_dir,
            "patient_disease",
            files_per_batch,
        )
        .groupBy("disease_id")
        .agg(
            count("*").alias("diagnoses"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )

    def overwrite_report(subtotals_df: DataFrame, _: int) -> None:
        diseases_df = read_diseases(spark, data_dir).withColumnRenamed(
            "disease_name", "name"
        )
        aggregates = [
            F.sum("diagnoses").alias("diagnoses"),
            F.max("last_recorded_at").alias("last_recorded_at"),
        ]
        report_table.replace(
            total_by_dimension(subtotals_df, diseases_df, "disease_id", *aggregates)
        )

    run_micro_batches(
        counts_df,
        f"{output_path}/progress/disease_report",
        overwrite_report,
        "complete",
    )
    return report_table.read()


def cataract_daily_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    disease: str = CATARACT,
) -> DataFrame:
    """Count one disease's diagnoses by day and sex, updating past days when late rows arrive.

    Each batch's counts are added to the stored daily totals. The load is labeled with the batch
    ID, so a batch replayed after a restart is not counted twice.
    """
    output_path = resolve_output_path(spark, out_dir)
    daily_table = Table(spark, f"{output_path}/daily_by_sex", DAILY_BY_SEX)
    diagnosis_date = col("diagnosed_at").cast("date")
    is_late = col("recorded_at").cast("date") > diagnosis_date

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            filter_by_disease(batch_df, read_diseases(spark, data_dir), disease)
            .groupBy("patient_id", diagnosis_date.alias("day"))
            .agg(count("*").alias("links"), count_if(is_late).alias("late_rows"))
            .join(read_patients(spark, data_dir, "sex"), "patient_id", "left")
            .groupBy("day")
            .agg(
                *build_aggregates_by_sex("links"), F.sum("late_rows").alias("late_rows")
            )
        )
        add_counts(counts_df, daily_table, f"batch-{batch_id}")

    diagnoses_df = read_stream(spark, data_dir, "patient_disease", files_per_batch)
    run_micro_batches(
        diagnoses_df.filter("diagnosed_at is not null"),
        f"{output_path}/progress/daily_by_sex",
        process_batch,
    )
    return daily_table.read()


def patient_index_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream patients into bulk index files and return the written documents with selected fields.

    Spark's file sink logs the files of each committed batch, so readers see every document
    exactly once.
    """
    output_path = resolve_output_path(spark, out_dir)
    patients_df = stream_for_parsing(spark, data_dir, "patient", files_per_batch)
    entries_df = bulk_entries(
        rows_to_json(patients_df).withColumnRenamed("id", "doc_id"), "patients"
    )
    (
        entries_df.select("entry")
        .writeStream.option(
            "checkpointLocation", f"{output_path}/progress/patient_index"
        )
        .option("maxRecordsPerFile", DOCUMENTS_PER_FILE)
        .trigger(availableNow=True)
        .start(f"{output_path}/bulk/patients", format="text")
        .awaitTermination()
    )
    documents_df = parse_json_payloads(
        bulk_scan(spark, f"{output_path}/bulk/patients"), "doc", patients_df.schema
    )
    return documents_df.select(
        "doc_id",
        "name",
        "birth_date",
        "address.city",
        "weight_kg",
        "allergies",
        "note",
        "doc",
    )
