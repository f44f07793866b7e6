"""The daily clinical reports: diagnoses per disease, one disease by sex, and the country table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, from_json, inline, lit

from loadwright.functions.columns import named
from loadwright.operators.aggregations import count_by_dimension, json_agg
from loadwright.operators.projections import drop_columns, rename_columns, union_batches
from loadwright.plans.clinical.links import (
    CATARACT,
    filter_by_disease,
    read_diseases,
    read_links,
    read_patients,
    build_aggregates_by_sex,
)
from loadwright.sinks.delimited import csv_export, multi_export
from loadwright.sinks.folders import create_overwrite_writer
from loadwright.sources.datasets import table_scan
from loadwright.storage import resolve_output_path

# Country columns dropped from the export because report consumers do not need them.
TECHNICAL_COUNTRY_COLUMNS = (
    "iso3",
    "iso_numeric",
    "fips",
    "tld",
    "currency_symbol",
    "postal_code_format",
    "postal_code_regex",
    "geonameid",
    "equivalent_fips_code",
)

# Output column names of the disease report. Downstream consumers rely on this exact spelling.
REPORT_HEADINGS = {"disease_name": "Name of Disease", "diagnoses": "Number of Pacients"}
JSON_KEYS = {"disease_name": "name_disease", "diagnoses": "number_pacients"}


def disease_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the diagnoses of every linked disease.

    Links are counted, not distinct patients. Disease ids that share a name are counted separately,
    and all links with a null or unknown disease are grouped into one row with a null name.
    """
    return rename_columns(
        _count_diagnoses_per_disease(spark, data_dir), REPORT_HEADINGS
    )


def disease_by_sex(
    spark: SparkSession, data_dir: str, disease: str = CATARACT
) -> DataFrame:
    """Return a single row with one disease's diagnosis counts for female and male patients."""
    links = filter_by_disease(
        read_links(spark, data_dir), read_diseases(spark, data_dir), disease
    )
    counts_by_patient = links.groupBy("patient_id").agg(count("*").alias("diagnoses"))
    totals = counts_by_patient.join(
        read_patients(spark, data_dir, "sex"), "patient_id"
    ).agg(*build_aggregates_by_sex("diagnoses"))
    return totals.fillna(0).select(
        col("females").alias(f"{disease} Females"),
        col("males").alias(f"{disease} Males"),
    )


def countries_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the country table as CSV without its technical columns."""
    path = f"{resolve_output_path(spark, out_dir)}/data_countries"
    return csv_export(_read_countries_for_export(spark, data_dir), path)


def clinical_reports_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cataract, disease and country reports, and return a summary row for each.

    Every run overwrites all three, so an interrupted run can be completed by rerunning it.
    """
    count_reports = {
        "data_cataracts_sex": disease_by_sex(spark, data_dir),
        "data_diseases": disease_counts(spark, data_dir),
    }
    exported = multi_export(
        count_reports | {"data_countries": _read_countries_for_export(spark, data_dir)},
        resolve_output_path(spark, out_dir),
    )

    def summarize_report(name: str, report: DataFrame) -> DataFrame:
        count_cols = [
            named(column) for column, dtype in report.dtypes if dtype == "bigint"
        ]
        total = (
            coalesce(F.sum(sum(count_cols)), lit(0))
            if name in count_reports
            else lit(None)
        )
        return report.agg(
            lit(name).alias("report"),
            lit(",".join(report.columns)).alias("header"),
            count("*").alias("row_count"),
            total.cast("bigint").alias("total"),
        )

    return union_batches(
        *[summarize_report(name, report) for name, report in exported.items()]
    )


def disease_counts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disease report as one row holding a JSON array, or null if there are no links."""
    report = rename_columns(_count_diagnoses_per_disease(spark, data_dir), JSON_KEYS)
    return json_agg(report, order_by=report.columns)


def disease_counts_json_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the disease report as CSV and as one JSON array, and return the array's elements.

    The report has at most one record per catalogued disease plus one for unmatched links, so it
    fits in a single value. If there are no links, that value is JSON null.
    """
    output_root = resolve_output_path(spark, out_dir)
    report = rename_columns(_count_diagnoses_per_disease(spark, data_dir), JSON_KEYS)
    records = csv_export(report, f"{output_root}/disease_counts_csv")
    json_array = json_agg(records, order_by=records.columns).select(
        coalesce("json", lit("null"))
    )
    path = f"{output_root}/disease_counts_json"
    create_overwrite_writer(json_array, path).text(path)
    exported = spark.read.text(path, lineSep="\n")
    return exported.select(
        inline(from_json("value", f"array<{records.schema.simpleString()}>"))
    )


def _count_diagnoses_per_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    links = read_links(spark, data_dir)
    diseases = read_diseases(spark, data_dir)
    return count_by_dimension(links, diseases, "disease_id", "diagnoses").drop(
        "disease_id"
    )


def _read_countries_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_columns(
        table_scan(spark, data_dir, "countries"), TECHNICAL_COUNTRY_COLUMNS
    )
