"""Exports of patient data to flat CSV files and paginated JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, expr, struct, when

from loadwright.functions.json_values import (
    LOSSLESS_JSON_OPTIONS,
    as_boolean,
    as_integer,
    as_number,
    as_text,
    list_reader,
)
from loadwright.operators.aggregations import ordered_list
from loadwright.operators.envelopes import explode_results
from loadwright.operators.numbering import top_n_rows, with_group_row_number
from loadwright.operators.projections import flatten_records
from loadwright.operators.records import read_fields, repair_repr_dumps
from loadwright.plans.clinical.links import (
    read_catalogued_links,
    get_patient_disease_pairs,
    read_patients,
)
from loadwright.session import cached
from loadwright.sinks.delimited import csv_export, csv_export_indexed
from loadwright.sinks.folders import quarantine, create_overwrite_writer
from loadwright.sources.datasets import read_for_parsing, table_scan
from loadwright.storage import resolve_output_path

# Field paths and their parsers for a patient record in an external clinic's dump.
DUMP_FIELDS = {
    "id": as_integer,
    "sex": as_text,
    "name": as_text,
    "birth_date": as_text,
    "address.city": as_text,
    "address.postcode": as_text,
    "address.country": as_text,
    "insured": as_boolean,
    "weight_kg": as_number,
    "allergies": list_reader(as_text),
    "note": as_text,
}


def patient_sample_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 20
) -> DataFrame:
    """Export the patients with the lowest ids as a flat CSV with a row index."""
    sample = top_n_rows(
        table_scan(spark, data_dir, "patient"), size, ["id"], "row_index"
    )
    path = f"{resolve_output_path(spark, out_dir)}/patient_sample"
    return _normalize_column_names(csv_export(flatten_records(sample), path))


def patient_full_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all patients as flat CSV files with a contiguous row index across files."""
    patients = flatten_records(table_scan(spark, data_dir, "patient"))
    path = f"{resolve_output_path(spark, out_dir)}/patients"
    return _normalize_column_names(csv_export_indexed(patients, path, ["id"]))


def dump_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert repr-formatted query dumps to strict JSON, flagging those that cannot be parsed."""
    repaired = repair_repr_dumps(read_for_parsing(spark, data_dir, "patient_dumps"))
    record_count = when(col("outcome") == "no_rows", 0).otherwise(array_size("results"))
    return repaired.select("dump_id", "outcome", record_count.alias("records"), "json")


def patient_dumps_to_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert repr-formatted patient dumps to a flat, indexed CSV, quarantining unreadable ones."""
    output_root = resolve_output_path(spark, out_dir)
    is_unreadable = col("outcome") == "unreadable"
    dumps = read_for_parsing(spark, data_dir, "patient_dumps")
    repaired = repair_repr_dumps(dumps, paths=DUMP_FIELDS).select(
        "dump_id", "outcome", "results", when(is_unreadable, col("dump")).alias("dump")
    )
    with cached(repaired):
        rejects = repaired.filter(is_unreadable).select("dump_id", "dump")
        quarantine(rejects, output_root, "patient_dumps", ["dump_id"])
        records = explode_results(repaired.select("dump_id", "results"))
        flattened = read_fields(
            records.withColumnRenamed("position", "row_index"),
            {path: (path, parser) for path, parser in DUMP_FIELDS.items()},
        )
        return _normalize_column_names(
            csv_export(flattened, f"{output_root}/dumped_patients")
        )


def disease_patient_json_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    page_size: int = 1000,
) -> DataFrame:
    """Export each disease's patients, in id order, as JSON arrays of at most `page_size` elements.

    Row numbers are assigned over range partitions, so a skewed disease is split across tasks.
    """
    pairs = get_patient_disease_pairs(
        read_catalogued_links(spark, data_dir), read_patients(spark, data_dir, "sex")
    )
    page_number = expr(f"cast(nth div {int(page_size)} + 1 as int)")
    patient_struct = struct(col("patient_id").alias("id"), "sex")
    pages = (
        with_group_row_number(pairs, "disease_id", ["patient_id"], "nth")
        .groupBy("disease_id", page_number.alias("page"))
        .agg(
            count("*").cast("int").alias("patients"),
            F.min("patient_id").alias("first_id"),
            F.max("patient_id").alias("last_id"),
            ordered_list(patient_struct, ["patient_id"]).alias("json"),
        )
    )
    path = f"{resolve_output_path(spark, out_dir)}/disease_patient_pages"
    create_overwrite_writer(pages, path).options(**LOSSLESS_JSON_OPTIONS).json(path)
    # Declare the array column as a string to read it back as raw JSON.
    schema = pages.drop("json").schema.add("json", "string")
    return spark.read.json(path, schema, mode="FAILFAST")


def _normalize_column_names(rows: DataFrame) -> DataFrame:
    """Replace dots in column names with underscores, so queries need not quote them."""
    return rows.toDF(*[name.replace(".", "_") for name in rows.columns])
