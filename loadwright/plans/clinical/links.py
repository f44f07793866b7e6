"""Readers and transformations of the diagnosis link table, shared by the clinical jobs.

Links can be heavily skewed towards one disease or one placeholder patient, so they are aggregated
before joining. Once links are deduplicated to distinct pairs with a catalogued disease, a patient
has at most one row per disease, which removes the skew on the patient key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, when

from loadwright.operators.joins import join_dimension
from loadwright.sources.datasets import read_table

# Default disease for the reports and models.
CATARACT = "Cataract"


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the patient-disease link table, which has one row per diagnosis."""
    return read_table(spark, data_dir, "patient_disease")


def read_links_with_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the links with their per-file `row_index`, usable as a salt for exact duplicates."""
    return read_links(spark, data_dir).select("*", "_metadata.row_index")


def read_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the disease catalogue, renaming its join key to match the link table."""
    return read_table(spark, data_dir, "disease").toDF("disease_id", "disease_name")


def read_patients(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    """Read `patient_id` and the given columns from the patient table."""
    return read_table(spark, data_dir, "patient").select(
        col("id").alias("patient_id"), *columns
    )


def filter_by_disease(
    links: DataFrame, diseases: DataFrame, disease_name: str
) -> DataFrame:
    """Return the links to any disease whose name exactly matches `disease_name`."""
    matching_ids = diseases.filter(col("disease_name") == disease_name).select(
        "disease_id"
    )
    return join_dimension(links, matching_ids, "disease_id", "left_semi")


def read_catalogued_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the links whose disease exists in the catalogue."""
    disease_ids = read_diseases(spark, data_dir).select("disease_id")
    return join_dimension(
        read_links(spark, data_dir), disease_ids, "disease_id", "left_semi"
    )


def get_patient_disease_pairs(links: DataFrame, patients: DataFrame) -> DataFrame:
    """Deduplicate catalogued links to patient-disease pairs and inner join them to `patients`."""
    return (
        links.select("patient_id", "disease_id").distinct().join(patients, "patient_id")
    )


def collect_disease_sets(links: DataFrame, patients: DataFrame) -> DataFrame:
    """Aggregate catalogued links into sorted, distinct `disease_ids` per known patient.

    Sets are partially aggregated before the shuffle, and their size is bounded by the catalogue.
    """
    disease_sets = links.groupBy("patient_id").agg(
        sort_array(collect_set("disease_id")).alias("disease_ids")
    )
    return disease_sets.join(patients, "patient_id", "left_semi")


def build_aggregates_by_sex(count_col: str) -> list[Column]:
    """Build sums of `count_col` for `females`, `males` and `others`, matching `sex` exactly."""
    sex = col("sex")
    conditions = {
        "females": sex.eqNullSafe("F"),
        "males": sex.eqNullSafe("M"),
        "others": ~(sex.eqNullSafe("F") | sex.eqNullSafe("M")),
    }
    return [
        F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
