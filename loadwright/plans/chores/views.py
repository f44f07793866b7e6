"""Read-only views and small reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, year

from loadwright.operators.aggregations import (
    conditional_counts,
    count_by_dimension,
    json_agg,
    evaluate_threshold,
)
from loadwright.operators.constraints import check_not_null, check_primary_key
from loadwright.operators.joins import bridge_left_join, combine_totals
from loadwright.operators.numbering import top_n_rows, with_serial_id
from loadwright.operators.projections import (
    drop_columns,
    filter_equals,
    flatten_records,
    project_nested,
    rename_columns,
    union_batches,
)
from loadwright.plans.clinical.links import (
    read_catalogued_links,
    read_diseases,
    read_links,
    read_patients,
    read_links_with_row_index,
)
from loadwright.plans.feeds.screening import FEEDS
from loadwright.plans.search.documents import CONNECTION_SECRETS
from loadwright.sources.datasets import read_table, table_scan


def read_full_table(
    spark: SparkSession, data_dir: str, table: str = "patient_disease"
) -> DataFrame:
    """Read all rows and columns of an input table."""
    return table_scan(spark, data_dir, table)


def public_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connections with their secret columns dropped."""
    return drop_columns(
        table_scan(spark, data_dir, "service_connections"), CONNECTION_SECRETS
    )


def patient_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's city and country."""
    paths = {"patient_id": "id", "city": "address.city", "country": "address.country"}
    return project_nested(read_table(spark, data_dir, "patient"), paths)


def flat_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients with nested fields flattened into top-level columns."""
    return flatten_records(table_scan(spark, data_dir, "patient"), sep="_")


def patient_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients with human-readable column names."""
    display_names = {
        "patient_id": "Patient",
        "name": "Full Name",
        "birth_date": "Date of Birth",
    }
    return rename_columns(
        read_patients(spark, data_dir, "name", "birth_date"), display_names
    )


def uninsured_patients(spark: SparkSession, data_dir: str, sex: str = "F") -> DataFrame:
    """Return uninsured patients of the given sex, excluding those with unknown insurance status."""
    patients = read_patients(spark, data_dir, "name", "sex", "insured")
    return filter_equals(patients, {"sex": sex, "insured": False}).select(
        "patient_id", "name"
    )


def diagnoses_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join disease and patient names onto each patient-disease link."""
    patients = read_patients(spark, data_dir, col("name").alias("patient_name"))
    dimensions = [
        (patients, "patient_id"),
        (read_diseases(spark, data_dir), "disease_id"),
    ]
    return bridge_left_join(
        read_links_with_row_index(spark, data_dir), dimensions
    ).select(
        "patient_id",
        "disease_id",
        "diagnosed_at",
        "recorded_at",
        "disease_name",
        "patient_name",
    )


def clinical_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the three clinical tables as a single row."""
    tables = {
        "patients": "patient",
        "diseases": "disease",
        "diagnoses": "patient_disease",
    }
    row_counts = [
        read_table(spark, data_dir, table).agg(F.count("*").alias(name))
        for name, table in tables.items()
    ]
    return combine_totals(*row_counts)


def patients_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per country. Missing or unmatched countries are grouped into a null row."""
    patients = read_patients(spark, data_dir, col("address.country").alias("iso"))
    countries = read_table(spark, data_dir, "countries").select("iso", "name")
    return count_by_dimension(patients, countries, "iso", "patients")


def patients_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count female and male patients in a single pass."""
    patients = read_patients(spark, data_dir, "sex")
    return conditional_counts(patients, "sex", {"females": "F", "males": "M"})


def daily_series_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily diagnosis counts as one JSON array per disease and calendar year."""
    day = col("diagnosed_at").cast("date")
    counts = (
        read_catalogued_links(spark, data_dir)
        .filter(day.isNotNull())
        .groupBy("disease_id", year(day).alias("year"), day.alias("day"))
        .agg(F.count("*").alias("diagnoses"))
    )
    return json_agg(counts, order_by=["day"], group_by=["disease_id", "year"])


def model_day_verdicts(
    spark: SparkSession, data_dir: str, gate: float = 0.9
) -> DataFrame:
    """Report per model and day whether any score exceeded the stricter threshold `gate`."""
    scores = read_table(spark, data_dir, "model_metrics")
    scores_with_day = scores.withColumn("day", col("reported_at").cast("date"))
    return evaluate_threshold(scores_with_day, ["model", "day"], "accuracy", gate)


def users_with_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored user a surrogate key, ordered by email."""
    users = read_table(spark, data_dir, "stored_users").select("email", "username")
    return with_serial_id(users, ["email"])


def latest_diagnoses(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the `count` most recently recorded diagnoses."""
    columns = ["recorded_at", "patient_id", "disease_id", "diagnosed_at"]
    order_by = [desc_nulls_last(name) for name in columns]
    return top_n_rows(read_links(spark, data_dir), count, order_by, "row_index")


def response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw responses from both feeds, without their bodies."""
    logs = [
        read_table(spark, data_dir, table)
        .select(lit(feed).alias("feed"), "*")
        .drop("body")
        for feed, table in FEEDS.items()
    ]
    return union_batches(*logs)


def null_counts(
    spark: SparkSession, data_dir: str, table: str = "patient_disease"
) -> DataFrame:
    """Count the nulls in every column of an input table."""
    df = table_scan(spark, data_dir, table)
    return check_not_null(df, df.columns)


def duplicate_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models that reported more than once in a run."""
    scores = read_table(spark, data_dir, "model_metrics")
    return check_primary_key(scores, ["run_id", "model"]).drop("already_stored")
