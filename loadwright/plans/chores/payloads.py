"""Jobs that parse JSON payloads and repr dumps, or serialize rows to text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count

from loadwright.operators.envelopes import (
    explode_results,
    first_result,
    validate_envelope,
)
from loadwright.operators.records import (
    decode_array_columns,
    encode_array_columns,
    parse_json_payloads,
    repair_repr_dumps,
    rows_to_json,
)
from loadwright.plans.cities.records import read_deduplicated_responses
from loadwright.plans.clinical.links import read_patients
from loadwright.sources.datasets import read_for_parsing, read_table


def daily_envelope_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count city responses by run date and envelope validation outcome."""
    validated = validate_envelope(
        read_deduplicated_responses(spark, data_dir), record="struct<>"
    )
    return validated.groupBy("run_date", "outcome").agg(count("*").alias("responses"))


def connection_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each connection's timeout from its JSON settings."""
    connections = read_table(spark, data_dir, "service_connections")
    return parse_json_payloads(connections, "extra", "timeout bigint").select(
        "conn_id", "timeout"
    )


def fetched_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the email from the first record of each valid, non-empty user response."""
    responses = read_for_parsing(spark, data_dir, "user_responses")
    envelopes = validate_envelope(responses, "struct<email: string>").filter(
        "outcome = 'ok'"
    )
    return first_result(envelopes).select("response_id", "record.email").distinct()


def city_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the monitoring station count from each record in the city responses."""
    schema = "struct<city: string, locations: bigint>"
    return explode_results(
        validate_envelope(read_deduplicated_responses(spark, data_dir), schema)
    ).select(
        "response_id",
        "position",
        "record.city",
        col("record.locations").alias("stations"),
    )


def patients_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each patient as a JSON object."""
    return rows_to_json(read_table(spark, data_dir, "patient")).select("id", "doc")


def allergy_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's allergies as an array literal, along with the round-tripped array."""
    patients = read_patients(spark, data_dir, col("allergies").alias("literal"))
    encoded = encode_array_columns(patients, ["literal"])
    return decode_array_columns(
        encoded.withColumn("allergies", col("literal")), ["allergies"]
    )


def dump_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repr dumps and their recovered records by outcome."""
    repaired = repair_repr_dumps(read_for_parsing(spark, data_dir, "patient_dumps"))
    return repaired.groupBy("outcome").agg(
        count("*").alias("dumps"), F.sum(array_size("results")).alias("records")
    )
