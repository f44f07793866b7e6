"""Input tables, each stored in the data directory as a `NAME.parquet` file or directory."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from loadwright.session import repartition_small_scan

_LANDING_SCHEMA = (
    "fetched_at timestamp_ntz, landed_at timestamp_ntz, status int, body string"
)

SCHEMAS = {
    "patient_disease": (
        "patient_id bigint, disease_id bigint, diagnosed_at timestamp_ntz, "
        "recorded_at timestamp_ntz"
    ),
    "patient": (
        "id bigint, sex string, name string, birth_date date, "
        "address struct<city: string, postcode: string, country: string>, insured boolean, "
        "weight_kg decimal(5, 2), allergies array<string>, note string"
    ),
    "disease": "id bigint, name string",
    "countries": "iso string, name string, continent string",
    "patient_dumps": "dump_id bigint, dump string",
    "user_responses": f"response_id bigint, run_id bigint, slot int, {_LANDING_SCHEMA}",
    "stored_users": (
        "email string, first_name string, last_name string, country string, username string, "
        "password string"
    ),
    "city_responses": f"response_id bigint, run_date date, country string, page int, {_LANDING_SCHEMA}",
    "city_staging": "file_id bigint, line_no int, line string",
    "service_connections": (
        "conn_id string, conn_type string, host string, port int, login string, password string, "
        "schema string, extra string"
    ),
    "model_metrics": "run_id bigint, model string, accuracy double, reported_at timestamp_ntz",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which covers the columns the jobs use."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def table_scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows and columns of a table, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_connection(spark: SparkSession, data_dir: str, conn_id: str | None) -> Row:
    """Look up a stored connection, raising `KeyError` if it is missing or has no host."""
    connections_df = read_table(spark, data_dir, "service_connections")
    connection = connections_df.filter(
        (col("conn_id") == conn_id) & (col("host") != "")
    ).first()
    if connection is None:
        raise KeyError(f"there is no connection {conn_id!r} with a host")
    return connection


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but repartition small inputs so expensive parsing uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream. The default micro-batch limit is 1 GiB per core."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", spark.sparkContext.defaultParallelism << 30
        )
    # Raise `maxFileAge` to keep late files: by default Spark skips those a week behind the newest.
    # The braces make the path a glob, which can match a single file as well as a directory.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def stream_for_parsing(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like `read_stream`, but repartition small inputs so expensive conversions use all cores."""
    stream_df = read_stream(spark, data_dir, name, files_per_batch)
    return repartition_small_scan(stream_df, like=read_table(spark, data_dir, name))
