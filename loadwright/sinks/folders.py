"""Overwrite and append writers for plain Parquet directories that any Spark job can read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from loadwright.operators.joins import prefilter_by_batch_keys
from loadwright.storage import exists, list_names

# A completed or interrupted write leaves at least one of these in its output directory.
_SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,__magic*,part-00000-*}"


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if `path` is non-empty and not a Spark output."""
    spark = df.sparkSession
    if not list_names(spark, f"{path}/{_SPARK_OUTPUT_GLOB}") and list_names(
        spark, f"{path}/*"
    ):
        raise FileExistsError(
            f"{path} is not an earlier output, so it will not be replaced"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to `path`, overwriting any previous output, and read it back."""
    create_overwrite_writer(df, path).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_missing(df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Deduplicate on `key` and append the rows whose keys do not already exist at `path`.

    Reruns and redeliveries are idempotent, and a rerun completes an interrupted write.
    """
    spark = df.sparkSession
    new_df = df.dropDuplicates(list(key))
    if exists(spark, path):
        existing_keys = spark.read.schema(df.schema).parquet(path).select(*key)
        new_df = new_df.join(
            prefilter_by_batch_keys(existing_keys, df, key), list(key), "left_anti"
        )
    new_df.select(*df.columns).write.mode("append").parquet(path)


def quarantine(
    rejected_df: DataFrame, out_dir: str, name: str, key: Sequence[str]
) -> None:
    """Append rejected rows to a quarantine directory for inspection and reprocessing."""
    append_missing(rejected_df, f"{out_dir}/quarantine/{name}", key)


def quarantine_responses(
    validated_responses: DataFrame, out_dir: str, name: str
) -> None:
    """Quarantine responses that have a rejection `reason`, including their raw body."""
    columns = ["response_id", "fetched_at", "status", "reason", "body"]
    rejected_df = validated_responses.filter("reason is not null").select(*columns)
    quarantine(rejected_df, out_dir, name, ["response_id"])
