"""Builders for the request DataFrames used in daily ingestion."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from loadwright.plans.users.records import SLOTS


def build_user_requests(
    spark: SparkSession, first_run: int, num_runs: int, num_slots: int = len(SLOTS)
) -> DataFrame:
    """Build one request per slot for `num_runs` consecutive runs, starting at `first_run`."""
    return spark.range(first_run, first_run + num_runs).select(
        col("id").alias("run_id"),
        explode(sequence(lit(1), lit(num_slots))).alias("slot"),
    )


def build_city_requests(
    spark: SparkSession,
    run_dates: Sequence[date],
    countries: Sequence[str],
    num_pages: int,
) -> DataFrame:
    """Build one request per run date, country and page."""
    return (
        spark.range(1, num_pages + 1)
        .withColumn("run_date", explode(lit(list(run_dates))))
        .withColumn("country", explode(lit(list(countries))))
        .select("run_date", "country", col("id").cast("int").alias("page"))
    )
