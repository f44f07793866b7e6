"""Reports on the city records returned by the air-quality API."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    when,
)

from loadwright.operators.aggregations import last_per_key
from loadwright.operators.joins import join_dimension
from loadwright.plans.cities.records import (
    CITY_COLUMNS,
    RECENCY_ORDER,
    city_problem,
    filter_valid_responses,
    explode_cities,
    read_deduplicated_responses,
    read_validated_responses,
    parse_city_responses,
)
from loadwright.plans.clinical.links import read_links, read_patients
from loadwright.sources.datasets import read_table
from loadwright.storage import materialize

# Larger groups duplicate fewer records across group boundaries, but produce a wider row per city.
_REFRESHES_PER_GROUP = 7


def city_records_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode usable responses into city records, flagging those that the table would reject."""
    records = parse_city_responses(read_deduplicated_responses(spark, data_dir)).select(
        "response_id", posexplode("cities").alias("position", "listed"), "run_date"
    )
    city = col("listed")
    columns = {name: city[name] for name in CITY_COLUMNS} | {
        "problem": city_problem(city)
    }
    return records.withColumns(columns).drop("listed")


def city_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities added, removed or changed between consecutive daily full refreshes.

    A single aggregation pivots each city's state across several consecutive days, so most records
    are shuffled only once. Each task emits one row per city for those days, even with duplicates.
    """
    records, calendar = _build_refresh_comparison_inputs(spark, data_dir)
    # `parameters` is only compared, and is much smaller as a JSON string than as an array.
    record = struct(
        "response_id", "position", "count", to_json("parameters").alias("codes")
    )
    offset = col("step")
    group_start = col("since")
    states = [F.max(when(offset == i, record)) for i in range(_REFRESHES_PER_GROUP + 1)]
    max_offset = least(lit(_REFRESHES_PER_GROUP), size(calendar) - 1 - group_start)
    old = col("states")[offset - 1]
    new = col("states")[offset]
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        records.groupBy("since", "country", "city")
        .agg(array(*states).alias("states"))
        .withColumn("step", explode(sequence(lit(1), max_offset)))
        .filter(
            ~(
                old["count"].eqNullSafe(new["count"])
                & old["codes"].eqNullSafe(new["codes"])
            )
        )
        .select(
            calendar[group_start + offset].alias("run_date"),
            "country",
            "city",
            change.alias("change"),
            old["count"].alias("old_count"),
            new["count"].alias("new_count"),
        )
    )


def pollutant_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cities measuring each pollutant per country, using each city's latest record."""
    records = explode_cities(
        filter_valid_responses(read_validated_responses(spark, data_dir)),
        "fetched_at",
        "response_id",
    )
    # Add a null code to every city so that the null group gives the country's total.
    codes = array_union(
        coalesce("parameters", array()), array(lit(None).cast("string"))
    )
    counts = materialize(
        last_per_key(records, ["country", "city"], RECENCY_ORDER)
        .withColumn("parameter", explode(codes))
        .groupBy("country", "parameter")
        .agg(count("*").alias("cities"), F.sum("count").alias("measurements"))
    )
    totals = counts.filter("parameter is null").select(
        "country", col("cities").alias("total")
    )
    return (
        join_dimension(
            counts.filter("parameter is not null"), totals, "country", "inner"
        )
        .withColumn("share", col("cities") / col("total"))
        .drop("total")
    )


def country_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient, diagnosis, user and city counts in one row per country.

    Each source is pre-aggregated by country before it is joined to the country table.
    """
    diagnosis_counts = read_links(spark, data_dir).groupBy("patient_id").count()
    clinical = (
        read_patients(spark, data_dir, col("address.country").alias("iso"))
        .join(diagnosis_counts, "patient_id", "left")
        .groupBy("iso")
        .agg(count("*").alias("patients"), F.sum("count").alias("diagnoses"))
    )
    users = (
        read_table(spark, data_dir, "stored_users")
        .groupBy(col("country").alias("name"))
        .agg(count("*").alias("users"))
    )
    cities = (
        explode_cities(
            filter_valid_responses(read_validated_responses(spark, data_dir))
        )
        .groupBy(col("country").alias("iso"))
        .agg(count_distinct("city").alias("cities"))
    )
    count_columns = ["patients", "diagnoses", "users", "cities"]
    return (
        read_table(spark, data_dir, "countries")
        .join(users, "name", "left")
        .join(clinical, "iso", "left")
        .join(cities, "iso", "left")
        .select("iso", "name", *count_columns)
        .fillna(0, count_columns)
    )


def _build_refresh_comparison_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Column]:
    """Return each refresh's city records and a sorted array of all refresh dates.

    `since` is the array index where a group of dates starts, and `step` is the record's offset from
    that index. Groups overlap: the last date of one is also the first of the next.
    """
    run_dates = (
        read_table(spark, data_dir, "city_responses").select("run_date").distinct()
    )
    days = sorted(row.run_date for row in run_dates.collect())
    calendar = lit(days).cast("array<date>")
    day_idx = (array_position(calendar, col("run_date")) - 1).cast("int")
    group_starts = [
        idx - pmod(idx, _REFRESHES_PER_GROUP) for idx in (day_idx - 1, day_idx)
    ]
    page_key = ["run_date", "requested", "page"]
    pages = (
        last_per_key(
            filter_valid_responses(read_validated_responses(spark, data_dir)),
            page_key,
            ["fetched_at", "response_id"],
        )
        .withColumn("since", explode(array_distinct(array(*group_starts))))
        .filter(col("since").between(0, len(days) - 2))
        .withColumn("step", day_idx - col("since"))
    )
    return explode_cities(pages, "since", "step", "response_id"), calendar
