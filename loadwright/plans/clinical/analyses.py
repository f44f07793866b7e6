"""Diagnosis aggregations by sex, geography and time, and a referential integrity audit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    grouping_id,
    inline,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    trunc,
    when,
    xxhash64,
)

from loadwright.operators.projections import union_batches
from loadwright.plans.clinical.links import (
    CATARACT,
    read_catalogued_links,
    get_patient_disease_pairs,
    filter_by_disease,
    read_diseases,
    read_links,
    read_patients,
    build_aggregates_by_sex,
)
from loadwright.sources.datasets import read_table


def cataract_female_cohort(
    spark: SparkSession, data_dir: str, disease: str = CATARACT, sex: str = "F"
) -> DataFrame:
    """List patients for one disease and sex, with diagnosis count and first diagnosis time."""
    links = filter_by_disease(
        read_links(spark, data_dir), read_diseases(spark, data_dir), disease
    )
    patient_stats = links.groupBy("patient_id").agg(
        count("*").alias("diagnoses"), F.min("diagnosed_at").alias("first_diagnosed_at")
    )
    patients = read_patients(spark, data_dir, "sex", "name", "birth_date")
    return (
        patients.filter(col("sex") == sex).drop("sex").join(patient_stats, "patient_id")
    )


def disease_by_sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each disease's diagnoses by sex, and its distinct patients in the patient table."""
    pair_counts = (
        read_catalogued_links(spark, data_dir)
        .groupBy("disease_id", "patient_id")
        .count()
    )
    patients = read_patients(spark, data_dir, "sex", lit(True).alias("known"))
    counts = (
        pair_counts.join(patients, "patient_id", "left")
        .groupBy("disease_id")
        .agg(*build_aggregates_by_sex("count"), count("known").alias("patients"))
    )
    diseases = read_diseases(spark, data_dir).withColumnRenamed("disease_name", "name")
    return diseases.join(counts, "disease_id", "left").fillna(0, counts.columns[1:])


def disease_prevalence_by_country(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Rank each country's most prevalent diseases, with the share of its patients affected."""
    patients = read_patients(spark, data_dir, col("address.country").alias("iso"))
    country_totals = (
        patients.groupBy("iso")
        .agg(count("*").alias("residents"))
        .join(read_table(spark, data_dir, "countries"), "iso", "left_semi")
    )
    rank_window = Window.partitionBy("iso").orderBy(desc("patients"), "disease_id")
    top_diseases = (
        get_patient_disease_pairs(read_catalogued_links(spark, data_dir), patients)
        .groupBy("iso", "disease_id")
        .agg(count("*").alias("patients"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top)
    )
    share = col("patients") / col("residents")
    return (
        top_diseases.join(country_totals, "iso")
        .join(read_diseases(spark, data_dir), "disease_id")
        .select(
            "iso",
            "rank",
            "disease_id",
            "disease_name",
            "patients",
            share.alias("share"),
        )
    )


def diagnosis_geography_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses and patients by continent, country and sex, with subtotals at each level.

    Each patient belongs to exactly one group at the finest grain, so distinct patient counts are
    additive and can be rolled up without rescanning the links.
    """
    base_counts = (
        read_links(spark, data_dir)
        .groupBy("patient_id")
        .count()
        .join(
            read_patients(spark, data_dir, "sex", "address.country"),
            "patient_id",
            "left",
        )
        .groupBy("country", "sex")
        .agg(F.sum("count").alias("diagnoses"), count("patient_id").alias("patients"))
    )
    countries = read_table(spark, data_dir, "countries")
    return (
        base_counts.join(countries, col("country") == col("iso"), "left")
        .rollup("continent", "iso", "sex")
        .agg(
            (3 - bit_count(grouping_id())).alias("level"),
            F.sum("diagnoses").alias("diagnoses"),
            F.sum("patients").alias("patients"),
        )
        .select("level", "continent", "iso", "sex", "diagnoses", "patients")
    )


def disease_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly diagnoses, new patients, prior-week count and running total per disease."""
    dated_links = (
        read_catalogued_links(spark, data_dir)
        .filter("diagnosed_at is not null")
        .withColumn("week_start", trunc(col("diagnosed_at").cast("date"), "week"))
    )
    first_diagnoses = (
        dated_links.filter("patient_id is not null")
        .groupBy("disease_id", "patient_id")
        .agg(F.min("week_start").alias("week_start"))
    )
    weekly_counts = (
        union_batches(dated_links, first_diagnoses.withColumn("new", lit(True)))
        .groupBy("disease_id", "week_start")
        .agg(
            count_if(isnull("new")).alias("diagnoses"),
            count("new").alias("new_patients"),
        )
    )
    week_window = Window.partitionBy("disease_id").orderBy("week_start")
    is_consecutive = lag("week_start").over(week_window) == date_sub("week_start", 7)
    previous_week = when(is_consecutive, lag("diagnoses").over(week_window)).otherwise(
        0
    )
    running_total = F.sum("diagnoses").over(week_window)
    return weekly_counts.withColumns(
        {"previous_week": previous_week, "running_total": running_total}
    )


def disease_patient_samples(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of each disease's distinct patients.

    Patients with the lowest hashes are selected, so the sample is independent of row order and file
    layout. Each task shuffles only its local top `size` rows per disease.
    """
    pairs = get_patient_disease_pairs(
        read_catalogued_links(spark, data_dir), read_patients(spark, data_dir)
    )
    sample_hash = xxhash64(lit(seed), "disease_id", "patient_id")
    disease_window = Window.partitionBy("disease_id")
    sampled = (
        pairs.withColumn(
            "draw", row_number().over(disease_window.orderBy(sample_hash, "patient_id"))
        )
        .filter(col("draw") <= size)
        .withColumn(
            "row_index", row_number().over(disease_window.orderBy("patient_id")) - 1
        )
    )
    population_sizes = pairs.groupBy("disease_id").agg(count("*").alias("population"))
    return sampled.join(population_sizes, "disease_id").select(
        "disease_id", "row_index", "patient_id", "population"
    )


def link_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys, unreferenced dimension rows and duplicate links."""
    links = read_links(spark, data_dir)
    has_both_keys = col("patient_id").isNotNull() & col("disease_id").isNotNull()
    duplicate_check = _aggregate_checks(
        links.groupBy("patient_id", "disease_id").agg(count("*").alias("links")),
        {"repeated_pair": (col("links"), when(has_both_keys, col("links") - 1))},
    )
    return union_batches(
        _audit_foreign_key(links, read_patients(spark, data_dir), "patient"),
        _audit_foreign_key(links, read_diseases(spark, data_dir), "disease"),
        duplicate_check,
    )


def _audit_foreign_key(links: DataFrame, dimension: DataFrame, side: str) -> DataFrame:
    """Check one foreign key for nulls, orphaned links and unreferenced dimension rows."""
    foreign_key = col(f"{side}_id")
    dimension_key = col("known_id")
    link_count = col("links")
    joined = (
        links.groupBy(foreign_key)
        .agg(count("*").alias("links"))
        .join(
            dimension.select(foreign_key.alias("known_id")),
            foreign_key == dimension_key,
            "full",
        )
    )
    is_orphaned = foreign_key.isNotNull() & dimension_key.isNull()
    return _aggregate_checks(
        joined,
        {
            f"null_{side}_id": (link_count, when(foreign_key.isNull(), link_count)),
            f"unknown_{side}_id": (link_count, when(is_orphaned, link_count)),
            f"unlinked_{side}": (
                when(dimension_key.isNotNull(), 1),
                when(link_count.isNull(), 1),
            ),
        },
    )


def _aggregate_checks(
    rows: DataFrame, checks: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Return one row per check, summing its `checked` and `violations` expressions over `rows`."""
    check_results = [
        struct(
            lit(name).alias("check_name"),
            coalesce(F.sum(checked), lit(0)).alias("checked"),
            coalesce(F.sum(violations), lit(0)).alias("violations"),
        )
        for name, (checked, violations) in checks.items()
    ]
    return rows.agg(array(*check_results).alias("findings")).select(inline("findings"))
