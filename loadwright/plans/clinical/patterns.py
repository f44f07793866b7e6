"""Co-occurrence, frequent itemsets, clustering and recommendations over patients' diseases."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size

from loadwright.operators.clustering import mean_profiles, cluster_sets
from loadwright.operators.cooccurrence import cooccurrence_counts
from loadwright.operators.itemsets import frequent_itemsets
from loadwright.operators.suggestions import recommend_items
from loadwright.plans.clinical.links import (
    read_catalogued_links,
    collect_disease_sets,
    read_patients,
)
from loadwright.session import repartition_small_scan
from loadwright.sinks.folders import publish
from loadwright.storage import materialize, resolve_output_path


def disease_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient count and lift for each pair of co-occurring diseases."""
    disease_sets = materialize(
        _read_disease_sets(spark, data_dir).select("disease_ids")
    )
    pair_counts = materialize(cooccurrence_counts(disease_sets, "disease_ids")).toDF(
        "disease_a", "disease_b", "patients"
    )
    marginal_counts = pair_counts.filter("disease_a = disease_b").drop("disease_b")
    marginal_product = col("with_a").cast("double") * col("with_b")
    lift = col("patients") * float(disease_sets.count()) / marginal_product
    return (
        pair_counts.filter("disease_a < disease_b")
        .join(marginal_counts.toDF("disease_a", "with_a"), "disease_a")
        .join(marginal_counts.toDF("disease_b", "with_b"), "disease_b")
        .select("disease_a", "disease_b", "patients", lift.alias("lift"))
    )


def frequent_disease_sets(
    spark: SparkSession, data_dir: str, min_patients: int = 5, one_in: int = 200
) -> DataFrame:
    """Mine disease itemsets with at least `min_patients` patients and support >= `1 / one_in`."""
    disease_sets = materialize(
        _read_disease_sets(spark, data_dir).select("disease_ids")
    )
    min_support_count = max(min_patients, math.ceil(disease_sets.count() / one_in))
    return frequent_itemsets(disease_sets, "disease_ids", min_support_count).select(
        array_join(col("items").cast("array<string>"), ",").alias("disease_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("patients"),
    )


def patient_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 8
) -> DataFrame:
    """Cluster patients by disease set, and write the assignments and mean segment profiles."""
    output_root = resolve_output_path(spark, out_dir)
    disease_sets = materialize(_read_disease_sets(spark, data_dir))
    assignments = cluster_sets(disease_sets, "patient_id", "disease_ids", segments)
    assignments = publish(assignments, f"{output_root}/patient_segments")
    profiles = mean_profiles(assignments, "disease_ids").withColumnRenamed(
        "item", "disease_id"
    )
    publish(profiles, f"{output_root}/segment_profiles")
    return assignments.select(
        "patient_id", size("disease_ids").alias("diseases"), "segment"
    )


def next_diagnosis_suggestions(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 3, 1), count: int = 5
) -> DataFrame:
    """Suggest each patient's most likely new diseases, based on diagnoses before `cutoff`."""
    is_before_cutoff = col("diagnosed_at") < lit(cutoff).cast("timestamp_ntz")
    links = read_catalogued_links(spark, data_dir).filter(is_before_cutoff)
    history = collect_disease_sets(links, read_patients(spark, data_dir))
    recommendations = recommend_items(
        repartition_small_scan(materialize(history)), "patient_id", "disease_ids", count
    )
    return recommendations.withColumnRenamed("item", "disease_id")


def _read_disease_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return collect_disease_sets(
        read_catalogued_links(spark, data_dir), read_patients(spark, data_dir)
    )
