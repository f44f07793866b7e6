"""Jobs that load diagnosis links into denormalized, keyed, daily and aggregate tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_xor,
    col,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    trunc,
    when,
    xxhash64,
)

from loadwright.operators.constraints import TableSpec
from loadwright.operators.joins import bridge_left_join, join_dimension
from loadwright.operators.numbering import with_serial_id
from loadwright.operators.projections import union_batches
from loadwright.plans.clinical.links import (
    read_catalogued_links,
    read_diseases,
    read_links,
    read_patients,
    read_links_with_row_index,
)
from loadwright.sinks.daily import DailyTable, filter_by_days
from loadwright.sinks.folders import publish
from loadwright.sinks.tables import Table
from loadwright.sources.arrivals import (
    FILE_VERSION,
    file_version,
    read_unseen,
    table_files,
)
from loadwright.sources.datasets import SCHEMAS
from loadwright.storage import materialize, resolve_output_path

RECORDED_BY_DAY_SCHEMA = (
    "day date, patient_id bigint, disease_id bigint, disease_name string, "
    "diagnosed_at timestamp_ntz, recorded_at timestamp_ntz"
)
DIAGNOSED_BY_DAY_SCHEMA = f"day date, delivery string, {SCHEMAS['patient_disease']}"

# A null `disease_id` forms its own group, so the table has no primary key.
DISEASE_TOTALS = TableSpec(
    {"delivery": "date", "disease_id": "bigint", "added": "bigint", "total": "bigint"}
)

FILE_COUNTS = TableSpec(
    {
        FILE_VERSION: "bigint",
        "delivery": "date",
        "disease_id": "bigint",
        "added": "bigint",
    }
)

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def diagnosis_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the links denormalized with disease and patient columns, retaining orphaned links."""
    diseases = read_diseases(spark, data_dir).withColumn("disease_known", lit(True))
    patients = read_patients(
        spark, data_dir, "sex", "address.country", lit(True).alias("patient_known")
    )
    links = read_links_with_row_index(spark, data_dir).drop("recorded_at")
    joined = bridge_left_join(
        links, [(patients, "patient_id"), (diseases, "disease_id")]
    )
    detail_cols = ["disease_name", "sex", "country", "disease_known", "patient_known"]
    denormalized = joined.select(
        "patient_id", "disease_id", "diagnosed_at", *detail_cols
    )
    return publish(
        denormalized.fillna(False),
        f"{resolve_output_path(spark, out_dir)}/diagnosis_details",
    )


def diagnosis_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a contiguous surrogate key `id` to the links, in `recorded_at` order with nulls last."""
    links = read_links_with_row_index(spark, data_dir)
    sort_cols = ["recorded_at", "patient_id", "disease_id", "diagnosed_at", "row_index"]
    return with_serial_id(links, [asc_nulls_last(name) for name in sort_cols]).drop(
        "row_index"
    )


def diagnosis_latest_day_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load the diagnoses recorded on the day before `as_of`, without backfilling missed days.

    `as_of` defaults to the latest `recorded_at` date, whose data is still incomplete.
    """
    links = read_links(spark, data_dir)
    path = f"{resolve_output_path(spark, out_dir)}/diagnoses_by_day_recorded"
    target = DailyTable(spark, path, RECORDED_BY_DAY_SCHEMA)
    as_of = as_of or links.agg(F.max("recorded_at").cast("date")).first()[0]
    if as_of:
        pending_days = target.due_days(date.min, as_of, catchup=False)
        pending_links = filter_by_days(links, "recorded_at", pending_days)
        target.write_days(
            join_dimension(pending_links, read_diseases(spark, data_dir), "disease_id")
        )
    return target.read()


def merge_late_diagnoses(links: DataFrame, delivery: str, out_dir: str) -> DailyTable:
    """Merge a named batch into the daily table by diagnosis date, quarantining undated rows."""
    target = DailyTable(
        links.sparkSession, f"{out_dir}/diagnoses_by_day", DIAGNOSED_BY_DAY_SCHEMA
    )
    dated_links = links.filter("diagnosed_at is not null")
    target.merge_delivery(
        dated_links.withColumn("day", col("diagnosed_at").cast("date")), delivery
    )
    undated_links = links.filter("diagnosed_at is null")
    publish(
        undated_links, f"{out_dir}/quarantine/undated_diagnoses/delivery={delivery}"
    )
    return target


def diagnosis_late_day_rewrite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2020, 3, 1),
) -> DataFrame:
    """Load rows recorded before `cutoff`, merge late-arriving rows, and report changes per day."""
    output_root = resolve_output_path(spark, out_dir)
    links = read_links(spark, data_dir)
    is_late = col("recorded_at") >= lit(cutoff).cast("timestamp_ntz")
    initial_label = f"before-{cutoff}"
    late_label = f"since-{cutoff}"
    merge_late_diagnoses(
        links.filter(isnull("recorded_at") | ~is_late), initial_label, output_root
    )
    target = merge_late_diagnoses(links.filter(is_late), late_label, output_root)
    action = (
        when(col("second_rows") == 0, "kept")
        .when(col("first_rows") == 0, "created")
        .otherwise("rewritten")
    )
    return (
        target.read()
        .groupBy("day")
        .agg(
            count_if(col("delivery") == initial_label).alias("first_rows"),
            count_if(col("delivery") == late_label).alias("second_rows"),
            count("*").alias("stored_rows"),
        )
        .withColumn("action", action)
    )


def disease_counts_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each month's link counts into the stored totals, returning a snapshot per month.

    Only new files are scanned, and merges read only pre-aggregated counts. If a month's counts
    change, it and all later months are merged again, so the result always matches a full refresh.
    """
    output_root = resolve_output_path(spark, out_dir)
    table = Table(spark, f"{output_root}/disease_totals", DISEASE_TOTALS)
    monthly_counts = _compute_monthly_counts(spark, data_dir, output_root)
    checksums = (
        monthly_counts.groupBy("delivery")
        .agg(bit_xor(xxhash64(*monthly_counts.columns)))
        .collect()
    )
    snapshots, running_checksum = [], 0
    for delivery, checksum in sorted(checksums):
        running_checksum ^= checksum
        label = f"{delivery}-{running_checksum % 2**64:x}"
        # The last month must match the table's current load; earlier months can reuse any load.
        reusable_loads = (
            table.loads()[-1:]
            if len(snapshots) == len(checksums) - 1
            else table.loads()
        )
        if label not in [load.label for load in reusable_loads]:
            added = monthly_counts.filter(col("delivery") == delivery)
            table.replace(
                _merge_disease_totals(
                    table.read_loads(snapshots[-1:]), added, delivery
                ),
                label,
            )
        snapshots.append(table.labels()[label])
    return table.read_loads(snapshots)


def disease_patients_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients per disease, by month and overall, from stored HLL sketches.

    Overall estimates merge the monthly sketches without rescanning the links.
    """
    month = trunc(col("diagnosed_at").cast("date"), "month")
    sketches = publish(
        read_catalogued_links(spark, data_dir)
        .dropna(subset=["patient_id", "diagnosed_at"])
        .groupBy("disease_id", month.alias("month"))
        .agg(
            count("*").alias("diagnoses"),
            hll_sketch_agg("patient_id", HLL_LG_CONFIG_K).alias("sketch"),
        ),
        f"{resolve_output_path(spark, out_dir)}/patient_sketches",
    )
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("disease_id", "period")
        .agg(
            F.sum("diagnoses").alias("diagnoses"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients_estimate"),
        )
    )


def _compute_monthly_counts(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Count links per month and disease from stored per-file counts, ignoring stale files."""
    file_counts_table = Table(spark, f"{out_dir}/disease_counts_by_file", FILE_COUNTS)
    month = trunc(col("recorded_at").cast("date"), "month").alias("delivery")
    new_links = read_unseen(
        spark, data_dir, "patient_disease", file_counts_table.read()
    )
    new_counts = new_links.groupBy(file_version(), month, "disease_id").agg(
        count("*").alias("added")
    )
    file_counts_table.append(new_counts)
    return materialize(
        file_counts_table.read()
        .join(
            table_files(spark, data_dir, "patient_disease"), FILE_VERSION, "left_semi"
        )
        .filter("delivery is not null")
        .groupBy("delivery", "disease_id")
        .agg(F.sum("added").alias("added"))
    )


def _merge_disease_totals(
    previous_totals: DataFrame, added: DataFrame, delivery: date
) -> DataFrame:
    batches = previous_totals.withColumn("added", lit(0)), added.withColumn(
        "total", col("added")
    )
    return (
        union_batches(*batches)
        .groupBy("disease_id")
        .agg(F.sum("added").alias("added"), F.sum("total").alias("total"))
        .withColumn("delivery", lit(delivery))
    )
