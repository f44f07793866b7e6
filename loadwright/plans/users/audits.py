"""Audits of fetched user records, keys and identities that do not load the user table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from loadwright.functions.json_values import (
    as_boolean,
    as_integer,
    as_text_or_digits,
    list_reader,
    quote_long_integers,
)
from loadwright.functions.typed_json import build_record_type
from loadwright.operators.components import connected_components
from loadwright.operators.constraints import flag_existing_keys
from loadwright.operators.envelopes import explode_results, validate_envelope
from loadwright.operators.joins import join_dimension
from loadwright.operators.key_summary import probe_bloom_filter, build_bloom_filter
from loadwright.operators.projections import union_batches
from loadwright.operators.records import read_fields
from loadwright.plans.users.records import (
    USER_COLUMNS,
    read_screened,
    extract_valid_users,
)
from loadwright.sinks.folders import publish
from loadwright.sources.datasets import read_for_parsing, read_table
from loadwright.storage import materialize, resolve_output_path

# Every record field the service has ever sent, except the password.
RECORD_FIELDS = {
    "first_name": ("name.first", as_text_or_digits),
    "last_name": ("name.last", as_text_or_digits),
    "city": ("location.city", as_text_or_digits),
    "country": ("location.country", as_text_or_digits),
    "postcode": ("location.postcode", as_text_or_digits),
    "username": ("login.username", as_text_or_digits),
    "email": ("email", as_text_or_digits),
    "age": ("age", lambda value: as_integer(value).try_cast("int")),
    "news": ("consent.news", as_boolean),
    "channels": ("consent.channels", list_reader(as_text_or_digits)),
}


def user_records_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all records in valid responses. Values that do not match their type become null."""
    variant_record_type = build_record_type(
        [path for path, _ in RECORD_FIELDS.values()], "variant"
    )
    responses = read_for_parsing(spark, data_dir, "user_responses")
    quoted_responses = responses.withColumn("body", quote_long_integers(col("body")))
    envelopes = validate_envelope(quoted_responses, variant_record_type)
    records = explode_results(envelopes.select("response_id", "results"))
    return read_fields(records, RECORD_FIELDS).distinct()


def user_batches_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union users from all request slots with stored users by column name, keeping duplicates."""
    fetched_users = extract_valid_users(read_screened(spark, data_dir)).select(
        "response_id", "slot", *USER_COLUMNS
    )
    return union_batches(
        fetched_users.distinct(), read_table(spark, data_dir, "stored_users")
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List emails that would violate the primary key, within the batch or against stored users."""
    email_counts = (
        extract_valid_users(read_screened(spark, data_dir))
        .select("response_id", *USER_COLUMNS)
        .distinct()
        .groupBy(*USER_COLUMNS)
        .agg(count("*").alias("responses"), F.min("response_id").alias("response_id"))
        .groupBy("email")
        .agg(
            F.sum("responses").alias("incoming"),
            count("*").alias("variants"),
            F.min("response_id").alias("lowest_response_id"),
        )
    )
    return (
        flag_existing_keys(
            email_counts, ["email"], read_table(spark, data_dir, "stored_users")
        )
        .filter("incoming > 1 or already_stored")
        .select("email", "incoming", "variants", "already_stored", "lowest_response_id")
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's landed rows by the outcome they would have in a user table load.

    A new email is added on the first day it appears, regardless of which response is selected.
    Rows are therefore pre-aggregated by email and day, reducing even a hot key to one row per day.
    """
    email = col("email")
    response_count = col("responses")
    daily_counts = (
        read_screened(spark, data_dir)
        .groupBy(
            "response_id",
            col("fetched_at").cast("date").alias("day"),
            when(isnull("reason"), email).alias("email"),
        )
        .count()
        .groupBy("email", "day")
        .agg(F.sum("count").alias("landed"), count("*").alias("responses"))
    )
    is_stored = col("already_stored")
    is_new = email.isNotNull() & ~is_stored
    is_first_day = col("day") == F.min("day").over(Window.partitionBy("email"))
    return (
        flag_existing_keys(
            daily_counts, ["email"], read_table(spark, data_dir, "stored_users")
        )
        .withColumn("added", (is_new & is_first_day).cast("int"))
        .groupBy("day")
        .agg(
            F.sum("landed").alias("landed"),
            F.sum(col("landed") - response_count).alias("redelivered"),
            F.sum(when(email.isNull(), response_count).otherwise(0)).alias("rejected"),
            F.sum(when(is_stored, response_count).otherwise(0)).alias("already_stored"),
            F.sum(when(is_new, response_count - col("added")).otherwise(0)).alias(
                "repeated"
            ),
            F.sum("added").alias("added"),
        )
    )


def stored_email_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check incoming emails against a persisted Bloom filter, so only hits need a key lookup."""
    bloom_filter = publish(
        build_bloom_filter(read_table(spark, data_dir, "stored_users"), "email"),
        f"{resolve_output_path(spark, out_dir)}/stored_email_summary",
    )
    email_counts = (
        extract_valid_users(read_screened(spark, data_dir))
        .groupBy("email")
        .agg(count_distinct("response_id").alias("responses"))
    )
    return probe_bloom_filter(email_counts, bloom_filter, "email", "maybe_stored")


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster emails that are transitively connected by shared usernames.

    Each email is linked only to the minimum email with the same username. This yields the same
    connected components as linking every pair, with just one edge per account.
    """
    fetched_users = extract_valid_users(read_screened(spark, data_dir))
    all_users = union_batches(
        fetched_users, read_table(spark, data_dir, "stored_users")
    )
    accounts = materialize(all_users.select("email", "username").distinct())
    shared_usernames = materialize(
        accounts.groupBy("username")
        .agg(F.min("email").alias("lowest"), count("*").alias("emails"))
        .filter("emails > 1")
        .drop("emails")
    )
    edges = (
        join_dimension(accounts, shared_usernames, "username", "inner")
        .select("email", "lowest")
        .toDF("a", "b")
    )
    members = connected_components(edges).withColumnRenamed("node", "email")
    clusters = members.groupBy("component").agg(
        F.min("email").alias("cluster_email"), count("*").alias("cluster_size")
    )
    return (
        accounts.select("email")
        .distinct()
        .join(join_dimension(members, clusters, "component", "inner"), "email", "left")
        .select(
            "email",
            coalesce("cluster_email", "email").alias("cluster_email"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
