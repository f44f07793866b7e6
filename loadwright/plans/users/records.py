"""Parsing and validation of user service responses, and the user table definition."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    inline,
    isnull,
    lit,
    max_by,
    nullif,
    size,
    struct,
    when,
)

from loadwright.functions.columns import first_matching_label
from loadwright.functions.typed_json import build_record_type
from loadwright.operators.constraints import TableSpec
from loadwright.operators.envelopes import first_result, validate_envelope
from loadwright.operators.joins import prefilter_by_batch_keys
from loadwright.sinks.folders import publish, quarantine
from loadwright.sinks.inbox import screen_arrivals
from loadwright.sinks.loads import ensure_table
from loadwright.sinks.tables import Table
from loadwright.sources.datasets import read_for_parsing, read_table
from loadwright.storage import exists, materialize

# Maps each user table column to its JSON path in the service's record.
USER_PATHS = {
    "first_name": "name.first",
    "last_name": "name.last",
    "country": "location.country",
    "username": "login.username",
    "password": "login.password",
    "email": "email",
}
USER_COLUMNS = tuple(USER_PATHS)

# Lineage columns identify a row's source response and are null for pre-existing users. They let a
# rerun distinguish its own writes from conflicts, and stop a late response overwriting a newer one.
LINEAGE_TYPES = {
    "response_id": "bigint",
    "run_id": "bigint",
    "slot": "int",
    "fetched_at": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
}

PLAIN_USERS = TableSpec(
    dict.fromkeys(USER_COLUMNS, "string"), key=("email",), required=USER_COLUMNS
)
USERS = TableSpec(
    PLAIN_USERS.columns | LINEAGE_TYPES, key=("email",), required=USER_COLUMNS
)

FETCH_ORDER_COLUMNS = ("fetched_at", "response_id")

# The request slots that make up one run.
SLOTS = [1, 2, 3, 4, 5]


def screen_responses(
    responses: DataFrame, refusing: dict[str, Column] | None = None
) -> DataFrame:
    """Add user columns from each response's first record, and a rejection `reason` if invalid.

    `refusing` maps additional rejection reasons to conditions on the user columns. The body is
    retained only for rejected responses, so they can be quarantined.
    """
    users = first_result(
        validate_envelope(responses, build_record_type(USER_PATHS.values(), "string"))
    )
    users = users.withColumns(
        {name: col(f"record.{path}") for name, path in USER_PATHS.items()}
    )
    rejection_rules = {f"no_{name}": isnull(name) for name in USER_COLUMNS} | (
        refusing or {}
    )
    reason = coalesce(
        nullif("outcome", lit("ok")), first_matching_label(rejection_rules)
    )
    validated_responses = users.withColumn("reason", reason).drop(
        "outcome", "wrong_types", "record"
    )
    return validated_responses.withColumn(
        "body", when(col("reason").isNotNull(), col("body"))
    )


def extract_valid_users(validated_responses: DataFrame) -> DataFrame:
    """Return the users from responses that passed validation, in the user table's schema.

    Redelivered responses are not deduplicated. Jobs that select one row per key are unaffected.
    """
    return validated_responses.filter("reason is null").select(*USERS.columns)


def read_screened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate all responses, including redeliveries."""
    return screen_responses(read_for_parsing(spark, data_dir, "user_responses"))


def sync_response_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    refusing: dict[str, Column] | None = None,
) -> Table:
    """Add new responses to the validated response table in `out_dir` and return the table."""
    path = "-".join([f"{out_dir}/screened/users", *(refusing or {})])
    validate = partial(screen_responses, refusing=refusing)
    return screen_arrivals(spark, data_dir, "user_responses", validate, path)


def open_user_table(spark: SparkSession, data_dir: str, out_dir: str) -> Table:
    """Open the user table in `out_dir`, seeding it with the stored users if it does not exist."""
    stored_users = read_table(spark, data_dir, "stored_users")
    return ensure_table(spark, f"{out_dir}/users", USERS, stored_users)


def quarantine_duplicates(
    incoming_users: DataFrame, loaded_users: DataFrame, out_dir: str
) -> None:
    """Quarantine incoming users that were skipped because of a duplicate email."""
    candidates = incoming_users.select("response_id", "fetched_at", "email")
    duplicates = candidates.join(
        loaded_users.select("response_id"), "response_id", "left_anti"
    )
    quarantine(duplicates, out_dir, "repeated_emails", ["response_id"])


def write_incomplete_runs(runs: DataFrame, out_dir: str) -> None:
    """Overwrite the list of incomplete runs, so that runs are removed once they complete."""
    incomplete_runs = runs.filter(size("missing_slots") > 0).select(
        "run_id", "missing_slots"
    )
    publish(incomplete_runs, f"{out_dir}/quarantine/incomplete_runs")


def extract_users_from_complete_runs(runs: DataFrame) -> DataFrame:
    """Return the users from runs with no missing slots."""
    return runs.filter(size("missing_slots") == 0).select(inline("users"))


def get_pending_runs(
    validated_responses: DataFrame, new_responses: DataFrame, out_dir: str
) -> DataFrame:
    """Aggregate runs with new responses or listed as incomplete, or all runs if no list exists."""
    spark = validated_responses.sparkSession
    incomplete_path = f"{out_dir}/quarantine/incomplete_runs"
    if exists(spark, f"{incomplete_path}/_SUCCESS"):
        pending_ids = new_responses.select("run_id").union(
            spark.read.parquet(incomplete_path).select("run_id")
        )
        validated_responses = prefilter_by_batch_keys(
            validated_responses, pending_ids, ["run_id"]
        ).join(pending_ids, "run_id", "left_semi")
    return materialize(aggregate_runs(validated_responses))


def aggregate_runs(validated_responses: DataFrame) -> DataFrame:
    """Return one row per run with `started_at`, the latest user per slot, and `missing_slots`."""
    is_valid_slot = col("slot").isin(SLOTS)
    fetch_order = when(is_valid_slot & isnull("reason"), struct(*FETCH_ORDER_COLUMNS))
    slots = validated_responses.groupBy("run_id", when(is_valid_slot, col("slot"))).agg(
        F.min("fetched_at").alias("started_at"),
        max_by(struct(*USERS.columns), fetch_order).alias("user"),
    )
    runs = slots.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        collect_list(slots["user"]).alias("users"),
    )
    return runs.withColumn("missing_slots", array_except(lit(SLOTS), "users.slot"))
