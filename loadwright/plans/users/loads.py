"""User load jobs: append, upsert, daily backfill, change history and replay with key checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnull, lit, size, struct, when

from loadwright.operators.admission import admit_in_order
from loadwright.operators.history import build_change_history
from loadwright.operators.numbering import with_running_total
from loadwright.plans.users.records import (
    FETCH_ORDER_COLUMNS,
    PLAIN_USERS,
    SLOTS,
    USER_COLUMNS,
    USERS,
    aggregate_runs,
    write_incomplete_runs,
    sync_response_table,
    get_pending_runs,
    open_user_table,
    quarantine_duplicates,
    read_screened,
    extract_users_from_complete_runs,
    extract_valid_users,
)
from loadwright.session import run_concurrently
from loadwright.sinks.daily import DailyTable, daily_backfill
from loadwright.sinks.delimited import delimited_export
from loadwright.sinks.folders import publish, quarantine_responses
from loadwright.sinks.inbox import unapplied
from loadwright.sinks.loads import (
    bulk_load_csv,
    deduplicate_new_keys,
    keyed_append,
    merge_by_order,
)
from loadwright.sinks.tables import Table
from loadwright.sources.datasets import read_table
from loadwright.storage import materialize, resolve_output_path

USERS_BY_DAY_SCHEMA = f"response_id bigint, day date, {PLAIN_USERS.schema}"


def user_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_conflict: str = "skip",
) -> DataFrame:
    """Append fetched users directly to the user table and return the rows added from responses.

    With "skip", each new email is inserted once, from its earliest response. With "error", any
    duplicate email rejects the whole batch.
    """
    output_path = resolve_output_path(spark, out_dir)
    table, validated_responses, label = _begin_load(
        spark, data_dir, output_path, "append"
    )
    # A redelivered response is not a conflict. "skip" mode already deduplicates it.
    users = (
        extract_valid_users(validated_responses)
        if on_conflict == "skip"
        else extract_valid_users(validated_responses).distinct()
    )
    quarantine_responses(validated_responses, output_path, "user_responses")
    keyed_append(users, table, on_conflict, FETCH_ORDER_COLUMNS, label)
    return table.read().filter("response_id is not null").select(*USER_COLUMNS)


def user_ingest_staged(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the earliest record for each new email via a staging file and return the full table."""
    output_path = resolve_output_path(spark, out_dir)
    staging_path = f"{output_path}/staging/users"
    table, validated_responses, label = _begin_load(
        spark, data_dir, output_path, "append"
    )

    def stage_new_users() -> None:
        users = extract_valid_users(validated_responses)
        new_users = USERS.conform(
            deduplicate_new_keys(users, table, FETCH_ORDER_COLUMNS)
        )
        quarantine_duplicates(
            users, delimited_export(new_users, staging_path, sep=","), output_path
        )

    run_concurrently(
        spark,
        stage_new_users,
        lambda: quarantine_responses(
            validated_responses, output_path, "user_responses"
        ),
    )
    bulk_load_csv(
        staging_path, table, list(USERS.columns), sep=",", multiline=True, label=label
    )
    return table.read().select(*USER_COLUMNS)


def user_ingest_fanout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append users from runs where all five requests returned a user, and return the added rows."""
    output_path = resolve_output_path(spark, out_dir)
    table, inbox = _open_tables(spark, data_dir, output_path)
    new_responses, label = unapplied(inbox, table, "runs")
    runs = get_pending_runs(inbox.read(), new_responses, output_path)
    write_incomplete_runs(runs, output_path)
    keyed_append(
        extract_users_from_complete_runs(runs),
        table,
        "skip",
        FETCH_ORDER_COLUMNS,
        label,
    )
    return (
        table.read()
        .filter("run_id is not null")
        .select("run_id", "slot", *USER_COLUMNS)
    )


def user_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched users, keeping the latest record for each email.

    `action` reports how each row of the merged table compares with the initial stored users.
    """
    output_path = resolve_output_path(spark, out_dir)
    table, validated_responses, label = _begin_load(
        spark, data_dir, output_path, "merge"
    )
    quarantine_responses(validated_responses, output_path, "user_responses")
    merge_by_order(
        extract_valid_users(validated_responses),
        table,
        FETCH_ORDER_COLUMNS,
        "last",
        label,
    )
    user_struct = struct(*USER_COLUMNS)
    initial_users = read_table(spark, data_dir, "stored_users").select(
        "email", user_struct.alias("before")
    )
    action = (
        when(isnull("before"), "inserted")
        .when(col("before") != user_struct, "updated")
        .otherwise("unchanged")
    )
    return (
        table.read()
        .join(initial_users, "email", "left")
        .select(*USER_COLUMNS, action.alias("action"))
    )


def user_daily_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = date(2020, 1, 1),
    as_of: date | None = None,
    catchup: bool = True,
    landed_before: date | None = None,
) -> DataFrame:
    """Backfill missing daily user partitions from `start` (inclusive) to `as_of` (exclusive).

    `as_of` defaults to the latest fetch date. `landed_before` reproduces a past run by excluding
    responses that had not arrived by that date.
    """
    target = DailyTable(
        spark,
        f"{resolve_output_path(spark, out_dir)}/users_by_day",
        USERS_BY_DAY_SCHEMA,
    )
    responses = read_table(spark, data_dir, "user_responses")
    as_of = as_of or responses.agg(F.max("fetched_at").cast("date")).first()[0]
    users = extract_valid_users(read_screened(spark, data_dir))
    if landed_before:
        users = users.filter(
            col("landed_at") < lit(landed_before).cast("timestamp_ntz")
        )
    if as_of:
        users = users.select(*FETCH_ORDER_COLUMNS, *USER_COLUMNS)
        daily_backfill(
            users, "fetched_at", target, start, as_of, catchup, key="response_id"
        )
    return target.read()


def user_daily_catchup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = date(2020, 1, 1),
    last_run: date = date(2020, 2, 1),
) -> DataFrame:
    """Run the daily load as of `last_run`, then backfill all days missed since.

    Late-arriving responses for partitions written by the first run are not loaded.
    """
    output_path = resolve_output_path(spark, out_dir)
    user_daily_load(
        spark, data_dir, output_path, start, as_of=last_run, landed_before=last_run
    )
    return user_daily_load(spark, data_dir, output_path, start)


def user_change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each fetched user with its validity period (SCD Type 2)."""
    tracked_columns = [name for name in USER_COLUMNS if name != "email"]
    users = (
        extract_valid_users(read_screened(spark, data_dir))
        .select(*FETCH_ORDER_COLUMNS, *USER_COLUMNS)
        .distinct()
    )
    history = build_change_history(
        users, "email", tracked_columns, "fetched_at", tie_break=["response_id"]
    )
    return publish(history, f"{resolve_output_path(spark, out_dir)}/user_history")


def user_runs_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay runs in order into a new table. Any duplicate email rejects the whole run."""
    stored_users = read_table(spark, data_dir, "stored_users")
    runs = materialize(aggregate_runs(read_screened(spark, data_dir)))
    committed_runs = _select_conflict_free_runs(runs, stored_users)
    outcome = (
        when(size("missing_slots") > 0, "incomplete")
        .when(isnull("added"), "conflict")
        .otherwise("committed")
    )
    run_outcomes = runs.join(
        committed_runs.withColumn("added", lit(len(SLOTS))), "run_id", "left"
    ).select("run_id", "started_at", "added", outcome.alias("outcome"))
    added_users = runs.join(committed_runs, "run_id", "left_semi").select(
        inline("users")
    )
    table = Table(spark, f"{resolve_output_path(spark, out_dir)}/replayed_users", USERS)
    _, stored_count, running_totals = run_concurrently(
        spark,
        lambda: table.replace(
            added_users.unionByName(stored_users, allowMissingColumns=True)
        ),
        stored_users.count,
        lambda: with_running_total(
            run_outcomes, ["started_at", "run_id"], col("added"), "so_far"
        ),
    )
    users_after = col("so_far") + stored_count
    return running_totals.select("run_id", "outcome", users_after.alias("users_after"))


def _select_conflict_free_runs(runs: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Return IDs of runs with five distinct emails, none stored or committed by an earlier run."""
    complete_runs = runs.filter(size("missing_slots") == 0)
    existing_emails = stored_users.select("email")
    accepted_runs = admit_in_order(
        complete_runs, "run_id", "users.email", ["started_at"], existing_emails
    )
    return accepted_runs.select("run_id").distinct()


def _open_tables(spark: SparkSession, data_dir: str, out_dir: str) -> list[Table]:
    """Open the user table and sync the validated response table concurrently, returning both."""
    return run_concurrently(
        spark,
        lambda: open_user_table(spark, data_dir, out_dir),
        lambda: sync_response_table(spark, data_dir, out_dir),
    )


def _begin_load(
    spark: SparkSession, data_dir: str, out_dir: str, purpose: str
) -> tuple[Table, DataFrame, str]:
    """Return the user table, the validated responses not yet applied to it, and the load label.

    The load marks the responses as processed, so any other work on them must finish first.
    """
    table, inbox = _open_tables(spark, data_dir, out_dir)
    return table, *unapplied(inbox, table, purpose)
