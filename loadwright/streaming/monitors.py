"""Streaming jobs that monitor training runs and service health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lit,
    size,
    when,
)

from loadwright.functions.columns import hour_start
from loadwright.operators.aggregations import exceeds_threshold
from loadwright.operators.constraints import TableSpec
from loadwright.operators.projections import union_batches
from loadwright.plans.feeds.screening import FEEDS
from loadwright.plans.training.verdicts import ACCURACY_THRESHOLD
from loadwright.session import clone_session
from loadwright.sinks.loads import add_counts
from loadwright.sinks.tables import Table
from loadwright.sources.datasets import read_stream
from loadwright.storage import materialize, resolve_output_path
from loadwright.streaming.runner import LARGE_STATE_CONFIG, run_micro_batches

MODELS_PER_RUN = 3

RUN_VERDICTS = TableSpec(
    {
        "run_id": "bigint",
        "verdict": "string",
        "models_reported": "int",
        "first_pass_at": "timestamp_ntz",
    },
    key=("run_id",),
)

SEEN_RESPONSES = TableSpec(
    {"feed": "string", "response_id": "bigint", "fetched_at": "timestamp_ntz"},
    key=("feed", "response_id"),
)

HOURLY_HEALTH = TableSpec(
    {"feed": "string", "hour_start": "timestamp_ntz"}
    | dict.fromkeys(["responses", "timeouts", "http_errors", "late"], "bigint"),
    key=("feed", "hour_start"),
)


def model_verdict_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    gate: float = ACCURACY_THRESHOLD,
) -> DataFrame:
    """Evaluate each training run against the accuracy threshold `gate` as its metrics arrive.

    A run is pending until one model passes or all models have reported. Its state is a set of
    model names and one timestamp, regardless of how many reports it receives.
    """
    output_path = resolve_output_path(spark, out_dir)
    table = Table(spark, f"{output_path}/run_verdicts", RUN_VERDICTS)
    verdict = (
        when(col("first_pass_at").isNotNull(), "accurate")
        .when(col("models_reported") >= MODELS_PER_RUN, "inaccurate")
        .otherwise("pending")
    )
    passed_at = when(exceeds_threshold(col("accuracy"), gate), col("reported_at"))
    runs_df = (
        read_stream(
            clone_session(spark, LARGE_STATE_CONFIG),
            data_dir,
            "model_metrics",
            files_per_batch,
        )
        .groupBy("run_id")
        .agg(
            size(collect_set("model")).alias("models_reported"),
            F.min(passed_at).alias("first_pass_at"),
        )
        .withColumn("verdict", verdict)
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, check_key=False)

    run_micro_batches(runs_df, f"{output_path}/progress/run_verdicts", upsert_batch)
    return table.read()


def api_health_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count each service's responses, timeouts, errors and late arrivals per hour.

    Duplicates are dropped however late they arrive, so response keys are retained indefinitely.
    They are kept in a table rather than in streaming state: a duplicate has the same `fetched_at`
    as its original, so a batch is only compared with stored responses in its own time range.
    """
    output_path = resolve_output_path(spark, out_dir)
    seen_table = Table(spark, f"{output_path}/seen_responses", SEEN_RESPONSES)
    hourly_table = Table(spark, f"{output_path}/hourly_health", HOURLY_HEALTH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df.distinct())
        if seen_table.exists():
            time_range = new_df.selectExpr(
                "string(min(fetched_at))", "string(max(fetched_at))"
            ).first()
            start, end = (lit(bound).cast("timestamp_ntz") for bound in time_range)
            seen_df = seen_table.read_for(new_df).filter(
                col("fetched_at").between(start, end)
            )
            new_df = materialize(
                new_df.join(seen_df, list(SEEN_RESPONSES.key), "left_anti")
            )
        # Add the counts before marking responses as seen, so that a replayed batch either finds
        # the same new responses or is already fully applied.
        add_counts(_aggregate_hourly_health(new_df), hourly_table, f"batch-{batch_id}")
        seen_table.append(new_df, check_key=False)

    feed_streams = [
        read_stream(spark, data_dir, name, files_per_batch).withColumn(
            "feed", lit(feed)
        )
        for feed, name in FEEDS.items()
    ]
    columns = ["feed", "response_id", "fetched_at", "landed_at", "status"]
    run_micro_batches(
        union_batches(*feed_streams).select(*columns),
        f"{output_path}/progress/hourly_health",
        process_batch,
    )
    return hourly_table.read()


def _aggregate_hourly_health(responses_df: DataFrame) -> DataFrame:
    delay = col("landed_at") - col("fetched_at")
    return responses_df.groupBy(
        "feed", hour_start(col("fetched_at")).alias("hour_start")
    ).agg(
        count("*").alias("responses"),
        count_if(isnull("status")).alias("timeouts"),
        count_if(~col("status").between(200, 299)).alias("http_errors"),
        count_if(delay > expr("interval 1 hour")).alias("late"),
    )
