"""Jobs that evaluate training runs by their reported model accuracy."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    desc_nulls_last,
    explode,
    isnan,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    when,
)

from loadwright.operators.aggregations import exceeds_threshold, evaluate_threshold
from loadwright.sources.datasets import read_table

# A score must be strictly greater than this threshold to pass.
ACCURACY_THRESHOLD = 0.5

PERCENTILES = (5, 25, 50, 75, 95)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000


def model_run_verdicts(
    spark: SparkSession, data_dir: str, gate: float = ACCURACY_THRESHOLD
) -> DataFrame:
    """Classify each run as accurate if any of its scores is strictly above the `gate` threshold."""
    scores = read_table(spark, data_dir, "model_metrics")
    return evaluate_threshold(scores, ["run_id"], "accuracy", gate)


def best_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best model and margin over the runner-up. Break ties by name, ascending."""
    rank_window = Window.partitionBy("run_id").orderBy(
        desc_nulls_last("score"), "model"
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(
            when((col("rank") == rank) & col("score").isNotNull(), col(column))
        )

    return (
        read_table(spark, data_dir, "model_metrics")
        .groupBy("run_id", "model")
        .agg(F.max(when(_is_valid_score(), col("accuracy"))).alias("score"))
        .withColumn("rank", row_number().over(rank_window))
        .groupBy("run_id")
        .agg(
            count("score").cast("int").alias("models_scored"),
            get_value_at_rank(1, "model").alias("best_model"),
            get_value_at_rank(1, "score").alias("best_accuracy"),
            (get_value_at_rank(1, "score") - get_value_at_rank(2, "score")).alias(
                "margin"
            ),
        )
    )


def model_daily_summary(
    spark: SparkSession, data_dir: str, gate: float = ACCURACY_THRESHOLD
) -> DataFrame:
    """Count total and passing runs by start date, and compute the rolling seven-day pass rate.

    Daily counts are exploded across that day and the next six to avoid an unpartitioned window.
    """
    runs = (
        read_table(spark, data_dir, "model_metrics")
        .groupBy("run_id")
        .agg(
            F.min("reported_at").cast("date").alias("begun"),
            bool_or(exceeds_threshold(col("accuracy"), gate)).alias("accurate"),
        )
    )
    daily_counts = runs.groupBy("begun").agg(
        count("*").alias("all"), count_if("accurate").alias("good")
    )
    is_start_date = col("day") == col("begun")
    return (
        daily_counts.withColumn(
            "day", explode(array(*[date_add("begun", n) for n in range(7)]))
        )
        .groupBy("day")
        .agg(
            F.sum(when(is_start_date, col("all"))).alias("runs"),
            F.sum(when(is_start_date, col("good"))).alias("accurate_runs"),
            (F.sum("good") / F.sum("all")).alias("week_share"),
        )
        .filter("runs is not null")
    )


def accuracy_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate accuracy quantiles per model using sketches that merge across tasks."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx("accuracy", probabilities, QUANTILE_ACCURACY)
    quantile_map = map_from_arrays(lit(list(PERCENTILES)), quantiles)
    return (
        read_table(spark, data_dir, "model_metrics")
        .filter(_is_valid_score())
        .groupBy("model")
        .agg(count("*").alias("scores"), quantile_map.alias("quantiles"))
        .select("*", explode("quantiles").alias("percent", "accuracy"))
        .select("model", "percent", "scores", "accuracy")
    )


def _is_valid_score() -> Column:
    return col("accuracy").isNotNull() & ~isnan("accuracy")
