"""Grouped aggregations. Partial aggregation before the shuffle avoids skew from hot keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnan,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)

from loadwright.functions.columns import named
from loadwright.functions.json_values import LOSSLESS_JSON_OPTIONS


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _deduplicate_by_key(rows, key, order_by, min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _deduplicate_by_key(rows, key, order_by, max_by)


def count_by_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Count facts per dimension row. Facts with a null or unmatched key form one null row.

    Facts are pre-aggregated, so the join processes one row per key instead of one per fact.
    """
    counts = facts.groupBy(key).agg(count("*").alias(count_column))
    return total_by_dimension(
        counts, dimension, key, F.sum(count_column).alias(count_column)
    )


def total_by_dimension(
    subtotals: DataFrame, dimension: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate per-key subtotals by the dimension's columns. Unmatched keys form one null row."""
    joined = subtotals.withColumnRenamed(key, "_key").join(
        dimension, col("_key") == col(key), "left"
    )
    return joined.groupBy(*dimension.columns).agg(*aggregates)


def conditional_counts(
    rows: DataFrame, column: str, values: Mapping[str, object]
) -> DataFrame:
    """Return one row with a count per name in `values`, of rows where `column` equals its value."""
    return rows.agg(
        *[
            count_if(named(column) == lit(value)).alias(name)
            for name, value in values.items()
        ]
    )


def ordered_list(value: Column, order_by: Sequence[str | Column]) -> Column:
    """Aggregate a group's values into an array sorted by `order_by`.

    The array is a single value, so groups must be bounded, e.g. a page, a sample or a final report.
    """
    entry = struct(struct(*order_by), value.alias("value"))
    return sort_array(collect_list(entry))["value"]


def json_agg(
    rows: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each group's rows into a `json` array of objects.

    Groups must be bounded in size. Without `group_by`, empty input produces a single null row.
    """
    record = struct(*[named(name) for name in rows.columns if name not in group_by])
    json_array = to_json(
        ordered_list(record, [named(name) for name in order_by]), LOSSLESS_JSON_OPTIONS
    )
    return rows.groupBy(*group_by).agg(when(count("*") > 0, json_array).alias("json"))


def exceeds_threshold(score: Column, threshold: float) -> Column:
    """Return whether a score is strictly above the threshold. False for null and NaN."""
    return coalesce((score > threshold) & ~isnan(score), lit(False))


def evaluate_threshold(
    scores: DataFrame, group_by: Sequence[str], metric: str, threshold: float = 0.5
) -> DataFrame:
    """Return a `verdict` per group: accurate if any score exceeds `threshold`, else inaccurate."""
    any_passed = bool_or(exceeds_threshold(named(metric), threshold))
    verdict = when(any_passed, "accurate").otherwise("inaccurate")
    return scores.groupBy(*group_by).agg(verdict.alias("verdict"))


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_struct = struct(*[named(name) for name in rows.columns if name not in key])
    sort_key = struct(*[named(name) for name in order_by])
    key_columns = [named(name) for name in key]
    deduplicated = rows.groupBy(*key_columns).agg(
        agg_func(value_struct, sort_key).alias("_row")
    )
    return deduplicated.select(*key_columns, "_row.*").select(
        *[named(name) for name in rows.columns]
    )
