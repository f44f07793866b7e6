"""Discover the flattened columns of JSON records that have no declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode_outer,
    first,
    lit,
    schema_of_variant,
)

from loadwright.functions.json_values import json_type
from loadwright.operators.projections import union_batches
from loadwright.storage import materialize

LEVELS_PER_PASS = 3


def profile_leaf_fields(
    records: DataFrame, group_by: Sequence[str], date_col: str
) -> DataFrame:
    """Count the leaf fields of the VARIANT objects in `record` by dotted `path` and `json_type`.

    Nested objects are flattened to any depth; arrays are treated as leaves. Records with the same
    schema have the same leaves, so they are counted by schema and only one sample record per schema
    is flattened.
    """
    aggregates = [
        F.sum("occurrences").alias("occurrences"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    nodes = (
        records.withColumns(
            {
                "occurrences": lit(1),
                "first_day": col(date_col),
                "last_day": col(date_col),
            }
        )
        .groupBy(*group_by, schema_of_variant("record").alias("shape"))
        .agg(first("record").alias("value"), *aggregates)
        .drop("shape")
        .withColumns(
            {"path": lit(None).cast("string"), "json_type": json_type(col("value"))}
        )
        .filter("json_type = 'object'")
    )
    leaves = []
    while not leaves or not nodes.isEmpty():
        for _ in range(LEVELS_PER_PASS):
            nodes = _explode_objects(nodes)
        nodes = materialize(nodes)
        leaves.append(nodes.filter("json_type != 'object'"))
        nodes = nodes.filter("json_type = 'object'")
    return (
        union_batches(*leaves).groupBy(*group_by, "path", "json_type").agg(*aggregates)
    )


def _explode_objects(nodes: DataFrame) -> DataFrame:
    """Explode each object into one row per member, keeping leaves and dropping empty objects."""
    members = col("value").try_cast("map<string, variant>")
    exploded = nodes.select("*", explode_outer(members).alias("key", "member"))
    value = coalesce("member", "value")
    return (
        exploded.filter("key is not null or json_type != 'object'")
        .withColumns(
            {
                "path": concat_ws(".", "path", "key"),
                "value": value,
                "json_type": json_type(value),
            }
        )
        .drop("key", "member")
    )
