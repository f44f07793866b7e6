"""Mitigate data skew by detecting hot keys and salting their rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from loadwright.functions.columns import named
from loadwright.session import get_shuffle_partitions
from loadwright.storage import materialize

ROWS_PER_SPLIT = 10_000
SAMPLE_FRACTION = 0.01

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each frequent `_hot_key`, including null, with its number of salt buckets (`_splits`).

    The keys are estimated from a sample and affect only partitioning, never query results. The
    output is materialized so that all consumers see the same keys, and is small enough to broadcast.
    """
    required_splits = ceil(count("*") / (SAMPLE_FRACTION * ROWS_PER_SPLIT))
    max_splits = lit(4 * get_shuffle_partitions(df.sparkSession))
    hot_keys = (
        df.select(col(key).alias("_hot_key"))
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .groupBy("_hot_key")
        .agg(required_splits.alias("_splits"))
        .filter(col("_splits") > 1)
        .orderBy(desc("_splits"))
        .limit(MAX_HOT_KEYS)
        .withColumn("_splits", least("_splits", max_splits))
    )
    return materialize(hot_keys)


def salt(df: DataFrame, num_splits: Column) -> Column:
    """Return a per-row salt in [0, `num_splits`) that, unlike a random one, is stable on task retry.

    The hash includes the input partition ID to spread exact duplicates across salt buckets.
    """
    atomic_cols = [
        named(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return pmod(xxhash64(*atomic_cols, spark_partition_id()), num_splits)
