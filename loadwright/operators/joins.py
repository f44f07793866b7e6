"""Join large, skewed tables to tables with unique keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    first,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from loadwright.functions.columns import named
from loadwright.operators.projections import union_batches
from loadwright.operators.skew import find_hot_keys, salt
from loadwright.session import fits_broadcast

# Maximum 64-bit words in the Bloom filter of `prefilter_by_batch_keys`, regardless of batch size.
BLOOM_FILTER_WORDS = 1 << 20


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension that is unique on `key`.

    A dimension within the session's broadcast threshold is broadcast to avoid shuffling the facts.
    Otherwise, hot keys are salted across tasks and only their dimension rows are replicated.
    `how` must be left, inner, left_semi or left_anti.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)
    return _salted_join(facts, dimension, key, how)


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the `existing` rows whose key is in `batch`, without shuffling them.

    If the batch keys are too large to broadcast, a fixed-size Bloom filter is broadcast instead,
    with three bits per key in a single word. Its false positive rate stays low for up to about
    ten million keys.
    """
    batch_keys = batch.select(
        *[named(name).cast(existing.schema[name].dataType) for name in key]
    )
    if fits_broadcast(existing):
        return existing
    if fits_broadcast(batch_keys):
        return existing.join(broadcast(batch_keys), list(key), "left_semi")
    key_hash = xxhash64(*map(named, key))
    word_index = pmod(shiftright(key_hash, 18), lit(BLOOM_FILTER_WORDS))
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6, 12)
    ]
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = batch_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return existing.join(broadcast(bloom_filter), might_contain, "left_semi")


def bridge_left_join(
    bridge: DataFrame, dimensions: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Left join several dimensions to a bridge table, keeping rows with null or unmatched keys."""
    for dimension, key in dimensions:
        bridge = join_dimension(bridge, dimension, key)
    return bridge


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different column names into one row, without a join."""
    unioned = union_batches(*totals)
    return unioned.agg(
        *[first(named(name), True).alias(name) for name in unioned.columns]
    )


def _salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str
) -> DataFrame:
    hot_keys = broadcast(find_hot_keys(facts, key))
    num_splits = coalesce("_splits", lit(1))

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined = df.join(hot_keys, col(key).eqNullSafe(col("_hot_key")), "left")
        return joined.withColumn("_salt", salt_expr).drop(*hot_keys.columns)

    replicated = with_salt(dimension, explode(sequence(lit(0), num_splits - 1)))
    return (
        with_salt(facts, salt(facts, num_splits))
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )
