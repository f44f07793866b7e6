"""A blocked Bloom filter stored as a table, so that it can scale beyond a single machine.

Each key sets eight bits in one block of four 64-bit words. The filter is built with a bitwise OR
aggregation and probed with a join on the block index. At twelve keys per 40-byte block, the false
positive rate is about 1 in 2,000.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

KEYS_PER_BLOCK = 12

_WORD_COLUMNS = ["word_0", "word_1", "word_2", "word_3"]


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on `key`: one row per non-empty `block`, with the total in `blocks`."""
    num_blocks = df.count() // KEYS_PER_BLOCK + 1
    words = [bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    bloom_filter = df.groupBy(_block_index(key, num_blocks).alias("block")).agg(*words)
    return bloom_filter.withColumn("blocks", lit(num_blocks).cast("bigint"))


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a flag that is false only for keys that are definitely absent. Keys should be distinct."""
    metadata = bloom_filter.select("blocks").first()
    if metadata is None:
        return df.withColumn(output_col, lit(False))
    might_contain = col("block").isNotNull()
    for word, mask in _bit_masks(key).items():
        might_contain &= col(word).bitwiseAND(mask) == mask
    joined = df.join(
        bloom_filter, _block_index(key, metadata.blocks) == col("block"), "left"
    )
    return joined.select(*df.columns, might_contain.alias(output_col))


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), key), lit(num_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return a mask per word that sets two bits, each positioned by six bits of the key's hash."""

    def build_mask(index: int) -> Column:
        position = shiftright(xxhash64(key), 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    return {
        word: build_mask(2 * i).bitwiseOR(build_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
