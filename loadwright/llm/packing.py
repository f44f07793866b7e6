"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for variable cost and size bin packing (Crainic, Perboli, Rei and Tadei,
2011). Chunks are placed longest first, each in the sequence it fits most tightly. If none has room,
a new sequence is opened at the length with the lowest cost per usable token, given the tokens left
to pack. Finally, each sequence is downsized to the cheapest length that fits its contents.

Chunks are hash-partitioned into pools of bounded size, which are packed in parallel. This is the
only shuffle, and it also randomizes the input order.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from loadwright.llm.arrays import to_list_array, parent_indices, sum_by
from loadwright.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from loadwright.llm.workspace import Workspace
from loadwright.operators.skew import find_hot_keys

POOL_BYTES = 12 << 20

# Estimates for sizing pools: overhead per chunk, and bytes per token in an array.
_PIECE_BYTES, _TOKEN_BYTES = 256, 8

# Maps each output array column to the chunk column it collects.
_ARRAY_COLUMN_FIELDS = {
    "doc_ids": "id",
    "starts": "start",
    "lengths": "length",
    "contents": "content",
}


def training_costs(
    lengths: Iterable[int], overhead: float = 64, attention_parity: float = 24_576
) -> dict[int, float]:
    """Return the training cost, in tokens, of each sequence length.

    The cost is the token count plus a fixed `overhead` plus a quadratic attention term, which
    equals the token count at a length of `attention_parity`.
    """
    return {
        length: overhead + length * (1 + length / attention_parity)
        for length in lengths
    }


DEFAULT_COSTS = training_costs([512, 1024, 2048, 4096])


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    id_column: str = "doc_id",
    content_column: str = "text",
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into one row per sequence, given the cost of each allowed length.

    Content is either text, tokenized into words, or a token array. Each sequence has a
    `sequence_id`, a `capacity`, `n_tokens`, and four arrays with one entry per chunk: `doc_ids`,
    `starts` (the chunk's token offset in its document), `lengths` and `contents`. Only documents
    over the maximum length are split, and concatenating their chunks restores the original.

    Null or empty content becomes a zero-token chunk, so no rows are dropped. Rows with null or
    duplicate ids are separate documents, and other columns are ignored. Ties are broken by chunk
    hash, so the result is deterministic. Empty input gives empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError("at least one length is needed, and lengths must be positive")
    df = Workspace(docs, id=id_column, content=content_column).rows.select(
        "id", "content"
    )
    is_array = isinstance(df.schema["content"].dataType, ArrayType)
    content_bytes = (
        array_size("content") * _TOKEN_BYTES if is_array else octet_length("content")
    )
    total_bytes = (
        df.agg(F.sum(coalesce(content_bytes, lit(0)) + _PIECE_BYTES)).first()[0] or 0
    )
    max_length, costs = max(costs), dict(costs)
    split_content, count_tokens = (
        (_chunk_array, _array_length) if is_array else (_chunk_text, word_count)
    )
    chunks = (
        _with_salted_hash(df)
        .select("id", "lot", posexplode(split_content(col("content"), max_length)))
        .select(
            "id",
            xxhash64("lot", "pos").alias("lot"),
            (col("pos").cast("bigint") * max_length).alias("start"),
            count_tokens(col("col")).alias("length"),
            col("col").alias("content"),
        )
        .withColumn("pool", pmod("lot", lit(max(1, ceil(total_bytes / pool_bytes)))))
    )
    schema = StructType.fromDDL("sequence_id bigint, capacity bigint, n_tokens bigint")
    for name, column in _ARRAY_COLUMN_FIELDS.items():
        schema.add(name, ArrayType(chunks.schema[column].dataType))
    return chunks.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, costs), schema
    )


def best_fit_decreasing(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Return (capacity, chunk indices) for each sequence. `lengths` must be sorted descending."""
    sequences, open_bins, remaining_tokens = [], [], sum(lengths)
    for chunk_idx, length in enumerate(lengths):
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, sequence_idx = open_bins.pop(best_fit_idx)
        else:
            candidates = [
                (cost / max(1, min(capacity, remaining_tokens)), capacity)
                for capacity, cost in costs.items()
                if capacity >= length
            ]
            free_space = min(candidates)[1]
            sequence_idx = len(sequences)
            sequences.append([])
        sequences[sequence_idx].append(chunk_idx)
        insort(open_bins, (free_space - length, sequence_idx))
        remaining_tokens -= length

    def find_cheapest_capacity(chunk_indices: list[int]) -> int:
        num_tokens = sum(lengths[chunk_idx] for chunk_idx in chunk_indices)
        return min(
            (cost, capacity)
            for capacity, cost in costs.items()
            if capacity >= num_tokens
        )[1]

    return [
        (find_cheapest_capacity(chunk_indices), chunk_indices)
        for chunk_indices in sequences
    ]


def _pack_pool(pool: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    lengths = pool["length"].to_numpy()
    order = np.lexsort((pool["lot"].to_numpy(), -lengths))
    capacities, sequences = zip(*best_fit_decreasing(lengths[order].tolist(), costs))
    counts = np.array([len(chunk_indices) for chunk_indices in sequences])
    packed = pool.take(order[np.concatenate(sequences)])
    return pa.table(
        {
            "sequence_id": (pool["pool"][0].as_py() << 32) + np.arange(len(counts)),
            "capacity": capacities,
            "n_tokens": sum_by(parent_indices(counts), packed["length"].to_numpy()),
        }
        | {
            name: to_list_array(packed[column].combine_chunks(), counts)
            for name, column in _ARRAY_COLUMN_FIELDS.items()
        }
    )


def _with_salted_hash(df: DataFrame) -> DataFrame:
    """Add a row hash as `lot`, salting hot keys with the partition id to reduce skew."""
    hashed = df.withColumn("lot", xxhash64("id", "content"))
    hot_keys = broadcast(find_hot_keys(hashed, "lot"))
    salt = when(col("_hot_key").isNotNull(), spark_partition_id())
    joined = hashed.join(hot_keys, col("lot") == col("_hot_key"), "left")
    return joined.withColumn("lot", xxhash64("lot", salt))


def _chunk_text(text: Column, longest: int) -> Column:
    """Split text into chunks of up to `longest` words, keeping whitespace with the preceding word.

    A word plus a space takes at least two bytes, so texts up to `2 * longest` bytes skip the regex.
    """
    chunk_pattern = f"{WHITESPACE_PATTERN}*+(?:{WORD_PATTERN}+{WHITESPACE_PATTERN}*+){{1,{longest}}}+|{WHITESPACE_PATTERN}++"
    chunks = regexp_extract_all(text, lit(chunk_pattern), 0)
    return when(octet_length(text) > 2 * longest, chunks).otherwise(array(text))


def _chunk_array(tokens: Column, longest: int) -> Column:
    starts = sequence(lit(1), greatest(array_size(tokens), lit(1)), lit(longest))
    return transform(starts, lambda start: F.slice(tokens, start, longest))


def _array_length(tokens: Column) -> Column:
    return coalesce(array_size(tokens), lit(0)).cast("bigint")
