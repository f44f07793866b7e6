"""Count item co-occurrences in baskets without a self-join.

With baskets as the rows of a sparse binary matrix X, the counts are the product X^T X. Each task
computes that product for its own baskets, so only partial counts per item pair are shuffled,
instead of one row per pair per basket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Basket entries a task multiplies per block. Also the flush threshold for buffered partial counts.
ENTRIES_PER_BLOCK = 4_000_000


def cooccurrence_counts(baskets: DataFrame, items_col: str) -> DataFrame:
    """Count the `baskets` containing both `item_a` and `item_b`, for all `item_a` <= `item_b`.

    `items_col` must hold ascending arrays of distinct IDs. An item paired with itself gives that
    item's frequency.
    """
    partial_counts = baskets.select(items_col).mapInArrow(
        _multiply_blocks, "item_a bigint, item_b bigint, baskets bigint"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets")
    )


def iter_basket_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[tuple]:
    """Yield the first column's lists as (items, lengths) arrays of about `block_size` items."""
    items, lengths, size = [], [], 0
    for batch in batches:
        items.append(batch.column(0).flatten().to_numpy())
        lengths.append(batch.column(0).value_lengths().to_numpy())
        size += len(items[-1])
        if size >= block_size:
            yield np.concatenate(items), np.concatenate(lengths)
            items, lengths, size = [], [], 0
    if size:
        yield np.concatenate(items), np.concatenate(lengths)


def _multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list) -> pa.RecordBatch:
        columns = [np.concatenate(column).astype(np.int64) for column in zip(*rows)]
        return pa.record_batch(columns, names=["item_a", "item_b", "baskets"])

    for items, lengths in iter_basket_blocks(batches, ENTRIES_PER_BLOCK):
        buffer, size = [], 0
        for row in _upper_triangle_rows(items, lengths):
            buffer.append(row)
            size += len(row[0])
            if size >= ENTRIES_PER_BLOCK:
                yield to_record_batch(buffer)
                buffer, size = [], 0
        if buffer:
            yield to_record_batch(buffer)


def _upper_triangle_rows(items: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
    """Yield each item's upper-triangle row: a histogram of the basket suffixes starting at it."""
    vocabulary, codes, frequency = np.unique(
        items, return_inverse=True, return_counts=True
    )
    basket_end = np.repeat(np.cumsum(lengths), lengths)
    occurrences = np.split(np.argsort(codes, kind="stable"), np.cumsum(frequency)[:-1])
    for code, starts in enumerate(occurrences):
        spans = basket_end[starts] - starts
        suffix_indices = np.repeat(
            starts - (np.cumsum(spans) - spans), spans
        ) + np.arange(spans.sum())
        histogram = np.bincount(codes[suffix_indices] - code)
        nonzero_bins = np.flatnonzero(histogram)
        item_a = np.full(len(nonzero_bins), vocabulary[code])
        yield item_a, vocabulary[nonzero_bins + code], histogram[nonzero_bins]
