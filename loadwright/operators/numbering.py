"""Gapless row numbers and running totals over a whole table, without a single-partition sort.

Rows are range-partitioned into sorted partitions of similar size. Each partition is numbered
independently, and only one subtotal per partition is needed to compute the global offsets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from loadwright.functions.columns import int_array_literal, named
from loadwright.operators.joins import join_dimension
from loadwright.storage import materialize

RANGE_COLUMN = "_range"
POSITION_COLUMN = "_place"

SortOrder = Sequence[str | Column]

# `monotonically_increasing_id` stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_range_positions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add each row's zero-based range partition (`RANGE_COLUMN`) and position (`POSITION_COLUMN`).

    Range boundaries are sampled, so the result is materialized: recomputing it after executor loss
    could otherwise produce different boundaries. Ties are broken by input partition ID, so even a
    very large group of equal rows can span several partitions.
    """
    sort_keys = [*order_by, "_source"]
    return materialize(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_source")
        .withColumns(
            {
                RANGE_COLUMN: spark_partition_id(),
                POSITION_COLUMN: monotonically_increasing_id().bitwiseAND(
                    _POSITION_MASK
                ),
            }
        )
    )


def with_serial_id(
    df: DataFrame, order_by: SortOrder, output_col: str = "id", start: int = 1
) -> DataFrame:
    """Prepend a gapless sequential ID column, counting from `start` in the given order."""
    partitioned = with_range_positions(df, order_by)
    row_id = _range_offset(partitioned, lit(1)) + col(POSITION_COLUMN) + start
    return partitioned.select(
        row_id.alias(output_col), *[named(column) for column in df.columns]
    )


def with_serial_id_by_file(
    scan: DataFrame, output_col: str = "id", start: int = 1
) -> DataFrame:
    """Like `with_serial_id`, ordered by file name and line. Only per-split row counts are sorted."""
    split = struct(
        input_file_name().alias("file"), input_file_block_start().alias("start")
    )
    position = monotonically_increasing_id()
    indexed = materialize(
        scan.withColumns({"_split": split, POSITION_COLUMN: position})
    )
    split_stats = indexed.groupBy("_split").agg(
        count("*").alias("size"), F.max(POSITION_COLUMN).alias("last")
    )
    offsets = with_running_total(split_stats, ["_split"], col("size"), "until").select(
        "_split", (col("until") - col("last") + start - 1).alias("_shift")
    )
    return join_dimension(indexed, materialize(offsets), "_split", "inner").select(
        (col(POSITION_COLUMN) + col("_shift")).alias(output_col),
        *[named(column) for column in scan.columns]
    )


def top_n_rows(
    df: DataFrame, n: int, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Return the first `n` rows in the given order, with a zero-based index column prepended.

    Each task keeps only its local top `n`, which avoids sorting or shuffling the full table.
    """
    index = row_number().over(Window.orderBy(*order_by)).cast("bigint") - 1
    return df.orderBy(*order_by).limit(n).select(index.alias(output_col), "*")


def with_running_total(
    df: DataFrame, order_by: SortOrder, amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer `amount`, up to and including the current row."""
    partitioned = with_range_positions(df, order_by)
    amount = coalesce(amount, lit(0))
    local_total = F.sum(amount).over(
        Window.partitionBy(RANGE_COLUMN).orderBy(POSITION_COLUMN)
    )
    total = _range_offset(partitioned, amount) + local_total
    return partitioned.withColumn(output_col, total).drop(RANGE_COLUMN, POSITION_COLUMN)


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a zero-based row number per non-null group, splitting large groups across partitions."""
    partitioned = with_range_positions(df, [group_col, *order_by])
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("_size").over(preceding_window), lit(0)) - col("_first")
    offsets = (
        partitioned.groupBy(group_col, RANGE_COLUMN)
        .agg(count("*").alias("_size"), F.min(POSITION_COLUMN).alias("_first"))
        .select(group_col, RANGE_COLUMN, offset.alias("_shift"))
    )
    return partitioned.join(materialize(offsets), [group_col, RANGE_COLUMN]).select(
        *[named(column) for column in df.columns],
        (col(POSITION_COLUMN) + col("_shift")).alias(output_col)
    )


def _range_offset(partitioned: DataFrame, amount: Column) -> Column:
    """Sum `amount` over preceding partitions. Collects one subtotal per partition to the driver."""
    subtotals = dict(partitioned.groupBy(RANGE_COLUMN).agg(F.sum(amount)).collect())
    ordered_subtotals = [
        subtotals.get(range_id, 0) for range_id in range(max(subtotals, default=0))
    ]
    return int_array_literal(accumulate(ordered_subtotals, initial=0))[
        col(RANGE_COLUMN)
    ]
