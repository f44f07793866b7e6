"""Build SCD Type 2 history, with validity intervals, from repeated observations of a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from loadwright.operators.numbering import (
    POSITION_COLUMN,
    RANGE_COLUMN,
    with_range_positions,
)


def build_change_history(
    observations: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    time_col: str,
    tie_break: Sequence[str],
) -> DataFrame:
    """Return one row per non-null key and `version`, with `valid_from` and `valid_to`.

    A new version starts whenever `tracked_cols` differ from the key's previous observation. A key's
    rows may span several range partitions. Changes are detected within each such slice, then
    reconciled using one summary row per slice, so a hot key is never processed by a single task.
    """
    partitioned = with_range_positions(
        observations.select(
            key, time_col, *tie_break, struct(*tracked_cols).alias("_state")
        ),
        [key, time_col, *tie_break],
    )
    # Only a key that starts a partition can span partitions, so each has at most two summaries.
    boundary_keys = partitioned.filter(col(POSITION_COLUMN) == 0).select(key)
    boundary_key_rows = partitioned.join(broadcast(boundary_keys), key, "left_semi")
    boundaries = _resolve_slice_boundaries(
        _detect_changes(boundary_key_rows, key, time_col), key, time_col
    )
    return (
        _detect_changes(partitioned, key, time_col)
        .join(broadcast(boundaries), [key, RANGE_COLUMN], "left")
        .fillna(0, ["_carried", "_earlier"])
        .filter(col("_nth") > col("_carried"))
        .select(
            key,
            (col("_earlier") + col("_nth") - col("_carried"))
            .cast("int")
            .alias("version"),
            "_state.*",
            col(time_col).alias("valid_from"),
            coalesce("_until", "_next_opening").alias("valid_to"),
        )
    )


def _detect_changes(partitioned: DataFrame, key: str, time_col: str) -> DataFrame:
    """Keep each slice's first row and rows that differ from the previous one, numbered by `_nth`."""
    window = Window.partitionBy(key, RANGE_COLUMN).orderBy(POSITION_COLUMN)
    return (
        partitioned.withColumn(
            "_same", lag("_state").over(window).eqNullSafe(col("_state"))
        )
        .filter(~col("_same"))
        .withColumns(
            {"_nth": row_number().over(window), "_until": lead(time_col).over(window)}
        )
    )


def _resolve_slice_boundaries(changes: DataFrame, key: str, time_col: str) -> DataFrame:
    """Compute the per-slice metadata needed to merge versions across partition boundaries.

    `_carried` is 1 if the slice's first row continues the previous slice's version, `_earlier`
    counts the versions in preceding slices, and `_next_opening` is the start time of the first
    version after the slice.
    """
    slices = changes.groupBy(key, RANGE_COLUMN).agg(
        count("*").alias("_changes"),
        min_by(
            struct("_state", col(time_col).alias("_from"), "_until"), POSITION_COLUMN
        ).alias("_head"),
        max_by("_state", POSITION_COLUMN).alias("_last_state"),
    )
    asc_window = Window.partitionBy(key).orderBy(RANGE_COLUMN)
    desc_window = Window.partitionBy(key).orderBy(desc(RANGE_COLUMN))
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = (
        lag("_last_state").over(asc_window).eqNullSafe(col("_head._state"))
    )
    first_valid_from = when(col("_carried") == 1, col("_head._until")).otherwise(
        col("_head._from")
    )
    new_version_count = col("_changes") - col("_carried")
    return slices.withColumn("_carried", is_continuation.cast("int")).select(
        key,
        RANGE_COLUMN,
        "_carried",
        coalesce(F.sum(new_version_count).over(preceding_window), lit(0)).alias(
            "_earlier"
        ),
        last(first_valid_from, ignorenulls=True)
        .over(following_window)
        .alias("_next_opening"),
    )
