"""Parquet tables partitioned by `day=YYYY-MM-DD`, and the functions that load them.

A partition counts as loaded once the table's manifest lists it, which happens after its write is
committed. A partition left incomplete by an interrupted write is not listed: readers skip it, and
the next run rewrites it. Each table supports one writer at a time.
"""

import json
import logging
import math
import re
from collections.abc import Collection
from datetime import date, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from loadwright.functions.columns import named
from loadwright.operators.skew import salt
from loadwright.session import cached
from loadwright.storage import (
    OwnFolder,
    list_names,
    list_folders_with_marker,
    read_text,
    touch,
    write_text,
)

log = logging.getLogger(__name__)

ROWS_PER_FILE = 2_000_000

STAGED_MARKER = "_STAGED"


class Manifest(NamedTuple):
    """A table's loaded days and deliveries. Each change adds a file; the highest number is current."""

    number: int
    days: set[date]
    deliveries: set[str]


class DailyTable:
    """A date-partitioned table at `path`. The DDL `schema` must include a date column `day`."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def due_days(self, start: date, as_of: date, catchup: bool = True) -> set[date]:
        """Return the days not yet loaded from `start` (inclusive) to `as_of` (exclusive).

        Without `catchup`, only the latest complete day is considered.
        """
        last_day = as_of - timedelta(days=1)
        return (
            set(_date_range(start if catchup else max(start, last_day), last_day))
            - self._ledger().days
        )

    def read(self) -> DataFrame:
        """Read all loaded partitions."""
        days = self._ledger().days
        if not days:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self._scan(self.path).filter(_build_day_predicate(days))

    def write_days(self, df: DataFrame, key: str | None = None) -> set[date]:
        """Overwrite only the partitions present in `df` and return their dates.

        If `key` is given, rows are deduplicated on it within each day.
        """
        row_counts = _count_rows_per_day(df)
        if row_counts:
            self._overwrite(df, row_counts, set(), key)
        return set(row_counts)

    def merge_delivery(self, df: DataFrame, delivery: str) -> None:
        """Rewrite the partitions affected by a delivery with both their existing and new rows.

        The table needs a string column `delivery`. Existing partitions are first merged in a
        staging directory, from which the next call can complete an interrupted rewrite.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", delivery):
            raise ValueError(
                f"a delivery is named by letters, digits, - and _ only: {delivery!r}"
            )
        self._finish_staged()
        manifest = self._ledger()
        if delivery in manifest.deliveries:
            return
        incoming_df = df.withColumn("delivery", lit(delivery))
        row_counts = _count_rows_per_day(df)
        if manifest.days.isdisjoint(row_counts):
            self._overwrite(incoming_df, row_counts, {delivery})
            return
        staging_dir = OwnFolder(self.spark, f"{self.path}/_staging", delivery)
        self.read().filter(_build_day_predicate(row_counts)).unionByName(
            incoming_df
        ).write.parquet(staging_dir.path)
        touch(self.spark, f"{staging_dir.path}/{STAGED_MARKER}")
        self._finish_staged()
        staging_dir.remove()

    def _finish_staged(self) -> None:
        for name in list_folders_with_marker(
            self.spark, f"{self.path}/_staging", STAGED_MARKER
        ):
            delivery = name.split(".")[0]
            if delivery not in self._ledger().deliveries:
                staged_df = self._scan(f"{self.path}/_staging/{name}")
                self._overwrite(staged_df, _count_rows_per_day(staged_df), {delivery})

    def _overwrite(
        self,
        df: DataFrame,
        row_counts: dict[date, int],
        deliveries: set[str],
        key: str | None = None,
    ) -> None:
        manifest = self._ledger()
        if not manifest.days.isdisjoint(row_counts):
            self._record(manifest.days - set(row_counts), manifest.deliveries)
        if row_counts:
            repartitioned_df = _repartition_by_day_size(
                df.select(*self.schema.names), row_counts, key
            )
            writer = repartitioned_df.write.partitionBy("day")
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )
        self._record(manifest.days | set(row_counts), manifest.deliveries | deliveries)
        log.info(
            "%s: wrote %d days with %d rows",
            self.path,
            len(row_counts),
            sum(row_counts.values()),
        )

    def _scan(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def _ledger(self) -> Manifest:
        filenames = list_names(self.spark, f"{self.path}/_ledger/*.json")
        if not filenames:
            return Manifest(0, set(), set())
        entry = json.loads(
            read_text(self.spark, f"{self.path}/_ledger/{filenames[-1]}")
        )
        days = set(map(date.fromisoformat, entry["days"]))
        return Manifest(
            int(filenames[-1].removesuffix(".json")), days, set(entry["deliveries"])
        )

    def _record(self, days: set[date], deliveries: set[str]) -> None:
        entry = json.dumps(
            {"days": sorted(map(str, days)), "deliveries": sorted(deliveries)}
        )
        write_text(
            self.spark,
            f"{self.path}/_ledger/{self._ledger().number + 1:010d}.json",
            entry,
        )


def filter_by_days(
    df: DataFrame, time_column: str, days: Collection[date]
) -> DataFrame:
    """Keep rows whose `time_column` falls on one of `days`, and add a `day` column.

    A range filter is also applied to the uncast column, so predicate pushdown can skip files.
    """
    timestamp = col(time_column)
    data_type = df.schema[time_column].dataType
    if days:
        start = min(days)
        end = max(days) + timedelta(days=1)
        df = df.filter(
            (timestamp >= lit(start).cast(data_type))
            & (timestamp < lit(end).cast(data_type))
        )
    return df.withColumn("day", timestamp.cast("date")).filter(
        _build_day_predicate(days)
    )


def daily_backfill(
    df: DataFrame,
    time_column: str,
    target: DailyTable,
    start: date,
    as_of: date,
    catchup: bool = True,
    key: str | None = None,
) -> set[date]:
    """Backfill due partitions in one job, deduplicating on `key`, and return the days written."""
    with cached(
        filter_by_days(df, time_column, target.due_days(start, as_of, catchup))
    ) as backfill_df:
        return target.write_days(backfill_df, key)


def _count_rows_per_day(df: DataFrame) -> dict[date, int]:
    """Count rows per day. The result is safe to collect, as the number of dates is bounded."""
    row_counts = dict(df.groupBy("day").count().collect())
    if None in row_counts:
        raise ValueError("rows without a day cannot be stored by day")
    return row_counts


def _repartition_by_day_size(
    df: DataFrame, row_counts: dict[date, int], key: str | None
) -> DataFrame:
    """Repartition so that each small day goes to one task and large days are split as needed.

    Days are assigned to tasks by row count, since hash partitioning would cause skew.
    The same shuffle co-locates rows with the same `key` for deduplication.
    """
    spark = df.sparkSession
    assignments, num_tasks = _assign_day_partitions(
        row_counts, spark.sparkContext.defaultParallelism
    )
    task_offset = pmod(xxhash64(key), col("_parts")) if key else salt(df, col("_parts"))
    repartitioned_df = (
        df.join(
            broadcast(spark.createDataFrame(pa.Table.from_pylist(assignments))),
            "day",
            "left",
        )
        .select(
            *map(named, df.columns),
            (col("_first") + task_offset).cast("int").alias("_task"),
        )
        .repartitionById(num_tasks, "_task")
    )
    return (
        repartitioned_df.dropDuplicates(["day", "_task", key])
        if key
        else repartitioned_df
    ).drop("_task")


def _assign_day_partitions(
    row_counts: dict[date, int], parallelism: int
) -> tuple[list[dict], int]:
    """Return each day's first task (`_first`) and task count (`_parts`), and the total task count."""
    rows_per_task = min(
        ROWS_PER_FILE,
        math.ceil(sum(row_counts.values()) / min(len(row_counts), parallelism)),
    )
    assignments = []
    num_tasks = 0
    remaining_capacity = 0
    for day, row_count in sorted(row_counts.items()):
        num_parts = math.ceil(row_count / rows_per_task)
        if row_count > remaining_capacity:
            num_tasks = num_tasks + num_parts
            remaining_capacity = rows_per_task
        remaining_capacity -= math.ceil(row_count / num_parts)
        assignments.append(
            {"day": day, "_first": num_tasks - num_parts, "_parts": num_parts}
        )
    return assignments, num_tasks


def _build_day_predicate(days: Collection[date]) -> Column:
    """Build a `day` predicate listing either the days or the gaps between them, whichever are fewer."""
    if not days:
        return lit(False)
    first_day, last_day = min(days), max(days)
    if (last_day - first_day).days < 2 * len(days):
        return col("day").between(first_day, last_day) & ~_build_day_in_list(
            set(_date_range(first_day, last_day)) - set(days)
        )
    return _build_day_in_list(days)


def _build_day_in_list(days: Collection[date]) -> Column:
    literals = ", ".join(f"date '{day}'" for day in sorted(days))
    return expr(f"day in ({literals})") if days else lit(False)


def _date_range(first_day: date, last_day: date) -> list[date]:
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
