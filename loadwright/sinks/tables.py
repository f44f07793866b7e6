"""Parquet tables with key and not-null constraints, updated through atomic loads.

Each load is written to its own directory, validated there, and only then marked as published.
Readers see only published directories, so a failed validation or an interrupted write leaves the
table unchanged. A table supports one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from loadwright.operators.aggregations import last_per_key
from loadwright.operators.constraints import (
    TableSpec,
    enforce_constraints,
    row_and_null_counts,
)
from loadwright.operators.joins import prefilter_by_batch_keys
from loadwright.session import estimate_size_bytes, wait_for_observation
from loadwright.storage import OwnFolder, list_folders_with_marker, touch

log = logging.getLogger(__name__)

PUBLISHED_MARKER = "_PUBLISHED"

# Upserts are merged on read. Compaction runs once both the delta count and the delta-to-base size
# ratio reach these thresholds, so that small upserts never rewrite a large table.
COMPACTION_LOAD_THRESHOLD = 8
COMPACTION_RATIO_THRESHOLD = 0.1


class Load(NamedTuple):
    """A published load directory, named `NUMBER.KIND.LABEL.UUID`."""

    number: int
    kind: str
    label: str
    path: str


class Table:
    """A Parquet table at `path`. Loads can be labeled so that reruns can detect completed work."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec

    def loads(self) -> list[Load]:
        """Return the published loads, oldest first."""
        published = []
        for name in list_folders_with_marker(self.spark, self.path, PUBLISHED_MARKER):
            number, kind, label, _ = name.split(".")
            published.append(Load(int(number), kind, label, f"{self.path}/{name}"))
        return published

    def exists(self) -> bool:
        """Return whether any load, even an empty one, has been published."""
        return bool(self.loads())

    def labels(self) -> dict[str, Load]:
        """Map each published label to its latest load."""
        return {load.label: load for load in self.loads()}

    def has_load(self, label: str) -> bool:
        """Return whether a load with this label has ever been published."""
        return label in self.labels()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later loads."""
        return self._current(lambda df: df)

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Return at least the current rows whose key is in `batch_df`, a materialized batch.

        A large table is prefiltered by the batch's keys, so it is scanned without a shuffle.
        """
        return self._current(
            lambda df: prefilter_by_batch_keys(df, batch_df, self.spec.key)
        )

    def read_loads(self, loads: Sequence[Load]) -> DataFrame:
        """Return the rows written by `loads`, including those superseded by later loads."""
        return self._scan(*[load.path for load in loads])

    def history(self) -> DataFrame:
        """Return the rows of every published load."""
        return self.read_loads(self.loads())

    def append(self, rows: DataFrame, label: str = "", check_key: bool = True) -> int:
        """Append rows whose keys are all new and return the row count.

        If the keys are known to be unique and new, disable `check_key` to avoid a shuffle.
        """
        return self._publish(rows, "append", label, check_key)

    def replace(self, rows: DataFrame, label: str = "", check_key: bool = True) -> int:
        """Overwrite the table with `rows` and return the row count."""
        return self._publish(rows, "replace", label, check_key)

    def upsert(self, rows: DataFrame, label: str = "", check_key: bool = True) -> int:
        """Insert rows, replacing existing rows with the same key. The load contains only `rows`."""
        row_count = self._publish(
            rows, "upsert" if self.exists() else "append", label, check_key
        )
        if self._worth_compacting():
            self.compact()
        return row_count

    def compact(self) -> None:
        """Rewrite the current rows as a single load."""
        self.replace(self.read(), check_key=False)

    def superseded(self) -> list[str]:
        """Return the directories with obsolete data files, for a retention job to clean up."""
        loads = self.loads()
        base_paths, delta_paths = _get_active_folders(loads)
        return [
            load.path
            for load in loads[: len(loads) - len(base_paths) - len(delta_paths)]
        ]

    def _current(self, prefilter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        base_paths, delta_paths = _get_active_folders(self.loads())
        base_df = prefilter(self._scan(*base_paths))
        if not delta_paths:
            return base_df
        key_cols = list(self.spec.key)
        delta_df = prefilter(
            self._scan(*delta_paths).withColumn("_path", col("_metadata.file_path"))
        )
        unchanged_df = base_df.join(delta_df, key_cols, "left_anti")
        if len(delta_paths) > 1:
            # Directory names start with the load number, so the latest load sorts last by path.
            delta_df = last_per_key(delta_df, key_cols, ["_path"])
        return delta_df.drop("_path").unionByName(unchanged_df)

    def _publish(self, rows: DataFrame, kind: str, label: str, check_key: bool) -> int:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"a label may hold letters, digits, - and _ only: {label!r}"
            )
        loads = self.loads()
        load_number = loads[-1].number + 1 if loads else 1
        folder = OwnFolder(self.spark, self.path, f"{load_number:010d}.{kind}.{label}")
        try:
            row_count = self._write_checked(rows, folder.path, kind, check_key)
        except Exception:
            folder.remove()
            raise
        if row_count or label or kind == "replace":
            touch(self.spark, f"{folder.path}/{PUBLISHED_MARKER}")
        else:
            folder.remove()
        log.info("%s: %s of %d rows", self.path, kind, row_count)
        return row_count

    def _write_checked(
        self, rows: DataFrame, path: str, kind: str, check_key: bool
    ) -> int:
        """Write and validate a load. Counts are observed on write; only the key check rescans."""
        observation = Observation()
        self.spec.conform(rows).observe(
            observation, *row_and_null_counts(self.spec)
        ).write.parquet(path)
        written_df = self._scan(path)
        key_cols = self.spec.key if check_key else ()
        constraints = TableSpec(self.spec.columns, key_cols, tuple(self.spec.not_null))
        existing_df = (
            self.read_for(written_df) if key_cols and kind == "append" else None
        )
        return enforce_constraints(
            written_df, constraints, existing_df, wait_for_observation(observation)
        )

    def _worth_compacting(self) -> bool:
        base_paths, delta_paths = _get_active_folders(self.loads())
        if len(delta_paths) < COMPACTION_LOAD_THRESHOLD:
            return False
        base_bytes, delta_bytes = (
            estimate_size_bytes(self._scan(*paths))
            for paths in (base_paths, delta_paths)
        )
        return delta_bytes >= COMPACTION_RATIO_THRESHOLD * base_bytes

    def _scan(self, *paths: str) -> DataFrame:
        if not paths:
            return self.spec.conform(self.spark.range(0).select().limit(0))
        return self.spark.read.schema(self.spec.schema).parquet(*paths)


def _get_active_folders(loads: list[Load]) -> tuple[list[str], list[str]]:
    """Return the base and delta paths from the last replace onward, split at the first upsert."""
    start = max(
        (i for i, load in enumerate(loads) if load.kind == "replace"), default=0
    )
    active_loads = loads[start:]
    split = next(
        (i for i, load in enumerate(active_loads) if load.kind == "upsert"),
        len(active_loads),
    )
    paths = [load.path for load in active_loads]
    return paths[:split], paths[split:]
