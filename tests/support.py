"""Test helpers for comparing results and building small data directories."""

import io
import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loadwright.sources.datasets import SCHEMAS

JSON_COLUMNS = ("doc", "json")


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir, statement: str) -> list[dict]:
    """Run DuckDB SQL against the tables in a data directory."""
    return _run_sql(data_dir, statement)[1]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Compare rows as multisets, rounding floats to 12 significant digits and parsing JSON."""
    actual_counts, expected_counts = (
        Counter(map(_normalise_row, rows)) for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (extra[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(extra)} surplus, {len(missing)} missing"


def assert_matches_sql(df: DataFrame, data_dir, statement: str) -> None:
    columns, expected = _run_sql(data_dir, statement)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def append_to_table(data_dir, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table. Columns missing from a row are null."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    reference = pq.ParquetDataset(
        Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{table_name}.parquet")
    )
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, reference.schema), part_path)


def write_tables(data_dir, files: int = 1, **tables: list[dict]) -> str:
    """Create a data directory from the given rows. Unspecified tables are written empty."""
    for name in SCHEMAS:
        for file_index in range(files):
            append_to_table(data_dir, name, tables.get(name, [])[file_index::files])
    return str(data_dir)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    stages = []
    context.addJobTag(tag)
    try:
        yield stages
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    # In a long-running session, skipped stages are evicted from the status store immediately.
    retained_ids = [
        stage_id
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id).isDefined()
    ]
    attempts = map(context.statusStore().lastStageAttempt, retained_ids)
    stages += [stage for stage in attempts if stage.numCompleteTasks()]
    assert len(stages) >= len(jobs) > 0


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing any `except Exception` cleanup."""


def crash_on_nth_call(
    monkeypatch, module, function_name: str, call_number: int = 1
) -> None:
    """Patch a function to raise SimulatedCrash on its nth call. Other calls run normally."""
    original = getattr(module, function_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(module, function_name, wrapper)


def get_data_file_mtimes(directory) -> dict[Path, int]:
    """Return the modification time of each data file under a directory, recursively."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def text_of(directory) -> str:
    """Concatenate the text of all part files in a directory, in filename order."""
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(directory).glob("part-*"))
    )


def _run_sql(data_dir, statement: str) -> tuple[list[str], list[dict]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {name} as from read_parquet('{files}')")
        result = connection.sql(statement)
        return result.columns, [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def _normalise_row(row: dict) -> tuple:
    return _normalise_value(
        {
            name: (
                json.loads(value)
                if name in JSON_COLUMNS and isinstance(value, str)
                else value
            )
            for name, value in row.items()
        }
    )


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalise_value(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return ("list", *map(_normalise_value, value))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, float | Decimal):
        return ("nan",) if math.isnan(value) else float(f"{value:.12g}")
    return value
