"""Tests for parallel reads of large delimited files. All malformed lines are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from loadwright.operators.constraints import TableSpec
from loadwright.plans.chores.outputs import load_city_files, read_city_files
from loadwright.session import overriding
from loadwright.sinks.loads import bulk_load_csv
from loadwright.sinks.tables import Table
from loadwright.sources.delimited import csv_scan, record_scan
from tests.support import stages_run


@pytest.fixture
def folder(spark, tmp_path):
    """Yield an input directory, with maxPartitionBytes lowered so that small files are split."""
    (tmp_path / "files").mkdir()
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        yield tmp_path / "files"


def test_single_line_records_are_read_and_numbered_in_parallel(spark, folder, out):
    (folder / "a.csv").write_text("".join(f'{n};"x;""{n}";"";\n' for n in range(200)))
    columns = {"n": "int", "text": "string", "empty": "string", "none": "string"}
    scan_df = csv_scan(spark, str(folder), TableSpec(columns).schema, ";")
    assert scan_df.select(spark_partition_id()).distinct().count() > 4
    table = Table(spark, out, TableSpec({"id": "bigint"} | columns, key=("id",)))
    bulk_load_csv(str(folder), table, list(columns), ";")
    assert sorted(table.read().collect()) == [
        (n + 1, n, f'x;"{n}', "", None) for n in range(200)
    ]


def test_multiline_records_are_read_across_split_boundaries(spark, folder):
    fields = ["plain", '"a""b"', '"two\nlines"', '"\n\n""\n"', ""]
    records = [f"{n};{fields[n % 5]};{fields[n // 5 % 5]}" for n in range(150)]
    (folder / "a.csv").write_text("".join(f"{record}\n" for record in records))
    actual = record_scan(spark, str(folder)).orderBy("line_no").collect()
    assert [row.line for row in actual] == records


def test_small_files_in_many_directories_are_packed_into_few_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for n in range(200 * cores):
        (tmp_path / f"feed={n}").mkdir()
        (tmp_path / f"feed={n}" / "a.csv").write_text(f"{n};a\n{n};b\n")
    with stages_run(spark) as stages:
        records_df = record_scan(spark, str(tmp_path))
    assert max(stage.numTasks() for stage in stages) <= 4 * cores
    actual = [
        (row.file_id.split("/")[-2], row.line_no, row.line)
        for row in records_df.collect()
    ]
    assert sorted(actual) == sorted(
        (f"feed={n}", line_no, f"{n};{text}")
        for n in range(200 * cores)
        for line_no, text in enumerate("ab", 1)
    )


def test_malformed_file_is_fully_rejected_and_valid_files_are_loaded(
    spark, folder, out
):
    files = {
        "a": 'A;PT;1;\n"B\nb";PT;2;{o3}\n',
        "b": 'C;PT;3;\n"D;PT;4;\n',
        "c": "E;PT;5;{}",
    }
    for name, text in files.items():
        (folder / name).write_text(text)
    scanned_rows = read_city_files(spark, str(folder)).collect()
    outcomes = sorted((row.file_id[-1], row.outcome) for row in scanned_rows)
    assert outcomes == [("a", "ok"), ("a", "ok"), ("b", "refused"), ("c", "ok")]
    for _ in range(2):
        loaded_df = load_city_files(spark, str(folder), out).select("id", "city")
        assert sorted(loaded_df.collect()) == [(1, "A"), (2, "B\nb"), (3, "E")]
    rejected_df = spark.read.parquet(f"{out}/quarantine/city_files").drop("file_id")
    assert rejected_df.collect() == [(2, "bad_quoting")]
