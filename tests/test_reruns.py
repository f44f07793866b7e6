"""Tests for the output of write jobs, including reruns after an interruption.

All passwords and malformed responses in this module are synthetic test data.
"""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from loadwright.operators.constraints import ConstraintError
from loadwright.plans.cities import loads as city_loads
from loadwright.plans.cities.records import CITIES
from loadwright.plans.clinical import exports, reports
from loadwright.plans.clinical import loads as clinical_loads
from loadwright.plans.feeds import screening
from loadwright.plans.users import loads as user_loads
from loadwright.sinks.tables import Table
from loadwright.sources.datasets import SCHEMAS
from tests.awkward import make_city_body, make_response, make_user_body
from tests.support import (
    get_data_file_mtimes,
    append_to_table,
    read_table_rows,
    text_of,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        user_loads.user_upsert,
        user_loads.user_daily_catchup,
        clinical_loads.diagnosis_latest_day_load,
    ],
)
def test_rerun_does_not_modify_table_files(spark, small_dir, out, job):
    def run_and_get_mtimes():
        job(spark, small_dir, out)
        return {
            path: mtime
            for path, mtime in get_data_file_mtimes(out).items()
            if "quarantine" not in path.parts
        }

    assert run_and_get_mtimes() == run_and_get_mtimes()


def test_every_user_response_is_loaded_or_quarantined(spark, tmp_path, out):
    responses = [
        make_response(1, make_user_body("a")),
        make_response(2, make_user_body("a", first="Later")),
        make_response(3, make_user_body(None)),
        make_response(4, "<html>"),
        make_response(5, make_user_body("b"), status=500),
    ]
    users_df = user_loads.user_ingest_staged(
        spark, write_tables(tmp_path, user_responses=responses * 2), out
    )
    assert [tuple(row) for row in users_df.collect()] == [
        ("Ana", "O'Neil", "Twin", "someone", "made-up[1]", "a")
    ]
    assert text_of(f"{out}/staging/users").startswith(
        "Ana,O'Neil,Twin,someone,made-up[1],a"
    )
    rejected_df = spark.read.parquet(f"{out}/quarantine/user_responses").select(
        "response_id", "reason"
    )
    assert sorted(rejected_df.collect()) == [
        (3, "no_email"),
        (4, "malformed"),
        (5, "http_error"),
    ]
    duplicates_df = spark.read.parquet(f"{out}/quarantine/repeated_emails")
    assert duplicates_df.select("response_id").collect() == [(2,)]


def test_strict_load_raises_on_duplicate_email(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_responses=[make_response(n, make_user_body("a")) for n in (1, 1)]
    )
    assert user_loads.user_ingest(spark, data_dir, on_conflict="error").count() == 1
    append_to_table(data_dir, "user_responses", [make_response(2, make_user_body("a"))])
    with pytest.raises(ConstraintError):
        user_loads.user_ingest(spark, data_dir, on_conflict="error")


def test_incomplete_runs_are_quarantined_with_missing_slots(spark, tmp_path, out):
    responses = [
        make_response(n, make_user_body(f"e{n}"), slot=n) for n in (1, 2, 4, 6)
    ]
    data_dir = write_tables(
        tmp_path, user_responses=[*responses, make_response(9, None, run_id=2)]
    )
    assert user_loads.user_ingest_fanout(spark, data_dir, out).isEmpty()
    missing_slots = dict(
        spark.read.parquet(f"{out}/quarantine/incomplete_runs").collect()
    )
    assert missing_slots == {1: [3, 5], 2: [1, 2, 3, 4, 5]}
    append_to_table(
        data_dir,
        "user_responses",
        [make_response(n, make_user_body(f"e{n}"), slot=n) for n in (3, 5)],
    )
    assert user_loads.user_ingest_fanout(spark, data_dir, out).count() == 5
    missing_slots = dict(
        spark.read.parquet(f"{out}/quarantine/incomplete_runs").collect()
    )
    assert missing_slots == {2: [1, 2, 3, 4, 5]}


def test_city_refresh_overwrites_table_only_with_valid_data(spark, tmp_path, out):
    initial_response = make_response(
        1, make_city_body(("007", "US", 1372, ["pm25"])), country="US"
    )
    data_dir = write_tables(tmp_path, city_responses=[initial_response])
    table = Table(spark, f"{out}/cities", CITIES)

    def run_refresh(country: str = "US") -> list[tuple]:
        return list(
            map(
                tuple,
                city_loads.city_table_refresh(spark, data_dir, out, country).collect(),
            )
        )

    assert run_refresh() == [(1, "007", "US", 1372, ["pm25"])]
    assert "007;US;1372;{pm25}\n" in text_of(f"{out}/staging/cities")
    overflow_body = make_city_body(("A", "US", 1, []), ("B", "US", 3_000_000_000, []))
    append_to_table(
        data_dir,
        "city_responses",
        [make_response(2, overflow_body, country="US", run_date=date(2020, 1, 3))],
    )
    assert run_refresh() == [(1, "007", "US", 1372, ["pm25"])]
    assert (
        spark.read.parquet(f"{out}/quarantine/city_responses").first().reason
        == "count_overflow"
    )
    assert run_refresh("ES") == [] and table.read().count() == 1
    append_to_table(
        data_dir,
        "city_responses",
        [make_response(3, make_city_body(), country="US", run_date=date(2020, 1, 4))],
    )
    assert run_refresh() == [] and table.read().count() == 0


def test_later_city_files_continue_id_sequence(spark, tmp_path, out):
    def make_file_rows(file_id: int, *lines: str) -> list[dict]:
        return [
            {"file_id": file_id, "line_no": n, "line": line}
            for n, line in enumerate(lines, 1)
        ]

    data_dir = write_tables(
        tmp_path,
        city_staging=make_file_rows(5, "a;PT;1;", "b;PT;2;")
        + make_file_rows(6, "c;PT;3;", "d;PT"),
    )
    city_loads.city_bulk_load(spark, data_dir, out)
    append_to_table(data_dir, "city_staging", make_file_rows(4, "e;PT;5;{}"))
    loaded_df = city_loads.city_bulk_load(spark, data_dir, out).select("id", "city")
    assert sorted(loaded_df.collect()) == [(1, "a"), (2, "b"), (3, "e")]
    assert spark.read.parquet(f"{out}/quarantine/city_files").collect() == [
        (6, 2, "field_count")
    ]


def test_late_diagnoses_rewrite_only_affected_partitions(spark, out):
    def merge_batch(batch_name: str, *days: int | None):
        rows = [(1, 1, day and datetime(2020, 1, day), None) for day in days]
        diagnoses_df = spark.createDataFrame(rows, SCHEMAS["patient_disease"])
        return clinical_loads.merge_late_diagnoses(diagnoses_df, batch_name, out)

    target = merge_batch("first", 1, 2, None)
    day_1_mtimes = get_data_file_mtimes(f"{target.path}/day=2020-01-01")
    merge_batch("second", 2, 2, 3, None)
    merged_mtimes = get_data_file_mtimes(target.path)
    merge_batch("second", 2, 2, 3, None)
    assert (
        day_1_mtimes.items() <= merged_mtimes.items()
        and get_data_file_mtimes(target.path) == merged_mtimes
    )
    stored_rows = spark.read.parquet(target.path).collect()
    assert sorted(row.day.day for row in stored_rows) == [1, 2, 2, 2, 3]
    assert spark.read.parquet(f"{out}/quarantine/undated_diagnoses").count() == 2


def test_report_files_have_their_published_headers(spark, awkward_dir, out):
    for row in reports.clinical_reports_run(spark, awkward_dir, out).collect():
        assert text_of(f"{out}/{row.report}").startswith(f"{row.header}\n")
    exports.patient_sample_export(spark, awkward_dir, out)
    assert text_of(f"{out}/patient_sample").startswith(
        "row_index,id,sex,name,birth_date,address.city,"
    )


def test_json_report_is_single_array_or_null(spark, awkward_dir, empty_dir, out):
    records = reports.disease_counts_json_export(spark, awkward_dir, out).collect()
    assert json.loads(text_of(f"{out}/disease_counts_json")) == [
        row.asDict() for row in records
    ]
    reports.disease_counts_json_export(spark, empty_dir, out)
    assert text_of(f"{out}/disease_counts_json") == "null\n"
    assert text_of(f"{out}/disease_counts_csv") == "name_disease,number_pacients\n"


def test_missing_technical_column_fails_before_writing(spark, small_dir, tmp_path, out):
    countries_df = spark.read.parquet(f"{small_dir}/countries.parquet")
    countries_df.drop("tld").write.parquet(str(tmp_path / "countries.parquet"))
    with pytest.raises(KeyError, match="tld"):
        reports.countries_export(spark, str(tmp_path), out)
    assert not Path(out).exists()


def test_responses_are_partitioned_by_validity_with_bodies_preserved(
    spark, awkward_dir, out
):
    screening.envelope_validation(spark, awkward_dir, out)
    bodies_by_id = {
        row["response_id"]: row["body"]
        for row in read_table_rows(awkward_dir, "user_responses")
    }
    for folder in ("accepted", "quarantined"):
        partition_df = spark.read.parquet(f"{out}/responses/folder={folder}")
        for row in partition_df.filter("feed = 'users'").collect():
            assert (row.outcome in ("ok", "empty")) == (folder == "accepted")
            assert row.body == bodies_by_id.pop(row.response_id)
    assert not bodies_by_id
