"""Test analysis jobs on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

from loadwright.plans.cities.analyses import city_refresh_diff, pollutant_coverage
from loadwright.plans.clinical.analyses import (
    disease_weekly_trend,
    link_integrity_audit,
)
from loadwright.plans.clinical.loads import disease_counts_incremental
from loadwright.plans.feeds.screening import payload_schema_profile
from loadwright.plans.users.audits import ingest_reconciliation
from tests.awkward import make_city_body, make_response, make_user_body
from tests.support import append_to_table, write_tables

DAY_2, DAY_5 = date(2020, 1, 2), date(2020, 1, 5)
DAY_5_RUN_METADATA = {"run_date": DAY_5, "fetched_at": datetime(2020, 1, 5)}


def links(*rows: tuple) -> list[dict]:
    return [
        dict(zip(["patient_id", "disease_id", "diagnosed_at"], row)) for row in rows
    ]


def test_refresh_diff_compares_with_previous_available_snapshot(spark, tmp_path):
    before = [
        ("same", 1, None),
        ("gone", 2, []),
        ("grown", 3, []),
        ("swapped", 4, ["a", "b"]),
    ]
    after = [
        ("same", 1, None),
        ("new", 5, []),
        ("grown", 6, []),
        ("swapped", 4, ["b", "a"]),
    ]
    older_body, newer_body = (
        make_city_body(*[(city, "PT", count, codes) for city, count, codes in snapshot])
        for snapshot in (before, after)
    )
    responses = [
        make_response(1, older_body),
        make_response(2, newer_body, **DAY_5_RUN_METADATA),
        make_response(3, "", **DAY_5_RUN_METADATA),
    ]
    changes_df = city_refresh_diff(
        spark, write_tables(tmp_path, city_responses=responses)
    )
    assert sorted(changes_df.collect()) == [
        (DAY_5, "PT", "gone", "removed", 2, None),
        (DAY_5, "PT", "grown", "changed", 3, 6),
        (DAY_5, "PT", "new", "added", None, 5),
        (DAY_5, "PT", "swapped", "changed", 4, 4),
    ]


def test_pollutant_coverage_uses_latest_record_per_city(spark, tmp_path):
    older_body = make_city_body(
        ("A", "PT", 1, ["so2"]), ("B", "PT", 20, ["o3", "O3"]), ("C", "PT", 3, None)
    )
    newer_body = make_city_body(("A", "PT", 10, ["o3", "o3", None]), ("D", "PT", 4, []))
    data_dir = write_tables(
        tmp_path,
        city_responses=[make_response(1, older_body), make_response(2, newer_body)] * 2,
    )
    assert sorted(pollutant_coverage(spark, data_dir).collect()) == [
        ("PT", "O3", 1, 20, 0.25),
        ("PT", "o3", 2, 30, 0.5),
    ]


def test_weekly_trend_treats_missing_previous_week_as_zero(spark, tmp_path):
    visits = [(1, 6), (1, 12), (None, 12), (1, 13), (2, 19), (2, 27)]
    rows = links(
        *[(patient_id, 1, datetime(2020, 1, day)) for patient_id, day in visits],
        (3, 1, None)
    )
    data_dir = write_tables(tmp_path, patient_disease=rows, disease=[{"id": 1}])
    assert sorted(disease_weekly_trend(spark, data_dir).collect()) == [
        (1, date(2020, 1, 6), 3, 1, 0, 3),
        (1, date(2020, 1, 13), 2, 1, 3, 5),
        (1, date(2020, 1, 27), 1, 0, 0, 6),
    ]


def test_link_can_fail_multiple_integrity_checks(spark, tmp_path):
    rows = links(
        (1, 1), (1, 1), (1, 1), (9, 8), (9, 8), (None, 1), (2, None), (None, None)
    )
    id_rows = [{"id": key} for key in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, patient_disease=rows, patient=id_rows, disease=id_rows
    )
    assert sorted(link_integrity_audit(spark, data_dir).collect()) == [
        ("null_disease_id", 8, 2),
        ("null_patient_id", 8, 2),
        ("repeated_pair", 8, 3),
        ("unknown_disease_id", 8, 2),
        ("unknown_patient_id", 8, 2),
        ("unlinked_disease", 3, 2),
        ("unlinked_patient", 3, 1),
    ]


def test_reconciliation_accounts_for_every_row_by_run_date(spark, tmp_path):
    responses = [make_response(1, make_user_body("a"))] * 3 + [
        make_response(2, make_user_body("stored"))
    ]
    responses += [
        make_response(3, make_user_body("a"), **DAY_5_RUN_METADATA),
        make_response(4, "[]", **DAY_5_RUN_METADATA),
    ]
    data_dir = write_tables(
        tmp_path, user_responses=responses, stored_users=[{"email": "stored"}]
    )
    assert sorted(ingest_reconciliation(spark, data_dir).collect()) == [
        (DAY_2, 4, 2, 0, 1, 0, 1),
        (DAY_5, 2, 0, 1, 0, 1, 0),
    ]


def test_schema_profile_has_one_row_per_path_and_type(spark, tmp_path):
    older_body = (
        '{"results": [{"a": {"B": 1}, "c": [{"d": 1}], "e": {}}, {"a": null}, 7]}'
    )
    newer_body = '{"results": [{"a": {"B": 2.5}}, {"a": {"B": "2"}}]}'
    responses = [
        make_response(1, older_body),
        make_response(1, older_body),
        make_response(2, newer_body, **DAY_5_RUN_METADATA),
    ]
    profile_df = payload_schema_profile(
        spark, write_tables(tmp_path, user_responses=responses)
    )
    assert sorted(profile_df.collect()) == [
        ("users", "a", "null", 1, DAY_2, DAY_2),
        ("users", "a.B", "number", 2, DAY_2, DAY_5),
        ("users", "a.B", "string", 1, DAY_5, DAY_5),
        ("users", "c", "array", 1, DAY_2, DAY_2),
    ]


def test_incremental_counts_merge_late_rows_idempotently(spark, tmp_path, out):
    def make_diagnoses(*months: int) -> list[dict]:
        return [
            {"disease_id": 7, "recorded_at": datetime(2020, month, 9)}
            for month in months
        ]

    data_dir = write_tables(tmp_path / "data", patient_disease=make_diagnoses(2))
    assert disease_counts_incremental(spark, data_dir, out).first() == (
        date(2020, 2, 1),
        7,
        1,
        1,
    )
    append_to_table(data_dir, "patient_disease", make_diagnoses(2, 2, 3))
    for _ in range(2):
        assert sorted(disease_counts_incremental(spark, data_dir, out).collect()) == [
            (date(2020, 2, 1), 7, 3, 3),
            (date(2020, 3, 1), 7, 1, 4),
        ]
