"""Test jobs that have no reference SQL against Python implementations and error bounds."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from loadwright.plans.chores.payloads import dump_outcomes
from loadwright.plans.clinical import analyses, exports, loads, patterns, reports
from loadwright.plans.training.verdicts import accuracy_quantiles_approx
from loadwright.plans.users import audits
from loadwright.plans.users.loads import user_runs_replay
from loadwright.plans.users.records import USERS
from loadwright.plans.users.sql import VALID_USERS
from loadwright.sinks.tables import Table
from tests import by_hand
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_reports_match_hand_computed_counts(spark, tmp_path):
    disease_names = ["Cataract", "Glaucoma", "Glaucoma", "Unlinked", "cataract"]
    links = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (99, 1),
        (4, 2),
        (2, 3),
        (4, 5),
        (1, 99),
        (2, None),
    ]
    data_dir = write_tables(
        tmp_path,
        disease=[
            {"id": key, "name": name} for key, name in enumerate(disease_names, 1)
        ],
        patient=[
            {"id": key, "sex": sex} for key, sex in enumerate(["F", "M", None, "F"], 1)
        ],
        patient_disease=[
            {"patient_id": patient_id, "disease_id": disease_id}
            for patient_id, disease_id in links
        ],
    )
    counts = Counter(map(tuple, reports.disease_counts(spark, data_dir).collect()))
    assert counts == {
        ("Cataract", 5): 1,
        ("Glaucoma", 1): 2,
        ("cataract", 1): 1,
        (None, 2): 1,
    }
    assert tuple(reports.disease_by_sex(spark, data_dir).first()) == (2, 1)


def test_dump_repair_matches_python_parser(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "patient_dumps"):
        outcome, records = by_hand.parse_dump(row["dump"])
        expected.append(
            {
                "dump_id": row["dump_id"],
                "outcome": outcome,
                "records": None if records is None else len(records),
                "json": json.dumps(records) if outcome == "repaired" else None,
            }
        )
    assert_same_rows(collect_rows(exports.dump_repair(spark, data_dir)), expected)
    outcome_counts = {
        row.outcome: row.dumps for row in dump_outcomes(spark, data_dir).collect()
    }
    assert outcome_counts == Counter(row["outcome"] for row in expected)


def test_patient_dumps_to_csv_preserves_values(spark, data_dir, out):
    def match_type_or_none(value, *allowed_types):
        return value if type(value) in allowed_types else None

    expected, unreadable_rows = [], []
    for row in read_table_rows(data_dir, "patient_dumps"):
        outcome, records = by_hand.parse_dump(row["dump"])
        unreadable_rows += [row] * (outcome == "unreadable")
        for index, record in enumerate(records or []):
            patient_id, address = (
                match_type_or_none(record.get("id"), int),
                match_type_or_none(record.get("address"), dict) or {},
            )
            weight, allergies = match_type_or_none(
                record.get("weight_kg"), int, float
            ), match_type_or_none(record.get("allergies"), list)
            expected.append(
                {"dump_id": row["dump_id"], "row_index": index}
                | {
                    name: match_type_or_none(record.get(name), str)
                    for name in ("sex", "name", "birth_date", "note")
                }
                | {
                    f"address_{name}": match_type_or_none(address.get(name), str)
                    for name in ("city", "postcode", "country")
                }
                | {
                    "id": (
                        patient_id
                        if patient_id is not None and abs(patient_id) < 2**63
                        else None
                    ),
                    "insured": match_type_or_none(record.get("insured"), bool),
                    "weight_kg": weight and float(weight),
                    "allergies": allergies
                    and [match_type_or_none(allergy, str) for allergy in allergies],
                }
            )
    assert_same_rows(
        collect_rows(exports.patient_dumps_to_csv(spark, data_dir, out)), expected
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{out}/quarantine/patient_dumps")),
        unreadable_rows,
    )


def test_run_replay_matches_sequential_simulation(spark, data_dir, out):
    outcomes, emails = by_hand.simulate_runs(data_dir)
    assert_same_rows(collect_rows(user_runs_replay(spark, data_dir, out)), outcomes)
    users_df = Table(spark, f"{out}/replayed_users", USERS).read()
    assert sorted(row.email for row in users_df.collect()) == sorted(emails)


def test_identity_clusters_match_connected_components(spark, data_dir):
    accounts = run_sql(
        data_dir,
        f"select email, username from ({VALID_USERS}) union select email, username from stored_users",
    )
    expected = []
    for component in by_hand.find_connected_components(
        tuple(account.items()) for account in accounts
    ):
        emails = [value for field, value in component if field == "email"]
        cluster = {"cluster_email": min(emails), "cluster_size": len(emails)}
        expected += [{"email": email} | cluster for email in emails]
    assert_same_rows(
        collect_rows(audits.user_identity_clusters(spark, data_dir)), expected
    )


def test_finds_all_frequent_itemsets(spark, data_dir):
    baskets = list(by_hand.collect_disease_sets(data_dir).values())
    expected = [
        {
            "disease_ids": ",".join(map(str, itemset)),
            "set_size": len(itemset),
            "patients": patient_count,
        }
        for itemset, patient_count in by_hand.find_frequent_itemsets(
            baskets, max(5, len(baskets) / 200)
        ).items()
    ]
    assert_same_rows(
        collect_rows(patterns.frequent_disease_sets(spark, data_dir)), expected
    )


def test_samples_are_sorted_population_subsets_of_expected_size(spark, data_dir):
    populations = defaultdict(set)
    samples = defaultdict(list)
    for patient_id, disease_ids in by_hand.collect_disease_sets(data_dir).items():
        for disease_id in disease_ids:
            populations[disease_id].add(patient_id)
    for row in sorted(analyses.disease_patient_samples(spark, data_dir).collect()):
        assert (row.row_index, row.population) == (
            len(samples[row.disease_id]),
            len(populations[row.disease_id]),
        )
        samples[row.disease_id].append(row.patient_id)
    for disease_id, population in populations.items():
        assert samples[disease_id] == sorted(population & set(samples[disease_id]))
        assert len(samples[disease_id]) == min(20, len(population))


def test_sampling_is_uniform_and_independent_of_file_layout(spark, tmp_path):
    links = [
        {"patient_id": p, "disease_id": d}
        for p in range(40)
        for d in range(400)
        for _ in range(1 + p % 3)
    ]
    tables = {
        "patient": [{"id": p} for p in range(40)],
        "disease": [{"id": d} for d in range(400)],
    }
    single_file_dir = write_tables(tmp_path / "one", patient_disease=links, **tables)
    multi_file_dir = write_tables(
        tmp_path / "many", files=5, patient_disease=links[::-1], **tables
    )
    sample = collect_rows(analyses.disease_patient_samples(spark, single_file_dir))
    assert_same_rows(
        collect_rows(analyses.disease_patient_samples(spark, multi_file_dir)), sample
    )
    # Each patient is sampled 200 times on average, with a standard deviation of 10.
    sample_counts = Counter(row["patient_id"] for row in sample)
    assert all(160 <= sample_counts[patient_id] <= 240 for patient_id in range(40))


def test_approx_patient_counts_are_within_tolerance(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """
        select disease_id, period, count(*) as diagnoses, count(distinct patient_id) as patients
        from (select *, unnest([strftime(diagnosed_at, '%Y-%m'), 'all']) as period
            from patient_disease)
        where disease_id in (select id from disease)
            and patient_id is not null and diagnosed_at is not null
        group by all order by all
        """,
    )
    estimates = sorted(loads.disease_patients_approx(spark, data_dir).collect())
    assert [tuple(row)[:3] for row in estimates] == [
        tuple(row.values())[:3] for row in exact_rows
    ]
    for estimate, exact_row in zip(estimates, exact_rows):
        error = abs(estimate.patients_estimate - exact_row["patients"])
        assert error <= max(2, 0.05 * exact_row["patients"])


def check_quantiles(spark, data_dir):
    scores = defaultdict(list)
    for row in run_sql(
        data_dir, "from model_metrics where not isnan(accuracy) order by accuracy"
    ):
        scores[row["model"]].append(row["accuracy"])
    quantiles = accuracy_quantiles_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == [
        (m, p) for m in sorted(scores) for p in (5, 25, 50, 75, 95)
    ]
    for model, percentile, count, accuracy in quantiles:
        min_rank = bisect_left(scores[model], accuracy) + 1
        max_rank = bisect_right(scores[model], accuracy)
        tolerance = 0.001 * count + 1
        assert count == len(scores[model]) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_quantiles_are_within_rank_tolerance(spark, data_dir):
    check_quantiles(spark, data_dir)


def test_quantiles_are_within_rank_tolerance_after_merging_summaries(spark, tmp_path):
    scores = [
        {"model": "model_a", "accuracy": math.sin(n) ** 2} for n in range(400_000)
    ]
    check_quantiles(spark, write_tables(tmp_path, files=16, model_metrics=scores))


def test_email_filter_is_compact_and_has_no_false_negatives(spark, data_dir, out):
    stored_emails = {row["email"] for row in read_table_rows(data_dir, "stored_users")}
    results = audits.stored_email_screen(spark, data_dir, out).collect()
    response_counts = Counter(row["email"] for row in run_sql(data_dir, VALID_USERS))
    assert sorted(row[:2] for row in results) == sorted(response_counts.items())
    assert all(row.maybe_stored for row in results if row.email in stored_emails)
    false_positive_flags = [
        row.maybe_stored for row in results if row.email not in stored_emails
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3
    assert (
        sum(path.stat().st_size for path in get_data_file_mtimes(out))
        <= 4 * len(stored_emails) + 65_536
    )
