"""Tests for model quality on held-out data, data leakage and invariance to input layout."""

from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from loadwright.plans.clinical.patterns import (
    next_diagnosis_suggestions,
    patient_segments,
)
from loadwright.plans.training.classifiers import (
    cataract_risk_scores,
    three_model_training,
)
from tests import by_hand
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

CATARACT_PATIENTS_SQL = """
    select distinct patient_id from patient_disease join disease on id = disease_id
    where name = 'Cataract'
"""


def labels(data_dir) -> dict[int, bool]:
    positive_ids = {
        row["patient_id"] for row in run_sql(data_dir, CATARACT_PATIENTS_SQL)
    }
    return {
        row["id"]: row["id"] in positive_ids
        for row in read_table_rows(data_dir, "patient")
    }


def copy_with_modified_links(data_dir, target_dir, transform, files: int = 1) -> str:
    """Copy the clinical tables, applying `transform` to the patient_disease rows."""
    tables = {
        name: read_table_rows(data_dir, name)
        for name in ("patient", "disease", "patient_disease")
    }
    return write_tables(
        target_dir,
        files,
        **tables | {"patient_disease": transform(tables["patient_disease"])},
    )


@pytest.fixture(params=["small_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_risk_scores_meet_held_out_auc_threshold_and_are_calibrated(
    spark, data_dir, out
):
    scores = pd.DataFrame(collect_rows(cataract_risk_scores(spark, data_dir, out)))
    assert sorted(zip(scores.patient_id, scores.label)) == sorted(
        labels(data_dir).items()
    )
    assert (scores.held_out == (scores.patient_id % 5 == 0)).all()
    assert scores.score.between(0, 1).all()
    test = scores[scores.held_out]
    train = scores[~scores.held_out]
    num_positives = test.label.sum()
    num_negatives = (~test.label).sum()
    u_statistic = (
        test.score.rank()[test.label].sum() - num_positives * (num_positives + 1) / 2
    )
    assert u_statistic / (num_positives * num_negatives) >= 0.8
    assert abs(train.score.mean() - train.label.mean()) <= 0.01
    assert get_data_file_mtimes(Path(out, "risk_model"))


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    cataract_ids = {
        row["id"]
        for row in read_table_rows(small_dir, "disease")
        if row["name"] == "Cataract"
    }

    def mask_held_out_labels(links):
        return [
            link
            for link in links
            if link["disease_id"] not in cataract_ids or (link["patient_id"] or 0) % 5
        ]

    baseline_scores, masked_scores = (
        dict(
            cataract_risk_scores(spark, input_dir)
            .select("patient_id", "score")
            .collect()
        )
        for input_dir in (
            small_dir,
            copy_with_modified_links(small_dir, tmp_path, mask_held_out_labels),
        )
    )
    assert masked_scores == pytest.approx(baseline_scores, abs=1e-6)


def test_patients_with_missing_values_are_scored(spark, awkward_dir):
    scores = cataract_risk_scores(spark, awkward_dir).collect()
    assert {row.patient_id: row.label for row in scores} == labels(awkward_dir)
    assert all(0 <= row.score <= 1 for row in scores)


def test_three_models_beat_majority_class_baseline(spark, data_dir, out):
    true_labels = labels(data_dir)
    held_out = {
        patient: label for patient, label in true_labels.items() if patient % 5 == 0
    }
    majority_label = (
        np.mean([label for patient, label in true_labels.items() if patient % 5]) > 0.5
    )
    results = sorted(three_model_training(spark, data_dir, out).collect())
    assert [row.model for row in results] == ["model_a", "model_b", "model_c"]
    for row in results:
        assert row[1:4] == (
            len(true_labels) - len(held_out),
            len(held_out),
            sum(held_out.values()),
        )
        assert row.accuracy > np.mean(
            [label == majority_label for label in held_out.values()]
        )
        assert row.verdict == "accurate"
        predictions = (
            spark.read.parquet(f"{out}/predictions")
            .select("patient_id", row.model)
            .collect()
        )
        assert row.accuracy == pytest.approx(
            np.mean([prediction == held_out[key] for key, prediction in predictions])
        )
        assert get_data_file_mtimes(Path(out, "models", row.model))


def test_models_predict_after_session_has_used_observation(spark, tmp_path):
    spark.range(1).observe(Observation(), count("*")).collect()
    data_dir = write_tables(
        tmp_path,
        patient=[{"id": key, "insured": key % 2 == 0} for key in range(100)],
        disease=[{"id": 1, "name": "Cataract"}],
        patient_disease=[
            {"patient_id": key, "disease_id": 1} for key in range(0, 100, 2)
        ],
    )
    assert [
        row.accuracy for row in three_model_training(spark, data_dir).collect()
    ] == [1.0] * 3


def test_suggestions_beat_popularity_baseline(spark, data_dir):
    history = by_hand.collect_disease_sets(data_dir, "diagnosed_at < '2020-03-01'")
    held_out = by_hand.collect_disease_sets(data_dir, "diagnosed_at >= '2020-03-01'")
    frequency = Counter(
        disease for diseases in history.values() for disease in diseases
    )
    popular_diseases = sorted(
        frequency, key=lambda disease: (-frequency[disease], disease)
    )
    suggestions = defaultdict(list)
    for patient, rank, disease in sorted(
        next_diagnosis_suggestions(spark, data_dir).collect()
    ):
        suggestions[patient].append(disease)
        assert rank == len(suggestions[patient])
    assert suggestions.keys() == history.keys()
    assert all(
        len(frequency.keys() & set(suggestions[p]) - history[p]) == 5 for p in history
    )

    def count_hits(recommend) -> int:
        return sum(
            bool(held_out[patient] & set(recommend(patient)))
            for patient in history.keys() & held_out
        )

    assert count_hits(suggestions.get) > 1.1 * count_hits(
        lambda p: [d for d in popular_diseases if d not in history[p]][:5]
    )


def test_future_diagnoses_do_not_leak_into_suggestions(spark, small_dir, tmp_path):
    def filter_before_cutoff(links):
        return [
            link
            for link in links
            if (link["diagnosed_at"] or datetime.max) < datetime(2020, 3, 1)
        ]

    assert_same_rows(
        collect_rows(
            next_diagnosis_suggestions(
                spark,
                copy_with_modified_links(small_dir, tmp_path, filter_before_cutoff),
            )
        ),
        collect_rows(next_diagnosis_suggestions(spark, small_dir)),
    )


def test_segments_reduce_variance_and_centroids_are_saved(spark, data_dir, out):
    disease_sets = by_hand.collect_disease_sets(data_dir)
    assignments = patient_segments(spark, data_dir, out).collect()
    assert sorted(row[:2] for row in assignments) == sorted(
        (p, len(diseases)) for p, diseases in disease_sets.items()
    )
    segments = np.array([row.segment for row in assignments])
    assert set(segments) == set(range(8))
    assert len(
        {(frozenset(disease_sets[row.patient_id]), row.segment) for row in assignments}
    ) == len(set(map(frozenset, disease_sets.values())))
    profiles = np.zeros((len(assignments), max(map(max, disease_sets.values())) + 1))
    for profile, row in zip(profiles, assignments):
        profile[list(disease_sets[row.patient_id])] = row.diseases**-0.5
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(8)]
    )
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.9 * total_sum_of_squares
    saved_centroids = np.zeros_like(centroids)
    for segment, disease, mean in spark.read.parquet(
        f"{out}/segment_profiles"
    ).collect():
        saved_centroids[segment, disease] = mean
    assert np.allclose(saved_centroids, centroids)


def test_segments_are_invariant_to_duplicates_and_file_layout(
    spark, small_dir, tmp_path
):
    duplicated_dir = copy_with_modified_links(
        small_dir, tmp_path, lambda links: (links + links[::3])[::-1], files=5
    )
    assert_same_rows(
        collect_rows(patient_segments(spark, duplicated_dir)),
        collect_rows(patient_segments(spark, small_dir)),
    )


def test_segments_are_invariant_to_disease_id_spacing(spark, small_dir, tmp_path):
    def read_with_scaled_ids(table_name: str, column: str) -> list[dict]:
        rows = read_table_rows(small_dir, table_name)
        return [row | {column: row[column] and row[column] * 8191} for row in rows]

    sparse_ids_dir = write_tables(
        tmp_path,
        patient=read_table_rows(small_dir, "patient"),
        disease=read_with_scaled_ids("disease", "id"),
        patient_disease=read_with_scaled_ids("patient_disease", "disease_id"),
    )
    assert_same_rows(
        collect_rows(patient_segments(spark, sparse_ids_dir)),
        collect_rows(patient_segments(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job", [patient_segments, next_diagnosis_suggestions, cataract_risk_scores]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_model_accuracy_is_null_for_empty_input(spark, empty_dir):
    results = three_model_training(spark, empty_dir).collect()
    assert [tuple(row)[1:] for row in results] == [(0, 0, 0, None, "inaccurate")] * 3


@pytest.mark.parametrize("label", [False, True])
def test_models_handle_single_class_and_constant_features(spark, tmp_path, label):
    data_dir = write_tables(
        tmp_path,
        patient=[{"id": key} for key in (1, 2, 5)],
        disease=[{"id": 1, "name": "Cataract"}],
        patient_disease=[
            {"patient_id": key, "disease_id": 1} for key in (1, 2, 5) if label
        ],
    )
    assert {row.score for row in cataract_risk_scores(spark, data_dir).collect()} == {
        float(label)
    }
    assert [
        row.accuracy for row in three_model_training(spark, data_dir).collect()
    ] == [1.0] * 3
