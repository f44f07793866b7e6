from math import inf, nan

import numpy as np
import pytest

from loadwright.llm import embedding_dedup
from loadwright.llm.embedding_dedup import LshConfig, group_similar_embeddings
from tests.llm.corpora import collect_by_id, compute_degrees_and_components

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def get_actual_and_expected_groups(spark, matrix: np.ndarray, config: LshConfig):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9).tolist()
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    rows_by_id = collect_by_id(
        group_similar_embeddings(vectors_df, passes=config), "vec_id"
    )
    actual = [
        (rows_by_id[n].n_links, rows_by_id[n].component_id) for n in range(len(matrix))
    ]
    return actual, compute_degrees_and_components(
        len(matrix), lambda i, j: adjacency[i][j]
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base, orthogonal = np.linalg.qr(rng.normal(size=(600, 48, 2)))[0].transpose(2, 0, 1)
    cosines = np.where(np.arange(600) < 400, 0.901, 0.899)[:, None]
    matrix = np.vstack(
        [base, 3 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    config = LshConfig(window=2, run_vectors=20, segment_vectors=200)
    actual, expected = (
        np.array(rows)[:, 0]
        for rows in get_actual_and_expected_groups(spark, matrix, config)
    )
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.97


@pytest.mark.parametrize("sample_vectors", [0, 2048])
def test_counts_each_link_once_in_cluster_larger_than_window(spark, sample_vectors):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=32) + 0.1 * rng.normal(size=(150, 32))
    matrix = rng.permutation(
        np.vstack([cluster, cluster[:30], rng.normal(size=(220, 32))])
    )
    config = LshConfig(0.9999, 3, 30, 40, sample_vectors=sample_vectors)
    actual, expected = get_actual_and_expected_groups(spark, matrix, config)
    assert actual == expected


def test_overlapping_clusters_of_varying_density_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=24) + 0.33 * rng.normal(size=(3, 24))
    noise_scales = rng.uniform(0.01, 0.45, size=(360, 1))
    clusters = np.repeat(centroids, 120, axis=0) + noise_scales * rng.normal(
        size=(360, 24)
    )
    matrix = rng.permutation(
        np.vstack([clusters, clusters[::9], rng.normal(size=(80, 24))])
    )
    actual, expected = get_actual_and_expected_groups(
        spark, matrix, LshConfig(1 - 1e-7, 3, 120, 50, at_once=20)
    )
    assert actual == expected


def test_work_scales_linearly_with_cluster_size(spark, monkeypatch):
    size = 3000
    config = LshConfig(run_vectors=32, segment_vectors=64, at_once=20)
    rows_per_pass = []
    original_tiles = embedding_dedup._tiles

    def tiles_spy(ranked, batch, passes):
        members_df = original_tiles(ranked, batch, passes)
        rows_per_pass.append(members_df.count() / len(batch))
        return members_df

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=32) + 0.02 * rng.normal(size=(size, 32))
    matrix = np.vstack([cluster, rng.normal(size=(size, 32))])
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    linked_df = group_similar_embeddings(vectors_df, passes=config).filter(
        "n_links > 0"
    )
    assert linked_df.groupBy("n_links", "component_id").count().collect() == [
        (size - 1, 0, size)
    ]
    assert max(rows_per_pass) < 3 * len(matrix)


def test_invalid_vectors_and_mismatched_dimensions_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ] * 2
    vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1.1e-300],
        [1.0, 1.0, 0.0],
        *invalid_vectors,
    ]
    groups_df = group_similar_embeddings(
        spark.createDataFrame(list(enumerate(vectors)), VECTORS_SCHEMA)
    )
    assert sorted(
        groups_df.select("vec_id", "n_links", "component_id", "kept").collect()
    ) == [
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(3, len(vectors))],
    ]


def test_larger_inputs_need_more_passes_for_same_recall():
    assert LshConfig().plan(100, 0.9) == (0, 1)
    assert LshConfig().plan(50_000, 0.9) == (9, 17)
    assert LshConfig().plan(50_000, 1.0) == (9, 1)
