"""Detect dense clusters of similar vectors that are too large for pairwise comparison.

A cluster's *core* is the set of vectors within half the threshold angle of its centroid. Angular
distance is a metric, so all pairs in a core are linked and can be counted without comparing them.
"""

from dataclasses import dataclass
from math import acos, cos

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, size

from loadwright.llm.arrays import scaled_matrix

# Minimum number of sampled vectors, including itself, that a vector must match to form a cluster.
_MIN_CLUSTER_SAMPLES = 4

# Margin added to the core cosine threshold so rounding errors cannot create false links.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Crowds:
    """Unit-length cluster centroids and the minimum cosine similarity for core membership."""

    centres: tuple[np.ndarray, ...]
    core_cosine: float

    @classmethod
    def fit(
        cls, vectors: DataFrame, total: int, threshold: float, sample_vectors: int
    ) -> "Crowds":
        """Fit centroids on at most `sample_vectors` of the `total` rows, sampled by `digest`."""
        sample_key = pmod(col("digest")[0], lit(max(total, 1)))
        sample_df = (
            vectors.filter(sample_key < sample_vectors)
            .orderBy("digest")
            .limit(sample_vectors)
        )
        sample = sample_df.select("vector", size("vector").alias("width")).toArrow()
        dims, centroids = sample["width"].to_numpy(), []
        for dim in np.unique(dims):
            matrix = scaled_matrix(
                sample["vector"].filter(dims == dim).combine_chunks()
            )
            centroids += _find_centroids(_l2_normalize(matrix), threshold)
        return cls(tuple(centroids), cos(acos(threshold) / 2) + _EPSILON)

    def cores_of(self, matrix: np.ndarray) -> np.ndarray:
        """Return the 1-based ID of the first core containing each row, or 0 if there is none."""
        unit_vectors = _l2_normalize(matrix)
        core_ids = np.zeros(len(matrix), np.int64)
        for core_id, centroid in enumerate(self.centres, start=1):
            if len(centroid) == unit_vectors.shape[1]:
                core_ids[
                    (core_ids == 0) & (unit_vectors @ centroid >= self.core_cosine)
                ] = core_id
        return core_ids


def links_within_cores(nodes_df: DataFrame) -> DataFrame:
    """Return within-core links as `LINKS_SCHEMA` rows, given nodes with `copies` and `core`.

    The sample size bounds the number of cores, so the per-core totals are safe to broadcast.
    """
    members_df = nodes_df.filter("core > 0").select("node", "copies", "core")
    totals_df = members_df.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    return members_df.join(broadcast(totals_df), "core").select(
        "node", (col("rows") - col("copies")).alias("n_links"), "root"
    )


def _find_centroids(unit_vectors: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Greedily form clusters, highest-degree seed first, and return their normalized centroids."""
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    unassigned = np.ones(len(unit_vectors), bool)
    centroids = []
    for seed in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        in_cluster = adjacency[seed] & unassigned
        if unassigned[seed] and in_cluster.sum() >= _MIN_CLUSTER_SAMPLES:
            centroids += [
                *_l2_normalize(unit_vectors[in_cluster].sum(axis=0, keepdims=True))
            ]
            unassigned &= ~in_cluster
    return centroids


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
