"""Detect near-duplicate embeddings with sorted random-projection LSH (Charikar, STOC 2002).

Each pass sorts the vectors by a signature made of the sign bits of random projections. A vector's
*candidates* are those within a window of ranks around it, plus all vectors in its *bucket* (the run
sharing its signature prefix). The prefix length is chosen to keep buckets small. A large bucket is
a cluster of near duplicates that the window alone would not cover, and is compared in bounded tiles.

Candidates are verified by cosine similarity. Each pair is counted only in the first pass that
generates it, so links are merged and counted across passes without materializing the edge list.

The core of a dense cluster is fully connected (see `crowds`). Its vectors are contiguous within
their bucket and are compared only with candidates outside the core, so the cost is linear rather
than quadratic in the core's size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loadwright.llm.arrays import lists_to_matrix, scaled_matrix
from loadwright.llm.crowds import Crowds, links_within_cores
from loadwright.llm.exchange import Spool
from loadwright.llm.linking import (
    LABEL_COLUMNS,
    LINKS_SCHEMA,
    collapse_duplicates,
    label_rows,
    summarise_links,
)
from loadwright.llm.workspace import Workspace, with_row_id
from loadwright.operators.joins import join_dimension
from loadwright.operators.numbering import with_serial_id
from loadwright.storage import materialize

SIGNATURE_BITS = 62


@dataclass(frozen=True)
class LshConfig:
    """Tuning parameters for the LSH search.

    Attributes:
        recall: Minimum probability, for any data, of finding a pair exactly at the threshold. More
            similar pairs are more likely to be found. Determines the number of passes.
        window: Number of ranks to compare on either side of a vector.
        run_vectors: Approximate bucket size for unrelated vectors.
        segment_vectors: Number of vectors per segment. Each task compares two segments.
        at_once: Number of passes that use disk space at the same time.
        seed: Seed for the random projections.
        sample_vectors: Sample size for finding cluster centroids. Clusters missed by the sample
            fall back to pairwise comparison.
    """

    recall: float = 0.99
    window: int = 32
    run_vectors: int = 128
    segment_vectors: int = 512
    at_once: int = 6
    seed: int = 0
    sample_vectors: int = 2048

    def plan(self, vectors: int, threshold: float) -> tuple[int, int]:
        """Return the bucket prefix length in bits and the number of passes."""
        prefix_bits = ceil(log2(max(1, vectors / self.run_vectors)))
        collision_prob = (1 - acos(threshold) / pi) ** prefix_bits
        return prefix_bits, (
            1
            if collision_prob == 1
            else ceil(log(1 - self.recall) / log(1 - collision_prob))
        )


def group_similar_embeddings(
    rows: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    passes: LshConfig = LshConfig(),
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `threshold`.

    Adds `n_links` (the number of other rows linked directly), `component_id` (the smallest ID in
    the connected component) and `kept` (true for one row per component, which has that ID).
    Results are deterministic.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked.
    Vectors of different dimensions never link to each other. Otherwise, identical vectors and
    duplicate rows always link. Null IDs sort last, so `component_id` is null only if all IDs in the
    component are null. Empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < passes.recall < 1:
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    workspace = Workspace(rows, id=id_column, vector=vector_column)
    hashes = array(xxhash64("vector"), xxhash64(size("vector"), "vector"))
    is_valid = _is_valid_vector(col("vector"))
    digest = when(is_valid, hashes).otherwise(array("row"))
    hashed_df = with_row_id(workspace.rows).withColumn("digest", digest)
    nodes_df = Spool(collapse_duplicates(hashed_df, "vector")).rows
    vectors_df = nodes_df.filter(is_valid)
    num_vectors = vectors_df.count()
    prefix_bits, num_passes = passes.plan(num_vectors, threshold)
    clusters = Crowds.fit(vectors_df, num_vectors, threshold, passes.sample_vectors)
    with Spool(
        _rank_vectors(vectors_df, clusters, prefix_bits, num_passes, passes.seed)
    ) as ranked_df:
        pass_batches = batched(range(num_passes), passes.at_once)
        link_dfs = [
            Spool(_find_links(ranked_df, batch, threshold, passes)).rows
            for batch in pass_batches
        ]
        if clusters.centres:
            link_dfs.append(Spool(links_within_cores(ranked_df)).rows)
    return workspace.result(
        label_rows(hashed_df, nodes_df, reduce(DataFrame.union, link_dfs)),
        *LABEL_COLUMNS,
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def _rank_vectors(
    vectors: DataFrame, clusters: Crowds, prefix_bits: int, count: int, seed: int
) -> DataFrame:
    """Return each vector with its `core` ID and its sort position in each pass (`places`).

    Each position holds the vector's `rank` and the `first` and `last` ranks of its bucket. For core
    members, `core_first` and `core_last` give the core's rank range within the bucket.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["width"].to_numpy()
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                matrix = scaled_matrix(dim_batch["vector"])
                keys = dim_batch.drop_columns("vector")
                keys = keys.append_column("core", pa.array(clusters.cores_of(matrix)))
                for pass_index in range(count):
                    planes = np.random.default_rng([seed, pass_index]).normal(
                        size=(dim, SIGNATURE_BITS)
                    )
                    signatures = (matrix @ planes > 0) @ (
                        1 << np.arange(SIGNATURE_BITS)
                    )
                    pass_keys = keys.append_column(
                        "nth", pa.array(np.full(len(dim_batch), pass_index))
                    )
                    yield pass_keys.append_column("signature", pa.array(signatures))

    schema = (
        "node bigint, lot bigint, width int, core bigint, nth bigint, signature bigint"
    )
    signatures_df = (
        vectors.withColumns({"lot": col("digest")[0], "width": size("vector")})
        .select("node", "lot", "width", "vector")
        .mapInArrow(compute_signatures, schema)
        .withColumn("bits", shiftright("signature", SIGNATURE_BITS - prefix_bits))
    )
    bucket_keys = ["nth", "width", "bits"]
    ranks_df = with_serial_id(
        signatures_df, [*bucket_keys, "core", "signature", "lot"], "rank", start=0
    )
    ranks_df = ranks_df.select(
        "node", "core", "rank", struct(*bucket_keys, "core").alias("stretch")
    )
    bucket_window = Window.partitionBy(*[f"stretch.{name}" for name in bucket_keys])
    in_core = col("stretch.core") > 0
    bounds_df = (
        ranks_df.groupBy("stretch")
        .agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
        .select(
            "stretch",
            F.min("low").over(bucket_window).alias("first"),
            F.max("high").over(bucket_window).alias("last"),
            when(in_core, col("low")).alias("core_first"),
            when(in_core, col("high")).alias("core_last"),
        )
    )
    position = struct("rank", "first", "last", "core_first", "core_last")
    positions_df = (
        join_dimension(ranks_df, materialize(bounds_df), "stretch")
        .groupBy("node")
        .agg(
            first("core").alias("core"),
            sort_array(collect_list(position)).alias("places"),
        )
    )
    return positions_df.join(vectors.select("node", "copies", "vector"), "node")


def _find_links(
    ranked: DataFrame, batch: tuple, threshold: float, passes: LshConfig
) -> DataFrame:
    """Return the links first found in this batch of passes, excluding within-core links."""
    tiles = _tiles(ranked, batch, passes).groupBy("nth", "width", "low", "high")
    return tiles.applyInArrow(
        lambda tile: _compare(tile, threshold, passes.window), LINKS_SCHEMA
    )


def _tiles(ranked: DataFrame, batch: tuple, passes: LshConfig) -> DataFrame:
    """Pair each vector's rank segment (`own`) with every segment holding a candidate (`other`)."""
    position = col("places")[col("nth")]
    position_history = F.slice("places", 1, col("nth") + 1)
    rank = position["rank"]
    min_rank = greatest(least(rank - passes.window, position["first"]), lit(0))
    max_rank = greatest(rank + passes.window, position["last"])

    def segment_id(rank: Column) -> Column:
        return floor(rank / passes.segment_vectors)

    def segment_range(low: Column, high: Column) -> Column:
        return when(low <= high, sequence(segment_id(low), segment_id(high))).otherwise(
            array()
        )

    lower_segments = segment_range(min_rank, coalesce(position["core_first"], rank) - 1)
    upper_segments = segment_range(coalesce(position["core_last"], rank) + 1, max_rank)
    members_df = ranked.withColumn("nth", explode(lit(list(batch)))).select(
        *("node", "copies", "core", "vector", "nth"),
        size("vector").alias("width"),
        position_history["rank"].alias("ranks"),
        position_history["first"].alias("runs"),
        segment_id(rank).alias("own"),
        explode(array_union(lower_segments, upper_segments)).alias("other"),
    )
    return members_df.withColumns(
        {"low": least("own", "other"), "high": greatest("own", "other")}
    )


def _compare(tile: pa.Table, threshold: float, window: int) -> pa.Table:
    """Return the links between a tile's two segments, which may be the same segment."""
    segment_ids = tile["own"].to_numpy()
    core_ids = tile["core"].to_numpy()
    lower, upper = (
        np.flatnonzero(segment_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    matrix = scaled_matrix(tile["vector"].combine_chunks())
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    is_match = (
        matrix[lower] @ matrix[upper].T / np.outer(norms[lower], norms[upper])
        >= threshold
    )
    is_match &= (core_ids[lower, None] != core_ids[upper]) | (core_ids[upper] == 0)
    left, right = np.nonzero(
        np.triu(is_match, 1) if tile["low"][0] == tile["high"][0] else is_match
    )
    left, right = lower[left], upper[right]
    ranks, buckets = (
        lists_to_matrix(tile[name].combine_chunks()).T for name in ("ranks", "runs")
    )
    for pass_number, (rank, bucket) in enumerate(zip(ranks, buckets), start=1):
        is_candidate = (np.abs(rank[left] - rank[right]) <= window) | (
            bucket[left] == bucket[right]
        )
        keep_mask = is_candidate if pass_number == len(ranks) else ~is_candidate
        left, right = left[keep_mask], right[keep_mask]
    return summarise_links(tile, left, right)
