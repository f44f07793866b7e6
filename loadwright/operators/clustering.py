"""k-means over item sets, where a set's profile is its L2-normalised binary vector.

Centroids are stored in a table with one row per item, so neither item count nor id range is capped.
Fixed-point sums and data-driven initialisation make cluster assignments deterministic, regardless
of partitioning. MLlib's randomly initialised k-means does not guarantee that.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from loadwright.operators.joins import join_dimension
from loadwright.storage import materialize

# The fixed-point representation of 1.
_FIXED_POINT_SCALE = 1 << 20


class _Centroids(NamedTuple):
    rows: DataFrame  # one row per `item`, with one coordinate per cluster in `entries`
    squares: list[int]  # squared norm of each centroid


def cluster_sets(
    item_sets: DataFrame,
    key: str,
    items_column: str,
    num_clusters: int,
    max_iterations: int = 20,
    min_gain: float = 0.005,
) -> DataFrame:
    """Cluster materialised item sets, returning `key`, the non-empty item list and a `segment`.

    Stops when the explained fraction of the total squared norm improves by less than `min_gain`.
    """
    members = item_sets.select(key, explode(items_column).alias("item"))
    assignments = _assign_clusters(
        members, key, items_column, _init_centroids(members, num_clusters)
    )
    explained_ratio = 0.0
    for _ in range(max_iterations):
        sizes = dict(assignments.groupBy("segment").count().collect())
        centroids = _update_centroids(
            assignments, items_column, [sizes.get(i, 1) for i in range(num_clusters)]
        )
        assignments = _assign_clusters(members, key, items_column, centroids)
        sum_of_squares = sum(size * centroids.squares[i] for i, size in sizes.items())
        previous_ratio = explained_ratio
        explained_ratio = (
            sum_of_squares / _FIXED_POINT_SCALE**2 / max(sum(sizes.values()), 1)
        )
        if explained_ratio - previous_ratio < min_gain:
            break
    return assignments


def mean_profiles(assignments: DataFrame, items_column: str) -> DataFrame:
    """Return the non-zero entries of each cluster's mean profile: `segment`, `item` and `mean`."""
    weight = 1 / sqrt(F.size(items_column))
    return (
        assignments.select(
            "segment", weight.alias("weight"), explode(items_column).alias("item")
        )
        .groupBy("segment", "item")
        .agg(F.sum("weight").alias("sum"))
        .join(broadcast(assignments.groupBy("segment").count()), "segment")
        .select("segment", "item", (col("sum") / col("count")).alias("mean"))
    )


def _init_centroids(members: DataFrame, num_clusters: int) -> _Centroids:
    """Seed a centroid along each of the most frequent items, plus a catch-all at the origin.

    Rarer items get larger weights, so that sets containing several seed items are not all assigned
    to the most frequent one.
    """
    top_items = (
        members.groupBy("item")
        .count()
        .orderBy(desc("count"), "item")
        .head(num_clusters - 1)
    )
    weights = [
        round(0.01 * (1 + i / num_clusters) * _FIXED_POINT_SCALE)
        for i in range(num_clusters)
    ]
    rows = [
        (row.item, [weight * (i == cluster_id) for i, weight in enumerate(weights)])
        for cluster_id, row in enumerate(top_items)
    ]
    df = members.sparkSession.createDataFrame(
        rows, "item bigint, entries array<bigint>"
    )
    return _materialize_centroids(df, num_clusters)


def _update_centroids(
    assignments: DataFrame, items_column: str, sizes: list[int]
) -> _Centroids:
    def compute_mean(cluster_id: int, size: int) -> Column:
        total = F.sum(when(col("segment") == cluster_id, col("weight")).otherwise(0))
        return F.round(total / size).cast("bigint")

    weight = (
        (_FIXED_POINT_SCALE / sqrt(F.size(items_column))).cast("bigint").alias("weight")
    )
    entries = array(*[compute_mean(i, size) for i, size in enumerate(sizes)]).alias(
        "entries"
    )
    weighted = assignments.select(
        "segment", weight, explode(items_column).alias("item")
    )
    return _materialize_centroids(weighted.groupBy("item").agg(entries), len(sizes))


def _materialize_centroids(df: DataFrame, num_clusters: int) -> _Centroids:
    df, entries = materialize(df), col("entries")
    squared_norms = df.agg(
        *[F.sum(entries[i] * entries[i]) for i in range(num_clusters)]
    ).first()
    return _Centroids(df, [squared_norm or 0 for squared_norm in squared_norms])


def _assign_clusters(
    members: DataFrame, key: str, items_column: str, centroids: _Centroids
) -> DataFrame:
    def compute_distance(cluster_id: int, squared_norm: int) -> Column:
        dot_product = coalesce(F.sum(col("entries")[cluster_id]), lit(0)) / sqrt(
            count("*")
        )
        return struct(
            (squared_norm / _FIXED_POINT_SCALE - 2 * dot_product).alias("distance"),
            lit(cluster_id).alias("nth"),
        )

    nearest = array_min(
        array(
            *[compute_distance(*centroid) for centroid in enumerate(centroids.squares)]
        )
    )
    return materialize(
        join_dimension(members, centroids.rows, "item")
        .groupBy(key)
        .agg(
            sort_array(collect_list("item")).alias(items_column),
            nearest["nth"].alias("segment"),
        )
    )
