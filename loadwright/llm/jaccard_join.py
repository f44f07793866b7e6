"""An exact Jaccard similarity self-join on word shingles, using metric space partitioning.

Jaccard distance is a metric, so the join follows Quickjoin (Jacox and Samet, 2008). Each set is
assigned to the *home* region of its nearest pivot. It is also replicated, flagged as `guest`, to
the earlier regions whose window contains it: by the triangle inequality, a set outside the window
cannot match any set assigned to that region. Large regions are split recursively, and the sets in
each leaf region are compared exactly. Two replicas from the same split are never compared, so
every pair is found in exactly one region, and links can be counted without enumerating them.

Unrelated texts are all at distance 1 from a random pivot, so every window would contain them all.
The initial pivots are therefore selected by rare shingles, and each set's distance is computed
only to the candidate pivots found through those shingles.

Pivots cannot split a large cluster of near-duplicates. However, the sets in a region's *core*,
within half the distance threshold of its pivot, all match by the triangle inequality and need no
comparison. Only pairs with a non-core (*rim*) set are compared, in tiles of bounded size.

Hot shingles, pivots and regions are pre-aggregated before their shuffles. Aggregates are
materialized before being joined back, as only then can AQE split a skewed key across tasks.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from loadwright.llm.arrays import distinct, parent_indices
from loadwright.llm.exchange import PartitionLayout, Spool, bundle_corpus
from loadwright.llm.linking import (
    LABEL_COLUMNS,
    LINKS_SCHEMA,
    collapse_duplicates,
    label_rows,
    summarise_links,
)
from loadwright.llm.payloads import unpack_rows
from loadwright.llm.shingles import build_shingle_profiles, global_row_ids
from loadwright.llm.workspace import Workspace
from loadwright.operators.joins import join_dimension
from loadwright.storage import materialize, materialize_with_cleanup

# Tolerance added to the windows, so that floating-point rounding cannot drop a matching pair.
_EPSILON = 1e-9

# Bit n of `guest` flags a replica from the nth split, and these two bits flag the sides of a tile.
# Every split at least halves the number of pairs, so the depth never reaches these bits.
_TILE_SIDES = (1 << 61, 1 << 62)

# The number of cells of a membership matrix that are multiplied at once.
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class RegionConfig:
    """Region partitioning settings. They do not affect results.

    A region with more than `leaf_sets` sets is split around `pivots` of its members. One side of a
    tile holds about `tile_sets` sets or `tile_shingles` shingles, whichever is reached first.
    """

    leaf_sets: int = 64
    pivots: int = 8
    tile_sets: int = 512
    tile_shingles: int = 1 << 19


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    regions: RegionConfig = RegionConfig(),
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    ASCII letters are lowercased, and a text shorter than `shingle_words` words is one shingle. Adds
    `n_shingles`, `n_links` (number of other directly linked rows), `component_id` (the smallest ID
    in the connected component) and `kept` (true for one row per component, which has that ID).

    Null texts and texts with no words are never linked. Texts are never truncated. Duplicate rows
    link to each other, and one of them is kept. A null ID sorts last and is the `component_id`
    only if the component has no other ID. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingles need a word, and the threshold must be in (0, 1]")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    workspace = Workspace(docs, id=id_column, text=text_column)
    corpus = bundle_corpus(workspace.rows, layout)

    def compute_labels() -> DataFrame:
        profiles_df = build_shingle_profiles(
            corpus, workspace.rows.schema["id"].dataType, shingle_words, min_similarity
        )
        nodes_df = Spool(
            collapse_duplicates(profiles_df, "n_shingles", "rarest", "shared")
        ).rows
        links_df = _MetricJoin(
            nodes_df.filter(size("rarest") > 0), min_similarity, regions
        ).links()
        return label_rows(
            profiles_df.select("row", "digest", "n_shingles"), nodes_df, links_df
        )

    def unpack_bundle(part_id: int, payload: bytes) -> pa.Table:
        table = unpack_rows(payload)
        return table.append_column("row", [global_row_ids(part_id, table)])

    rows_df = corpus.parts.apply(
        unpack_bundle, workspace.rows.schema.toNullable().add("row", "long")
    )
    return workspace.result(
        rows_df.join(materialize_with_cleanup(compute_labels), "row"),
        "n_shingles",
        *LABEL_COLUMNS,
    )


class _MetricJoin:
    """Self-join of distinct sets. Membership rows have `region`, `node`, `guest` and `distance`."""

    def __init__(
        self, sets_df: DataFrame, min_similarity: Fraction, regions: RegionConfig
    ):
        self.sets = sets_df
        self.similarity = min_similarity
        self.regions = regions
        self.reach = float(1 - min_similarity) + _EPSILON

    def links(self) -> DataFrame:
        min_similarity = self.similarity
        leaf_dfs = self._leaves(self._first_regions(), depth=1)
        members_df = self._with_totals(reduce(DataFrame.unionByName, leaf_dfs))
        core_links_df = members_df.filter("core and core_copies > copies").select(
            "node", (col("core_copies") - col("copies")).alias("n_links"), "root"
        )
        tile_links_df = (
            _tiles(members_df)
            .join(self.sets.select("node", "copies", "n_shingles", "shared"), "node")
            .groupBy("region", "low", "high")
            .applyInArrow(lambda tile: _compare(tile, min_similarity), LINKS_SCHEMA)
        )
        return Spool(tile_links_df.union(core_links_df)).rows

    def _first_regions(self) -> DataFrame:
        """Build the initial regions around pivots selected by rare shingles.

        Each rare shingle's smallest node is a candidate pivot, and each set selects the candidate
        of its most frequent rare shingle. Matching sets always share a rare shingle, which serves
        as the join key for finding each other's home region.
        """
        postings_df = self.sets.select("node", explode("rarest").alias("shingle"))
        candidates_df = (
            postings_df.groupBy("shingle")
            .agg(count("*").alias("votes"), F.min("node").alias("pivot"))
            .filter("votes > 1")
        )
        postings_df = Spool(
            join_dimension(postings_df, materialize(candidates_df), "shingle", "inner")
        ).rows
        best_pivot = max_by("pivot", struct("votes", -col("pivot"))).alias("pivot")
        pivots_df = materialize(
            postings_df.groupBy("node").agg(best_pivot).select("pivot").distinct()
        )
        node_pivots_df = (
            postings_df.select("node", "pivot").distinct().join(pivots_df, "pivot")
        )
        nearest = F.min(struct("distance", col("pivot").alias("home"))).alias("nearest")
        assignments_df = (
            self._measured(node_pivots_df)
            .groupBy("node")
            .agg(nearest)
            .select("node", "nearest.*")
        )
        assignments_df = Spool(assignments_df).rows

        assigned_postings_df = postings_df.select("node", "shingle").join(
            assignments_df, "node"
        )
        shingle_regions_df = assigned_postings_df.groupBy("shingle").agg(
            collect_set("home").alias("homes")
        )
        neighbour_pivots = array_distinct(flatten(collect_set("homes")))
        replica_candidates_df = (
            assigned_postings_df.join(materialize(shingle_regions_df), "shingle")
            .groupBy("node", "home")
            .agg(
                F.filter(neighbour_pivots, lambda pivot: pivot < col("home")).alias(
                    "earlier"
                )
            )
            .select("node", explode("earlier").alias("pivot"))
        )
        radii_df = assignments_df.groupBy(col("home").alias("pivot")).agg(
            F.max("distance").alias("radius")
        )
        replicas_df = (
            self._measured(replica_candidates_df)
            .join(materialize(radii_df), "pivot")
            .filter(col("distance") <= col("radius") + self.reach)
            .select("pivot", "node", lit(1).cast("bigint"), "distance")
        )
        members_df = replicas_df.union(
            assignments_df.select("home", "node", lit(0), "distance")
        )
        return Spool(members_df.toDF("region", "node", "guest", "distance")).rows

    def _leaves(self, members_df: DataFrame, depth: int) -> list[DataFrame]:
        """Split regions recursively until they are small or a split would not halve their pairs."""
        sizes_df = members_df.groupBy("region").count()
        large_regions_df = Spool(
            sizes_df.filter(col("count") > self.regions.leaf_sets)
        ).rows
        if large_regions_df.isEmpty():
            return [members_df]
        children_df = self._split(
            members_df.join(large_regions_df, "region", "left_semi"), depth
        )
        pair_count = F.pow("count", 2)
        child_sizes_by_region = (
            children_df.groupBy("region", "pivot").count().groupBy("region")
        )
        split_costs_df = child_sizes_by_region.agg(
            F.sum(pair_count).alias("pairs_after")
        ).join(large_regions_df, "region")
        split_regions_df = Spool(
            split_costs_df.filter(2 * col("pairs_after") <= pair_count).select("region")
        ).rows
        if split_regions_df.isEmpty():
            return [members_df]
        next_level_df = children_df.join(split_regions_df, "region").select(
            xxhash64("region", "pivot").alias("region"), "node", "guest", "distance"
        )
        unsplit_df = members_df.join(split_regions_df, "region", "left_anti")
        return [unsplit_df, *self._leaves(Spool(next_level_df).rows, depth + 1)]

    def _split(self, members_df: DataFrame, depth: int) -> DataFrame:
        """Return the memberships of the child regions, which are keyed by `region` and `pivot`.

        A replica lies within the distance threshold of both the child's radius and the hyperplane
        between the two pivots.
        """
        node_hash = xxhash64("node", lit(depth))
        hash_buckets = members_df.groupBy(
            "region", pmod(node_hash, lit(self.regions.pivots))
        )
        pivots_df = hash_buckets.agg(min_by("node", node_hash).alias("pivot")).select(
            "region", "pivot"
        )
        nearest = F.min(struct("distance", "pivot")).over(
            Window.partitionBy("node", "region")
        )
        is_nearest = col("pivot") == col("nearest.pivot")
        is_near_boundary = col("distance") <= col("nearest.distance") + 2 * self.reach
        candidates_df = Spool(
            self._measured(members_df.drop("distance").join(pivots_df, "region"))
            .withColumn("nearest", nearest)
            .filter(is_near_boundary & (col("pivot") <= col("nearest.pivot")))
        ).rows
        radius = F.max("distance").alias("radius")
        radii_df = (
            candidates_df.filter(is_nearest).groupBy("region", "pivot").agg(radius)
        )
        replica_flags = col("guest") + when(is_nearest, 0).otherwise(1 << depth)
        return (
            candidates_df.join(materialize(radii_df), ["region", "pivot"])
            .filter(col("distance") <= col("radius") + self.reach)
            .select("region", "pivot", "node", replica_flags.alias("guest"), "distance")
        )

    def _measured(self, pairs_df: DataFrame) -> DataFrame:
        """Add the Jaccard `distance` between each `node` and its `pivot`."""
        sets_df = self.sets.select("node", "n_shingles", "shared")
        overlap = size(array_intersect("shared", "pivot_shared"))
        jaccard_distance = 1 - overlap / (
            col("n_shingles") + col("pivot_size") - overlap
        )
        distance = when(col("node") == col("pivot"), 0.0).otherwise(jaccard_distance)
        return (
            pairs_df.join(sets_df.toDF("pivot", "pivot_size", "pivot_shared"), "pivot")
            .join(sets_df, "node")
            .select(*pairs_df.columns, distance.alias("distance"))
        )

    def _with_totals(self, members_df: DataFrame) -> DataFrame:
        """Add the `core` flag and per-region totals, dropping regions with only one set."""
        config, core = self.regions, col("core")
        is_core = (col("guest") == 0) & (col("distance") <= self.reach / 2 - _EPSILON)
        with_sizes_df = members_df.join(
            self.sets.select("node", "n_shingles", "copies"), "node"
        )
        members_df = materialize(with_sizes_df.withColumn("core", is_core))
        weight = greatest(
            col("n_shingles") / config.tile_shingles, lit(1 / config.tile_sets)
        )
        totals_df = members_df.groupBy("region").agg(
            count("*").alias("sets"),
            count_if(~core).alias("rim_sets"),
            ceil(F.sum(when(~core, weight).otherwise(0))).alias("rim_slices"),
            ceil(F.sum(when(core, weight).otherwise(0))).alias("core_slices"),
            F.sum(when(core, col("copies"))).alias("core_copies"),
            F.min(when(core, col("node"))).alias("root"),
        )
        return members_df.join(materialize(totals_df.filter("sets > 1")), "region")


def _tiles(members_df: DataFrame) -> DataFrame:
    """Hash each region's rim and core sets into slices. A tile pairs slices `low` and `high`."""
    core = col("core")
    rim_slices = col("rim_slices")
    other_slice = col("other")
    node_hash = xxhash64("node")
    node_slice = when(core, rim_slices + pmod(node_hash, "core_slices")).otherwise(
        pmod(node_hash, rim_slices)
    )
    num_paired_slices = rim_slices + when(core, 0).otherwise(col("core_slices"))
    side_flag = (
        when(node_slice < other_slice, _TILE_SIDES[0])
        .when(node_slice > other_slice, _TILE_SIDES[1])
        .otherwise(0)
    )
    return (
        members_df.filter("rim_sets > 0")
        .withColumn("other", explode(sequence(lit(0), num_paired_slices - 1)))
        .filter((node_slice != other_slice) | (col("rim_sets") > 1))
        .select(
            "region",
            least(node_slice, other_slice).alias("low"),
            greatest(node_slice, other_slice).alias("high"),
            "node",
            (col("guest") + side_flag).alias("guest"),
        )
    )


def _compare(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Compare the sets in one tile pairwise and summarise their links."""
    sizes = tile["n_shingles"].to_numpy()
    replica_flags = tile["guest"].to_numpy()
    overlaps = _intersection_sizes(tile["shared"].combine_chunks())
    union_sizes = sizes[:, None] + sizes - overlaps
    is_linked = (
        overlaps * min_similarity.denominator >= union_sizes * min_similarity.numerator
    )
    is_linked &= (replica_flags[:, None] & replica_flags) == 0
    return summarise_links(tile, *np.nonzero(np.triu(is_linked, 1)))


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets by matrix multiplication."""
    set_indices = parent_indices(sets.value_lengths().to_numpy())
    ranks = distinct(sets.flatten().to_numpy())[1]
    is_shared = np.bincount(ranks) > 1
    set_indices = set_indices[is_shared[ranks]]
    columns = (np.cumsum(is_shared) - 1)[ranks[is_shared[ranks]]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = int(is_shared.sum())
    chunk_size = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, num_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix = np.zeros((len(sets), min(chunk_size, num_columns - start)), np.float32)
        matrix[set_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps
