"""Item-based top-N recommendations for baskets (Deshpande and Karypis, 2004).

An item's neighbours are all the items that co-occur with it. A candidate's score for a basket is
its popularity (support) plus the sum of the confidences of item -> candidate over the basket's
items. The model is a sparse table of all item pairs.

The exact top N is found by threshold pruning, without summing every pair (Cao and Wang, 2004). The
nearest neighbours alone give a lower bound on the top-N scores. Every candidate that could reach
that bound is then scored against the full table.

Baskets are hash-partitioned into blocks and candidates into bands. A tile is one block plus the
pairs linking its items to one band. Votes (per-item score contributions) are summed within a tile,
so only baskets, pairs and each tile's top candidates are shuffled, never one row per vote.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loadwright.operators.cooccurrence import cooccurrence_counts
from loadwright.storage import materialize

# Smoothing pseudo-count added to each item's basket count to down-weight rare items.
PRIOR_BASKETS = 5

# Approximate limits on basket entries per tile, pairs per tile and votes per batch.
ENTRIES_PER_BLOCK = 1_000_000
PAIRS_PER_BAND = 4_000_000
VOTES_AT_ONCE = 2_000_000

# Scores are summed as fixed-point integers so that row order cannot affect ties.
_FIXED_POINT_SCALE = 10**9


def recommend_items(
    baskets: DataFrame, key: str, items: str, count: int, neighbours: int = 20
) -> DataFrame:
    """Return the top `count` items not already in each basket, as `key`, `rank` and `item`.

    A basket gets fewer only if fewer candidates exist. The first pass reads `neighbours` neighbours
    per item, which affects performance but never the result. `key` must be non-null and unique.
    `baskets` is read several times and should be materialized.
    """
    cores = baskets.sparkSession.sparkContext.defaultParallelism
    total, num_entries = baskets.agg(F.count("*"), F.sum(size(items) + 1)).first()
    pairs = materialize(cooccurrence_counts(baskets, items))
    bands = max(math.ceil(2 * pairs.count() / PAIRS_PER_BAND), 1)
    blocks = math.ceil(max((num_entries or 0) / ENTRIES_PER_BLOCK, cores / bands))
    tiles = blocks * bands
    tile = (col("block") * bands + col("band")).cast("int").alias("tile")

    block = pmod(xxhash64("key"), lit(blocks))
    bucketed = (
        baskets.select(key, items).toDF("key", "items").withColumn("block", block)
    )
    all_bands = explode(sequence(lit(0), lit(bands - 1)))
    tiled_baskets = bucketed.withColumn("band", all_bands).select(tile, "key", "items")
    blocks_by_item = (
        bucketed.select(
            "block", explode(array_append("items", lit(None))).alias("wanted")
        )
        .groupBy("wanted")
        .agg(collect_set("block").alias("blocks"))
    )
    tiled_lists = (
        _build_neighbour_lists(_compute_confidences(pairs, max(total, 1)), bands)
        .join(blocks_by_item, col("held").eqNullSafe(col("wanted")))
        .repartition(tiles, "held", "band")
        .withColumn("block", explode("blocks"))
        .select(tile, "held", "listed", "shares")
    )

    def score_tile(basket_table: pa.Table, neighbour_lists: pa.Table) -> pa.Table:
        return _top_candidates_in_tile(basket_table, neighbour_lists, count, neighbours)

    schema = bucketed.select("key").schema.add("item", "long").add("score", "long")
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("score"), "item"))
    return (
        tiled_baskets.repartitionById(tiles, "tile")
        .groupBy("tile")
        .cogroup(tiled_lists.repartitionById(tiles, "tile").groupBy("tile"))
        .applyInArrow(score_tile, schema)
        .select(col("key").alias(key), rank.alias("rank"), "item")
        .where(col("rank") <= count)
    )


def _compute_confidences(pairs: DataFrame, total: int) -> DataFrame:
    """Compute `share`: the smoothed confidence of `held` -> `item`, or support for a self-pair."""
    frequencies = (
        pairs.where("item_a = item_b")
        .select("item_a", "baskets")
        .toDF("held", "holders")
    )
    reversed_pairs = pairs.where("item_a != item_b").select(
        "item_b", "item_a", "baskets"
    )
    is_self = col("held") == col("item")
    confidence = col("both") / when(is_self, total).otherwise(
        col("holders") + PRIOR_BASKETS
    )
    return (
        pairs.union(reversed_pairs)
        .toDF("held", "item", "both")
        .join(frequencies, "held")
        .select(
            "held",
            "item",
            (confidence * _FIXED_POINT_SCALE).cast("bigint").alias("share"),
        )
    )


def _build_neighbour_lists(confidences: DataFrame, num_bands: int) -> DataFrame:
    """Collect each `held` item's neighbours per `band`, sorted by descending confidence.

    Rows with a null `held` contain the band's popularity list.
    """
    antecedent = nullif(col("held"), col("item")).alias("held")
    band = pmod(xxhash64("item"), lit(num_bands)).alias("band")
    ranked = sort_array(collect_list(struct(-col("share"), "item", "share")))
    return (
        confidences.select(antecedent, band, "share", "item")
        .groupBy("held", "band")
        .agg(ranked["item"].alias("listed"), ranked["share"].alias("shares"))
    )


def _top_candidates_in_tile(
    baskets: pa.Table, lists: pa.Table, count: int, neighbours: int
) -> pa.Table:
    """Return each basket's top `count` candidates within one band, with their exact scores."""
    results = [np.zeros((3, 0), np.int64)]
    if len(baskets) and len(lists):
        items, sizes = _flatten_lists(baskets["items"])
        index = _BandIndex(lists, items)
        items = np.searchsorted(index.ids, items)
        offsets = np.r_[0, np.cumsum(sizes)]
        max_votes = (
            np.diff(np.r_[0, np.cumsum(index.lengths[items] + 1)][offsets]) + count
        )
        for start, end in _batch_bounds(max_votes):
            batch_items = items[offsets[start] : offsets[end]]
            basket, item, score = index.best(
                batch_items, sizes[start:end], count, neighbours
            )
            results.append(np.stack([basket + start, index.ids[item], score]))
    basket, item, score = np.concatenate(results, axis=1)
    return pa.table({"key": baskets["key"].take(basket), "item": item, "score": score})


class _BandIndex:
    """Index of a tile's neighbour lists. Items are indexed in id order, the popularity list last.

    A cell encodes a (basket, item) or (list, item) pair as the flat index `row * width + item`.
    """

    def __init__(self, lists: pa.Table, basket_items: np.ndarray):
        lists = lists.sort_by("held")
        (item_ids, lengths), (self.shares, _) = _flatten_lists(
            lists["listed"]
        ), _flatten_lists(lists["shares"])
        self.ids = np.union1d(item_ids, basket_items)
        self.items, self.width = np.searchsorted(self.ids, item_ids), len(self.ids)
        rows = np.r_[
            np.searchsorted(self.ids, lists["held"].drop_null().to_numpy()), self.width
        ]
        rows = np.repeat(rows, lengths)
        self.lengths = np.bincount(rows)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.falling = rows * (_FIXED_POINT_SCALE + 1) - self.shares
        self.cells = pd.Index(rows * self.width + self.items)

    def best(
        self, items: np.ndarray, sizes: np.ndarray, count: int, neighbours: int
    ) -> tuple:
        """Return (basket, item, score) arrays of top candidates for baskets of given `sizes`."""
        baskets = np.arange(len(sizes))
        basket_idx = np.repeat(baskets, sizes)
        existing_cells = basket_idx * self.width + items

        def get_votes(
            rows: np.ndarray, lists: np.ndarray, depths: np.ndarray | int
        ) -> np.ndarray:
            span, pos = _expand_spans(
                self.starts[lists], np.clip(depths, 0, self.lengths[lists])
            )
            return np.stack(
                [rows[span] * self.width + self.items[pos], self.shares[pos]]
            )

        # Read enough popular items that `count` remain after excluding those in the basket.
        popularity_depth = np.minimum(sizes + count, self.lengths[-1])
        popularity_votes = get_votes(
            baskets, np.full(len(sizes), self.width), popularity_depth
        )

        def sum_votes(depths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
            vote_cells, votes = np.hstack(
                [get_votes(basket_idx, items, depths), popularity_votes]
            )
            cells, inverse = np.unique(vote_cells, return_inverse=True)
            sums = np.zeros_like(cells)
            is_new = ~np.isin(cells, existing_cells, assume_unique=True)
            np.add.at(sums, inverse, votes)
            return cells[is_new], sums[is_new]

        # No other item is more popular than these, so its votes must close the gap to the bound.
        cells, sums = sum_votes(neighbours)
        lower_bounds = np.zeros_like(baskets)
        for rank_idx in _top_indices_per_group(cells // self.width, sums, count):
            lower_bounds[cells[rank_idx] // self.width] = sums[rank_idx]
        score_gaps = lower_bounds - self.shares[self.starts[-1] + popularity_depth - 1]

        # Closing the gap requires at least one vote of gap / basket size or more.
        thresholds = score_gaps[basket_idx] // sizes[basket_idx]
        ends = np.searchsorted(
            self.falling, items * (_FIXED_POINT_SCALE + 1) - thresholds, side="right"
        )
        basket, item = np.divmod(sum_votes(ends - self.starts[items])[0], self.width)

        scores = self._share(self.width, item)
        offsets = np.cumsum(sizes) - sizes
        for start, end in _batch_bounds(sizes[basket]):
            span, pos = _expand_spans(
                offsets[basket[start:end]], sizes[basket[start:end]]
            )
            np.add.at(scores, span + start, self._share(items[pos], item[span + start]))
        top_idx = np.concatenate(
            [baskets[:0], *_top_indices_per_group(basket, scores, count)]
        )
        return basket[top_idx], item[top_idx], scores[top_idx]

    def _share(self, lists: np.ndarray | int, items: np.ndarray) -> np.ndarray:
        pos = self.cells.get_indexer(lists * self.width + items)
        return np.where(pos >= 0, self.shares[pos], 0)


def _top_indices_per_group(
    groups: np.ndarray, scores: np.ndarray, count: int
) -> Iterator[np.ndarray]:
    """Yield the indices of each group's top scores, one rank at a time. `groups` must be sorted."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    remaining = scores.copy()
    sizes = np.diff(starts, append=len(groups))
    for rank in range(min(count, sizes.max(initial=0))):
        tied = np.flatnonzero(
            remaining == np.repeat(np.maximum.reduceat(remaining, starts), sizes)
        )
        top_idx = tied[np.searchsorted(tied, starts[sizes > rank])]
        remaining[top_idx] = -1
        yield top_idx


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy().astype(
        np.int64
    )


def _expand_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans into (span index, position) arrays with one entry per covered position."""
    span = np.repeat(np.arange(len(starts)), lengths)
    return span, (starts - np.cumsum(lengths) + lengths)[span] + np.arange(len(span))


def _batch_bounds(vote_counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, end) bounds of batches with about `VOTES_AT_ONCE` votes each."""
    batch_ids = (np.cumsum(vote_counts) - vote_counts) // VOTES_AT_ONCE
    return pairwise([*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(vote_counts)])
