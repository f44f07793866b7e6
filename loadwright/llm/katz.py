"""Score texts with a word n-gram model using Katz backoff (Katz, 1987).

    P(w | h) = d(c) * c / total(h)            if h w was seen c > 0 times
             = backoff(h) * P(w | h[1:])      otherwise

`d` is the Good-Turing discount, and `backoff(h)` is the probability mass left over by discounting,
divided by the lower-order mass of the words not seen after h, so every distribution sums to exactly
one. The leftover unigram mass is assigned to the unknown word. If all of a context's counts are too
high to be discounted, its total is incremented by one so unseen words keep a nonzero probability.

Each order is a table sharded by context and is never collected to the driver. To avoid skew, the
n-grams of a *hot* context (one too frequent for a single shard) are distributed across all shards.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten, inline, lit
from pyspark.sql.types import StructType

from loadwright.llm.arrays import (
    combine_hashes,
    distinct,
    parent_indices,
    hash_lookup,
    row_hashes,
    run_starts,
    hash_to_shard,
    sum_by,
    take,
    count_distinct_rows,
)
from loadwright.llm.exchange import (
    PARTS_SCHEMA,
    Columns,
    PartitionLayout,
    Messages,
    Parts,
    LookupRequests,
    Spool,
    bundle_corpus,
    build_parts_table,
    write_table,
)
from loadwright.llm.payloads import pack, unpack
from loadwright.llm.vocabulary import (
    BOUNDARY,
    Encoded,
    Vocabulary,
    tokenize,
    word_counts,
)
from loadwright.llm.workspace import Workspace
from loadwright.storage import resolve_output_path, read_text, write_text

# A hot context must exceed this fraction of all tokens, which bounds the number of hot contexts.
MIN_HOT_CONTEXT_FRACTION = 1e-6

_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_COUNTS_SCHEMA = f"{PARTS_SCHEMA}, histogram array<bigint>, frequent array<bigint>"
_WEIGHTS_SCHEMA = f"{PARTS_SCHEMA}, wide array<struct<key: bigint, total: bigint, freed: double, lower: double>>"


def good_turing_discounts(histogram: Sequence[int]) -> np.ndarray:
    """Return the discount factor for each count from 0 to k + 1, given a histogram of n-gram counts.

    Counts above k are not discounted. Neither are counts whose estimate falls outside (0, 1], which
    happens when the histogram is sparse or distorted by duplicates.
    """
    n = np.asarray(histogram, np.float64)
    counts = np.arange(1, len(n) - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = (len(n) - 1) * n[-1] / n[1]
        factors = ((counts + 1) * n[2:] / (counts * n[1:-1]) - cutoff_ratio) / (
            1 - cutoff_ratio
        )
    return np.r_[1.0, np.where((factors > 0) & (factors <= 1), factors, 1.0), 1.0]


class OrderMetadata(NamedTuple):
    """Metadata for one n-gram order, available to every task alongside its shard."""

    order: int
    shards: int
    wide: Sequence[int]  # Hashes of the hot contexts
    discounts: Sequence[float] = ()
    wide_totals: Sequence[int] = ()
    wide_backoffs: Sequence[float] = ()

    def routes(self, ngrams: Columns) -> np.ndarray:
        """Return each n-gram's shard key: its context hash, or its full hash if the context is hot."""
        contexts, keys = _hash_ngrams(ngrams)
        return np.where(hash_lookup(self.wide, contexts) < 0, contexts, keys)

    def questions(self, ngrams: Columns) -> LookupRequests:
        """Build a shard lookup request for each distinct n-gram, in ascending order."""
        ngrams = count_distinct_rows(*ngrams)[0]
        return LookupRequests(self.routes(ngrams), ngrams)

    def read(
        self, ngrams: Columns, responses: Messages
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's probability (0 if unseen) and backoff weight (0 if seen)."""
        first, ranks = distinct(*ngrams)
        requests = LookupRequests(self.routes(ngrams)[first], (), ranks)
        counts, totals, backoffs = requests.answers(responses, self.shards, width=3)
        return self.discounted(counts) / totals, backoffs

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(self.discounts, counts, mode="clip")

    def weigh(
        self, shard: int, ngrams: Columns, counts: np.ndarray, lower_probs: np.ndarray
    ) -> pa.Table:
        """Build a weighted shard from sorted n-grams and their lower-order probabilities.

        Hot contexts span shards, so their partial sums are also returned for later aggregation.
        """
        keys = row_hashes(ngrams[:-1], len(counts))
        is_start = run_starts(keys)
        context_idx, keys = np.cumsum(is_start) - 1, keys[is_start]
        measures = counts, counts - self.discounted(counts), lower_probs
        sums = [sum_by(context_idx, measure) for measure in measures]
        contexts = [column[is_start] for column in ngrams[:-1]]
        payload = pack(
            *contexts,
            np.bincount(context_idx),
            *_compute_backoff_weights(*sums),
            ngrams[-1],
            counts,
        )
        is_hot = hash_lookup(self.wide, keys) >= 0
        hot_sums = [column[is_hot] for column in (keys, *sums)]
        hot_sums = pa.StructArray.from_arrays(
            hot_sums, ["key", "total", "freed", "lower"]
        )
        return build_parts_table([shard], [payload]).append_column(
            "wide", _to_single_list_array(hot_sums)
        )

    def answer(self, shard: bytes | None, *ngrams: np.ndarray) -> list[np.ndarray]:
        """Look up each n-gram's count and its context's total (if seen) or backoff (if unseen)."""
        empty_shard = [np.zeros(0, np.int64)] * (self.order + 4)
        *contexts, sizes, totals, backoffs, words, counts = (
            unpack(shard) if shard else empty_shard
        )
        known_contexts = row_hashes(contexts, len(sizes))
        contexts, keys = _hash_ngrams(ngrams)
        ngram_idx = hash_lookup(
            combine_hashes(np.repeat(known_contexts, sizes), words), keys
        )
        context_idx = take(parent_indices(sizes), ngram_idx, -1)
        is_unseen = ngram_idx < 0
        context_idx[is_unseen] = hash_lookup(known_contexts, contexts[is_unseen])
        # A shard has only partial values for hot contexts, so append and use the global values.
        hot_idx = hash_lookup(self.wide, contexts)
        context_idx = np.where(hot_idx < 0, context_idx, len(sizes) + hot_idx)
        totals = take(np.r_[totals, self.wide_totals].astype(np.int64), context_idx, 1)
        backoffs = take(np.r_[backoffs, self.wide_backoffs], context_idx, 1.0)
        return [
            take(counts, ngram_idx, 0),
            np.where(is_unseen, 1, totals),
            backoffs * is_unseen,
        ]

    def answer_all(
        self, shard: bytes, is_seen: np.ndarray, unseen: Columns
    ) -> list[np.ndarray]:
        """Like `answer`, for all of the shard's n-grams in order, interleaved with `unseen` ones."""

        def with_hot_values(
            contexts: np.ndarray, local_values: np.ndarray, hot_values: Sequence
        ) -> np.ndarray:
            hot_idx = hash_lookup(self.wide, contexts)
            return np.where(
                hot_idx < 0,
                local_values,
                take(np.asarray(hot_values, local_values.dtype), hot_idx, 0),
            )

        *contexts, sizes, totals, backoffs, _, counts = unpack(shard)
        known_contexts = row_hashes(contexts, len(sizes))
        requested_contexts = _hash_ngrams(unseen)[0]
        backoffs = take(backoffs, hash_lookup(known_contexts, requested_contexts), 1.0)
        count, total, backoff = (
            np.full(len(is_seen), default) for default in (0, 1, 0.0)
        )
        count[is_seen] = counts
        total[is_seen] = np.repeat(
            with_hot_values(known_contexts, totals, self.wide_totals), sizes
        )
        backoff[~is_seen] = with_hot_values(
            requested_contexts, backoffs, self.wide_backoffs
        )
        return [count, total, backoff]


class StoredOrder(NamedTuple):
    """The metadata and sharded table for one n-gram order of a stored model."""

    level: OrderMetadata
    table: Parts


@dataclass(frozen=True)
class KatzModel:
    """A stored Katz backoff model: a vocabulary and its n-gram orders, starting with unigrams."""

    vocabulary: Vocabulary
    orders: Sequence[StoredOrder]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        max_discounted: int = 5,
        folder: str | None = None,
        text_column: str = "text",
        layout: PartitionLayout = PartitionLayout(),
    ) -> "KatzModel":
        """Count the n-grams in all texts and write the model to a new `folder`.

        Tokens are words with A-Z lowercased, plus one end token per text. Counts up to
        `max_discounted` are discounted. A null or empty text yields only an end token, and rows
        are not deduplicated. With empty input, the model assigns probability 1 to the unknown word.
        """
        texts = Workspace(docs, text=text_column).rows.select(
            "text", lit(True).alias("learn")
        )
        return _fit(texts, order, max_discounted, folder, layout, scoring=False)[0]

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        learn_from: Column,
        order: int = 3,
        max_discounted: int = 5,
        folder: str | None = None,
        text_column: str = "text",
        layout: PartitionLayout = PartitionLayout(),
    ) -> tuple["KatzModel", DataFrame]:
        """Fit on the rows where `learn_from` is true and score all rows, reading the texts once."""
        workspace = Workspace(docs, text=text_column)
        flagged_df = docs.select("*", learn_from.eqNullSafe(True), lit(0.0))
        df = flagged_df.toDF(*workspace.columns, "learn", "score")
        model, scored = _fit(df, order, max_discounted, folder, layout, scoring=True)
        return model, model._scores(workspace, scored)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        layout: PartitionLayout = PartitionLayout(),
    ) -> "KatzModel":
        """Load the model that `fit` wrote to `folder`."""

        def read_table(name: str, num_shards: int) -> Parts:
            return Parts(
                spark.read.schema(PARTS_SCHEMA).parquet(f"{folder}/{name}"),
                num_shards,
                layout,
            )

        summary = json.loads(read_text(spark, f"{folder}/model.json"))
        num_shards, num_tokens, vocab_size = summary["vocabulary"]
        order_metadata = [OrderMetadata(**fields) for fields in summary["levels"]]
        return cls(
            Vocabulary(read_table("vocabulary", num_shards), num_tokens, vocab_size),
            [
                StoredOrder(meta, read_table(f"order={meta.order}", meta.shards))
                for meta in order_metadata
            ],
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Drop the text column and add `score`, the log10 probability of the whole text.

        Also adds `n_tokens`, `n_known` (tokens seen in training) and `base_score` (the score under
        an add-one unigram model). A null or empty text is one end token. Rows are scored
        independently, regardless of their other columns. Empty input returns an empty DataFrame.
        """
        workspace = Workspace(docs, text=text_column)
        df = workspace.rows.withColumn("score", lit(0.0))
        corpus = bundle_corpus(
            df, self.vocabulary.table.layout, tokenize, bucketed=True
        )
        with corpus.spool:
            encoded = self.vocabulary.encode(corpus.parts)
        texts = replace(corpus.parts, rows=encoded.rows)
        return self._scores(
            workspace,
            _score_with_backoff(texts, encoded, self.orders, texts.layout.waves),
        )

    def _scores(self, workspace: Workspace, scored: Parts) -> DataFrame:
        score_schema = StructType.fromDDL(_SCORES_SCHEMA)
        schema = StructType(
            workspace.rows.drop("text").schema.toNullable().fields + score_schema.fields
        )
        column_names = schema.names
        df = scored.apply(
            lambda _, payload: Encoded.read(payload).rows.select(column_names), schema
        )
        return workspace.result(df, *score_schema.names)


def _fit(
    df: DataFrame,
    order: int,
    max_discounted: int,
    folder: str | None,
    layout: PartitionLayout,
    scoring: bool,
) -> tuple[KatzModel, Parts | None]:
    """Fit a model on the rows flagged `learn` and, if `scoring`, return scored bundles of all rows.

    When scoring, the highest-order n-grams are shuffled only once, for both counting and lookup.
    """
    if order < 1 or max_discounted < 1:
        raise ValueError("order and max_discounted must be positive")
    folder = resolve_output_path(df.sparkSession, folder)
    corpus = bundle_corpus(df, layout, tokenize, bucketed=True)
    with corpus.spool:
        vocabulary = Vocabulary.count(corpus, f"{folder}/vocabulary")
        encoded = vocabulary.encode(corpus.parts)
    texts = replace(corpus.parts, rows=encoded.rows)
    corpus_shards = layout.shards_for(corpus.text_bytes)
    hot_threshold = vocabulary.tokens * max(
        1 / (4 * corpus_shards), MIN_HOT_CONTEXT_FRACTION
    )
    orders, hot_keys, responses = [], [], None
    for n in range(1, order + 1):
        start_context = row_hashes([np.array([BOUNDARY])] * (n - 1), 1).tolist()
        source, num_shards = (
            (texts, corpus_shards)
            if orders
            else (vocabulary.table, vocabulary.table.count)
        )
        meta = OrderMetadata(n, num_shards, sorted({*hot_keys, *start_context}))
        # There are too few unigrams to justify the overhead of one task per bucket.
        bucket_key = col("part") if n > 1 else None
        with_lookups = scoring and n > 1 and n == order
        counts_df = _count_ngrams(
            source, meta, max_discounted, hot_threshold, with_lookups
        )
        with Spool(counts_df, bucket_key=bucket_key) as spooled_df:
            count_shards = Parts(spooled_df, num_shards, layout, bucket_key)
            discounts, hot_keys = _summarise_counts(spooled_df, max_discounted)
            meta, lower_order = meta._replace(discounts=discounts), (
                orders[-1] if orders else None
            )
            orders.append(
                _build_weighted_order(count_shards, meta, lower_order, folder)
            )
            if with_lookups:
                responses = _answer_lookups(count_shards, orders[-1], texts.count)
    summary = {
        "vocabulary": [vocabulary.table.count, vocabulary.tokens, vocabulary.size],
        "levels": [meta._asdict() for meta, _ in orders],
    }
    write_text(df.sparkSession, f"{folder}/model.json", json.dumps(summary))
    model = KatzModel(vocabulary, orders)
    if not scoring:
        with encoded:
            return model, None
    if responses is None:
        return model, _score_with_backoff(texts, encoded, orders, layout.waves)
    # Use the metadata from before weighting, since that is what routed the lookup requests.
    return model, _score_with_backoff(
        *_update_scores(texts, encoded, meta, responses), orders[:-1]
    )


def _count_ngrams(
    source: Parts,
    meta: OrderMetadata,
    max_discounted: int,
    hot_threshold: float,
    with_lookups: bool,
) -> DataFrame:
    """Return each shard's sorted n-grams and counts, low-count histogram and frequent n-grams.

    `source` is the encoded texts or, for unigrams, the vocabulary. If `with_lookups` is set, n-grams
    from non-training rows are sent too, and shards record each one's sender for `_answer_lookups`.
    """
    num_bins = max_discounted + 2

    def count_partition(payload: bytes) -> LookupRequests:
        if meta.order == 1:
            ngrams, counts = word_counts(payload)
        elif with_lookups:
            ngrams, counts = _count_bundle_ngrams(Encoded.read(payload), meta.order)
        else:
            ngrams, counts = count_distinct_rows(
                *Encoded.read(payload).taught().grams(meta.order)
            )
        return LookupRequests(meta.routes(ngrams), [counts, *ngrams])

    def merge_counts(
        shard: int, senders: np.ndarray, counts: np.ndarray, *ngrams: np.ndarray
    ) -> pa.Table:
        first, ranks = distinct(*ngrams)
        ngrams, counts = [column[first] for column in ngrams], sum_by(ranks, counts)
        requests = b""
        if with_lookups:
            is_seen = counts > 0
            requests = pack(
                senders, ranks, is_seen, *[column[~is_seen] for column in ngrams]
            )
            ngrams, counts = [column[is_seen] for column in ngrams], counts[is_seen]
        histogram = np.bincount(counts[counts < num_bins], minlength=num_bins)
        hot_keys = _hash_ngrams([column[counts > hot_threshold] for column in ngrams])[
            1
        ]
        return (
            build_parts_table([shard], [pack(requests, counts, *ngrams)])
            .append_column("histogram", _to_single_list_array(histogram))
            .append_column("frequent", _to_single_list_array(hot_keys))
        )

    return source.gather(count_partition, meta.shards, merge_counts, _COUNTS_SCHEMA)


def _count_bundle_ngrams(encoded: Encoded, order: int) -> tuple[Columns, np.ndarray]:
    """Return a bundle's distinct n-grams in ascending order, with counts from `learn` rows only."""
    is_training = np.zeros_like(encoded.ids)
    is_training[encoded.taught().pending] = 1
    (*ngrams, is_training), counts = count_distinct_rows(
        *encoded.grams(order), is_training
    )
    starts = np.flatnonzero(np.any([run_starts(column) for column in ngrams], axis=0))
    return [column[starts] for column in ngrams], np.add.reduceat(
        counts * is_training, starts
    )


def _summarise_counts(
    counts_df: DataFrame, max_discounted: int
) -> tuple[list[float], list[int]]:
    """Return this order's discounts and frequent n-gram hashes (the next order's hot contexts)."""
    bin_sums = [F.sum(col("histogram")[count]) for count in range(max_discounted + 2)]
    hot_keys, *histogram = counts_df.agg(
        flatten(collect_list("frequent")), *bin_sums
    ).first()
    return (
        good_turing_discounts([bin_count or 0 for bin_count in histogram]).tolist(),
        hot_keys,
    )


def _build_weighted_order(
    shards: Parts, meta: OrderMetadata, lower_order: StoredOrder | None, folder: str
) -> StoredOrder:
    """Add context totals and backoff weights (based on `lower_order`), then write the table."""
    lower_meta = lower_order.level if lower_order else None
    path = f"{folder}/order={meta.order}"

    def build_suffix_requests(payload: bytes) -> LookupRequests:
        _, _, *ngrams = unpack(payload)
        return lower_meta.questions(ngrams[1:])

    def add_weights(shard: int, payload: bytes, responses: Messages = ()) -> pa.Table:
        _, counts, *ngrams = unpack(payload)
        lower_probs = (
            lower_meta.read(ngrams[1:], responses)[0]
            if lower_meta
            else np.zeros(len(counts))
        )
        return meta.weigh(shard, ngrams, counts, lower_probs)

    if lower_order:
        with Spool(
            shards.look_up(build_suffix_requests, lower_order.table, lower_meta.answer)
        ) as responses:
            weights_df = write_table(
                shards.apply(add_weights, _WEIGHTS_SCHEMA, responses),
                path,
                shards.bucket_key,
            )
    else:
        weights_df = write_table(
            shards.apply(add_weights, _WEIGHTS_SCHEMA), path, shards.bucket_key
        )
    hot_sums_df = (
        weights_df.select(inline("wide")).groupBy("key").sum("total", "freed", "lower")
    )
    keys, *sums = (column.to_numpy() for column in hot_sums_df.toArrow().columns)
    totals, backoffs = (column.tolist() for column in _compute_backoff_weights(*sums))
    weighted_meta = meta._replace(
        wide=keys.tolist(), wide_totals=totals, wide_backoffs=backoffs
    )
    return StoredOrder(weighted_meta, replace(shards, rows=weights_df))


def _compute_backoff_weights(
    totals: np.ndarray, leftover: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each context's denominator and backoff weight from sums over its observed words."""
    no_leftover = leftover == 0
    totals = totals + no_leftover
    return totals, (leftover + no_leftover) / totals / (1 - lower_mass)


def _answer_lookups(count_shards: Parts, order: StoredOrder, num_bundles: int) -> Spool:
    """Resolve the lookup requests stored with the counts against the weighted `order`."""
    meta, table = order

    def resolve_requests(payload: bytes, shard: bytes) -> tuple[np.ndarray, Columns]:
        requests, *_ = unpack(payload)
        senders, requested_idx, is_seen, *unseen = unpack(requests)
        results = meta.answer_all(shard, is_seen.astype(bool), unseen)
        return senders, [column[requested_idx] for column in results]

    num_waves = min(count_shards.layout.waves, meta.shards)
    waves = [
        (count_shards.wave(i, num_waves), table.wave(i, num_waves))
        for i in range(num_waves)
    ]
    return Spool(
        *[
            requests.reply(resolve_requests, num_bundles, shards)
            for requests, shards in waves
        ]
    )


def _score_with_backoff(
    corpus: Parts, state: Spool, orders: Sequence[StoredOrder], num_waves: int = 1
) -> Parts:
    """Score pending tokens found in the highest order, then recursively back off for the rest."""
    if not orders:
        return corpus
    meta, table = orders[-1]

    def look_up_wave(wave: int) -> DataFrame:
        def build_requests(payload: bytes) -> LookupRequests:
            ngrams = Encoded.read(payload).grams(meta.order)
            in_wave = (
                hash_to_shard(meta.routes(ngrams), meta.shards) % num_waves == wave
            )
            return meta.questions([column[in_wave] for column in ngrams])

        return corpus.look_up(build_requests, table.wave(wave, num_waves), meta.answer)

    responses = Spool(*map(look_up_wave, range(min(num_waves, meta.shards))))
    return _score_with_backoff(
        *_update_scores(corpus, state, meta, responses), orders[:-1]
    )


def _update_scores(
    corpus: Parts, state: Spool, meta: OrderMetadata, responses: Spool
) -> tuple[Parts, Spool]:
    """Apply one order's lookup responses to the scores. Return the bundles and their backing spool."""

    def update_bundle(part: int, payload: bytes, responses: Messages) -> pa.Table:
        rows, ids, pending = encoded = Encoded.read(payload)
        probabilities, backoffs = meta.read(encoded.grams(meta.order), responses)
        text_idx = parent_indices(rows["n_tokens"].to_numpy())[pending]
        score_deltas = sum_by(text_idx, np.log10(probabilities + backoffs), len(rows))
        scores = rows["score"].to_numpy() + score_deltas
        rows = rows.drop_columns("score").append_column("score", [scores])
        pending = pending[probabilities == 0]
        # Save space by zeroing the token IDs that no lower order will read.
        is_needed = np.zeros(len(ids), bool)
        for offset in range(meta.order - 1):
            is_needed[np.maximum(pending - offset, 0)] = True
        return build_parts_table(
            [part], [Encoded(rows, ids * is_needed, pending).payload()]
        )

    with state, responses as responses_df:
        updated = Spool(corpus.apply(update_bundle, PARTS_SCHEMA, responses_df))
    return Parts(updated.rows, corpus.count, corpus.layout), updated


def _hash_ngrams(ngrams: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the context hash and the full hash of each n-gram."""
    contexts = row_hashes(ngrams[:-1], len(ngrams[-1]))
    return contexts, combine_hashes(contexts, ngrams[-1])


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
