"""Build a sharded corpus vocabulary and encode texts as word ids.

Words have A-Z lower-cased and are identified by a 64-bit hash. Frequent words get small ids, which
keeps n-grams compact on disk.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    EMPTY_ARRAY,
    distinct,
    sorted_lookup,
    parent_indices,
    sum_by,
    take,
)
from loadwright.llm.exchange import (
    PARTS_SCHEMA,
    Bundles,
    Messages,
    Parts,
    LookupRequests,
    Spool,
    build_parts_table,
    write_table,
)
from loadwright.llm.payloads import pack, pack_rows, unpack, unpack_rows
from loadwright.llm.words import Words

# Reserved ids for the start/end-of-text token and for out-of-vocabulary words.
BOUNDARY, UNKNOWN = 0, 1

_BOUNDARY_HASH = 0

# A bundle has several times more words than distinct words, so the vocabulary needs fewer shards.
_WORDS_PER_DISTINCT_WORD = 3


class Encoded(NamedTuple):
    """A bundle encoded as word ids."""

    rows: pa.Table  # the documents without the text column
    ids: np.ndarray  # concatenated token ids, with each text terminated by `BOUNDARY`
    pending: np.ndarray  # indices of the tokens still to be processed

    @classmethod
    def read(cls, payload: bytes) -> "Encoded":
        rows, ids, pending = unpack(payload)
        return cls(unpack_rows(rows), ids, pending)

    def payload(self) -> bytes:
        return pack(pack_rows(self.rows), self.ids, self.pending)

    def taught(self) -> "Encoded":
        """Return a copy whose pending tokens are those of the training rows (`learn` is true)."""
        return self._replace(
            pending=np.flatnonzero(_training_mask(self.rows, self.ids == BOUNDARY))
        )

    def grams(self, order: int) -> list[np.ndarray]:
        """Return the n-grams ending at pending tokens as columns, left-padded with `BOUNDARY`."""
        columns = [self.ids[self.pending]]
        for offset in range(1, order):
            previous_ids = self.ids.take(self.pending - offset, mode="wrap")
            if offset > 1:
                previous_ids[columns[0] == BOUNDARY] = BOUNDARY
            columns.insert(0, previous_ids)
        return columns


@dataclass(frozen=True)
class Vocabulary:
    """A persisted vocabulary table, with its total and distinct token counts."""

    table: Parts
    tokens: int
    size: int

    @classmethod
    def count(cls, corpus: Bundles, path: str) -> "Vocabulary":
        """Build a vocabulary from the `learn` rows of `tokenize` bundles and write it to `path`."""
        layout = corpus.parts.layout
        num_shards = layout.shards_for(corpus.text_bytes / _WORDS_PER_DISTINCT_WORD)

        def count_words(payload: bytes) -> LookupRequests:
            rows, hashes, codes = unpack(payload)
            is_boundary = (hashes == _BOUNDARY_HASH)[codes]
            counts = np.bincount(
                codes[_training_mask(unpack_rows(rows), is_boundary)],
                minlength=len(hashes),
            )
            hashes = hashes[counts > 0]
            counts = counts[counts > 0]
            return LookupRequests(hashes, [hashes, counts])

        def merge_counts(
            shard: int, _: np.ndarray, hashes: np.ndarray, counts: np.ndarray
        ) -> pa.Table:
            unique_indices, ranks = distinct(hashes)
            hashes = hashes[unique_indices]
            counts = sum_by(ranks, counts)
            ids = np.empty(len(unique_indices), np.int64)
            ids[np.argsort(-counts, kind="stable")] = (
                np.arange(len(unique_indices)) * num_shards + shard
            )
            ids = np.where(hashes == _BOUNDARY_HASH, BOUNDARY, ids + UNKNOWN + 1)
            row = build_parts_table([shard], [pack(hashes, ids, counts)])
            return row.append_column("tokens", [[counts.sum()]]).append_column(
                "size", [[len(ids)]]
            )

        schema = f"{PARTS_SCHEMA}, tokens bigint, size bigint"
        table = write_table(
            corpus.parts.gather(count_words, num_shards, merge_counts, schema), path
        )
        num_tokens, size = table.agg(F.sum("tokens"), F.sum("size")).fillna(0).first()
        return cls(Parts(table, num_shards, layout), num_tokens, size)

    def encode(self, corpus: Parts) -> Spool:
        """Convert bundles produced by `tokenize` to `Encoded` bundles with every token pending.

        Adds `n_tokens`, `n_known` and `base_score` to their rows. The score is the text's log10
        probability under a unigram model with add-one smoothing.
        """
        num_shards = self.table.count
        denominator = self.tokens + self.size + 1

        def build_requests(payload: bytes) -> LookupRequests:
            _, hashes, codes = unpack(payload)
            return LookupRequests(hashes, [hashes], codes)

        def encode_bundle(part: int, payload: bytes, entries: Messages) -> pa.Table:
            rows, hashes, codes = unpack(payload)
            ids, counts = LookupRequests(hashes, [hashes], codes).answers(
                entries, num_shards, width=2
            )
            lengths = np.diff(np.flatnonzero(ids == BOUNDARY), prepend=-1)
            text_indices = parent_indices(lengths)
            base_scores = sum_by(text_indices, np.log10((counts + 1) / denominator))
            rows = (
                unpack_rows(rows)
                .append_column("n_tokens", [lengths])
                .append_column("n_known", [sum_by(text_indices, counts > 0)])
                .append_column("base_score", [base_scores])
            )
            return build_parts_table(
                [part], [Encoded(rows, ids, np.arange(len(ids))).payload()]
            )

        num_waves = min(corpus.layout.waves, corpus.count)
        waves = [corpus.wave(i, num_waves) for i in range(num_waves)]
        return Spool(
            *[
                wave.apply(
                    encode_bundle,
                    PARTS_SCHEMA,
                    wave.look_up(build_requests, self.table, _lookup_entries),
                )
                for wave in waves
            ],
            bucket_key=corpus.bucket_key,
        )


def tokenize(rows: pa.Table) -> bytes:
    """Pack a bundle's non-text columns, sorted distinct hashes and each token's index into them."""
    words = Words.of(rows["text"], lower=True)
    hashes = np.append(words.spelling_hashes(), _BOUNDARY_HASH)
    codes = np.insert(words.codes, np.cumsum(words.lengths), len(hashes) - 1)
    unique_indices, ranks = distinct(hashes)
    return pack(
        pack_rows(rows.drop_columns("text")), hashes[unique_indices], ranks[codes]
    )


def word_counts(shard: bytes) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the unigrams in a vocabulary shard and their counts."""
    _, ids, counts = unpack(shard)
    return [ids], counts


def _training_mask(rows: pa.Table, is_boundary: np.ndarray) -> np.ndarray:
    """Expand each row's `learn` flag into a per-token mask."""
    return np.repeat(
        rows["learn"].to_numpy(), np.diff(np.flatnonzero(is_boundary), prepend=-1)
    )


def _lookup_entries(shard: bytes | None, wanted: np.ndarray) -> list[np.ndarray]:
    hashes, ids, counts = unpack(shard) if shard else [EMPTY_ARRAY] * 3
    indices = sorted_lookup(hashes, wanted)
    ids = np.where(wanted == _BOUNDARY_HASH, BOUNDARY, take(ids, indices, UNKNOWN))
    return [ids, take(counts, indices, 0)]
