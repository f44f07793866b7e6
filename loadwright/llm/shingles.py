"""Word shingle sets for documents, prefix-filtered for a set similarity join."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from loadwright.llm.arrays import (
    to_list_array,
    combine_hashes,
    distinct,
    low_bits,
    parent_indices,
    positions_in_lists,
    run_starts,
    sum_by,
    window_hashes,
)
from loadwright.llm.exchange import Bundles, Messages, LookupRequests, Spool
from loadwright.llm.payloads import unpack_rows
from loadwright.llm.words import Words

_PROFILE_SCHEMA = (
    "row bigint, n_shingles bigint, digest array<bigint>, rarest array<bigint>, "
    "shared array<bigint>"
)


def build_shingle_profiles(
    corpus: Bundles, id_type: DataType, width: int, threshold: Fraction
) -> DataFrame:
    """Return `row`, `id`, `n_shingles` and three arrays for each document.

    - `digest` is a fingerprint of the shingle set. Each empty set gets a unique digest.
    - `rarest` is a prefix of the set in ascending frequency order, excluding shingles unique to
      the document. It is long enough that any two sets with a similarity of at least `threshold`
      share an element (Chaudhuri, Ganti and Kaushik, ICDE 2006). It is empty for most documents,
      which therefore have no near-duplicates.
    - `shared` holds all shingles that also occur in another document, unless `rarest` is empty.
    """
    num_shards = corpus.parts.layout.shards_for(corpus.text_bytes)

    def count_shingles(payload: bytes) -> LookupRequests:
        return _ShingleSets(unpack_rows(payload), width).questions()

    def build_profiles(part: int, payload: bytes, counts: Messages) -> pa.Table:
        rows = unpack_rows(payload)
        shingle_sets = _ShingleSets(rows, width)
        (frequencies,) = shingle_sets.questions().answers(counts, num_shards)
        row_ids = global_row_ids(part, rows)
        prefix, shared = shingle_sets.reduced(frequencies, threshold)
        columns = [
            row_ids,
            shingle_sets.sizes,
            shingle_sets.digests(row_ids),
            prefix,
            shared,
            rows["id"],
        ]
        return pa.table(
            columns, ["row", "n_shingles", "digest", "rarest", "shared", "id"]
        )

    with Spool(
        corpus.parts.poll(count_shingles, num_shards, _document_frequencies)
    ) as counts:
        schema = StructType.fromDDL(_PROFILE_SCHEMA).add("id", id_type)
        return Spool(corpus.parts.apply(build_profiles, schema, counts)).rows


def global_row_ids(part: int, rows: pa.Table) -> np.ndarray:
    """Return an id for each row of a bundle that is unique across all bundles."""
    return (part << 32) + np.arange(len(rows))


class _ShingleSets:
    """The shingle sets of one bundle as flat arrays, each set sorted by 64-bit hash."""

    def __init__(self, rows: pa.Table, width: int):
        words = Words.of(rows["text"], lower=True)
        # Pad non-empty texts shorter than `width` so that they produce one shingle.
        padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
        hashes = np.insert(
            words.hashes(), np.repeat(np.cumsum(words.lengths), padding), 0
        )
        lengths = words.lengths + padding
        starts = np.flatnonzero(
            positions_in_lists(lengths) + width <= np.repeat(lengths, lengths)
        )
        shingles = window_hashes(hashes, width)[starts]
        unique_indices, ranks = distinct(shingles)
        members = np.sort(parent_indices(lengths)[starts] << 32 | ranks)
        members = members[run_starts(members)]
        self.keys = shingles[unique_indices]
        self.ranks = low_bits(members)
        self.text_of = members >> 32
        self.sizes = np.bincount(self.text_of, minlength=len(rows))

    def questions(self) -> LookupRequests:
        return LookupRequests(
            self.keys, [low_bits(self.keys), np.bincount(self.ranks)], self.ranks
        )

    def digests(self, row_ids: np.ndarray) -> pa.Array:
        """Return two hash sums for each set, or just the row id for an empty set."""
        sums = np.zeros((2, len(self.sizes)), np.int64)
        for accumulator, keys in zip(
            sums, (self.keys, combine_hashes(self.keys, self.keys))
        ):
            np.add.at(accumulator, self.text_of, keys[self.ranks])
        digests = zip(self.sizes, sums.T.tolist(), row_ids.tolist())
        return pa.array([pair if size else [row_id] for size, pair, row_id in digests])

    def reduced(
        self, frequencies: np.ndarray, threshold: Fraction
    ) -> tuple[pa.Array, pa.Array]:
        """Return the `rarest` and `shared` arrays, given each shingle's document frequency."""
        min_overlap = -(-self.sizes * threshold.numerator // threshold.denominator)
        shared = np.flatnonzero(frequencies > 1)
        n_shared = np.bincount(self.text_of[shared], minlength=len(self.sizes))
        prefix_lengths = np.clip(n_shared - min_overlap + 1, 0, n_shared)
        shared = shared[prefix_lengths[self.text_of[shared]] > 0]
        n_shared = np.where(prefix_lengths > 0, n_shared, 0)
        by_frequency = shared[np.lexsort((frequencies[shared], self.text_of[shared]))]
        prefix = by_frequency[
            positions_in_lists(n_shared) < np.repeat(prefix_lengths, n_shared)
        ]
        return (
            to_list_array(self.keys[self.ranks[prefix]], prefix_lengths),
            to_list_array(self.keys[self.ranks[shared]], n_shared),
        )


def _document_frequencies(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Return the total document count for each key.

    Hash collisions inflate a frequency equally for all documents, so no similar pair is missed.
    """
    ranks = distinct(keys)[1]
    return [sum_by(ranks, counts)[ranks]]
