"""Exact substring deduplication using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half the minimum duplicate length, so every
occurrence of a duplicate span contains a full block. These blocks form the index.

1. Probe: look up the sliding window at each word in the index. When a window matches a block at
   another position, both are hits.
2. Extend: expand each hit left and right into every window of the minimum duplicate length that
   contains it. A candidate window is a duplicate if another hit produces the same one. Candidates
   are matched by a fingerprint of at least 96 bits, so a passage with a million copies costs a
   million lookups rather than an all-pairs comparison.
3. Merge: combine overlapping duplicate windows into maximal spans and remove them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadwright.llm.arrays import (
    to_list_array,
    distinct,
    low_bits,
    parent_indices,
    positions_in_lists,
    sum_by,
    window_hashes,
)
from loadwright.llm.exchange import (
    PartitionLayout,
    Messages,
    LookupRequests,
    Spool,
    bundle_corpus,
)
from loadwright.llm.payloads import unpack_rows
from loadwright.llm.words import Words
from loadwright.llm.workspace import Workspace

_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, repeats array<struct<start: bigint, end: bigint>>, "
    "kept_text string"
)


def remove_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    text_column: str = "text",
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Remove every span of at least `min_words` words that also occurs at another position.

    Duplicates are detected on the original input, and all occurrences are removed, both within and
    across documents. Adds `n_words`, `n_removed`, `repeats` (removed spans as 0-based word offsets,
    end exclusive) and `kept_text` (the remaining words, joined by single spaces).

    Null or empty text has no words and an empty `kept_text`. Ids are ignored, so repeated rows are
    duplicates of each other. Texts are never truncated. Empty input gives empty output.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    workspace = Workspace(docs, text=text_column)
    bundles, text_bytes, _ = bundle_corpus(workspace.rows, layout)
    num_shards = layout.shards_for(text_bytes)

    def probe_blocks(payload: bytes) -> LookupRequests:
        return _WordWindows(payload, min_words, num_shards).probes()

    def extend_hits(payload: bytes, hits: Messages) -> LookupRequests:
        windows = _WordWindows(payload, min_words, num_shards)
        return windows.fingerprints(windows.extensions(hits))

    def remove_spans(
        _: int, payload: bytes, hits: Messages, matches: Messages
    ) -> pa.Table:
        windows = _WordWindows(payload, min_words, num_shards)
        starts = windows.extensions(hits)
        (is_duplicate,) = windows.fingerprints(starts).answers(matches, num_shards)
        return windows.without(starts[is_duplicate > 0])

    hits = Spool(bundles.poll(probe_blocks, num_shards, _find_block_matches)).rows
    matches = Spool(bundles.poll(extend_hits, num_shards, _flag_duplicates, hits)).rows
    added_schema = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType(workspace.rows.schema.toNullable().fields + added_schema.fields)
    return workspace.result(
        bundles.apply(remove_spans, schema, hits, matches), *added_schema.names
    )


class _WordWindows:
    """Sliding word windows over one bundle, each identified by the offset of its first word."""

    def __init__(self, payload: bytes, min_words: int, num_shards: int):
        self.rows = unpack_rows(payload)
        self.shards = num_shards
        self.words = Words.of(self.rows["text"])
        self.hashes = self.words.hashes()
        self.width = min_words
        self.block = (min_words + 1) // 2
        self.place = positions_in_lists(self.words.lengths)
        self.words_left = np.repeat(self.words.lengths, self.words.lengths) - self.place

    def probes(self) -> LookupRequests:
        """Build a lookup per distinct block-sized window, with its count and block-aligned flag."""
        starts = np.flatnonzero(self.words_left >= self.block)
        keys = window_hashes(self.hashes, self.block)[starts]
        first_idx, group_ids = distinct(keys)
        is_block = sum_by(group_ids, self.place[starts] % self.block == 0) > 0
        keys = keys[first_idx]
        return LookupRequests(
            keys, [low_bits(keys), np.bincount(group_ids), is_block], group_ids
        )

    def extensions(self, hits: Messages) -> np.ndarray:
        """Return the start offsets of the windows of `min_words` words that contain a hit."""
        is_hit = np.zeros(len(self.place), bool)
        (is_hit[self.words_left >= self.block],) = self.probes().answers(
            hits, self.shards
        )
        hit_starts = np.flatnonzero(is_hit)
        is_candidate = self._covered(
            np.maximum(hit_starts - (self.width - self.block), 0), hit_starts + 1
        )
        return np.flatnonzero(is_candidate & (self.words_left >= self.width))

    def fingerprints(self, starts: np.ndarray) -> LookupRequests:
        """Build a lookup per distinct candidate window, with two independent hashes and its count."""
        keys = window_hashes(self.hashes, self.width)[starts]
        first_idx, group_ids = distinct(keys)
        secondary_hashes = window_hashes(self.words.hashes(seed=1), self.width)[
            starts[first_idx]
        ]
        return LookupRequests(
            keys[first_idx],
            [low_bits(keys[first_idx]), secondary_hashes, np.bincount(group_ids)],
            group_ids,
        )

    def without(self, duplicate_starts: np.ndarray) -> pa.Table:
        """Remove the given duplicate windows and return the bundle's rows with the result columns."""
        is_removed = self._covered(duplicate_starts, duplicate_starts + self.width)
        lengths = self.words.lengths
        doc_indices = parent_indices(self.words.lengths)
        is_span_start = is_removed & ((self.place == 0) | ~np.roll(is_removed, 1))
        is_span_end = is_removed & ((self.words_left == 1) | ~np.roll(is_removed, -1))
        bounds = [self.place[is_span_start], self.place[is_span_end] + 1]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        n_removed = sum_by(doc_indices, is_removed, len(lengths))
        remaining_words = self.words.spellings.take(self.words.codes[~is_removed]).cast(
            pa.string()
        )
        return (
            self.rows.append_column("n_words", [lengths])
            .append_column("n_removed", [n_removed])
            .append_column(
                "repeats",
                to_list_array(spans, sum_by(doc_indices, is_span_start, len(lengths))),
            )
            .append_column(
                "kept_text",
                pc.binary_join(
                    to_list_array(remaining_words, lengths - n_removed), " "
                ),
            )
        )

    def _covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        size = len(self.place) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0


def _find_block_matches(
    keys: np.ndarray, counts: np.ndarray, is_block: np.ndarray
) -> list[np.ndarray]:
    """Flag keys that occur more than once, including at least once as an aligned block.

    Hash collisions only cause false positives, which the extend step filters out.
    """
    group_ids = distinct(keys)[1]
    return [
        ((sum_by(group_ids, counts) > 1) & (sum_by(group_ids, is_block) > 0))[group_ids]
    ]


def _flag_duplicates(
    keys: np.ndarray, checks: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    group_ids = distinct(distinct(checks)[1], keys)[1]
    return [(sum_by(group_ids, counts) > 1)[group_ids]]
