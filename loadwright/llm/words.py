"""Split text into words on ASCII whitespace."""

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from loadwright.llm.arrays import sum_by

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


class Words(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded."""

    spellings: pa.Array  # dictionary of distinct words
    codes: np.ndarray  # index into `spellings` for each word occurrence
    lengths: np.ndarray  # word count of each text

    @classmethod
    def of(cls, texts: pa.ChunkedArray, lower: bool = False) -> "Words":
        """Split texts into words, optionally lower-casing A-Z. A null text has no words."""
        texts = texts.cast(pa.large_string()).fill_null("").combine_chunks()
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower else texts
        )
        tokens = token_lists.flatten()
        is_nonempty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        lengths = sum_by(
            text_indices, is_nonempty.to_numpy(zero_copy_only=False), len(texts)
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), lengths
        )

    def spelling_hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = map(xxhash.xxh3_64_intdigest, word_bytes, repeat(seed))
        return np.fromiter(hashes, np.uint64, len(word_bytes)).view(np.int64)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word occurrence."""
        return self.spelling_hashes(seed)[self.codes]
