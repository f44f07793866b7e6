"""NumPy helpers shared by several operators' tasks. Integers are int64 throughout."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants (Steele, Lea and Flood, 2014).
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

EMPTY_ARRAY = np.zeros(0, np.int64)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of values."""
    mixed = left.view(np.uint64) * _SPLITMIX_GAMMA
    mixed += right.view(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _SPLITMIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def row_hashes(columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
    """Hash each row across zero or more equal-length columns."""
    hashes = np.ones(num_rows, np.int64)
    for column in columns:
        hashes = combine_hashes(hashes, column)
    return hashes


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each full sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine_hashes(values[:-step], values[step:])
        current_size += step
    return values


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each hash to a shard index in [0, `num_shards`) using its upper 32 bits."""
    return ((hashes.view(np.uint64) >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def low_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the lower 32 bits, unused by `hash_to_shard`, to distinguish hashes within a shard."""
    return hashes & 0xFFFFFFFF


def distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, in ascending value order, and every row's dense rank.

    When multiple columns are given, they must contain counts or IDs rather than hashes.
    """
    key = columns[0]
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * base >= 1 << 63:
            column = _factorize(column)[1]
            base = int(column.max()) + 1
        if (int(key.max(initial=0)) + 1) * base >= 1 << 63:
            key = _factorize(key)[1]
        key = key * base + column
    order = np.argsort(key)
    is_run_start = run_starts(key[order])
    ranks = np.empty(len(key), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], ranks


def count_distinct_rows(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows of the ID columns in ascending order, with their counts.

    Rows are bit-packed into one int64 when they fit, as a direct sort is much faster than argsort.
    """
    codes, dictionaries = list(columns), {}
    bit_widths = [int(column.max(initial=0)).bit_length() for column in columns]
    for i, column in enumerate(columns):
        if sum(bit_widths) > 63:
            dictionaries[i], codes[i] = _factorize(column)
            bit_widths[i] = len(dictionaries[i]).bit_length()
    if sum(bit_widths) > 63:
        unique_indices, ranks = distinct(*columns)
        return [column[unique_indices] for column in columns], np.bincount(ranks)
    packed = np.zeros(len(columns[0]), np.int64)
    for column, width in zip(codes, bit_widths):
        packed <<= width
        packed |= column
    packed.sort()
    starts = np.flatnonzero(run_starts(packed))
    counts = np.diff(starts, append=len(packed))
    packed = packed[starts]
    for i in reversed(range(len(columns))):
        column = packed & ((1 << bit_widths[i]) - 1)
        codes[i] = dictionaries[i][column] if i in dictionaries else column
        packed >>= bit_widths[i]
    return codes, counts


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sum_by(
    group_ids: np.ndarray, values: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    """Sum values by group ID, returning at least `min_groups` totals."""
    sums = np.bincount(group_ids, values, min_groups)
    return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64, copy=False)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each flattened element's position within its list, given the list lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.Array:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


def sorted_lookup(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted `keys`, or -1 if not found."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def hash_lookup(keys: Sequence[int], queries: np.ndarray) -> np.ndarray:
    """Return the index of each query hash in the distinct, unsorted `keys`, or -1 if not found.

    Keys are bulk-inserted into a hash table. Keys lost to collisions are rehashed into a smaller one.
    """
    keys = np.asarray(keys, np.int64)
    if not len(keys) or not len(queries):
        return np.full(len(queries), -1)
    mask = (1 << max(12, (3 * len(keys)).bit_length())) - 1
    table = np.full(mask + 1, -1, np.int32)
    slots = keys & mask
    key_indices = np.arange(len(keys))
    table[slots] = key_indices
    indices = table[queries & mask].astype(np.int64)
    collided = np.flatnonzero(table[slots] != key_indices)
    unresolved = np.flatnonzero((indices >= 0) & (keys[indices] != queries))
    rehashed = [
        row_hashes([hashes], len(hashes))
        for hashes in (keys[collided], queries[unresolved])
    ]
    indices[unresolved] = take(collided, hash_lookup(*rehashed), -1)
    return indices


def take(values: np.ndarray, indices: np.ndarray, fill_value: float) -> np.ndarray:
    """Return the values at `indices`, using `fill_value` for index -1."""
    return np.append(values, fill_value)[indices]


def _factorize(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique IDs and each input's rank among them. Dense IDs skip the sort."""
    if ids.max() > 16 * len(ids):
        return np.unique(ids, return_inverse=True)
    is_present = np.zeros(ids.max() + 1, bool)
    ranks = np.empty(ids.max() + 1, np.int32)
    is_present[ids] = True
    unique_ids = np.flatnonzero(is_present)
    ranks[unique_ids] = np.arange(len(unique_ids))
    return unique_ids, ranks[ids].astype(np.int64)


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squares cannot overflow."""
    matrix = lists_to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
