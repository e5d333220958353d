"""128-bit hashes of the token n-grams in a batch of pages, stored as two 64-bit halves."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from lauda.functions.batches import get_parent_indices

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def token_hashes(tokens: Column) -> list[Column]:
    """Compute two independent hashes of each token, as the arrays ``highs`` and ``lows``."""

    def hash_with_seed(seed: int) -> Column:
        return F.transform(tokens, lambda token: F.xxhash64(F.lit(seed), token))

    return [hash_with_seed(0).alias("highs"), hash_with_seed(1).alias("lows")]


def hash_ngrams(
    hash_columns: Sequence[pa.Array], ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return each n-gram's row index, start position and one hash per column of token hashes."""
    row_indices = get_parent_indices(hash_columns[0])
    num_windows = max(len(row_indices) - ngram_size + 1, 0)
    flat_starts = np.flatnonzero(
        row_indices[:num_windows] == row_indices[ngram_size - 1 :]
    )

    def hash_windows(hash_lists: pa.Array) -> np.ndarray:
        hashes = hash_lists.flatten().to_numpy().view(np.uint64)
        state = np.zeros(num_windows, np.uint64)
        for offset in range(min(ngram_size, len(hashes))):
            state += hashes[offset : offset + num_windows]
            state *= np.uint64(_HASH_MULTIPLIER)
            state ^= state >> 32
        return state[flat_starts].view(np.int64)

    row_offsets = np.searchsorted(row_indices, np.arange(len(hash_columns[0])))
    starts = (flat_starts - row_offsets[row_indices[flat_starts]]).astype(np.int32)
    return row_indices[flat_starts], starts, *map(hash_windows, hash_columns)


def sum_counts_by_hash(
    high: np.ndarray, low: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct hashes in ascending order and the total count for each."""
    order, is_first = _argsort_hashes(high, low)
    group_starts = np.flatnonzero(is_first)
    sums = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
    return high[order[group_starts]], low[order[group_starts]], sums


def count_rows_by_hash(
    high: np.ndarray, low: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct hashes and their distinct row counts, given sorted row indices."""
    order, is_first = _argsort_hashes(high, low)
    group_starts = np.flatnonzero(is_first)
    is_new_row = np.diff(row_indices[order], prepend=-1) != 0
    row_counts = np.add.reduceat(is_first | is_new_row, group_starts, dtype=np.int64)
    return high[order[group_starts]], low[order[group_starts]], row_counts


def cap_hash_repeats(hashes: np.ndarray, limit: int) -> np.ndarray:
    """Sort the hashes and keep at most ``limit`` occurrences of each."""
    sorted_hashes = np.sort(hashes)
    return np.append(
        sorted_hashes[:limit],
        sorted_hashes[limit:][sorted_hashes[limit:] != sorted_hashes[:-limit]],
    )


def hash_range_bounds(num_ranges: int) -> np.ndarray:
    """Return the boundaries that split the 64-bit hash space into ``num_ranges`` equal ranges."""
    return np.array(
        [2**64 * n // num_ranges - 2**63 for n in range(1, num_ranges)], np.int64
    )


def whole(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack both halves of each hash into a 16-byte key that can be sorted and searched."""
    return np.column_stack([high, low]).view("S16").ravel()


def might_contain(bitset: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Check whether the bitset might contain each hash, using only its high half."""
    bit_indices = high % (8 * len(bitset))
    return (bitset[bit_indices >> 3] >> (bit_indices & 7) & 1).astype(bool)


def _argsort_hashes(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable sort order and a mask of each hash's first occurrence in that order.

    Sorting by the high half alone is almost always sufficient.
    """
    order = np.argsort(high, kind="stable")
    high_changed = np.diff(high[order]) != 0
    low_changed = np.diff(low[order]) != 0
    if (low_changed & ~high_changed).any():
        order = np.lexsort((low, high))
        low_changed = np.diff(low[order]) != 0
    return order, np.append(True, high_changed | low_changed)[: len(order)]
