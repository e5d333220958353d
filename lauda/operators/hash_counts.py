"""Find the few frequent hashes in a very large set, and build filters to prefilter rows by them.

Most hashes occur once, so a regular aggregation would shuffle and spill a row for nearly every
hash. Instead, each batch's hashes are packed into one binary row per hash range before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.functions import run_hashes
from lauda.session import materialize, task_count

HASH_COLUMNS = ("hash_high", "hash_low")

_HASHES_PER_RANGE = 2**20
_FILTER_BITS_PER_HASH = 32
_MAX_FILTER_BYTES = 32 * 1024 * 1024
_FINGERPRINTS_PER_RANGE = 2**22


def count_hashes(
    df: DataFrame,
    count_batch: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
    estimated_hashes: int,
    min_count: int,
) -> DataFrame:
    """Materialize both halves and the ``count`` of each hash seen at least ``min_count`` times.

    ``count_batch`` returns the same three columns for one batch, sorted by ascending hash.
    ``estimated_hashes`` is the approximate total number of hashes and only affects the number of
    aggregation partitions.
    """
    num_ranges = max(task_count(df.sparkSession), estimated_hashes // _HASHES_PER_RANGE)
    columns = [*HASH_COLUMNS, "count"]

    def pack_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = run_hashes.hash_range_bounds(num_ranges)
        for hash_counts in map(count_batch, batches):
            split_points = np.searchsorted(hash_counts[0], bounds)
            buffers = [
                [chunk.tobytes() for chunk in np.split(values, split_points)]
                for values in hash_counts
            ]
            packed = pa.record_batch(
                [np.arange(num_ranges), *buffers], names=["range_no", *columns]
            )
            yield packed.filter([bool(buffer) for buffer in buffers[0]])

    def merge_counts(packed: pa.Table) -> pa.Table:
        arrays = (
            np.frombuffer(b"".join(packed[name].to_pylist()), np.int64)
            for name in columns
        )
        hash_counts = run_hashes.sum_counts_by_hash(*arrays)
        return pa.table(list(hash_counts), names=columns).filter(
            hash_counts[-1] >= min_count
        )

    return materialize(
        df.mapInArrow(
            pack_by_range,
            ", ".join(["range_no long", *(f"{name} binary" for name in columns)]),
        )
        .repartition(num_ranges, "range_no")
        .groupBy("range_no")
        .applyInArrow(merge_counts, ", ".join(f"{name} long" for name in columns))
    )


def build_frequent_hash_filter(
    df: DataFrame,
    hash_batch: Callable[[pa.RecordBatch], np.ndarray],
    estimated_hashes: int,
    min_count: int,
) -> Broadcast[np.ndarray]:
    """Build a :func:`broadcast_hash_filter` of the hashes seen at least ``min_count`` times.

    ``hash_batch`` returns the 64-bit hashes of one batch. The high four bytes select the range and
    only the low four are shuffled. Hashes that collide on both range and low bytes are counted
    together, which can cause false positives but no false negatives.
    """
    num_ranges = max(
        task_count(df.sparkSession), estimated_hashes // _FINGERPRINTS_PER_RANGE
    )

    def pack_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = run_hashes.hash_range_bounds(num_ranges)
        for batch in batches:
            hashes = run_hashes.cap_hash_repeats(hash_batch(batch), max(min_count, 1))
            split_points = np.searchsorted(hashes, bounds)
            buffers = [
                chunk.tobytes()
                for chunk in np.split(hashes.astype(np.uint32), split_points)
            ]
            packed = pa.record_batch(
                {"range_no": np.arange(num_ranges), "fingerprints": buffers}
            )
            yield packed.filter([bool(buffer) for buffer in buffers])

    def filter_frequent(packed: pa.Table) -> pa.Table:
        fingerprints = np.frombuffer(
            b"".join(packed["fingerprints"].to_pylist()), np.uint32
        )
        unique_fingerprints, counts = np.unique(fingerprints, return_counts=True)
        return pa.table(
            {HASH_COLUMNS[0]: unique_fingerprints[counts >= min_count].astype(np.int64)}
        )

    packed = df.mapInArrow(pack_by_range, "range_no long, fingerprints binary")
    by_range = packed.repartition(num_ranges, "range_no").groupBy("range_no")
    return broadcast_hash_filter(
        materialize(by_range.applyInArrow(filter_frequent, f"{HASH_COLUMNS[0]} long"))
    )


def broadcast_hash_filter(hashes: DataFrame) -> Broadcast[np.ndarray]:
    """Broadcast a size-capped bitset of the materialized hashes. False positives are possible."""
    # The size is a power of two, so the bit index depends only on the low four bytes of a hash.
    target_words = hashes.count() * _FILTER_BITS_PER_HASH // 64
    num_words = min(1 << target_words.bit_length(), _MAX_FILTER_BYTES // 8)
    bit_index = F.pmod(HASH_COLUMNS[0], F.lit(64 * num_words)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    nonzero_words = (
        hashes.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(bit_mask)).toArrow()
    )
    bitset = np.zeros(num_words, "<i8")
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))
