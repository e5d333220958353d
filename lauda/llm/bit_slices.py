"""Bit-sliced Hamming distance search that compares one 64-bit fingerprint with 64 others at once.

Fingerprints are transposed into bit planes: plane b holds bit b of every fingerprint, packed 64 to
a word. The distances from a query to the 64 lanes of a block are also bit-sliced, with one word per
counter bit, and are accumulated with carry-save adders. A lane whose counter overflows is outside
the radius, and a block is pruned once all its lanes have overflowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lauda.llm import arrays

BITS = 64

_ALL_LANES_MASK = np.uint64(2**BITS - 1)
_PRUNE_INTERVAL_PLANES = 8
_BLOCKS_PER_BATCH = 32_768


def unpack_words(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def pack_words(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis of ``bits`` into 64-bit words, least significant bit first."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )


def find_close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs that share a bucket and differ in at most ``radius`` bits.

    Buckets are contiguous, with lengths ``bucket_sizes``. Pairs are yielded in bounded batches.
    """
    count = len(fingerprints)
    planes = pack_words(unpack_words(np.pad(fingerprints, (0, -count % BITS))).T)
    starts = np.arange(1, count + 1)
    ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    block_counts = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(block_counts) // _BLOCKS_PER_BATCH)) + 1
    )
    for batch in np.split(np.arange(count), split_points):
        query_indices = np.repeat(batch, block_counts[batch])
        blocks = starts[query_indices] // BITS + arrays.offsets(block_counts[batch])
        block_starts = blocks * BITS
        lane_masks = _lane_mask_from(
            starts[query_indices] - block_starts
        ) & ~_lane_mask_from(ends[query_indices] - block_starts)
        matched, lane_masks = _compare_bit_planes(
            fingerprints[query_indices], planes, blocks, lane_masks, radius
        )
        hit_rows, hit_lanes = np.nonzero(unpack_words(lane_masks))
        yield query_indices[matched[hit_rows]], blocks[
            matched[hit_rows]
        ] * BITS + hit_lanes


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    return np.where(
        start_lane < BITS,
        _ALL_LANES_MASK << start_lane.clip(0, BITS - 1).astype(np.uint64),
        0,
    )


def _compare_bit_planes(
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of comparisons with at least one lane within the radius."""
    counter_bits = max(radius.bit_length(), 1)
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(lane_masks), _ALL_LANES_MASK * (bias >> i & 1))
        for i in range(counter_bits)
    ]
    active_indices = np.arange(len(lane_masks))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[i][blocks] ^ (queries >> i & 1) * _ALL_LANES_MASK
            for i in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for i in range(1, counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PRUNE_INTERVAL_PLANES == 0:
            remaining = np.flatnonzero(lane_masks)
            state = (active_indices, queries, blocks, lane_masks, *counters)
            active_indices, queries, blocks, lane_masks, *counters = (
                values[remaining] for values in state
            )
    return active_indices, lane_masks
