"""In-memory steps of byte-pair encoding: applying learned merges and selecting new ones."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from lauda.functions import batches

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Pair = tuple[str, str]


class Merge(NamedTuple):
    """A BPE merge rule: two adjacent pieces and the frequency of the pair."""

    left: str
    right: str
    freq: int


class _LinkedPieces:
    """A doubly linked list of pieces, so that merge cost does not depend on word length."""

    def __init__(self, pieces: Iterable[str | None]):
        self.pieces = [None, *pieces, None]
        self.places = range(len(self.pieces) - 1)
        self.before, self.after = [None, *self.places], [pos + 1 for pos in self.places]

    def pair(self, pos: int) -> Pair:
        return self.pieces[pos], self.pieces[self.after[pos]]

    def join(self, pos: int) -> tuple[int, int]:
        """Merge the pair at ``pos`` and return the positions of the two newly formed pairs."""
        right_pos = self.after[pos]
        self.pieces[pos], self.pieces[right_pos] = (
            self.pieces[pos] + self.pieces[right_pos],
            None,
        )
        self.after[pos] = self.after[right_pos]
        self.before[self.after[right_pos]] = pos
        return self.before[pos], pos


def split_characters(words: pa.Array) -> pa.Array:
    """Split each word into a list of its code points."""
    data, word_offsets = batches.to_utf8_buffer(words)
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    return pa.ListArray.from_arrays(
        np.searchsorted(char_offsets, word_offsets),
        batches.from_utf8_buffer(data, char_offsets),
    )


def apply_merges(words: pa.Array, merges: Sequence[Merge]) -> pa.Array:
    """Apply the merges to each word's list of pieces, in rank order and from left to right.

    Vectorized across words: in each iteration, every word either merges its lowest-ranked pair or
    is finished.
    """
    merge_pieces = [
        piece for left, right, _ in merges for piece in (left, right, left + right)
    ]
    vocab = pa.array(merge_pieces, pa.string()).dictionary_encode()
    left_ids, right_ids, merged_ids = (
        vocab.indices.to_numpy().astype(np.int64).reshape(-1, 3).T + 1
    )
    vocab_size = len(vocab.dictionary) + 1
    no_merge_rank = len(merges)
    pair_keys = pa.array(left_ids * vocab_size + right_ids)

    pieces = words.flatten()
    word_indices = batches.get_parent_indices(words)
    piece_ids = batches.places(pieces, vocab.dictionary) + 1
    rows = word_indices
    positions = np.arange(len(pieces))
    is_boundary = np.ones(len(pieces) + 1, bool)
    while len(positions):
        ranks = batches.places(piece_ids[:-1] * vocab_size + piece_ids[1:], pair_keys)
        ranks[(ranks < 0) | (rows[:-1] != rows[1:])] = no_merge_rank
        ranks = np.append(ranks, no_merge_rank)
        word_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_starts),
            np.diff(word_starts, append=len(rows)),
        )
        is_active = min_ranks < no_merge_rank
        matches = np.flatnonzero(is_active & (ranks == min_ranks))
        # Where matches overlap, as in a run of the same letter, merge every other pair.
        run_starts = np.maximum.accumulate(
            np.where(np.diff(matches, prepend=-2) > 1, matches, 0)
        )
        matches = matches[(matches - run_starts) % 2 == 0]
        piece_ids[matches] = merged_ids[ranks[matches]]
        is_boundary[positions[matches + 1]] = is_active[matches + 1] = False
        piece_ids = piece_ids[is_active]
        rows = rows[is_active]
        positions = positions[is_active]

    data, offsets = batches.to_utf8_buffer(pieces)
    return batches.build_list_array(
        batches.from_utf8_buffer(data, offsets[is_boundary]),
        word_indices[is_boundary[:-1]],
        len(words),
    )


def choose_merges(
    fragments: Sequence[tuple[Sequence[str], int]], floor: int
) -> Iterator[Merge]:
    """Greedily merge the most frequent pair in the weighted fragments, yielding each merge.

    Stops when no pair has a frequency of at least ``floor``.
    """
    linked_pieces = _LinkedPieces(
        piece for pieces, _ in fragments for piece in (*pieces, None)
    )
    weights = [0, *(freq for pieces, freq in fragments for _ in range(len(pieces) + 1))]
    counts = Counter()
    pair_positions = defaultdict(list)
    changed_pairs = set()
    heap = []

    def update_counts(positions: Iterable[int], sign: int) -> None:
        for pos in positions:
            if None not in (pair := linked_pieces.pair(pos)):
                counts[pair] += sign * weights[pos]
                changed_pairs.add(pair)
                if sign > 0:
                    pair_positions[pair].append(pos)

    update_counts(linked_pieces.places, 1)
    while True:
        while changed_pairs:
            if counts[pair := changed_pairs.pop()] >= floor:
                heappush(heap, (-counts[pair], pair))
        if not heap:
            return
        neg_count, pair = heappop(heap)
        if counts[pair] == -neg_count:
            yield Merge(*pair, counts[pair])
            for pos in sorted(pair_positions.pop(pair)):
                if linked_pieces.pair(pos) == pair:
                    update_counts(
                        (linked_pieces.before[pos], pos, linked_pieces.after[pos]), -1
                    )
                    update_counts(linked_pieces.join(pos), 1)
