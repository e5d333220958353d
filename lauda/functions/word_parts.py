"""Zero-copy segmentation of text batches into words and separators."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from lauda.functions import batches

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GAP, WORD, LETTERS = range(3)

_BASE = np.uint64(0x9E3779B97F4A7C15)


class TextSegments(NamedTuple):
    """Words and separators in order, as parallel arrays of ``texts``, ``kinds`` and ``rows``."""

    texts: pa.Array
    kinds: np.ndarray
    rows: np.ndarray

    def pairs(self, separators: Sequence[str]) -> np.ndarray:
        """Return the start indices of alphabetic word pairs joined by one of ``separators``."""
        is_alpha = self.kinds == LETTERS
        starts = np.flatnonzero(
            is_alpha[:-2] & is_alpha[2:] & (self.rows[:-2] == self.rows[2:])
        )
        return starts[
            np.asarray(pc.is_in(self.texts.take(starts + 1), pa.array(separators)))
        ]

    def spell(self, pairs: np.ndarray) -> pa.Array:
        """Return the original text of each pair, including its separator."""
        return pc.binary_join_element_wise(
            *(self.texts.take(pairs + i) for i in range(3)), ""
        )


def split(texts: pa.Array, character_kinds: np.ndarray) -> TextSegments:
    """Segment valid UTF-8 like :func:`lauda.functions.tokens.extract_words_and_separators`."""
    data, text_offsets = batches.to_utf8_buffer(texts)
    kinds = character_kinds[data]
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_kinds = character_kinds[
        _to_code_points(data[non_ascii_indices].tobytes().decode())
    ]
    kinds[non_ascii_indices] = non_ascii_kinds[
        np.cumsum(data[non_ascii_indices] >= 0xC0) - 1
    ]

    is_boundary = np.diff(kinds != GAP, prepend=False, append=False)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, text_offsets))
    )
    return TextSegments(
        batches.from_utf8_buffer(data, boundaries),
        np.minimum.reduceat(kinds, boundaries[:-1]),
        row_indices,
    )


def hash_concatenated_words(*columns: pa.Array) -> np.ndarray:
    """Hash the concatenation of each row's words, independently of where they are split."""
    state = np.zeros(len(columns[0]), np.uint64)
    for words in map(pc.dictionary_encode, reversed(columns)):
        data, offsets = batches.to_utf8_buffer(words.dictionary)
        lengths = np.diff(offsets)
        word_ids = words.indices.to_numpy()
        powers = np.cumprod(np.full(lengths.max(initial=0), _BASE))
        terms = data * powers[np.arange(len(data)) - np.repeat(offsets[:-1], lengths)]
        state = (
            state * powers[lengths - 1][word_ids]
            + np.add.reduceat(terms, offsets[:-1])[word_ids]
        )
    return (state ^ state >> 32).view(np.int64)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
