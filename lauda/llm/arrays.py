"""Vectorized processing of text batches as flat arrays within a task, with no per-word loop.

Batches are split into fixed-size slices without splitting any text. Task memory therefore scales
with the longest text, at about 50 bytes per character, rather than with the partition size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, SYMBOL, DIGIT, LETTER, IDEOGRAPH = range(5)

_SLICE_BYTES = 256 * 1024
_ROW_OVERHEAD_BYTES = 256
_HASH_BASE = 0x9E3779B97F4A7C15


class CharacterBatch(NamedTuple):
    """Per-character arrays for a batch of texts, with a newline after each text."""

    folded: np.ndarray
    kinds: np.ndarray
    upper: np.ndarray
    bounds: np.ndarray


class TokenBatch(NamedTuple):
    """Token spans of consecutive letters, digits or symbols. Each ideograph is its own token."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def iter_row_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about ``target_bytes`` bytes each."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = np.cumsum(lengths + _ROW_OVERHEAD_BYTES) // target_bytes
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping null to '' and invalid UTF-8 to replacement characters."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return [(text or b"").decode(errors="replace") for text in raw_texts]


def classify_characters(texts: pa.Array) -> CharacterBatch:
    """Lowercase and classify every character."""
    strings = decode_strings(texts)
    encoded = "\n".join([*strings, ""]).encode("utf-32-le")
    code_points = np.frombuffer(encoded, np.uint32)
    kind_table, lowercase_table = _character_tables(int(code_points.max(initial=0)) + 1)
    indices = code_points.astype(np.intp)
    lowercased = lowercase_table.take(indices)
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in strings)])
    return CharacterBatch(
        lowercased, kind_table.take(indices), lowercased != code_points, text_offsets
    )


def tokens(chars: CharacterBatch, min_kind: int) -> TokenBatch:
    """Extract the tokens of kind ``min_kind`` or higher, each with a case-insensitive hash."""
    kinds = chars.kinds
    is_boundary = np.ones(len(kinds), bool)
    is_boundary[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == IDEOGRAPH)
    boundaries = np.flatnonzero(is_boundary)
    keep_indices = np.flatnonzero(kinds[boundaries] >= min_kind)
    starts = boundaries[keep_indices]
    ends = boundaries[keep_indices + 1]
    row_indices = get_group_indices(np.diff(np.searchsorted(starts, chars.bounds)))
    return TokenBatch(starts, ends, row_indices, hash_spans(chars.folded, starts, ends))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each span of values."""
    num_values = len(values)
    powers = np.cumprod(np.full(num_values + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(num_values + 1, np.uint64)
    np.cumsum(values * powers[:num_values], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_HASH_BASE, -num_values, 2**64))
    return mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[num_values - starts]
        * inverse_power
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 bit mixer, so that each output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 29)


def get_group_indices(group_sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(group_sizes)), group_sizes)


def offsets(group_sizes: np.ndarray) -> np.ndarray:
    """Return each element's offset within its group, given the sizes of contiguous groups."""
    return np.arange(group_sizes.sum()) - np.repeat(
        np.cumsum(group_sizes) - group_sizes, group_sizes
    )


def _character_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of the kind and lowercase form of each code point below ``size``."""
    code_points = np.arange(size, dtype=np.uint32)
    chars = code_points.view("U1")
    is_letter = np.strings.isalpha(chars)
    # These Unicode blocks contain the combining accents and vowel signs that occur within words.
    is_mark = ((code_points >= 0x300) & (code_points < 0x370)) | (
        (code_points >= 0x900) & (code_points < 0x1100)
    )
    is_cjk = (code_points >= 0x2E80) & (code_points < 0xA000)
    kinds = np.select(
        [
            np.strings.isspace(chars),
            np.strings.isdigit(chars),
            is_letter & is_cjk,
            is_letter | is_mark,
        ],
        [SPACE, DIGIT, IDEOGRAPH, LETTER],
        SYMBOL,
    )
    lowercase_table = code_points.copy()
    uppercase_points = np.flatnonzero(np.strings.isupper(chars))
    lowercase_table[uppercase_points] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_points
    ]
    return kinds.astype(np.uint8), lowercase_table
