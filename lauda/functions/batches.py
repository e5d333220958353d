"""Vectorized helpers for Arrow batches of token lists, for operations that need no shuffle."""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split(texts: pa.Array) -> pa.Array:
    """Split cleaned texts into tokens. An empty text yields a null list."""
    return pc.split_pattern(pc.if_else(pc.equal(texts, ""), None, texts), " ")


def split_at_whitespace(texts: pa.Array) -> pa.Array:
    """Split any valid UTF-8 texts on whitespace. A null text yields an empty list."""
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    return build_list_array(
        tokens.filter(is_non_empty),
        get_parent_indices(token_lists)[is_non_empty],
        len(texts),
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets. Nulls are treated as empty."""
    filled = texts.fill_null("").cast(pa.string())
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(filled) + 1, 4 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a byte array and ascending offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def get_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the row index of each element of the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group values into ``num_rows`` lists by their ascending ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )


def places(
    values: pa.Array | np.ndarray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return np.asarray(pc.index_in(values, value_set).fill_null(-1)).astype(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate non-negative numbers by sorting, which is faster here than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def sum_by(keys: Mapping[str, pa.Array], values: Mapping[str, pa.Array]) -> pa.Table:
    """Group by ``keys`` and sum ``values``, keeping the original column names."""
    grouped = pa.table({**keys, **values}).group_by(list(keys), use_threads=False)
    sums = grouped.aggregate([(name, "sum") for name in values])
    renamed = sums.rename_columns({f"{name}_sum": name for name in values})
    return renamed.select([*keys, *values])


def count_tokens(
    token_lists: pa.Array, weights: pa.Array, keys: Mapping[str, pa.Array]
) -> pa.Table:
    """Compute the weighted ``freq`` of each ``term``, grouped by ``keys``.

    Keys and terms are dictionary-encoded first, so each token is represented by a single integer.
    """
    group_ids, first_rows = np.zeros(len(token_lists), np.int64), None
    for values in keys.values():
        key_codes = (
            group_ids * len(token_lists)
            + values.dictionary_encode("encode").indices.to_numpy()
        )
        _, first_rows, group_ids = np.unique(
            key_codes, return_index=True, return_inverse=True
        )
    terms = token_lists.flatten().dictionary_encode()
    lengths = token_lists.value_lengths().fill_null(0)
    vocab_size = len(terms.dictionary)
    indices = terms.indices.to_numpy()
    group_term_ids = np.arange(vocab_size)
    if keys:
        encoded = pa.array(
            np.repeat(group_ids * vocab_size, lengths) + indices
        ).dictionary_encode()
        group_term_ids, indices = (
            encoded.dictionary.to_numpy(),
            encoded.indices.to_numpy(),
        )
    freq = np.zeros(len(group_term_ids), np.int64)
    np.add.at(freq, indices, np.repeat(weights.fill_null(0).to_numpy(), lengths))
    key_columns = {
        name: values.take(first_rows[group_term_ids // vocab_size])
        for name, values in keys.items()
    }
    return pa.table(
        {
            **key_columns,
            "term": terms.dictionary.take(group_term_ids % vocab_size),
            "freq": freq,
        }
    )
