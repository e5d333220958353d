"""Single-hash Bloom filters with a fixed size of 8 MiB, broadcastable at any cardinality.

Lookups may return false positives, but never false negatives.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.llm.columns import ColumnOrName

_FILTER_INDEX_BITS = 26


def build_filter(df: DataFrame, hash_col: ColumnOrName = "hash") -> np.ndarray:
    """Build a filter from a column of 64-bit hashes, aggregating 64-bit words on the executors."""
    bit_index = F.shiftrightunsigned(hash_col, 64 - _FILTER_INDEX_BITS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    nonzero_words = (
        df.groupBy(F.shiftright(bit_index, 6).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(2 ** (_FILTER_INDEX_BITS - 6), "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)


def might_contain(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unsigned hashes that may be in the filter."""
    bit_indices = (hashes >> (64 - _FILTER_INDEX_BITS)).astype(np.intp)
    return (
        bitset.take(bit_indices >> 3) >> (bit_indices & 7).astype(np.uint8) & 1
    ).view(bool)
