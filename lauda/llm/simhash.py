"""Near-duplicate detection using SimHash fingerprints and Hamming distance.

Identical fingerprints are deduplicated first, so exact duplicates cost as much as one document.
If the bits are partitioned into radius + 1 bands, two fingerprints within the radius match on at
least one band (pigeonhole principle), so only those sharing a bucket are compared. Oversized
buckets are split recursively on their remaining bits, without losing any pair. The pairwise
comparison is implemented in ``bit_slices``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import lookup_value
from lauda.llm import arrays
from lauda.llm.bit_slices import BITS, unpack_words, find_close_pairs, pack_words
from lauda.llm.columns import ColumnOrName, null_to_empty, select_as
from lauda.llm.rows import row_key
from lauda.operators.components import connected_components, union_sets
from lauda.operators.joins import lookup, salted_join
from lauda.session import materialize

MAX_RADIUS = 7

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes, counting repeated shingles. Words
    are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        raw_texts = (
            text
            for rows in arrays.iter_row_slices(texts)
            for text in texts[rows].to_pylist()
        )
        bits = np.array(
            [_compute_simhash_bits(text, shingle_words) for text in raw_texts], bool
        )
        return pa.array(pack_words(bits.reshape(-1, BITS)).ravel().view(np.int64))

    return simhash_udf(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = 4096,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``radius`` bits.

    Returns one row per input row with ``doc_id``, ``fingerprint`` and ``component_id``, the
    smallest id in the group. ``bucket_size`` limits how many fingerprints are compared at once and
    does not affect the result.

    Texts are not truncated. Null, empty and blank texts have fingerprint zero and are matched like
    any other. ``component_id`` is null only if every id in the group is null. Duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    if (
        shingle_words < 1
        or not 0 <= radius <= MAX_RADIUS
        or bucket_size < 2 ** (radius + 1)
    ):
        raise ValueError(
            f"Shingles need a word, the radius must be 0 to {MAX_RADIUS}, "
            "and bucket_size at least 2 ** (radius + 1)."
        )
    doc_fingerprints = materialize(
        select_as(docs, doc_id=doc_id, fingerprint=fingerprint(text, shingle_words))
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, radius, bucket_size)
    )
    with_roots = materialize(
        distinct_fingerprints.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
    )
    connected = with_roots.filter(F.isnotnull("root"))
    component_ids = materialize(
        connected.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.count("*").alias("members")
        )
    )
    singletons = with_roots.filter(F.isnull("root")).withColumnRenamed(
        "first_id", "component_id"
    )
    clustered = salted_join(connected, component_ids, ["root"], frequency="members")
    columns = ("fingerprint", "component_id", "copies")
    groups = materialize(clustered.select(*columns).union(singletons.select(*columns)))
    grouped_docs = salted_join(
        doc_fingerprints, groups, ["fingerprint"], frequency="copies"
    )
    return grouped_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, *, doc_id: ColumnOrName = "doc_id", **options
) -> DataFrame:
    """Keep exactly one unmodified row, the one with the smallest id, per near-duplicate group.

    Groups come from ``near_duplicate_groups``. Only the keys of the dropped rows are joined, so
    the text is not shuffled as long as those keys can be broadcast.
    """
    key = row_key(doc_id)
    is_canonical = F.col("doc_id") == F.col("component_id")
    groups = near_duplicate_groups(docs, doc_id=key, **options)
    key_counts = groups.groupBy(
        F.to_json("doc_id").alias("key"), is_canonical.alias("leads")
    ).count()
    keys_to_drop = materialize(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1))
    )
    keyed_rows = select_as(docs, key=F.to_json(key), row=F.struct("*"))
    deduplicated = lookup(
        keyed_rows, keys_to_drop, ["key"], "left_anti", frequency="count"
    )
    # The anti join removes every copy of a duplicated canonical row, so add one copy back.
    if not (duplicated_canonical_keys := keys_to_drop.filter("leads")).isEmpty():
        restored_rows = lookup(
            keyed_rows, duplicated_canonical_keys, ["key"], "inner", frequency="count"
        )
        deduplicated = deduplicated.union(
            restored_rows.select(*keyed_rows.columns).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return ``left``/``right`` edges connecting the distinct fingerprints within ``radius`` bits.

    Each bucket's pairs are immediately reduced by union-find to at most one edge per member. The
    connected components are the same as with the full set of pairs.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(sizes) // (16 * bucket_size))) + 1
            )
            for bucket_indices in np.split(np.arange(len(sizes)), split_points):
                members = batch["members"].take(bucket_indices).flatten().to_numpy()
                parents = np.arange(len(members))
                for left, right in find_close_pairs(
                    members.view(np.uint64), sizes[bucket_indices], radius
                ):
                    union_sets(parents, left, right)
                is_non_root = parents != np.arange(len(members))
                yield pa.record_batch(
                    {
                        "left": members[is_non_root],
                        "right": members[parents[is_non_root]],
                    }
                )

    return _build_candidate_buckets(fingerprints, radius, bucket_size).mapInArrow(
        build_edges, "left long, right long"
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Build buckets of 2 to ``bucket_size`` ``members`` so that every close pair shares a bucket.

    Members of a bucket differ only in its ``free`` bits. Each split reduces the number of free
    bits, so any bucket fits after a few splits. The masks depend only on the radius, not the data.
    """
    masks, bucket_dfs = {-1}, []
    pending = fingerprints.select("fingerprint", F.lit(-1).cast("long").alias("parent"))
    while masks:
        child_masks = {mask: _split_masks(mask, radius + 1) for mask in masks}
        free_mask = F.explode(lookup_value(F.col("parent"), child_masks, "array<long>"))
        fixed_bits = (
            F.col("fingerprint").bitwiseAND(F.bitwise_not("free")).alias("fixed")
        )
        bucketed = pending.withColumn("free", free_mask).select(
            "fingerprint", "free", fixed_bits
        )
        bucket_counts = materialize(
            bucketed.groupBy("free", "fixed").count().filter(F.col("count") > 1)
        )
        members = salted_join(
            bucketed, bucket_counts, ["free", "fixed"], frequency="count"
        )

        within_limit = F.col("count") <= bucket_size
        masks = {
            row.free
            for row in bucket_counts.filter(~within_limit)
            .select("free")
            .distinct()
            .collect()
        }
        if masks:
            members = materialize(members)
            oversized = members.filter(~within_limit)
            pending = select_as(
                oversized, fingerprint="fingerprint", parent="free"
            ).distinct()
        # Sort the members so that a retried task produces the same edges.
        sorted_members = F.sort_array(F.collect_list("fingerprint")).alias("members")
        bucket_dfs.append(
            members.filter(within_limit)
            .groupBy("free", "fixed")
            .agg(sorted_members)
            .select("members")
        )
    return reduce(DataFrame.union, bucket_dfs)


def _split_masks(free_mask: int, num_bands: int) -> list[int]:
    """Split the free bits into disjoint bands and return the mask with each band cleared."""
    bit_values = [
        1 << bit if bit < BITS - 1 else -1 << bit
        for bit in range(BITS)
        if free_mask >> bit & 1
    ]
    return [free_mask - sum(bit_values[band::num_bands]) for band in range(num_bands)]


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += unpack_words(hash_batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hash_batch)
    return 2 * bit_counts > num_shingles
