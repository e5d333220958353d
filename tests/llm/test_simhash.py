import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lauda.llm import queries, simhash
from lauda.llm.bit_slices import find_close_pairs
from tests.llm.support import TEXT_SCHEMA, collect_by_id, generate_text
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[start : start + 3]), seed=42).intdigest()
        for start in shingle_starts
    ]
    values = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (values >> bit & 1).sum() > len(values)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return components


def generate_clustered_fingerprints(count, seed):
    """Generate distinct fingerprints, each a small Hamming distance from one of three centres."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_masks = [1 << bit for bit in range(0, 64, 3)]
    fingerprints = {
        rng.choice(centres) ^ sum(rng.sample(bit_masks, rng.randrange(3, 6)))
        for _ in range(count)
    }
    return np.array(sorted(fingerprints, key=lambda _: rng.random()), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_search_matches_brute_force_hamming_distance(radius):
    bucket_sizes = np.array([1, 63, 64, 65, 2, 2_500])
    values = np.random.default_rng(0).choice(
        generate_clustered_fingerprints(3_000, 0), bucket_sizes.sum()
    )
    bucket_ids = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes)
    is_close = (np.bitwise_count(values[:, None] ^ values) <= radius) & (
        bucket_ids[:, None] == bucket_ids
    )
    actual = np.hstack(list(find_close_pairs(values, bucket_sizes, radius)))
    assert np.array_equal(actual, np.nonzero(np.triu(is_close, 1)))


@pytest.mark.parametrize("bucket_size", [32, 4096])
def test_splitting_oversized_buckets_preserves_connected_components(table, bucket_size):
    values = generate_clustered_fingerprints(900, 1).view(np.int64).tolist()
    close_pairs = [
        (a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    edges = simhash.find_near_duplicate_edges(
        table(zip(values), "fingerprint long"), 2, bucket_size
    ).collect()
    assert reference_components(values, edges) == reference_components(
        values, close_pairs
    )
    assert len(close_pairs) > 100


def test_near_duplicates_job_matches_brute_force(spark, table, small_corpus, tmp_path):
    texts = collect_by_id(
        spark.read.parquet(f"{small_corpus}/documents.parquet"), "text"
    )
    base_words = generate_text(0, 3_000).split()
    texts |= {-step: " ".join(base_words[4 * step :]) for step in range(1, 40)}
    texts |= dict(
        enumerate(
            [None, " ", "One", "one\x0btwo", "É\xa0a b c", "é\xa0a b c"], start=900
        )
    )
    table(texts.items(), TEXT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = reference_components(fingerprints, close_pairs)
    expected = [
        (doc_id, f"{value:016x}", min(components[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, str(tmp_path)), expected)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[min(components[doc_id])]).bit_count() > 2
        for doc_id in fingerprints
    )


def test_deduplicating_edge_cases_keeps_one_unchanged_row_per_group(awkward):
    groups = simhash.near_duplicate_groups(awkward).collect()
    duplicates = [
        (row.doc_id, row.component_id)
        for row in groups
        if row.doc_id != row.component_id
    ]
    assert len(groups) == awkward.count()
    assert_same_rows(duplicates, [(9, 8), (10, 8), (None, 8), (13, 0)])
    representatives = awkward.filter(
        "doc_id NOT IN (9, 10, 13) OR (doc_id IS NULL AND text IS NOT NULL)"
    )
    assert_same_rows(simhash.drop_near_duplicates(awkward), representatives.distinct())


def test_empty_input_returns_no_rows(no_documents):
    assert simhash.near_duplicate_groups(no_documents).count() == 0
