import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lauda.llm import embedding_dedup, queries
from lauda.llm.embedding_dedup import IndexSettings, group_near_duplicate_vectors
from lauda.llm.quantisers import Codebooks, Quantiser, l2_normalize
from tests.support import assert_same_rows, reference_component_roots

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def rotate_vectors(points, cosine, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=points.shape)
    orthogonal = l2_normalize(
        orthogonal - points * np.sum(orthogonal * points, axis=1, keepdims=True)
    )
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(points):
    unit_vectors = l2_normalize(points.astype(np.float32).astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(points), dtype=bool
    )
    roots = reference_component_roots(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def generate_clustered_vectors():
    """Generate singletons, pairs on both sides of the threshold, a chain, duplicates and two dense clusters."""
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(500, 24)))
    chain = [base_vectors[:1]]
    for _ in range(20):
        chain.append(rotate_vectors(chain[-1], 0.93, rng))
    pairs = [
        rotate_vectors(base_vectors[1:60], 0.9001, rng),
        rotate_vectors(base_vectors[60:120], 0.8999, rng),
    ]
    duplicates = [base_vectors[[120] * 40], 4 * base_vectors[120:125]]
    clusters = [
        rotate_vectors(base_vectors[[130] * 400], rng.uniform(0.96, 1, (400, 1)), rng),
        rotate_vectors(base_vectors[[131] * 150], 0.94, rng),
    ]
    return rng.permutation(
        np.vstack(
            [base_vectors, *chain, *pairs, *duplicates, *clusters, clusters[0][:30]]
        )
    )


@pytest.mark.parametrize("tiles", [{}, {"tile_members": 30, "tile_visitors": 200}])
def test_links_and_components_match_brute_force_regardless_of_tiling(table, tiles):
    points = generate_clustered_vectors()
    settings = IndexSettings(list_size=100, recall=1.0, **tiles)
    result = group_near_duplicate_vectors(
        table(enumerate(points.tolist()), VECTOR_SCHEMA), 0.9, settings
    )
    assert_same_rows(result, brute_force(points))


@pytest.mark.parametrize("coarse_centroids", [1024, 16])
def test_recall_at_threshold_with_one_or_two_coarse_codebooks(table, coarse_centroids):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(4000, 64)))
    points = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors[:1000], 0.9001, rng),
            rotate_vectors(base_vectors[-500:], 0.8999, rng),
        ]
    )
    settings = IndexSettings(
        sample_size=3000, list_size=40, coarse_centroids=coarse_centroids
    )
    result = group_near_duplicate_vectors(
        table(enumerate(points.tolist()), VECTOR_SCHEMA), 0.9, settings
    )
    link_counts = np.array([row.n_links for row in result.orderBy("vec_id").collect()])
    expected_counts = np.array([row[1] for row in brute_force(points)])
    assert (
        link_counts <= expected_counts
    ).all() and link_counts.sum() >= 0.98 * expected_counts.sum() > 0


def test_product_quantiser_nearest_cells_match_exhaustive_search():
    points = np.random.default_rng(2).normal(size=(300, 10)).astype(np.float32)
    codebooks = Codebooks.fit(points, 3, 5)
    centroids = codebooks.decode(np.array(list(np.ndindex(*codebooks.sizes))))
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    nearest_distances = np.take_along_axis(
        distances, codebooks.nearest_cells(points, 12), axis=1
    )
    assert nearest_distances == pytest.approx(np.sort(distances)[:, :12], abs=1e-5)


def test_code_filter_prunes_most_non_neighbours_without_false_negatives():
    rng = np.random.default_rng(3)
    points = l2_normalize(rng.normal(size=(3000, 64))).astype(np.float32)
    coarse = Codebooks.fit(points, 2, 4)
    fine = Codebooks.fit(points - coarse.decode(coarse.encode(points)), 16, 64)
    quantiser = Quantiser(coarse, fine, 64, 1, 0.9)
    list_ids, codes, thresholds = quantiser.encode(points)
    candidate_mask = quantiser.may_link(
        list_ids[:, 0],
        codes,
        thresholds,
        rotate_vectors(points, 0.9, rng).astype(np.float32),
    )
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 1.01 * len(points)


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    table, monkeypatch
):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.normal(size=(10, 32)))
    points = np.vstack(
        [base_vectors, rotate_vectors(base_vectors[[0] * 3000], 0.99, rng)]
    )
    tiled_dfs = []
    original_fn = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tiled_dfs.append(original_fn(*args)) or tiled_dfs[0],
    )
    settings = IndexSettings(list_size=5000, tile_members=100, tile_visitors=100)
    result = group_near_duplicate_vectors(
        table(enumerate(points.tolist()), VECTOR_SCHEMA), 0.9, settings
    )
    assert result.filter("n_links = 3000 AND component_id = 0").count() == 3001
    tile_sizes = [size for _, size in tiled_dfs[0].groupBy("tile").count().collect()]
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 3 * len(points)


def test_handles_edge_case_vectors(table, limit_broadcasts):
    limit_broadcasts(0)
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [3.0, 1.0, 0.0]),
        (21, [3.0, 0.0, 1.0]),
    ]
    rows += [
        (22, [3.0, 1.0]),
        (23, [3e300, 1e300]),
        (24, [3e-300, 1e-300]),
        (22, [3.0, 1.0]),
    ]
    rows += [
        (25, [1.0] * 5000),
        (None, [2.0] * 5000),
        (None, [-1.0, 0.0]),
        (None, None),
    ]
    vectors = table(rows, "vec_id long, embedding array<double>")
    conflicting_columns = dict.fromkeys(
        ["vector", "node", "copies", "hub", "kept", "key"], F.lit("mine")
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), None, None]]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (25, 1, 25, True),
        (None, 1, 25, False),
    ]
    expected += [(vec_id, 3, 22, vec_id == 22) for vec_id in (22, 22, 23, 24)]
    settings = IndexSettings(tile_members=2)
    assert_same_rows(
        group_near_duplicate_vectors(
            vectors.withColumns(conflicting_columns), 0.9, settings
        ),
        expected,
    )


def test_handles_input_without_valid_vectors(table):
    assert group_near_duplicate_vectors(table([], VECTOR_SCHEMA)).isEmpty()
    assert_same_rows(
        group_near_duplicate_vectors(table([(1, None)], VECTOR_SCHEMA)),
        [(1, 0, 1, True)],
    )


def test_rejects_invalid_settings(table):
    with pytest.raises(ValueError, match="threshold"):
        group_near_duplicate_vectors(table([], VECTOR_SCHEMA), 0.0)
    with pytest.raises(ValueError, match="recall"):
        replace(IndexSettings(), recall=1.5)


def test_job_matches_brute_force(spark, table, medium_corpus, tmp_path):
    input_rows = (
        spark.read.parquet(f"{medium_corpus}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    base_vectors = l2_normalize(np.array([row.embedding for row in input_rows]))
    points = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors[:100], 0.95, np.random.default_rng(5)),
            base_vectors[90:110],
        ]
    )
    table(enumerate(points.tolist()), VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert_same_rows(result, brute_force(points))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
