from collections import Counter

import numpy as np
import pytest

from lauda.operators import balancing
from lauda.operators.neighbours import find_class_neighbours
from lauda.queries import features, training
from tests.support import assert_same_rows

POINT_SCHEMA = "id long, category long, embedding array<double>"


def test_undersampling_is_uniform_and_without_replacement(spark, medium_corpus):
    pages = training.stratified_folds(spark, medium_corpus).collect()
    sampled = training.undersample_classes(spark, medium_corpus).collect()
    class_sizes = Counter(page.category for page in pages)
    minority_size = min(class_sizes.values())
    for category in class_sizes:
        ids = {page.id for page in pages if page.category == category}
        draws = {row.draw_no: row.id for row in sampled if row.category == category}
        assert sorted(draws) == list(range(1, minority_size + 1))
        assert len(ids & set(draws.values())) == minority_size
        assert (
            0.15 < np.mean(np.array(list(draws.values())) < np.median(list(ids))) < 0.85
        )


def test_undersampling_depends_on_seed_not_row_order(table):
    pages = [(page_id, None, int(page_id % 5 == 0)) for page_id in range(200)]
    sampled = balancing.undersample(table(pages), seed=1).collect()
    assert_same_rows(
        balancing.undersample(table(pages[::-1]).repartition(3), seed=1), sampled
    )
    assert set(balancing.undersample(table(pages), seed=2).collect()) != set(sampled)


def test_smote_interpolates_between_nearest_neighbours(spark, medium_corpus):
    vectors = features.pretrained_page_vectors(spark, medium_corpus)
    pages = vectors.filter("known_tokens > 0").collect()
    samples = training.synthetic_oversample(spark, medium_corpus).collect()
    class_sizes = Counter(page.category for page in pages)
    for category, size in class_sizes.items():
        points = {
            page.id: np.array(page.embedding)
            for page in pages
            if page.category == category
        }
        class_samples = [row for row in samples if row.category == category]
        samples_needed = max(class_sizes.values()) - size
        assert sorted(row.sample_no for row in class_samples) == list(
            range(1, samples_needed + 1)
        )
        source_counts = Counter(row.source_id for row in class_samples)
        assert np.ptp([source_counts[page_id] for page_id in points]) <= 1
        for row in class_samples:
            source = points[row.source_id]
            neighbour = points[row.neighbour_id]
            kth_distance = np.sort(
                np.linalg.norm(list(points.values()) - source, axis=1)
            )[5]
            assert row.source_id != row.neighbour_id
            assert np.linalg.norm(neighbour - source) <= kth_distance + 1e-9
            assert row.embedding == pytest.approx(
                source + row.gap * (neighbour - source)
            )
    assert np.percentile(
        [row.gap for row in samples], [0, 25, 75, 100]
    ) == pytest.approx([0, 0.25, 0.75, 1], abs=0.05)


def test_smote_job_uses_close_neighbours_when_classes_span_many_blocks(
    spark, medium_corpus
):
    pages = (
        features.pretrained_page_vectors(spark, medium_corpus)
        .filter("known_tokens > 0")
        .collect()
    )
    points = {page.id: np.array(page.embedding) for page in pages}
    embeddings_by_class = {
        category: np.array(
            [page.embedding for page in pages if page.category == category]
        )
        for category in range(5)
    }

    def distance_ratio(row):
        source = points[row.source_id]
        kth_distance = np.sort(
            np.linalg.norm(embeddings_by_class[row.category] - source, axis=1)
        )[5]
        return np.linalg.norm(points[row.neighbour_id] - source) / kth_distance

    samples = training.synthetic_oversample(
        spark, medium_corpus, block_points=24
    ).collect()
    ratios = np.array(list(map(distance_ratio, samples)))
    assert ratios.max() > 1.001 and np.mean(ratios <= 1.2) >= 0.9


def test_smote_skips_singleton_class_and_ignores_row_order(table):
    points = [(n, 3, [float(n)]) for n in range(7)] + [
        (7, 0, [1.0]),
        (8, 1, [2.0]),
        (9, 1, [2.0]),
    ]
    samples = balancing.generate_smote_samples(table(points, POINT_SCHEMA)).collect()
    assert Counter((row.source_id, row.neighbour_id) for row in samples) == {
        (8, 9): 3,
        (9, 8): 2,
    }
    assert_same_rows(
        balancing.generate_smote_samples(
            table(points[::-1], POINT_SCHEMA).repartition(3)
        ),
        samples,
    )


def test_neighbour_search_has_high_recall_when_class_spans_many_blocks(table):
    matrix = np.random.default_rng(0).standard_normal((3_000, 32)) * np.linspace(
        1, 0.2, 32
    )
    matrix[:1_000] = matrix[0]
    points = table(
        [(n, 0, vector) for n, vector in enumerate(matrix.tolist())], POINT_SCHEMA
    )
    pairs = find_class_neighbours(points, {0: 3_000}, block_points=128).collect()
    assert (
        set(Counter(row.id for row in pairs).values()) == {5} and len(pairs) == 15_000
    )
    kth_distances = [
        np.partition(np.linalg.norm(matrix - vector, axis=1), 5)[5] for vector in matrix
    ]
    assert (
        np.mean([row.distance <= 1.2 * kth_distances[row.id] for row in pairs]) > 0.97
    )
    recalled = [
        row.distance <= kth_distances[row.id] + 1e-9
        for row in pairs
        if row.id % 20 == 0
    ]
    assert np.mean(recalled) >= 0.9
