"""Approximate k-nearest-neighbour search within each class, avoiding an all-pairs comparison.

Each point is hashed to a bit code with random hyperplanes, and each class is sorted by that code,
which is the leaf order of a random projection tree (Bawa et al., 2005). Splitting the sorted rows
by position gives blocks of equal, bounded size regardless of data skew. The search is exact within
a block, and multiple trees recover neighbours that fall across a block boundary. Recall is
measured against an exact search on a sample of the points, and trees are added until it reaches
the target.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import integer_divide
from lauda.operators.page_vectors import mean_vectors, vector_length
from lauda.operators.ranking import top_n_per_group, with_position
from lauda.session import materialize

log = logging.getLogger(__name__)

POINTS_PER_BLOCK = 1024
TARGET_RECALL = 0.95

_CODE_BITS = 62
_PROBES_PER_CLASS = 256


def find_class_neighbours(
    points: DataFrame,
    class_sizes: Mapping[int, int],
    k: int = 5,
    seed: int = 0,
    block_points: int = POINTS_PER_BLOCK,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return up to ``k`` neighbours per point, as ``id``, ``neighbour_id`` and ``distance``.

    ``points`` has ``id``, ``category`` and ``embedding``, and ``class_sizes`` maps each class to
    its point count. Classes that fit in one block are searched exactly; larger ones are searched
    until they reach ``target_recall``.
    """
    if block_points <= 2 * k or not 0 <= target_recall <= 1:
        raise ValueError(
            "A block must hold over twice the neighbours, and recall be 0 to 1."
        )
    num_trees = {
        category: _choose_num_trees(size / block_points)
        for category, size in class_sizes.items()
    }
    large_classes = [
        category for category, size in class_sizes.items() if size > block_points
    ]
    radii = _sample_knn_radii(points, large_classes, k, seed) if large_classes else None
    rng = np.random.default_rng(seed)
    neighbours = None
    while True:
        candidates = _search_trees(points, num_trees, k, rng, block_points)
        deduplicated = (
            (candidates.union(neighbours) if neighbours else candidates)
            .repartition("id")
            .distinct()
        )
        neighbours = top_n_per_group(
            deduplicated, k, ["distance", "neighbour_id"], "rank", ["id"]
        ).drop("rank")
        if not large_classes:
            return neighbours
        neighbours = materialize(neighbours)
        recall = F.count_if(F.col("distance") <= F.col("radius")) / F.count("*")
        recalls = dict(
            neighbours.join(radii, "id").groupBy("category").agg(recall).collect()
        )
        log.info("Recall of the %d nearest neighbours, by class: %s", k, recalls)
        num_trees = {
            label: num_trees[label] * 3 // 2
            for label in recalls
            if recalls[label] < target_recall
        }
        if not num_trees:
            return neighbours


def _sample_knn_radii(
    points: DataFrame, classes: list[int], k: int, seed: int
) -> DataFrame:
    """Compute the exact k-NN ``radius`` for a bounded, seeded sample of each class."""
    class_points = points.filter(F.col("category").isin(classes)).select(
        "id", "category", "embedding"
    )
    random_order = [F.xxhash64("id", F.lit(seed))]
    sample = top_n_per_group(
        class_points, _PROBES_PER_CLASS, random_order, "rank", ["category"]
    ).collect()
    probes = {}
    for label in {row.category for row in sample}:
        class_rows = [row for row in sample if row.category == label]
        probes[label] = [row.id for row in class_rows], np.array(
            [row.embedding for row in class_rows]
        )

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, (ids, vectors) in probes.items():
                embeddings = batch["embedding"].filter(
                    batch["category"].to_numpy() == label
                )
                matrix = embeddings.flatten().to_numpy().reshape(-1, vectors.shape[1])
                squared_norms = np.square(vectors).sum(axis=1)[:, None] + np.square(
                    matrix
                ).sum(axis=1)
                # Add a tolerance for floating-point error so that ties count towards recall.
                nearest = np.sort(squared_norms * (1 + 1e-12) - 2 * vectors @ matrix.T)[
                    :, : k + 1
                ]
                columns = np.repeat(ids, nearest.shape[1]), np.sqrt(nearest).ravel()
                yield pa.record_batch(
                    [np.full(nearest.size, label), *columns],
                    ["category", "id", "radius"],
                )

    distances = class_points.mapInArrow(
        search_exact, "category long, id long, radius double"
    )
    ranked = top_n_per_group(distances, k + 1, ["radius"], "rank", ["id"])
    return materialize(ranked.filter(F.col("rank") == k + 1).drop("rank"))


def _search_trees(
    points: DataFrame,
    num_trees: Mapping[int, int],
    k: int,
    rng: np.random.Generator,
    block_points: int,
) -> DataFrame:
    """Build ``num_trees`` new trees per class and find each point's neighbours within its block."""

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids = block["id"].to_numpy()
        matrix = (
            block["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), -1)
        )
        # Squared distance minus a per-row constant, which preserves the ranking within each row.
        scores = (matrix * matrix).sum(axis=1) - 2 * matrix @ matrix.T
        np.fill_diagonal(scores, np.inf)
        num_neighbours = min(k, len(ids) - 1)
        sources = np.repeat(np.arange(len(ids)), num_neighbours)
        targets = np.argpartition(scores, num_neighbours, axis=1)[
            :, :num_neighbours
        ].ravel()
        distances = np.linalg.norm(matrix[sources] - matrix[targets], axis=1)
        return pa.table(
            {"id": ids[sources], "neighbour_id": ids[targets], "distance": distances}
        )

    encoded = materialize(_with_tree_codes(points, num_trees, rng))
    num_blocks = integer_divide(F.col("group_size") + block_points - 1, block_points)
    block_no = F.floor(F.col("position") / F.col("group_size") * num_blocks)
    return (
        with_position(encoded, ["category", "tree"], ["code", "id"])
        .select("category", "tree", block_no.alias("block_no"), "id", "embedding")
        .groupBy("category", "tree", "block_no")
        .applyInArrow(search_block, "id long, neighbour_id long, distance double")
    )


def _choose_num_trees(num_blocks: float) -> int:
    """Scale the tree count with depth, since each level of splits separates more neighbours."""
    return 1 if num_blocks <= 1 else 2 + math.ceil(math.log2(num_blocks))


def _with_tree_codes(
    points: DataFrame, num_trees: Mapping[int, int], rng: np.random.Generator
) -> DataFrame:
    """Return a ``code`` per point and ``tree``, using hyperplanes through the class centroid."""
    dimensions = vector_length(points)
    centroids = dict(mean_vectors(points, ["category"], dimensions).collect())
    shape = (max(num_trees.values(), default=0), dimensions, _CODE_BITS)
    hyperplanes = rng.standard_normal(shape)
    bit_values = 2 ** np.arange(_CODE_BITS, dtype=np.int64)[::-1]

    def encode(batches):
        for batch in batches:
            for category, tree_count in num_trees.items():
                class_points = batch.filter(batch["category"].to_numpy() == category)
                matrix = (
                    class_points["embedding"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, dimensions)
                )
                for tree in range(tree_count):
                    codes = (
                        (matrix - centroids[category]) @ hyperplanes[tree] > 0
                    ) @ bit_values
                    with_tree = class_points.append_column(
                        "tree", pa.array(np.full(len(codes), tree))
                    )
                    yield with_tree.append_column("code", pa.array(codes))

    schema = "id long, category long, embedding array<double>, tree long, code long"
    return points.select("id", "category", "embedding").mapInArrow(encode, schema)
