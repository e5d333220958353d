"""Topic clustering of pages using k-means on their embeddings."""

from __future__ import annotations

import json
import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions import vectors
from lauda.operators.page_vectors import mean_vectors, with_distance_from_mean
from lauda.session import cached

# Clustering has converged when this fraction of the points is assigned to the nearest centroid.
SETTLED_SHARE = 0.985

_POINTS_PER_TASK = 25_000
_MAX_ATTEMPTS = 5
_FIRST_TOLERANCE = 0.005


def cluster_pages(points: DataFrame, num_clusters: int = 8, seed: int = 0) -> DataFrame:
    """Return the ``cluster_no`` and centroid ``distance`` of each point in a materialized table."""
    df = points.withColumn("features", array_to_vector(F.col("embedding")))
    effective_k = (
        points.select(F.xxhash64("embedding")).distinct().limit(num_clusters).count()
    )
    if effective_k < 2:
        assignments = df.withColumn("cluster_no", F.lit(0))
    else:
        assignments = _fit_kmeans(df, effective_k, seed).transform(df)
    distances = with_distance_from_mean(assignments, "cluster_no")
    return distances.select("id", "category", "cluster_no", "distance")


def _fit_kmeans(df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means with a tolerance scaled to the standard deviation of the points.

    Most iterations of a run to full convergence reassign only a few points. Instead, stop early,
    validate the result, and retry with stricter settings if it has not converged or has an empty
    cluster. An unconverged model is never returned.
    """
    count, variances = df.agg(
        F.count("*"), Summarizer.variance(F.col("features"))
    ).first()
    tolerance = _FIRST_TOLERANCE * math.sqrt(variances.toArray().sum())
    # MLlib samples initial centroids per partition, so partitioning must depend only on the data.
    partitioned = df.repartition(
        2 + count // _POINTS_PER_TASK, "id"
    ).sortWithinPartitions("id")
    with cached(partitioned.select("features")) as features:
        for attempt in range(_MAX_ATTEMPTS):
            model = KMeans(
                k=num_clusters,
                predictionCol="cluster_no",
                seed=seed + attempt,
                initSteps=2 + 2 * attempt,
                tol=tolerance / 10**attempt,
                maxIter=300,
            ).fit(features)
            if _has_converged(model.transform(df), num_clusters, len(variances)):
                return model
    raise RuntimeError(
        f"{num_clusters} clusters have not settled in {_MAX_ATTEMPTS} attempts."
    )


def _has_converged(assignments: DataFrame, num_clusters: int, dimensions: int) -> bool:
    centroids = dict(mean_vectors(assignments, ["cluster_no"], dimensions).collect())
    if len(centroids) < num_clusters:
        return False
    neg_distances = [
        -vectors.distance(F.col("embedding"), _vector_literal(centroids[n]))
        for n in range(num_clusters)
    ]
    in_nearest_cluster = vectors.argmax(F.array(*neg_distances)) == F.col("cluster_no")
    return (
        assignments.agg(F.avg(in_nearest_cluster.cast("int"))).first()[0]
        >= SETTLED_SHARE
    )


def _vector_literal(vector: list[float]) -> Column:
    return F.from_json(F.lit(json.dumps(vector)), "array<double>")
