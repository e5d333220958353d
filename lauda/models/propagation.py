"""Label propagation from labelled to unlabelled pages through shared terms.

Pages and terms form a weighted bipartite graph. For each class, a term's score is the mean of its
pages' scores, and a page's score combines its seed with the mean of its terms' scores. Pages are
never compared pairwise. They stay in their partitions, and only a table with one row per term is
shuffled and materialized between iterations. Chebyshev acceleration (Golub and Varga, 1961) reaches
the same solution as plain fixed-point iteration in two fifths of the iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions import batches
from lauda.functions.numbers import share, total, lookup_value
from lauda.functions.vectors import argmax
from lauda.operators.joins import fits_broadcast, lookup
from lauda.operators.labels import CLASSES, class_sizes
from lauda.session import cached, materialize, repartition_across_cores

DAMPING = 0.5
TOLERANCE = 1e-10

_SCORES = [f"score_{label}" for label in CLASSES]
_NEGLIGIBLE = 1e-300


def propagate_labels(
    vectors: DataFrame,
    labels: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return a materialized table of each page's class ``shares`` and ``predicted`` class.

    ``vectors`` holds the ``id``, term ``indices`` and ``weights`` of all pages, and ``labels`` the
    ``id`` and ``category`` of the seed pages. Every class has the same total seed weight, so large
    classes do not dominate. ``damping`` is the fraction of a page's score that comes from its
    terms. Iteration stops when every term's residual is within ``tolerance`` relative to the sum
    of its scores, so pages far from any label are as accurate as nearby ones.

    Ties resolve to the lowest class. Both columns are null for pages unreachable from any label.
    """
    if not 0 < damping < 1 or tolerance < 1e-13:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance be 1e-13 or more."
        )
    seed_weights = {label: 1 / size for label, size in class_sizes(labels).items()}
    seeded = vectors.join(labels.select("id", "category"), "id", "left").select(
        "id",
        "category",
        lookup_value(F.col("category"), seed_weights, "double").alias("seed"),
        "indices",
        "weights",
    )
    with cached(repartition_across_cores(materialize(seeded), "id")) as graph:
        initial_scores = {
            name: F.lit(0.0) for score in _SCORES for name in (score, f"former_{score}")
        }
        degrees = _build_edges(graph).dropna(subset="term").groupBy("term").count()
        terms = materialize(degrees.withColumns(initial_scores))
        use_broadcast = fits_broadcast(terms.select("term", *_SCORES))
        for momentum in _chebyshev_weights(damping):
            if use_broadcast:
                scores = terms.select("term", *_SCORES).toArrow()
                broadcast_scores = graph.sparkSession.sparkContext.broadcast(scores)
                edges = _aggregate_term_edges(graph, broadcast_scores, damping)
            else:
                page_scores = _compute_page_scores(graph, terms, damping).select(
                    "id", *_SCORES
                )
                edges = _build_edges(graph.join(page_scores.hint("shuffle_hash"), "id"))
            terms = materialize(_update_term_scores(edges, terms, damping, momentum))
            if use_broadcast:
                broadcast_scores.destroy()
            if terms.filter(
                F.col("moved") > tolerance * F.col("mass") + _NEGLIGIBLE
            ).isEmpty():
                break

        scores = [F.greatest(name, F.lit(0.0)) for name in _SCORES]
        shares = F.when(
            sum(scores) > 0, F.array(*(score / sum(scores) for score in scores))
        )
        page_shares = _compute_page_scores(graph, terms, damping).select(
            "id", shares.alias("shares")
        )
        return materialize(page_shares.withColumn("predicted", argmax(F.col("shares"))))


def _build_edges(pages: DataFrame) -> DataFrame:
    """Explode pages into ``term`` and ``weight`` rows. A page with no terms keeps one row."""
    term_weights = F.inline_outer(F.arrays_zip("indices", "weights")).alias(
        "term", "weight"
    )
    return pages.select(*pages.drop("indices", "weights").columns, term_weights)


def _weighted_mean(score: str) -> Column:
    return share(F.sum(F.col("weight") * F.col(score)), F.sum("weight"))


def _compute_page_scores(
    graph: DataFrame, terms: DataFrame, damping: float
) -> DataFrame:
    def damped_score(label: int, score: str) -> Column:
        seed = F.when(F.col("category") == label, F.col("seed")).otherwise(0.0)
        return ((1 - damping) * seed + damping * _weighted_mean(score)).alias(score)

    term_scores = terms.select("term", "count", *_SCORES)
    edges = lookup(_build_edges(graph), term_scores, ["term"], frequency="count")
    return edges.groupBy("id", "category", "seed").agg(
        *map(damped_score, CLASSES, _SCORES)
    )


def _aggregate_term_edges(
    graph: DataFrame, terms: Broadcast[pa.Table], damping: float
) -> DataFrame:
    """Score each batch of pages and pre-aggregate its edges into per-term weight and mean scores."""

    def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded_terms = batch["indices"].flatten().dictionary_encode()
        page_idx = batches.get_parent_indices(batch["indices"])
        term_idx = encoded_terms.indices.to_numpy().astype(np.intp)
        weights = batch["weights"].flatten().to_numpy()
        term_scores = terms.value.take(
            batches.places(encoded_terms.dictionary, terms.value["term"])
        )
        page_weights = np.bincount(page_idx, weights, len(batch))
        term_weights = np.bincount(term_idx, weights)

        def grouped_mean(
            groups: np.ndarray, values: np.ndarray, weight_sums: np.ndarray
        ) -> np.ndarray:
            return np.bincount(groups, weights * values, len(weight_sums)) / np.where(
                weight_sums == 0, 1, weight_sums
            )

        columns = {
            "term": encoded_terms.dictionary,
            "weight": term_weights.astype(np.float64),
        }
        for label, score in enumerate(_SCORES):
            seeds = batch["seed"].to_numpy() * (batch["category"].to_numpy() == label)
            mean_term_scores = grouped_mean(
                page_idx, term_scores[score].to_numpy()[term_idx], page_weights
            )
            page_scores = (1 - damping) * seeds + damping * mean_term_scores
            columns[score] = grouped_mean(term_idx, page_scores[page_idx], term_weights)
        return pa.record_batch(columns)

    term_ddl = _build_edges(graph).select("term").schema.toDDL()
    schema = ", ".join([term_ddl, *(f"{name} double" for name in ["weight", *_SCORES])])
    pages = graph.drop("id").fillna({"category": -1, "seed": 0.0})
    return pages.mapInArrow(lambda batch_iter: map(aggregate_batch, batch_iter), schema)


def _update_term_scores(
    edges: DataFrame, terms: DataFrame, damping: float, momentum: float
) -> DataFrame:
    """Over-relax each term's scores towards the mean of its pages' and record the residual."""
    # Union the term state with the edges so that one shuffle yields both the old and new scores.
    state = terms.withColumnsRenamed({score: f"current_{score}" for score in _SCORES})
    columns, residuals = [], []
    for score in _SCORES:
        current = total(f"current_{score}")
        previous = total(f"former_{score}")
        residuals.append(_weighted_mean(score) - current)
        extrapolated = current + residuals[-1] * 2 / (2 - damping)
        columns.append((previous + momentum * (extrapolated - previous)).alias(score))
        columns.append(current.alias(f"former_{score}"))
    return (
        edges.unionByName(state, allowMissingColumns=True)
        .dropna(subset="term")
        .groupBy("term")
        .agg(
            *columns,
            F.max("count").alias("count"),
            sum(map(F.abs, residuals)).alias("moved"),
            sum(F.abs(_weighted_mean(score)) for score in _SCORES).alias("mass"),
        )
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev weights for an iteration with eigenvalues between 0 and ``damping``."""
    squared_radius = (damping / (2 - damping)) ** 2
    momentum = 2.0
    yield 1.0
    while True:
        momentum = 1 / (1 - squared_radius * momentum / 4)
        yield momentum
