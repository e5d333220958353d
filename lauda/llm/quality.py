"""Scoring quality by the labels of the most similar examples in a latent semantic space.

A text is a bag of hashed terms: its words and runs of symbols, and the shapes of those. A word
that repeats the one before counts only as a repeat. TF-IDF vectors of labelled examples are
reduced to their main singular directions. The examples go to every executor, which computes the
exact cosine of each document with each of them, a block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.llm import arrays
from lauda.llm.columns import (
    ColumnOrName,
    column,
    null_to_empty,
    select_as,
    seeded_uniform,
)
from lauda.session import materialize

_NUM_TERM_FEATURES = 4096
_LONG_TOKEN_LENGTH = 12
# The first terms are kept for the shapes and the repeat, so that no word is hashed onto them.
_REPEAT_TERM, _RESERVED_TERMS = 0, 256
_POWER_ITERATIONS = 2
_OVERSAMPLING_DIMENSIONS = 16
_EXAMPLE_TASKS = 8
_TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """A ``projection`` of term vectors, and the unit ``examples`` in it with their ``labels``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8192,
    dimensions: int = 64,
    seed: int = 0,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
    label: ColumnOrName = "quality",
) -> QualityModel:
    """Fit the space to at most ``max_examples`` labelled documents, drawn by the seed.

    That bound also bounds the model: 3 MiB with the defaults. Null labels and ids are skipped, as
    are labels without a document. An id with several labels gets their mean, and one with several
    texts the first in code point order.
    """
    marks = select_as(
        labels, doc_id=doc_id, label=column(label).cast("double")
    ).dropna()
    chosen = (
        marks.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(select_as(docs, doc_id=doc_id), "doc_id", "left_semi")
        .orderBy(seeded_uniform(seed, "doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = materialize(
        select_as(docs, doc_id=doc_id, text=null_to_empty(text))
        .join(F.broadcast(materialize(chosen)), "doc_id")
        .repartition(_EXAMPLE_TASKS, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    projection = _fit_lsa_projection(examples.select("text"), dimensions, seed)

    @F.arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        blocks = (
            _l2_normalize(_build_term_vectors(texts[rows]) @ projection)
            for rows in arrays.iter_row_slices(texts)
        )
        return pa.array(
            [vector for block in blocks for vector in block], pa.list_(pa.float32())
        )

    table = examples.select("label", embed("text").alias("vector")).toArrow()
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return QualityModel(projection, vectors, table["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    neighbours: int = 15,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Score every whole text, from the text alone and without a shuffle.

    Returns a row for each input row: ``doc_id`` and ``score``, the mean label of its nearest
    ``neighbours`` weighted by their cosines. Examples that tie with the last of them vote too.
    A text that resembles no example scores 0, which holds for null and blank texts and for a
    model without examples. Null ids and repeated rows pass through, other columns are ignored,
    and an empty table gives no rows.
    """
    if neighbours < 1:
        raise ValueError("At least one neighbour must vote.")
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((model.projection, model.examples, model.labels))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        projection, examples, labels = shared.value
        scores = np.zeros(len(texts))
        for rows in arrays.iter_row_slices(texts):
            cosines = (
                _l2_normalize(_build_term_vectors(texts[rows]) @ projection)
                @ examples.T
            )
            scores[rows] = weighted_vote(cosines, labels, neighbours)
        return pa.array(scores)

    return select_as(docs, doc_id=doc_id, score=score(text))


def weighted_vote(
    cosines: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """For each row, the mean label of its largest positive cosines, weighted by them."""
    count = len(cosines)
    if not len(labels):
        return np.zeros(count)
    place = max(len(labels) - neighbours, 0)
    least = np.maximum(
        np.partition(cosines, place, axis=1)[:, [place]] - _TIE_TOLERANCE,
        _TIE_TOLERANCE,
    )
    rows, voters = np.divmod(np.flatnonzero(cosines >= least), len(labels))
    weights = cosines[rows, voters]
    in_favour = np.bincount(rows, weights * labels[voters], count)
    return in_favour / np.maximum(np.bincount(rows, weights, count), _TIE_TOLERANCE)


def _build_term_vectors(texts: pa.Array) -> np.ndarray:
    """A row for each text, with the square root of each term's count."""
    chars = arrays.classify_characters(texts)
    found = arrays.tokens(chars, arrays.SYMBOL)
    kinds = chars.kinds[found.starts]
    lengths = np.minimum(found.ends - found.starts, _LONG_TOKEN_LENGTH)
    capitals = chars.upper[found.starts].astype(np.int64) + chars.upper[found.ends - 1]
    spellings = _RESERVED_TERMS + (
        (found.hashes >> 32) * (_NUM_TERM_FEATURES - _RESERVED_TERMS) >> 32
    )
    terms = np.stack([spellings.view(np.int64), (kinds * 3 + capitals) * 16 + lengths])

    words = np.flatnonzero(kinds != arrays.SYMBOL)
    again = (np.diff(found.hashes[words]) == 0) & (np.diff(found.rows[words]) == 0)
    terms[:, words[1:][again]] = _REPEAT_TERM
    counts = np.bincount(
        (found.rows * _NUM_TERM_FEATURES + terms).ravel(),
        minlength=len(texts) * _NUM_TERM_FEATURES,
    )
    return np.sqrt(counts.reshape(-1, _NUM_TERM_FEATURES), dtype=np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _fit_lsa_projection(examples: DataFrame, dimensions: int, seed: int) -> np.ndarray:
    """The IDF weights and the leading singular vectors, by subspace iteration, as one matrix."""
    doc_freq = _sum_statistic(
        examples,
        lambda vectors: np.count_nonzero(vectors, axis=0),
        (_NUM_TERM_FEATURES,),
    )
    idf = 1 + np.log((1 + doc_freq.max()) / (1 + doc_freq))

    def pulled(vectors: np.ndarray) -> np.ndarray:
        weighted = _l2_normalize(vectors * idf)
        return weighted.T @ (weighted @ basis)

    shape = (_NUM_TERM_FEATURES, dimensions + _OVERSAMPLING_DIMENSIONS)
    basis = np.random.default_rng(seed).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.svd(
            _sum_statistic(examples, pulled, shape), full_matrices=False
        ).U
    return idf[:, None] * basis[:, :dimensions]


def _sum_statistic(
    examples: DataFrame,
    statistic: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Add up a statistic of the term vectors. A fixed few tasks return one array each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = np.zeros(shape, np.float32)
        for batch in batches:
            for rows in arrays.iter_row_slices(batch["text"]):
                partial += statistic(_build_term_vectors(batch["text"][rows]))
        yield pa.record_batch({"partial": [partial.tobytes()]})

    summed = np.zeros(shape, np.float32)
    for row in (
        examples.coalesce(_EXAMPLE_TASKS).mapInArrow(add, "partial binary").collect()
    ):
        summed += np.frombuffer(row.partial, np.float32).reshape(shape)
    return summed
