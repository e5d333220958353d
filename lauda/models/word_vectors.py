"""Word embeddings trained on the corpus, with the model kept as a DataFrame throughout.

Term co-occurrences are counted and weighted by positive pointwise mutual information (PPMI), the
matrix that skip-gram factorises implicitly (Levy and Goldberg, 2014). Each term is initialised with
a seeded random vector, then updated to the weighted sum of its neighbours' vectors. Each update is
a power iteration on that matrix, which amplifies its dominant eigenvectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions import batches, vectors
from lauda.functions.tokens import sliding_windows
from lauda.operators.joins import fits_broadcast, lookup, tiered_lookup
from lauda.operators.page_vectors import mean_vectors
from lauda.operators.terms import count_terms, vocabulary_totals
from lauda.session import materialize, repartition_across_cores

DIMENSIONS = 100
MIN_COUNT = 5


def fit_word_vectors(
    pages: DataFrame,
    tokens: Column,
    dimensions: int = DIMENSIONS,
    min_count: int = MIN_COUNT,
    window: int = 2,
    iterations: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``term``, ``freq`` and unit ``embedding`` for tokens seen at least ``min_count`` times.

    ``window`` is the number of context words on each side. A term with no in-vocabulary context
    keeps its random vector and has ``trained`` set to false. ``pages`` should be materialized.
    """
    vocabulary = materialize(
        count_terms(pages, tokens).filter(F.col("freq") >= min_count)
    )
    vocabulary, token_keys = _encode_term_keys(vocabulary, tokens)
    # Co-locate each term's contexts in one partition, so an iteration shuffles one sum per term.
    associations = materialize(
        repartition_across_cores(
            _compute_association_weights(pages, token_keys, vocabulary, window), "key"
        )
    )
    initial_cols = {
        "embedding": _random_vector(dimensions, seed),
        "trained": F.lit(False),
    }
    model = materialize(
        repartition_across_cores(vocabulary, "term").withColumns(initial_cols)
    )
    for _ in range(iterations):
        contexts = model.select(F.col("key").alias("context"), "freq", "embedding")
        weighted_contexts = tiered_lookup(
            associations, contexts, ["context"], "inner", frequency="freq"
        )
        means = mean_vectors(weighted_contexts, ["key"], dimensions, weight="weight")
        normalized = means.select(
            "key", vectors.l2_normalize(F.col("embedding")).alias("moved")
        )
        updated_cols = {
            "embedding": F.coalesce("moved", "embedding"),
            "trained": F.isnotnull("moved"),
        }
        model = materialize(
            model.join(normalized, "key", "left")
            .withColumns(updated_cols)
            .drop("moved")
        )
    return model.drop("key")


def _encode_term_keys(
    vocabulary: DataFrame, tokens: Column
) -> tuple[DataFrame, Column]:
    """Return the vocabulary with a ``key`` per term, and a column of tokens encoded as those keys.

    Integer pairs are half the size of string pairs, so terms are integer-encoded if they can be
    broadcast, and out-of-vocabulary tokens become null. Otherwise each token is its own key.
    """
    terms = vocabulary.select("term")
    if not fits_broadcast(terms):
        return vocabulary.withColumn("key", F.col("term")), tokens
    broadcast_terms = terms.sparkSession.sparkContext.broadcast(
        terms.toArrow().sort_by("term")["term"]
    )

    @F.arrow_udf("array<int>")
    def encode_tokens(words: pa.Array) -> pa.Array:
        indices = batches.places(words.flatten(), broadcast_terms.value).astype(
            np.int32
        )
        return batches.build_list_array(
            pa.array(indices, mask=indices < 0),
            batches.get_parent_indices(words),
            len(words),
        )

    keyed_vocabulary = vocabulary.withColumn("key", encode_tokens(F.array("term"))[0])
    return materialize(keyed_vocabulary), encode_tokens(tokens)


def _compute_association_weights(
    pages: DataFrame, token_keys: Column, vocabulary: DataFrame, window: int
) -> DataFrame:
    """Return the PMI ``weight`` of each ``key`` and ``context`` pair whose PMI is positive."""
    windows = pages.select(token_keys.alias("keys")).select(
        F.inline(sliding_windows(F.col("keys"), window + 1))
    )
    right_context = F.explode(F.array(*windows.columns[1:])).alias("other")
    pairs = (
        windows.select("word_0", right_context)
        .dropna()
        .groupBy(
            F.least("word_0", "other").alias("a"),
            F.greatest("word_0", "other").alias("b"),
        )
        .count()
    )
    for side in ("a", "b"):
        counts = vocabulary.select("key", "freq").toDF(side, f"freq_{side}")
        pairs = lookup(pairs, counts, [side], "inner", f"freq_{side}")

    [(_, total_tokens)] = vocabulary_totals(vocabulary).collect()
    expected_count = (
        2.0 * window * F.col("freq_a") * F.col("freq_b") / max(total_tokens, 1)
    )
    weighted = pairs.withColumn(
        "weight", F.log(F.col("count") / expected_count)
    ).filter("weight > 0")
    symmetric_pairs = F.stack(F.lit(2), "a", "b", "b", "a").alias("key", "context")
    return weighted.select(symmetric_pairs, "weight")


def _random_vector(dimensions: int, seed: int) -> Column:
    """Return a unit vector of random signs, determined only by the term and the seed."""

    def coordinate(index: Column) -> Column:
        return (
            F.pmod(F.xxhash64("term", index, F.lit(seed)), 2) * 2 - 1
        ) / dimensions**0.5

    return F.transform(F.sequence(F.lit(1), F.lit(dimensions)), coordinate)
