"""Subword embeddings that represent any spelling by its character n-grams.

The n-gram vectors are fitted so that their mean reconstructs the embeddings of in-vocabulary words
(Zhao et al., 2018). A misread word shares most n-grams with the original, so their vectors are close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions.text import digest
from lauda.functions.vectors import difference
from lauda.operators.joins import tiered_lookup
from lauda.operators.page_vectors import mean_vectors, vector_length
from lauda.session import materialize, repartition_across_cores, task_count

NGRAM_LENGTHS = (3, 4, 5)


def pieces(term: Column) -> Column:
    """Return the distinct character 3- to 5-grams of the term, padded with ``<`` and ``>``."""
    padded = F.concat(F.lit("<"), term, F.lit(">"))
    ngrams = [
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
        for n in NGRAM_LENGTHS
    ]
    return F.array_distinct(F.concat(*ngrams))


def fit_subword_vectors(word_vectors: DataFrame, iterations: int = 1) -> DataFrame:
    """Fit an ``embedding`` per n-gram (``piece``) from a materialized table of term embeddings.

    Each n-gram is initialised to the mean of the words that contain it. Each iteration adds the
    mean residual of those words, which is a Jacobi step towards the least-squares fit.
    """
    dimensions = vector_length(word_vectors)

    def average_by_ngram(words: DataFrame, output_col: str) -> DataFrame:
        ngrams = _partition_by_term_order(words).withColumn(
            "piece", F.explode(pieces(F.col("term")))
        )
        return mean_vectors(ngrams, ["piece"], dimensions).withColumnRenamed(
            "embedding", output_col
        )

    model = materialize(average_by_ngram(word_vectors, "embedding"))
    targets = word_vectors.select("term", F.col("embedding").alias("target"))
    for _ in range(iterations):
        reconstructed = embed_terms(targets, model).join(targets, "term")
        residuals = reconstructed.withColumn(
            "embedding", difference(F.col("target"), F.col("embedding"))
        )
        updated = F.zip_with("embedding", "step", lambda a, b: a + b).alias("embedding")
        steps = average_by_ngram(residuals, "step")
        model = materialize(model.join(steps, "piece").select("piece", updated))
    return model


def embed_terms(terms: DataFrame, model: DataFrame) -> DataFrame:
    """Return the mean ``embedding`` of each term's known n-grams, or zeros if it has none."""
    dimensions = vector_length(model)
    # Key by hash: a failed scan can be one huge token, which must not be copied for every n-gram.
    keyed_terms = materialize(
        repartition_across_cores(
            terms.select("term", digest(F.col("term")).alias("key")), "key"
        )
    )
    ngrams = keyed_terms.select(
        "key", F.explode_outer(pieces(F.col("term"))).alias("piece")
    )
    means = mean_vectors(tiered_lookup(ngrams, model, ["piece"]), ["key"], dimensions)
    embedding = F.coalesce("embedding", F.array_repeat(F.lit(0.0), dimensions))
    return keyed_terms.join(means, "key").select("term", embedding.alias("embedding"))


def _partition_by_term_order(words: DataFrame) -> DataFrame:
    """Range-partition by term so that n-grams of shared prefixes aggregate before the shuffle."""
    return words.repartitionByRange(task_count(words.sparkSession), "term")
