"""Bag-of-words and TF-IDF features. The vocabulary is a DataFrame, so it can be of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions import vectors
from lauda.operators.joins import lookup
from lauda.operators.ranking import with_position
from lauda.operators.terms import (
    inverse_document_frequency,
    page_term_counts,
    term_statistics,
)

MIN_DF = 5
MAX_DF_PCT = 90


def within_df_limits(
    page_count: Column, min_df: Column | int, max_df_pct: Column | int
) -> Column:
    """Check ``doc_freq`` against the limits that exclude rare OCR errors and very common words."""
    return (F.col("doc_freq") >= min_df) & (
        F.col("doc_freq") * 100 <= page_count * max_df_pct
    )


def fit_vocabulary(
    pages: DataFrame, tokens: Column, min_df: int = MIN_DF, max_df_pct: int = MAX_DF_PCT
) -> DataFrame:
    """Return terms within the limits with ``doc_freq``, ``freq`` and ``idf``. Scans pages twice."""
    page_count = F.lit(pages.count()).cast("long")
    idf = inverse_document_frequency(page_count, F.col("doc_freq"))
    vocabulary = term_statistics(pages, tokens).filter(
        within_df_limits(page_count, min_df, max_df_pct)
    )
    return vocabulary.select("term", "doc_freq", "freq", idf.alias("idf"))


def with_term_index(vocabulary: DataFrame) -> DataFrame:
    """Add ``term_index``, each term's feature vector index, assigned in sorted term order."""
    ranked = with_position(vocabulary, [], ["term"])
    return ranked.select(
        *vocabulary.columns, F.col("position").cast("int").alias("term_index")
    )


def build_sparse_vectors(
    pages: DataFrame, tokens: Column, vocabulary: DataFrame
) -> DataFrame:
    """Build sparse count and TF-IDF vectors, one row per page, including empty pages.

    ``size`` is the vector dimension. ``indices``, ``terms``, ``term_counts`` and ``weights`` are
    parallel arrays, and the weights are L2-normalized.
    """
    # Repartition by id once up front so that the aggregation needs no further shuffle.
    counts = page_term_counts(pages.repartition("id"), tokens, ["id"])
    tfidf = (F.col("term_count") * F.col("idf")).alias("product")
    entry = F.when(
        F.col("idf").isNotNull(), F.struct("term_index", "term", "term_count", tfidf)
    )
    return (
        lookup(counts, vocabulary.drop("freq"), ["term"], frequency="doc_freq")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            "id",
            F.lit(vocabulary.count()).alias("size"),
            F.col("entries.term_index").alias("indices"),
            F.col("entries.term").alias("terms"),
            F.col("entries.term_count").alias("term_counts"),
            vectors.l2_normalize(F.col("entries.product")).alias("weights"),
        )
    )


def explode_sparse_vectors(sparse_vectors: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_sparse_vectors` into one row per page and term."""
    entries = F.inline(F.arrays_zip("terms", "term_counts", "weights"))
    return sparse_vectors.select("id", entries.alias("term", "term_count", "weight"))
