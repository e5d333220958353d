"""Build the training set and the variants of it used as input to features and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.functions.measures import has_words, word_count
from lauda.functions.numbers import total
from lauda.functions.tokens import clean_tokens
from lauda.operators import cleaning, labels
from lauda.operators.cleaning import BASIC, FULL, RAW
from lauda.operators.duplicates import deduplicate_keep_first
from lauda.operators.lengths import MIN_WORDS
from lauda.operators.page_vectors import page_vectors
from lauda.operators.stop_lists import StopWords
from lauda.operators.training_set import (
    select_training_pages_with_folds,
    select_training_pages,
)
from lauda.session import materialize
from lauda.sources.store import TableStore


def prepare_training_set(
    pages: DataFrame,
    stop_words: StopWords,
    store: TableStore,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Write the cleaned, class-weighted ``training_set`` and a ``drop_report`` of excluded rows."""
    deduplicated = deduplicate_keep_first(labels.filter_labelled(pages))
    has_min_words = F.coalesce(has_words(F.col(RAW), min_words), F.lit(False))
    cleaned = cleaning.clean_full(
        deduplicated.withColumn("long_enough", has_min_words), stop_words
    )
    candidates = materialize(cleaned.drop(RAW))

    training_pages = candidates.filter("long_enough")
    weight = labels.balanced_weight(labels.class_sizes(training_pages)).alias("weight")
    input_count = F.lit(pages.count()).cast("long")
    report = candidates.agg(
        input_count.alias("input_rows"),
        (input_count - total("copies")).alias("unlabelled"),
        total(F.col("copies") - 1).alias("copies"),
        F.count_if(~F.col("long_enough")).alias("too_short"),
        F.count_if("long_enough").alias("kept"),
    )
    tables = {
        "training_set": training_pages.select("id", "category", FULL, weight),
        "drop_report": report,
    }
    return store.write_all(tables)["training_set"]


def prepare_basic_training_text(pages: DataFrame) -> DataFrame:
    """Select the training pages and apply basic cleaning."""
    return cleaning.clean_basic(select_training_pages(pages)).drop(RAW)


def prepare_full_training_text(pages: DataFrame, stop_words: StopWords) -> DataFrame:
    """Select the training pages, apply full cleaning and materialize the result."""
    return materialize(
        cleaning.clean_full(select_training_pages(pages), stop_words).drop(RAW)
    )


def prepare_training_text_with_folds(
    pages: DataFrame, stop_words: StopWords, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`prepare_full_training_text`, but with a ``fold`` column.

    ``extra_columns`` may include the basic text column or ``num_words``.
    """
    cleaned = cleaning.clean_both_levels(
        select_training_pages_with_folds(pages), stop_words
    )
    with_word_counts = cleaned.withColumn("num_words", word_count(F.col(RAW)))
    return materialize(
        with_word_counts.select("id", "category", "fold", FULL, *extra_columns)
    )


def pretrained_page_vectors(pages: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Embed each training page by averaging pretrained vectors over its basic text tokens."""
    return page_vectors(
        prepare_basic_training_text(pages), clean_tokens(F.col(BASIC)), word_vectors
    )


def embed_training_pages(pages: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Materialize the embeddings of training pages with at least one in-vocabulary token."""
    embeddings = pretrained_page_vectors(pages, word_vectors).filter(
        F.col("known_tokens") > 0
    )
    return materialize(embeddings.select("id", "category", "embedding"))
