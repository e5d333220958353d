"""Compare page feature representations for document type classification."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.functions import tokens
from lauda.models.classifiers import DENSE_LOGISTIC, LOGISTIC, fit_classifier
from lauda.operators import cleaning, evaluation, lengths, lexicon
from lauda.operators.cleaning import BASIC, RAW
from lauda.operators.page_vectors import page_vectors, vector_length
from lauda.operators.splits import union_with_source
from lauda.operators.stop_lists import StopWords
from lauda.operators.training_set import (
    get_train_split,
    select_training_pages_with_folds,
    get_held_out_split,
)
from lauda.session import materialize, run_concurrently


def compare_representations(
    train: DataFrame,
    stop_words: StopWords,
    word_forms: DataFrame,
    word_vectors: DataFrame,
) -> DataFrame:
    """Return held-out scores of a class-weighted logistic regression per ``representation``."""
    cleaned = cleaning.clean_both_levels(
        select_training_pages_with_folds(train), stop_words
    )
    pages = materialize(lengths.with_surface_features(cleaned).drop(RAW))
    trials = {
        "tfidf": (LOGISTIC, lambda: pages),
        "word_vectors": (
            DENSE_LOGISTIC,
            lambda: _with_mean_vector(pages, word_vectors),
        ),
        "linguistic": (
            DENSE_LOGISTIC,
            lambda: _with_linguistic_vector(pages, word_forms),
        ),
    }

    def fit_and_predict(name: str) -> DataFrame:
        learner, build_features = trials[name]
        features = build_features()
        model = fit_classifier(get_train_split(features), learner)
        return model.classify(get_held_out_split(features)).select(
            "category", "predicted"
        )

    results = run_concurrently(
        train.sparkSession, (partial(fit_and_predict, name) for name in trials)
    )
    predictions = union_with_source(dict(zip(trials, results)), "representation")
    return evaluation.overall_scores(predictions, ["representation"])


def _with_mean_vector(pages: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Build each page's mean word vector, or a zero vector if no word is in the vocabulary."""
    means = page_vectors(pages, tokens.clean_tokens(F.col(BASIC)), word_vectors)
    zeros = F.array_repeat(F.lit(0.0), vector_length(word_vectors))
    vector = F.coalesce("embedding", zeros).alias("vector")
    with_folds = means.join(pages.select("id", "fold"), "id")
    return materialize(with_folds.select("id", "category", "fold", vector))


def _with_linguistic_vector(pages: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Build a vector of log word count, all-caps word share and part-of-speech shares."""
    pos_distribution = lexicon.part_of_speech_distribution(
        pages, tokens.extract_words(F.col(BASIC)), word_forms
    )
    pos_shares = (
        pos_distribution.groupBy("id")
        .pivot("pos_tag", list(lexicon.TAGS))
        .max("word_share")
    )
    vector = F.array(F.log1p("num_words"), "caps_share", *lexicon.TAGS)
    features = pages.join(pos_shares, "id", "left").fillna(0.0, lexicon.TAGS)
    return materialize(
        features.select("id", "category", "fold", vector.alias("vector"))
    )
