"""Post-training steps: error analysis, calibration, label noise detection and label propagation.

``pages_with_folds`` is the materialized output of
:func:`lauda.plans.training.prepare_training_text_with_folds`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.functions.tokens import clean_tokens
from lauda.models.calibration import Calibration, class_margins
from lauda.models.naive_bayes import NaiveBayes, Trial
from lauda.models.propagation import propagate_labels
from lauda.operators import error_slices, evaluation, label_noise, tfidf
from lauda.operators.cleaning import FULL, RAW, clean_full
from lauda.operators.duplicates import (
    BODY_KEY,
    distinct_bodies,
    join_results_to_duplicates,
)
from lauda.operators.labels import UNLABELLED, pages_of_class
from lauda.operators.stop_lists import StopWords
from lauda.operators.training_set import NUM_FOLDS, get_train_split, get_held_out_split
from lauda.plans.training import prepare_training_text_with_folds
from lauda.session import materialize
from lauda.sources.store import TableStore

_CV_TRIALS = tuple(Trial(fold) for fold in range(NUM_FOLDS))


def out_of_fold_predictions(pages_with_folds: DataFrame) -> DataFrame:
    """Predict each page's class with a naive Bayes model trained on the other folds."""
    predictions = NaiveBayes.fit(pages_with_folds, _CV_TRIALS).classify_held_out(
        pages_with_folds
    )
    return predictions.select("id", "category", "predicted")


def analyse_results(
    pages: DataFrame, predictions: DataFrame, store: TableStore
) -> DataFrame:
    """Evaluate any model's predictions, given as ``id``, true ``category`` and ``predicted``.

    Writes ``confusion_matrix``, ``f1_report``, the ``misclassified`` pages with their slices, and
    ``slice_scores``. Returns ``slice_scores``.
    """
    outcomes = predictions.select("id", "category", "predicted")
    sliced = materialize(error_slices.with_slices(outcomes, pages))
    reports = {
        "confusion_matrix": evaluation.confusion_matrix(sliced),
        "f1_report": evaluation.f1_report(sliced),
        "misclassified": sliced.filter(
            ~F.col("category").eqNullSafe(F.col("predicted"))
        ),
        "slice_scores": lambda: error_slices.slice_scores(sliced),
    }
    return store.write_all(reports)["slice_scores"]


def calibrated_decisions(pages_with_folds: DataFrame, store: TableStore) -> DataFrame:
    """Calibrate naive Bayes on the training folds and classify the held-out pages.

    No trial is trained on the held-out fold. The first trial scores it, and each of the others
    scores one training fold after fitting on the rest. Writes ``model`` and ``calibration``.
    """
    model = NaiveBayes.fit(get_train_split(pages_with_folds), _CV_TRIALS)
    keys = ["id", "category", "fold"]
    margins = materialize(
        class_margins(model.score(model.held_out(pages_with_folds), keys), keys)
    )
    calibration = Calibration.fit(get_train_split(margins))
    model.save(store, "model")
    calibration.save(store, "calibration")
    held_out = get_held_out_split(margins).select(
        "id", "class_code", "category", "margin"
    )
    return calibration.decide(held_out)


def find_suspect_labels(pages_with_folds: DataFrame, store: TableStore) -> DataFrame:
    """Flag likely mislabelled pages using calibrated out-of-fold naive Bayes predictions.

    A page that no model with at least two classes can score gets null metrics and is not flagged.
    Writes ``judged_labels`` and ``noise_matrix``. Returns ``judged_labels``.
    """
    model = NaiveBayes.fit(pages_with_folds, _CV_TRIALS)
    keys = ["id", "category"]
    margins = materialize(
        class_margins(model.score(model.held_out(pages_with_folds), keys), keys)
    )
    label_flags = label_noise.flag_suspect_labels(
        materialize(Calibration.fit(margins).decide(margins))
    )
    all_pages = (
        pages_with_folds.select(*keys)
        .join(label_flags, keys, "left")
        .fillna(False, ["suspect"])
    )
    written = store.write("judged_labels", all_pages)
    store.write("noise_matrix", label_noise.noise_matrix(written))
    return written


def label_unlabelled_pages(
    pages: DataFrame,
    stop_words: StopWords,
    store: TableStore,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Propagate labels to the unlabelled pages, and to the held-out pages for validation.

    Each distinct unlabelled text is a single graph node. Writes ``proposals`` and a
    ``held_out_report`` on how well the held-out labels were recovered. Returns ``proposals``.
    """
    pages_with_folds = prepare_training_text_with_folds(pages, stop_words)
    tokens = clean_tokens(F.col(FULL))
    unlabelled = pages_of_class(pages, UNLABELLED).select("id", "category", RAW)
    bodies = distinct_bodies(unlabelled, F.min("id").alias("id"))
    texts = materialize(clean_full(bodies, stop_words).drop(RAW))

    vocabulary = materialize(
        tfidf.with_term_index(tfidf.fit_vocabulary(pages_with_folds, tokens))
    )
    nodes = pages_with_folds.select("id", FULL).union(texts.select("id", FULL))
    vectors = tfidf.build_sparse_vectors(nodes, tokens, vocabulary)
    predictions = propagate_labels(
        vectors, get_train_split(pages_with_folds), damping, tolerance
    )

    held_out = (
        get_held_out_split(pages_with_folds)
        .select("id", "category")
        .join(predictions, "id")
    )
    text_predictions = materialize(
        texts.select("id", BODY_KEY, "copies").join(predictions, "id").drop("id")
    )
    tables = {
        "proposals": held_out.unionByName(
            join_results_to_duplicates(unlabelled, text_predictions)
        ),
        "held_out_report": evaluation.f1_report(held_out),
    }
    return store.write_all(tables)["proposals"]
