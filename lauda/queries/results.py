"""Classifier evaluation jobs: error analysis, confidence intervals and decision thresholds.

``predictions`` is the path of a Parquet table from any model, with ``id``, true ``category`` and
``predicted`` class columns. If omitted, jobs use out-of-fold naive Bayes predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauda.models.propagation import DAMPING, TOLERANCE
from lauda.operators.confidence import (
    CONFIDENCE_LEVEL,
    NUM_RESAMPLES,
    bootstrap_f1_intervals,
)
from lauda.plans import results
from lauda.plans.training import prepare_training_text_with_folds
from lauda.queries import sql
from lauda.sources.corpus import Corpus
from lauda.sources.store import TableStore


def analyse_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictions: str | None = None,
) -> DataFrame:
    """Write evaluation reports for a model's predictions and return metrics per data slice."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    return results.analyse_results(
        corpus.train_pages(), _load_predictions(corpus, predictions), store
    )


ANALYSE_RESULTS_SQL = rf"""{sql.naive_bayes(sql.ALL_FOLD_TRIALS)},
traits AS (
    SELECT id, 'all' AS "all", (len({sql.tokens("body")}) // 100 * 100)::TEXT AS length,
        CASE WHEN unwrapped = '' THEN 'empty'
            WHEN strlen(unwrapped) = length(unwrapped) THEN 'ascii'
            WHEN repaired <> unwrapped THEN 'repaired'
            WHEN regexp_matches(unwrapped, '[ÂÃ][\x{{80}}-\x{{bf}}]') THEN 'unrepairable'
            ELSE 'sound' END AS encoding,
        CASE WHEN count(*) OVER same = 1 THEN 'single'
            WHEN count(DISTINCT category) FILTER (category BETWEEN 0 AND 4) OVER same > 1
                THEN 'conflicting'
            ELSE 'copied' END AS copies
    FROM {sql.repaired("train_pages")} WINDOW same AS (PARTITION BY body)),
sliced AS (
    SELECT * FROM predictions
    JOIN (UNPIVOT traits ON "all", length, encoding, copies INTO NAME slice_kind VALUE slice_name)
    USING (id)),
per_class AS (
    SELECT slice_kind, slice_name, count(*) FILTER (category = class) AS support,
        count(*) FILTER (category = class AND predicted = class) AS hits,
        2 * hits / greatest(support + count(*) FILTER (predicted = class), 1) AS f
    FROM sliced, range(5) AS classes(class) GROUP BY slice_kind, slice_name, class),
worst AS (
    SELECT DISTINCT ON (slice_kind, slice_name) slice_kind, slice_name, category, predicted,
        count(*) AS mistakes
    FROM sliced WHERE category <> predicted GROUP BY ALL
    ORDER BY slice_kind, slice_name, mistakes DESC, category, predicted)
SELECT slice_kind, slice_name, sum(support)::BIGINT AS pages, sum(hits)::BIGINT AS correct,
    avg(f) AS macro_f1, sum(f * support) / sum(support) AS weighted_f1, category AS worst_category,
    predicted AS worst_predicted, coalesce(mistakes, 0) AS worst_pages
FROM per_class LEFT JOIN worst USING (slice_kind, slice_name) GROUP BY ALL
"""


def f1_confidence(
    spark: SparkSession,
    data_dir: str,
    predictions: str | None = None,
    level: float = CONFIDENCE_LEVEL,
    resamples: int = NUM_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute a model's F1 scores with bootstrap confidence intervals."""
    return bootstrap_f1_intervals(
        _load_predictions(Corpus(spark, data_dir), predictions), level, resamples, seed
    )


def calibrated_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate probabilities for held-out pages and apply each class's F1-optimal threshold."""
    return results.calibrated_decisions(
        _load_training_folds(Corpus(spark, data_dir)), TableStore(spark, output_dir)
    )


_MARGIN_CTES = """,
scores AS (
    SELECT id, category, class, prior + coalesce(likelihood, 0) AS score
    FROM priors JOIN folded ON fold = held LEFT JOIN likelihoods USING (trial, id, class))
SELECT id, own.class, category, round(own.score - max(rival.score), 6) AS margin
FROM scores own JOIN scores rival USING (id, category) WHERE own.class <> rival.class
GROUP BY id, own.class, category, own.score
"""
_FIT_PAGES = sql.with_cleaning_steps(
    f"(SELECT * FROM {sql.TRAINING_FOLDS} WHERE fold > 0)"
)

CALIBRATED_DECISIONS_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT class, margin AS x, count(*) AS n, count(*) FILTER (category = class) AS hits,
        sum(n) OVER above AS accepted, sum(hits) OVER above AS found,
        sum(hits) OVER (PARTITION BY class) AS support
    FROM ({sql.naive_bayes(sql.ALL_FOLD_TRIALS, pages=_FIT_PAGES)} {_MARGIN_CTES}) GROUP BY class, margin
    WINDOW above AS (PARTITION BY class ORDER BY margin DESC)),
-- The isotonic fit at a point is the greatest, over all starts, of the least mean that spans it.
curve AS (
    SELECT class, x, max(least_mean) AS y FROM (
        SELECT a.class, b.x, min((a.found - b.found + b.hits) / (a.accepted - b.accepted + b.n))
            OVER (PARTITION BY a.class, a.x ORDER BY b.x DESC) AS least_mean
        FROM points a JOIN points b ON a.class = b.class AND a.x <= b.x)
    GROUP BY ALL),
cuts AS (
    SELECT DISTINCT ON (class) class, x AS threshold FROM points
    ORDER BY class, 2 * found / (accepted + support) DESC, x DESC)
SELECT id, page.class AS class_code, category, margin,
    coalesce(a.y + (b.y - a.y) * (margin - a.x) / (b.x - a.x), a.y, b.y) AS probability,
    threshold, margin >= threshold AS accepted
FROM ({sql.naive_bayes("(0, 5, 90)")} {_MARGIN_CTES}) page JOIN cuts USING (class)
ASOF LEFT JOIN curve a ON a.class = page.class AND margin >= a.x
ASOF LEFT JOIN curve b ON b.class = page.class AND margin < b.x
"""


def suspect_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find training pages that are likely mislabelled and suggest a class for each."""
    return results.find_suspect_labels(
        _load_training_folds(Corpus(spark, data_dir)), TableStore(spark, output_dir)
    )


def label_unlabelled_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Predict classes for unlabelled and held-out pages by label propagation over shared terms."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    return results.label_unlabelled_pages(
        corpus.table("train_pages"), corpus.stop_words(), store, damping, tolerance
    )


def _load_predictions(corpus: Corpus, path: str | None) -> DataFrame:
    if path is None:
        return results.out_of_fold_predictions(_load_training_folds(corpus))
    return corpus.spark.read.parquet(path)


def _load_training_folds(corpus: Corpus) -> DataFrame:
    return prepare_training_text_with_folds(
        corpus.table("train_pages"), corpus.stop_words()
    )
