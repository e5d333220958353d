"""Multinomial naive Bayes on TF-IDF, implemented with aggregations and joins.

The model is a table with one row per term, so the vocabulary size needs no cap. It is derived from
term counts by fold and class, so any number of trials, such as the five fits of a cross-validation
or a grid of document frequency limits, share a single pass over the text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauda.functions.numbers import total, lookup_value
from lauda.functions.tokens import clean_tokens
from lauda.functions.vectors import argmax
from lauda.operators.cleaning import FULL
from lauda.operators.duplicates import copies
from lauda.operators.joins import fits_broadcast, lookup, tiered_lookup
from lauda.operators.labels import CLASSES, filter_labelled
from lauda.operators.ranking import top_n_per_group
from lauda.operators.terms import (
    count_terms,
    freq_by_class,
    inverse_document_frequency,
    page_term_counts,
    term_statistics,
)
from lauda.operators.tfidf import MAX_DF_PCT, MIN_DF, within_df_limits
from lauda.session import materialize, create_literal_df
from lauda.sources.store import TableStore

_TRIAL_SCHEMA = "trial int, fold int, min_df int, max_df_pct int, fit_pages bigint, log_priors array<double>"


@dataclass(frozen=True)
class Trial:
    """Settings for one fit: the held-out fold, if any, and the document frequency limits."""

    fold: int | None = None
    min_df: int = MIN_DF
    max_df_pct: int = MAX_DF_PCT


@dataclass(frozen=True)
class NaiveBayes:
    """Fitted models, one per ``trial`` index. All arrays have one element per class.

    ``terms`` holds each term's ``idf`` and ``evidence``, defined as ``idf * ln(S + 1)`` where S is
    the term's summed TF-IDF in a class. ``trials`` holds the settings, ``log_priors`` (null for a
    class with no pages) and ``log_totals``, the log of the sum of ``S + 1`` over the vocabulary.
    """

    terms: DataFrame
    trials: DataFrame

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        trials: Sequence[Trial] = (Trial(),),
        text_col: str = FULL,
    ) -> NaiveBayes:
        """Fit on a materialized table of cleaned pages, skipping trials with no training data.

        If a ``copies`` column is present, each row counts as that many pages.
        """
        pages = filter_labelled(pages)
        if "fold" not in pages.columns:
            pages = pages.withColumn("fold", F.lit(0))
        settings, training_folds = _build_trial_tables(pages, trials)

        idf = inverse_document_frequency(F.col("fit_pages"), F.col("doc_freq"))
        # Most terms are too rare for any trial, so drop them before the join fans out per trial.
        total_doc_freq = F.sum("doc_freq").over(Window.partitionBy("term"))
        terms = materialize(
            term_statistics(pages, F.col(text_col), ["fold", "category"])
            .withColumn("holders", total_doc_freq)
            .filter(
                F.col("holders") >= min((trial.min_df for trial in trials), default=0)
            )
            .join(F.broadcast(training_folds), "fold")
            .groupBy("trial", "term")
            .agg(
                F.sum("doc_freq").alias("doc_freq"), freq_by_class().alias("class_freq")
            )
            .join(F.broadcast(settings), "trial")
            .filter(
                within_df_limits(
                    F.col("fit_pages"), F.col("min_df"), F.col("max_df_pct")
                )
            )
            .select("trial", "term", "doc_freq", "class_freq", idf.alias("idf"))
        )

        smoothed = [F.col("class_freq")[label] * F.col("idf") + 1 for label in CLASSES]
        totals = terms.groupBy("trial").agg(
            F.count("*").alias("vocabulary"),
            F.array(*[F.log(F.sum(tfidf)) for tfidf in smoothed]).alias("log_totals"),
        )
        evidence = F.array(*[F.col("idf") * F.log(tfidf) for tfidf in smoothed])
        trial_rows = (
            settings.join(totals, "trial", "left").fillna(0, ["vocabulary"]).collect()
        )
        schema = f"{_TRIAL_SCHEMA}, vocabulary bigint, log_totals array<double>"
        return cls(
            terms.withColumn("evidence", evidence),
            create_literal_df(pages.sparkSession, trial_rows, schema),
        )

    def score(
        self,
        pages: DataFrame,
        keys: Sequence[str],
        text_col: str = FULL,
        stored: bool = False,
    ) -> DataFrame:
        """Return per-class log ``scores`` and ``known_tokens`` for each row, keyed by ``keys``.

        Rows are scored by the trial in their ``trial`` column, or by the first if it is absent.
        Set ``stored`` if ``pages`` is materialized and can be scanned twice. A model too large to
        broadcast then requires shuffling only the rarest terms.
        """
        lookup_fn = tiered_lookup if stored else lookup
        trial = F.col("trial") if "trial" in pages.columns else F.lit(0)
        tokens = clean_tokens(F.col(text_col))
        count = F.col("term_count")
        term_counts = page_term_counts(
            pages.withColumn("trial", trial), tokens, [*keys, "trial"]
        )
        evidence = [F.sum(count * F.col("evidence")[label]) for label in CLASSES]
        page_totals = (
            lookup_fn(
                term_counts,
                self.terms.drop("class_freq"),
                ["trial", "term"],
                frequency="doc_freq",
            )
            .groupBy(*keys, "trial")
            .agg(
                total(F.when(F.isnotnull("idf"), count)).alias("known_tokens"),
                F.sum(count * F.col("idf")).alias("mass"),
                F.array(*evidence).alias("evidence"),
            )
        )

        def class_score(label: int) -> Column:
            log_likelihood = (
                F.col("evidence")[label] - F.col("mass") * F.col("log_totals")[label]
            )
            return F.col("log_priors")[label] + F.coalesce(log_likelihood, F.lit(0.0))

        scores = F.array(*map(class_score, CLASSES)).alias("scores")
        return self._with_class_constants(page_totals).select(
            *keys, "trial", scores, "known_tokens"
        )

    def classify(
        self,
        pages: DataFrame,
        keys: Sequence[str],
        text_col: str = FULL,
        stored: bool = False,
    ) -> DataFrame:
        """Like :meth:`score`, but return only the ``predicted`` class and its ``log_score``."""
        return self.score(pages, keys, text_col, stored).select(
            *keys,
            "trial",
            argmax(F.col("scores")).alias("predicted"),
            F.array_max("scores").alias("log_score"),
            "known_tokens",
        )

    def held_out(self, pages: DataFrame) -> DataFrame:
        """Return each page once for every ``trial`` that held out its fold."""
        return pages.join(F.broadcast(self.trials.select("trial", "fold")), "fold")

    def classify_held_out(self, pages: DataFrame, text_col: str = FULL) -> DataFrame:
        """Classify each page once for every trial that held out its fold.

        Trials too large to broadcast together run sequentially. This avoids shuffling any page
        terms if each trial can be broadcast alone, and avoids shuffling the common terms otherwise.
        """
        keys = ["id", "category", "fold"]
        trial_ids = [row.trial for row in self.trials.collect()]
        if len(trial_ids) < 2 or fits_broadcast(self.terms.drop("class_freq")):
            return self.classify(self.held_out(pages), keys, text_col, stored=True)

        def classify_trial(trial_id: int) -> DataFrame:
            is_trial = F.col("trial") == trial_id
            model = NaiveBayes(
                self.terms.filter(is_trial), self.trials.filter(is_trial)
            )
            return materialize(
                model.classify(model.held_out(pages), keys, text_col, stored=True)
            )

        return reduce(DataFrame.unionByName, map(classify_trial, trial_ids))

    def misleading_terms(self, misclassified: DataFrame, top_n: int = 5) -> DataFrame:
        """Return the top terms causing the first trial's errors, per true and predicted class.

        ``misclassified`` holds cleaned pages with both labels. A term's ``pull`` is its
        contribution to the predicted class's score minus that to the true class's score, summed
        over those pages.
        """
        label_cols = ["category", "predicted"]
        is_first_trial = F.col("trial") == 0

        def contribution(label_col: str) -> Column:
            index = F.col(label_col).cast("int")
            return F.get("evidence", index) - F.col("idf") * F.get("log_totals", index)

        margin = F.col("freq") * (contribution("predicted") - contribution("category"))
        term_margins = (
            count_terms(misclassified, clean_tokens(F.col(FULL)), label_cols)
            .join(self._with_class_constants(self.terms.filter(is_first_trial)), "term")
            .withColumn("pull", margin)
            .filter(F.col("pull") > 0)
        )
        # Round before ranking so that floating-point error does not break ties between terms.
        ranked = top_n_per_group(
            term_margins,
            top_n,
            [F.bround("pull", 9).desc(), "term"],
            "term_rank",
            label_cols,
        )
        return ranked.select(*label_cols, "term_rank", "term", "freq", "pull")

    def save(self, store: TableStore, name: str) -> None:
        """Write the ``terms`` and ``trials`` tables to the store as a single version."""
        with store.new_version(name) as path:
            self.terms.write.parquet(f"{path}/terms")
            self.trials.coalesce(1).write.parquet(f"{path}/trials")

    @classmethod
    def load(cls, store: TableStore, name: str) -> NaiveBayes:
        path = store.location(name)
        read_parquet = store.spark.read.parquet
        return cls(read_parquet(f"{path}/terms"), read_parquet(f"{path}/trials"))

    def _with_class_constants(self, df: DataFrame) -> DataFrame:
        """Filter to rows of fitted trials and add their ``log_priors`` and ``log_totals``."""
        trial_rows = self.trials.collect()
        trial = F.col("trial")
        constants = {
            name: lookup_value(
                trial, {row.trial: row[name] for row in trial_rows}, "array<double>"
            )
            for name in ("log_priors", "log_totals")
        }
        return df.filter(trial.isin([row.trial for row in trial_rows])).withColumns(
            constants
        )


def _build_trial_tables(
    pages: DataFrame, trials: Sequence[Trial]
) -> tuple[DataFrame, DataFrame]:
    """Build two small tables: each trial's settings and priors, and its training folds."""
    page_counts = pages.groupBy("fold", "category").agg(F.sum(copies(pages))).collect()
    settings, training_folds = [], set()
    for trial_id, trial in enumerate(trials):
        class_counts = Counter()
        for fold, category, count in page_counts:
            if fold != trial.fold:
                class_counts[category] += count
                training_folds.add((trial_id, fold))
        if train_size := class_counts.total():
            log_priors = {
                label: math.log(count / train_size)
                for label, count in class_counts.items()
            }
            settings.append(
                (
                    trial_id,
                    *astuple(trial),
                    train_size,
                    list(map(log_priors.get, CLASSES)),
                )
            )
    return (
        create_literal_df(pages.sparkSession, settings, _TRIAL_SCHEMA),
        create_literal_df(
            pages.sparkSession, sorted(training_folds), "trial int, fold int"
        ),
    )
