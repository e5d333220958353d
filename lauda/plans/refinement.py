"""Full cleaning with optional refinement steps: export the result and evaluate each step."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.functions.measures import word_count
from lauda.functions.tokens import clean_tokens, extract_content_tokens
from lauda.operators import boilerplate, cleaning, lexicon
from lauda.operators.cleaning import FULL, RAW
from lauda.operators.labels import valid_pages
from lauda.operators.splits import union_with_source
from lauda.operators.stop_lists import (
    StopWords,
    exclude_from_stop_words,
    with_kept_tokens,
)
from lauda.operators.training_set import (
    get_train_split,
    select_training_pages_with_folds,
)
from lauda.plans.experiments import compare_text_variants
from lauda.session import materialize, run_concurrently
from lauda.sources.corpus import Corpus
from lauda.sources.csv_exports import write_csv
from lauda.sources.store import TableStore

REFINEMENT_OPTIONS = ("boilerplate", "numbers_dates", "negations", "lemmas")

_STEPS_AFTER_REPAIR = cleaning.BLANKING_STEPS[len(cleaning.REPAIR_STEPS) :]


@dataclass(frozen=True)
class TextRefiner:
    """Holds the selected ``REFINEMENT_OPTIONS`` and the lookup tables they require.

    With no options selected, this is equivalent to full cleaning.
    """

    options: frozenset[str]
    stop_words: StopWords
    shared_lines: DataFrame | None
    word_forms: DataFrame | None

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        corpus: Corpus,
        options: Collection[str] = REFINEMENT_OPTIONS,
    ) -> TextRefiner:
        """Build a refiner, learning boilerplate lines from ``pages`` only.

        Raises ``ValueError`` for unknown options.
        """
        if unknown := sorted(set(options) - set(REFINEMENT_OPTIONS)):
            raise ValueError(
                f"Unknown cleaning options {unknown}; choose from {', '.join(REFINEMENT_OPTIONS)}."
            )
        return cls(
            frozenset(options),
            corpus.stop_words(),
            (
                materialize(boilerplate.shared_lines(pages))
                if "boilerplate" in options
                else None
            ),
            corpus.table("word_forms") if "lemmas" in options else None,
        )

    def refine(self, pages: DataFrame) -> DataFrame:
        """Replace ``body`` with the refined ``body_completa``, which is never null."""
        keys = pages.drop(RAW).columns
        if "boilerplate" in self.options:
            texts = boilerplate.strip_boilerplate_lines(pages, self.shared_lines, keys)
        else:
            texts = cleaning.apply_steps(pages, cleaning.REPAIR_STEPS)
        if "numbers_dates" in self.options:
            texts = cleaning.strip_case_numbers_dates(texts)
        texts = cleaning.apply_steps(texts, _STEPS_AFTER_REPAIR, "text")

        words_to_keep = (
            cleaning.NEGATIONS if "negations" in self.options else frozenset()
        )
        stop_words = exclude_from_stop_words(self.stop_words, words_to_keep)
        texts = with_kept_tokens(
            texts, extract_content_tokens(F.col("text")), stop_words, "text"
        )
        if "lemmas" in self.options:
            texts = lexicon.lemmatize(texts, F.col("text"), self.word_forms, keys)
        else:
            texts = texts.withColumn("text", F.array_join("text", " "))
        return texts.select(*keys, F.col("text").alias(FULL))


def export_refined(
    train: DataFrame,
    test: DataFrame,
    corpus: Corpus,
    store: TableStore,
    options: Collection[str],
) -> DataFrame:
    """Write ``train_refined`` and ``test_refined`` as CSV, plus a ``refinement_report`` table.

    Returns the exported rows, with each page's token count in ``tokens``.
    """
    refiner = TextRefiner.fit(train, corpus, options)
    splits = {"train": valid_pages(train), "test": test}
    token_count = F.size(clean_tokens(F.col("text"))).cast("long")

    def export_split(split: str) -> tuple[DataFrame, DataFrame]:
        with_raw_counts = splits[split].withColumn("raw_tokens", word_count(F.col(RAW)))
        refined = materialize(
            refiner.refine(with_raw_counts).withColumnRenamed(FULL, "text")
        )
        report = refined.agg(
            F.count("*").alias("pages"),
            F.avg("raw_tokens").alias("mean_tokens_before"),
            F.avg(token_count).alias("mean_tokens_after"),
        )
        written = write_csv(store, f"{split}_refined", refined.drop("raw_tokens"))
        category = F.col("category") if split == "train" else F.lit(None).cast("long")
        rows = written.select(
            "id", category.alias("category"), "text", token_count.alias("tokens")
        )
        return rows, report

    exports, reports = zip(
        *run_concurrently(store.spark, (partial(export_split, name) for name in splits))
    )
    store.write("refinement_report", union_with_source(dict(zip(splits, reports))))
    return union_with_source(dict(zip(splits, exports)))


def compare_refinement_steps(train: DataFrame, corpus: Corpus) -> DataFrame:
    """Return held-out naive Bayes scores with no optional steps, each step alone, and all steps."""
    pages = materialize(select_training_pages_with_folds(train))
    refiner = TextRefiner.fit(get_train_split(pages), corpus)
    variants = {
        "none": (),
        **{option: (option,) for option in REFINEMENT_OPTIONS},
        "all": REFINEMENT_OPTIONS,
    }

    def refine_with(options: Collection[str]) -> DataFrame:
        return replace(refiner, options=frozenset(options)).refine(pages)

    builders = {
        name: partial(refine_with, options) for name, options in variants.items()
    }
    return compare_text_variants(train.sparkSession, builders, "cleaning_option")
