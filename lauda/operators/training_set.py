"""Training page selection and stratified fold assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.operators.duplicates import deduplicate_keep_first
from lauda.operators.labels import filter_labelled
from lauda.operators.lengths import MIN_WORDS, drop_short_pages
from lauda.operators.ranking import with_position

NUM_FOLDS = 5
HELD_OUT_FOLD = 0


def select_training_pages(
    pages: DataFrame, min_words: int = MIN_WORDS, keep_text: bool = True
) -> DataFrame:
    """Select labelled pages long enough to classify and deduplicate by text, keeping the first.

    Duplicates would leak across the train/validation split and inflate every score.
    """
    eligible_pages = drop_short_pages(filter_labelled(pages), min_words)
    return deduplicate_keep_first(eligible_pages, keep_text).drop("copies")


def with_stratified_folds(pages: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add a stratified ``fold``, assigned round-robin in id order within each class."""
    ranked = with_position(pages, ["category"], ["id"])
    return ranked.select(
        *pages.columns, (F.col("position") % num_folds).cast("int").alias("fold")
    )


def select_training_pages_with_folds(pages: DataFrame) -> DataFrame:
    """Return the result of :func:`select_training_pages` with a ``fold`` column.

    Deduplication and fold assignment use only digests and ids, so the text is shuffled just once,
    in the final join.
    """
    folds = with_stratified_folds(select_training_pages(pages, keep_text=False))
    # Force a sort-merge join: text compresses so well that Spark may wrongly broadcast the pages.
    return filter_labelled(pages).join(folds.drop("category").hint("merge"), "id")


def get_held_out_split(pages: DataFrame, fold: int = HELD_OUT_FOLD) -> DataFrame:
    """Return the pages in the fold held out for evaluation."""
    return pages.filter(F.col("fold") == fold)


def get_train_split(pages: DataFrame, fold: int = HELD_OUT_FOLD) -> DataFrame:
    """Return the pages in all folds except the held-out one."""
    return pages.filter(F.col("fold") != fold)
