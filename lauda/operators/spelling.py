"""Correct OCR errors using frequent words from the same corpus.

OCR makes characteristic errors, such as ``rn`` for ``m`` or ``5`` for ``s``. Edit weights are
learned from rare words that have only one candidate correction, and then used to rank the
candidates of words that have several.

Two words are one edit apart if deleting a few adjacent characters from each gives the same deletion
variant (``frame``). The vocabulary is therefore self-joined on variants rather than compared
pairwise, and a variant matches at most one frequent word per letter of the alphabet. The cost per
word is quadratic in its length, and words too long to match any frequent word are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lauda.functions import patterns
from lauda.operators.cleaning import BASIC
from lauda.operators.joins import lookup
from lauda.operators.ranking import top_n_per_group
from lauda.operators.words import count_words, replace_words
from lauda.session import materialize

_EDIT_KEYS = ["misread", "meant"]
_LONGEST_MISREAD, _LONGEST_MEANT = 2, 1


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for selecting suspected misspellings and their candidate corrections.

    A suspect has at least ``min_length`` characters, contains a letter and no underscore, and is
    not in the dictionary. A candidate contains only letters, and occurs at least ``min_freq``
    times and at least ``min_ratio`` times as often as the suspect.
    """

    min_length: int = 4
    min_freq: int = 5
    min_ratio: int = 10


@dataclass(frozen=True)
class SpellingCorrector:
    """Corrects any pages using materialized word counts (``words``) and edit weights (``slips``)."""

    words: DataFrame
    slips: DataFrame
    dictionary: DataFrame
    rule: SpellingConfig

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        dictionary: DataFrame,
        config: SpellingConfig,
        column: str = BASIC,
    ) -> SpellingCorrector:
        """Learn word counts and edit weights from cleaned pages."""
        word_counts = materialize(count_words(pages, column).select("word", "freq"))
        edit_weights = materialize(
            compute_edit_weights(find_candidates(word_counts, dictionary, config))
        )
        return cls(word_counts, edit_weights, dictionary.select("form"), config)

    def repair(
        self, pages: DataFrame, keys: Sequence[str], column: str = BASIC
    ) -> DataFrame:
        """Run :func:`apply_corrections` on materialized pages, including errors unseen in ``fit``."""
        page_words = (
            count_words(pages, column)
            .select("word")
            .join(self.words, "word", "left")
            .fillna(0)
        )
        candidates = find_candidates(
            self.words, self.dictionary, self.rule, among=page_words
        )
        corrections = materialize(choose_corrections(candidates, self.slips))
        return apply_corrections(pages, corrections, keys, column)


def find_candidates(
    word_counts: DataFrame,
    dictionary: DataFrame,
    config: SpellingConfig,
    among: DataFrame | None = None,
) -> DataFrame:
    """Pair each suspect ``word`` with every ``correction`` that is one edit away.

    ``word_counts`` is a materialized table of ``word`` and ``freq``, which may be 0, and
    ``dictionary`` has a ``form`` column. The edit is what remains after stripping the longest
    common prefix and then suffix: up to two ``misread`` characters in place of at most one
    ``meant`` character. If given, ``among`` is another such table to take the suspects from.
    """
    word = F.col("word")
    among = word_counts if among is None else among
    frequent_words = word_counts.filter(
        (F.col("freq") >= config.min_freq) & word.rlike(patterns.ONLY_LETTERS)
    )
    max_length = frequent_words.agg(F.max(F.length(word))).scalar() + _LONGEST_MISREAD
    suspects = (
        among.filter(F.length(word).between(config.min_length, max_length))
        .filter(word.rlike(patterns.LETTER) & ~word.contains("_"))
        .join(dictionary, word == F.col("form"), "left_anti")
    )
    suspect_variants = _generate_deletion_variants(suspects, _LONGEST_MISREAD).toDF(
        "frame", "word", "freq", "misread", "next"
    )
    correction_variants = _generate_deletion_variants(
        frequent_words, _LONGEST_MEANT
    ).toDF("frame", "correction", "correction_freq", "meant", "next_meant")
    # A pair can share several variants. Keep the one whose edit cannot be trimmed on either side.
    is_minimal_edit = (F.col("next") != F.col("next_meant")) & (
        F.right("misread", F.lit(1)) != F.col("meant")
    )
    return (
        suspect_variants.join(correction_variants.hint("merge"), "frame")
        .filter(
            is_minimal_edit
            & (F.col("correction_freq") >= config.min_ratio * F.col("freq"))
        )
        .select("word", "freq", "correction", "correction_freq", *_EDIT_KEYS)
    )


def compute_edit_weights(candidates: DataFrame) -> DataFrame:
    """Compute each edit's ``weight``: 1 plus the number of observed words it alone can correct."""
    is_unambiguous = F.count("*").over(Window.partitionBy("word")) == 1
    return (
        candidates.withColumn("is_evidence", is_unambiguous & (F.col("freq") > 0))
        .groupBy(*_EDIT_KEYS)
        .agg(
            (1 + F.count_if("is_evidence")).alias("weight"),
            F.count("*").alias("candidates"),
        )
    )


def choose_corrections(candidates: DataFrame, edit_weights: DataFrame) -> DataFrame:
    """Select the candidate with the highest frequency times edit weight for each word.

    Ties are broken alphabetically. Unseen edits default to a weight of 1.
    """
    weighted = lookup(
        candidates, edit_weights, _EDIT_KEYS, frequency="candidates"
    ).fillna(1, ["weight"])
    score = F.col("correction_freq").cast("decimal(19, 0)") * F.col("weight")
    best_candidates = top_n_per_group(
        weighted, 1, [score.desc(), "correction"], "choice", ["word"]
    )
    return best_candidates.select(*candidates.columns, "weight")


def apply_corrections(
    pages: DataFrame, corrections: DataFrame, keys: Sequence[str], column: str = BASIC
) -> DataFrame:
    """Replace whole words in one pass, returning each page's ``text`` and ``changed`` word count.

    ``corrections`` must be materialized and may come from other pages. Text between words is
    preserved.
    """
    return replace_words(pages, corrections.select("word", "correction"), keys, column)


def _generate_deletion_variants(word_counts: DataFrame, max_deleted: int) -> DataFrame:
    """Generate every way to delete up to ``max_deleted`` adjacent characters from each word.

    Returns the variant, the word, its frequency, the deleted substring, and the character at the
    deletion position.
    """
    word = F.col("word")
    size = F.col("size")
    start = F.col("start")
    return (
        word_counts.withColumn(
            "size", F.explode(F.sequence(F.lit(0), F.lit(max_deleted)))
        )
        .filter(size <= F.length(word))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length(word) - size + 1)))
        .select(
            F.concat_ws(" ", F.left(word, start - 1), F.substr(word, start + size)),
            "word",
            "freq",
            F.substr(word, start, size),
            F.substr(word, start, F.lit(1)),
        )
    )
