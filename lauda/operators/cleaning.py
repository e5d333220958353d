"""Basic and full text cleaning, plus optional preprocessing steps.

Basic cleaning produces readable lowercase text for models that use word order. Full cleaning
also removes OCR noise, numbers and stop words, for bag-of-words models. No operator here
shuffles unless the stop word list is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions import patterns, text, tokens
from lauda.operators.stop_lists import (
    StopWords,
    exclude_from_stop_words,
    with_kept_tokens,
)
from lauda.sources.schemas import require_columns

Step = Callable[[Column], Column]

RAW = "body"
BASIC = "body_basica"
FULL = "body_completa"
CLEANING_LEVELS = {"basica": BASIC, "completa": FULL}

# Stop words that reverse the meaning of a ruling.
NEGATIONS = frozenset({"não", "nem", "sem"})

REPAIR_STEPS = (text.unwrap, text.repair_encoding)
UNICODE_STEPS = (*REPAIR_STEPS, text.compose_accents)
NORMALIZATION_STEPS = (*UNICODE_STEPS, F.lower)
BLANKING_STEPS = (
    *NORMALIZATION_STEPS,
    text.blank_urls,
    text.blank_emails,
    text.blank_page_marks,
)
BASIC_STEPS = (*BLANKING_STEPS, text.collapse_whitespace)


def apply_steps(
    pages: DataFrame, steps: Iterable[Step], column: str = RAW, output: str = "text"
) -> DataFrame:
    """Apply ``steps`` to ``column`` in order and write the result to ``output``.

    Most steps reference their input several times. Using one projection per step keeps the query
    plan, and the work per page, from growing exponentially with the number of steps.
    """
    for step in steps:
        pages = pages.withColumn(output, step(F.col(column)))
        column = output
    return pages


def clean_basic(pages: DataFrame, column: str = RAW) -> DataFrame:
    """Apply basic cleaning and add the result as ``body_basica``, which is never null."""
    return apply_steps(pages, BASIC_STEPS, column, BASIC)


def clean_full(pages: DataFrame, stop_words: StopWords, column: str = RAW) -> DataFrame:
    """Apply full cleaning and add the result as ``body_completa``, which is never null."""
    return clean_full_from_basic(
        apply_steps(pages, BLANKING_STEPS, column, FULL), stop_words, FULL
    )


def with_full_tokens(
    pages: DataFrame, stop_words: StopWords, column: str = RAW
) -> DataFrame:
    """Add ``tokens``, the words of ``body_completa`` as an array."""
    blanked_df = apply_steps(pages, BLANKING_STEPS, column, "tokens")
    return with_kept_tokens(
        blanked_df, tokens.extract_content_tokens(F.col("tokens")), stop_words
    )


def clean_full_from_basic(
    pages: DataFrame, stop_words: StopWords, column: str = BASIC
) -> DataFrame:
    """Add ``body_completa`` from a ``column`` that has already had basic cleaning."""
    tokens_df = with_kept_tokens(
        pages, tokens.extract_content_tokens(F.col(column)), stop_words, FULL
    )
    return tokens_df.withColumn(FULL, F.array_join(FULL, " "))


def clean_both_levels(
    pages: DataFrame, stop_words: StopWords, column: str = RAW
) -> DataFrame:
    """Add ``body_basica`` and ``body_completa``, running basic cleaning only once."""
    return clean_full_from_basic(clean_basic(pages, column), stop_words)


def get_level_column(level: str) -> str:
    """Return the output column name for a cleaning level (case-insensitive)."""
    if level.lower() not in CLEANING_LEVELS:
        raise ValueError(
            f"Unknown cleaning level {level!r}; choose from {', '.join(CLEANING_LEVELS)}."
        )
    return CLEANING_LEVELS[level.lower()]


def preprocess(
    pages: DataFrame, stop_words: StopWords, level: str = "basica", column: str = RAW
) -> DataFrame:
    """Clean a text column at the given level. The output column is named after the level."""
    output = get_level_column(level)
    require_columns(pages, {column: "string"}, "corpus")
    return (
        clean_basic(pages, column)
        if output == BASIC
        else clean_full(pages, stop_words, column)
    )


def unwrap_body(pages: DataFrame, column: str = RAW) -> DataFrame:
    """Add the unwrapped ``text`` and a ``wrapped`` flag for values enclosed in braces."""
    body = F.col(column)
    return pages.withColumns(
        {"wrapped": text.is_wrapped_in_braces(body), "text": text.unwrap(body)}
    )


def repair_mojibake(pages: DataFrame, column: str = RAW) -> DataFrame:
    """Add the unwrapped ``text`` with its encoding fixed, and a ``repaired`` flag."""
    return (
        pages.withColumn("unwrapped", text.unwrap(F.col(column)))
        .withColumn("text", text.repair_encoding(F.col("unwrapped")))
        .withColumn("repaired", F.col("text") != F.col("unwrapped"))
        .drop("unwrapped")
    )


def repair_until_stable(pages: DataFrame, column: str = RAW) -> DataFrame:
    """Unwrap and fix the encoding until stable, adding ``text`` and the number of ``passes``."""
    repaired_df = pages.withColumn("outcome", text.repair_until_stable(F.col(column)))
    return repaired_df.select(
        *pages.drop("text").columns, "outcome.text", "outcome.passes"
    )


def normalize_text(pages: DataFrame, column: str = RAW) -> DataFrame:
    """Add normalized ``text``: repaired, Unicode-composed, lowercased and single-spaced."""
    return apply_steps(pages, (*NORMALIZATION_STEPS, text.collapse_whitespace), column)


def strip_urls(pages: DataFrame) -> DataFrame:
    """Remove URLs from ``text`` and count them in ``urls``."""
    return _blank_and_count(pages, text.blank_urls, patterns.URL, "urls")


def strip_emails(pages: DataFrame) -> DataFrame:
    """Remove email addresses from ``text`` and count them in ``emails``."""
    text_col = F.col("text")
    return pages.withColumns(
        {"emails": text.count_emails(text_col), "text": text.blank_emails(text_col)}
    )


def strip_page_marks(pages: DataFrame) -> DataFrame:
    """Remove page markers such as ``fls. 12`` from ``text`` and count them in ``page_refs``."""
    return _blank_and_count(
        pages, text.blank_page_marks, patterns.PAGE_MARKER, "page_refs"
    )


def strip_case_numbers_dates(pages: DataFrame) -> DataFrame:
    """Rejoin line-broken words in ``text``, then remove and count ``case_numbers`` and ``dates``."""
    pages = apply_steps(
        pages, (text.mend_broken_words, text.collapse_whitespace), "text"
    )
    pages = _blank_and_count(
        pages, text.blank_case_numbers, patterns.CASE_NUMBER, "case_numbers"
    )
    pages = _blank_and_count(pages, text.blank_dates, patterns.DATE, "dates")
    return apply_steps(pages, (text.collapse_whitespace,), "text")


def clean_keeping_negations(
    pages: DataFrame, stop_words: StopWords, column: str = RAW
) -> DataFrame:
    """Add fully cleaned ``text`` with negations preserved, and count them in ``negations``."""
    negations = F.filter("tokens", lambda token: token.isin(sorted(NEGATIONS)))
    return (
        with_full_tokens(pages, exclude_from_stop_words(stop_words, NEGATIONS), column)
        .withColumn("text", F.array_join("tokens", " "))
        .withColumn("negations", F.size(negations).cast("long"))
        .drop("tokens")
    )


def truncate(
    pages: DataFrame,
    head: int = 128,
    tail: int = 384,
    head_only: int = 500,
    column: str = BASIC,
) -> DataFrame:
    """Truncate cleaned text with two strategies, for models with a fixed input length.

    ``head_tail`` keeps the beginning, which identifies the document, and the end, which contains
    the ruling. ``head_only`` keeps only the beginning. ``tokens`` is the count before truncation.
    """
    words = F.col("words")
    token_count = F.size("words")
    is_too_long = token_count > head + tail
    head_tail_tokens = F.concat(
        F.slice(words, 1, head), F.slice(words, token_count - tail + 1, tail)
    )
    output_columns = {
        "tokens": token_count.cast("long"),
        "truncated": is_too_long,
        "head_tail": F.when(is_too_long, F.array_join(head_tail_tokens, " ")).otherwise(
            F.col(column)
        ),
        "head_only": F.substring_index(column, " ", head_only),
    }
    tokenized_df = pages.withColumn("words", tokens.clean_tokens(F.col(column)))
    return tokenized_df.withColumns(output_columns).drop("words")


def _blank_and_count(
    pages: DataFrame, step: Step, pattern: str, count_column: str
) -> DataFrame:
    text_col = F.col("text")
    counted_df = pages.withColumn(count_column, text.count_matches(text_col, pattern))
    return counted_df.withColumn(
        "text", F.when(F.col(count_column) > 0, step(text_col)).otherwise(text_col)
    )
