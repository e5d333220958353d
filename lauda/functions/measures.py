"""Per-page length and OCR noise metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lauda.functions import patterns
from lauda.functions.numbers import share
from lauda.functions.text import count_matches

LENGTH_METRICS = ("num_chars", "num_words", "num_sentences")

_NOISE_PATTERNS = {
    "prop_especiais": patterns.SPECIAL_CHARACTER,
    "prop_digitos": patterns.DIGIT,
    "prop_maiusculas": patterns.UPPERCASE_LETTER,
}
NOISE_METRICS = tuple(_NOISE_PATTERNS)


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words; null for a null text."""
    return count_matches(text, patterns.TOKEN)


def has_words(text: Column, min_words: int) -> Column:
    """Check whether the text has at least ``min_words`` words. The match short-circuits."""
    return text.rlike(
        rf"\A(?:[{patterns.SPACE}]*+[^{patterns.SPACE}]++){{{max(min_words, 0)}}}+"
    )


def count_uppercase_words(text: Column) -> Column:
    """Count words with two or more uppercase letters and no lowercase ones, such as ``(STF)``."""
    return count_matches(text, patterns.UPPERCASE_TOKEN)


def length_metrics(text: Column) -> dict[str, Column]:
    """Return character, word and sentence-end counts by column name; all null for a null text."""
    return {
        "num_chars": F.length(text).cast("long"),
        "num_words": word_count(text),
        "num_sentences": count_matches(text, patterns.SENTENCE_END),
    }


def noise_metrics(text: Column) -> dict[str, Column]:
    """Return special-character, digit and uppercase ratios by column name; 0 if null or empty."""
    return {
        name: share(count_matches(text, pattern), F.length(text))
        for name, pattern in _NOISE_PATTERNS.items()
    }
