"""Tokenizers and filters for token arrays."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lauda.functions import patterns
from lauda.functions.text import trim

# Inlining more stop words than this as literals would make query plans slow to build.
MAX_LITERAL_WORDS = 5_000


def whitespace_tokens(text: Column) -> Column:
    """Split arbitrary text on whitespace."""
    return _extract_matches(text, patterns.TOKEN)


def clean_tokens(text: Column) -> Column:
    """Tokenize cleaned text. Its only whitespace is plain spaces, so no regex is needed."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(text, " ")
    )


def extract_words(text: Column) -> Column:
    """Extract sequences of letters, numbers and underscores."""
    return _extract_matches(text, patterns.WORD_RUN)


def extract_words_and_separators(text: Column) -> Column:
    """Like :func:`extract_words`, but keep separators so that concatenation restores the text."""
    return _extract_matches(text, patterns.WORD_OR_SEPARATOR)


def extract_profiling_words(text: Column) -> Column:
    """Extract whole lowercased words of three or more Portuguese letters."""
    return _extract_matches(F.lower(text), patterns.PROFILING_WORD)


def extract_content_tokens(basic_text: Column) -> Column:
    """Extract the tokens that full cleaning keeps, before stop word removal.

    A single regex pass combines OCR noise removal, splitting, :func:`remove_numeric_tokens` and
    :func:`remove_short_tokens`.
    """
    return _extract_matches(basic_text, patterns.CONTENT_TOKEN)


def extract_citations(basic_text: Column) -> Column:
    """Extract the content tokens that cite a law or an article, such as ``lei_8080``."""
    return _extract_matches(basic_text, patterns.CITATION)


def lines(text: Column) -> Column:
    """Split the text into trimmed, non-empty lines."""
    return F.array_remove(F.transform(F.split(text, "\n"), trim), "")


def sliding_windows(tokens: Column, window_size: int) -> Column:
    """Build a struct of the tokens ``word_0``, ``word_1``... starting at each position.

    Fields past the end of the text are null.
    """
    num_tokens = F.array_size(tokens)
    return F.arrays_zip(
        *[
            F.slice(tokens, i + 1, num_tokens).alias(f"word_{i}")
            for i in range(window_size)
        ]
    )


def build_ngrams(tokens: Column, ngram_size: Column | int) -> Column:
    """Build all n-grams of ``ngram_size`` tokens, in order, as space-joined strings."""
    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - ngram_size + 1, F.lit(0))
    )
    return F.transform(
        start_tokens, lambda _, i: F.concat_ws(" ", F.slice(tokens, i + 1, ngram_size))
    )


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove exact stop word matches, preserving the order and duplicates of other tokens."""
    if not stop_words:
        return tokens
    if len(stop_words) > MAX_LITERAL_WORDS:
        return _remove_listed_tokens(tokens, pa.array(sorted(stop_words)))
    # One SQL IN list is much faster to build than a literal per word, and hex needs no escaping.
    sql_literals = ", ".join(
        f"string(X'{word.encode().hex()}')" for word in sorted(stop_words)
    )
    return F.call_function(
        "filter", tokens, F.expr(f"token -> token NOT IN ({sql_literals})")
    )


def remove_numeric_tokens(tokens: Column) -> Column:
    """Remove digit-only tokens; ``artigo_102`` and ``12v`` are kept."""
    return F.filter(tokens, lambda token: ~token.rlike(patterns.NUMBER))


def remove_short_tokens(tokens: Column) -> Column:
    """Remove single-character tokens."""
    return F.filter(tokens, lambda token: F.length(token) > 1)


def _remove_listed_tokens(tokens: Column, stop_words: pa.Array) -> Column:
    """Anti-join each batch against ``stop_words``, which Spark broadcasts with the UDF."""

    @F.arrow_udf("array<string>")
    def filter_stop_words(token_lists: pa.Array) -> pa.Array:
        flat_tokens = token_lists.flatten()
        keep_indices = np.flatnonzero(pc.invert(pc.is_in(flat_tokens, stop_words)))
        row_ends = np.cumsum(token_lists.value_lengths().fill_null(0).to_numpy())
        offsets = np.searchsorted(keep_indices, np.concatenate([[0], row_ends]))
        return pa.ListArray.from_arrays(
            offsets, flat_tokens.take(keep_indices), mask=token_lists.is_null()
        )

    return filter_stop_words(tokens)


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)
