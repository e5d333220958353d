"""Jobs for basic and full cleaning, plus one job per step for inspecting its output."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauda.functions import text, tokens
from lauda.operators import boilerplate, cleaning
from lauda.operators.cleaning import (
    BASIC,
    BASIC_STEPS,
    FULL,
    REPAIR_STEPS,
    NORMALIZATION_STEPS,
)
from lauda.operators.labels import valid_pages
from lauda.operators.stop_lists import with_kept_tokens
from lauda.plans import preprocessing, refinement
from lauda.queries import sql
from lauda.sources.corpus import Corpus
from lauda.sources.store import TableStore

_NOISE_STEPS = (*BASIC_STEPS, text.blank_scan_noise)


def unwrap_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each training page's text from its JSON-like wrapper."""
    pages = Corpus(spark, data_dir).train_pages()
    return cleaning.unwrap_body(pages).select("id", "wrapped", "text")


UNWRAP_BODY_SQL = f"SELECT id, wrapped, unwrapped AS text FROM {sql.CLEANED_PAGES}"


def repair_mojibake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore accented characters in unwrapped text that was incorrectly decoded as Latin-1."""
    pages = Corpus(spark, data_dir).train_pages()
    return cleaning.repair_mojibake(pages).select("id", "repaired", "text")


REPAIR_MOJIBAKE_SQL = f"""
SELECT id, page.repaired <> unwrapped AS repaired, page.repaired AS text FROM {sql.CLEANED_PAGES} page
"""


def repair_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat unwrapping and mojibake repair until the text stops changing."""
    pages = Corpus(spark, data_dir).train_pages()
    return cleaning.repair_until_stable(pages).select("id", "text", "passes")


def normalize_nfc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Unicode NFC normalization to the repaired text."""
    return _transform_train_text(spark, data_dir, *cleaning.UNICODE_STEPS)


NORMALIZE_NFC_SQL = (
    f"SELECT id, nfc_normalize(repaired) AS text FROM {sql.CLEANED_PAGES}"
)


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the repaired, NFC-normalized text."""
    return _transform_train_text(spark, data_dir, *NORMALIZATION_STEPS)


LOWERCASE_TEXT_SQL = f"SELECT id, lowered AS text FROM {sql.CLEANED_PAGES}"


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace and line breaks in the repaired text to single spaces, preserving case."""
    return _transform_train_text(
        spark, data_dir, *REPAIR_STEPS, text.collapse_whitespace
    )


COLLAPSE_WHITESPACE_SQL = f"""
SELECT id, {sql.joined(sql.tokens("repaired"))} AS text FROM {sql.CLEANED_PAGES}
"""


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the repaired text to NFC, lowercase and single spaces."""
    return cleaning.normalize_text(Corpus(spark, data_dir).train_pages()).select(
        "id", "text"
    )


NORMALIZE_TEXT_SQL = (
    f"SELECT id, {sql.joined(sql.tokens('lowered'))} AS text FROM {sql.CLEANED_PAGES}"
)


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace URLs in the repaired text with spaces and count them."""
    return cleaning.strip_urls(_transform_train_text(spark, data_dir, *REPAIR_STEPS))


STRIP_URLS_SQL = f"""
SELECT id, {sql.replace_with_space("repaired", sql.URL)} AS text, len({sql.extract_all("repaired", sql.URL)}) AS urls
FROM {sql.CLEANED_PAGES}
"""


def strip_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace email addresses in the repaired text with spaces and count them."""
    return cleaning.strip_emails(_transform_train_text(spark, data_dir, *REPAIR_STEPS))


STRIP_EMAILS_SQL = f"""
SELECT id, {sql.replace_bounded_with_space("repaired", sql.EMAIL)} AS text,
    len({sql.extract_all(sql.mark_boundaries("repaired"), sql.EMAIL)}) AS emails
FROM {sql.CLEANED_PAGES}
"""


def strip_urls_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace URLs, then email addresses, in the repaired text with spaces and count each."""
    return cleaning.strip_emails(strip_urls(spark, data_dir))


STRIP_URLS_EMAILS_SQL = f"""
SELECT id, {sql.replace_bounded_with_space("page.text", sql.EMAIL)} AS text, urls,
    len({sql.extract_all(sql.mark_boundaries("page.text"), sql.EMAIL)}) AS emails
FROM ({STRIP_URLS_SQL}) page
"""


def strip_page_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace page references such as ``fls. 12`` in the repaired text with spaces and count them."""
    return cleaning.strip_page_marks(
        _transform_train_text(spark, data_dir, *REPAIR_STEPS)
    )


STRIP_PAGE_REFS_SQL = f"""
SELECT id, {sql.replace_bounded_with_space("repaired", sql.PAGE_MARKER)} AS text,
    len({sql.extract_all(sql.mark_boundaries("repaired"), sql.PAGE_MARKER)}) AS page_refs
FROM {sql.CLEANED_PAGES}
"""


def strip_case_numbers_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejoin broken lines in the repaired text and remove case numbers and dates."""
    return cleaning.strip_case_numbers_dates(
        _transform_train_text(spark, data_dir, *REPAIR_STEPS)
    )


STRIP_CASE_NUMBERS_DATES_SQL = sql.strip_numbers(sql.CLEANED_PAGES)


def strip_repeated_lines(
    spark: SparkSession, data_dir: str, min_texts: int = 5
) -> DataFrame:
    """Remove boilerplate lines (letterheads, footers and seals) from the repaired text."""
    return boilerplate.strip_repeated_lines(
        Corpus(spark, data_dir).train_pages(), min_texts
    )


STRIP_REPEATED_LINES_SQL = sql.strip_boilerplate_lines(
    sql.CLEANED_PAGES, sql.CLEANED_PAGES
)


def export_refined_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Collection[str] = refinement.REFINEMENT_OPTIONS,
) -> DataFrame:
    """Export both splits after full cleaning and the selected refinement steps.

    By default, removes boilerplate, case numbers and dates, keeps negations and lemmatizes.
    """
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    return refinement.export_refined(
        corpus.train_pages(), corpus.test_pages(), corpus, store, options
    )


EXPORT_REFINED_CORPUS_SQL = f"""
SELECT split_name, id, category, body_completa AS text, len({sql.tokens("text")}) AS tokens FROM (
    SELECT 'train' AS split_name, * FROM {sql.with_refinements(sql.VALID_PAGES, "train_pages", refinement.REFINEMENT_OPTIONS)}
    UNION ALL BY NAME SELECT 'test' AS split_name, *
    FROM {sql.with_refinements("test_pages", "train_pages", refinement.REFINEMENT_OPTIONS)})
"""


def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply basic cleaning, producing readable lowercase text with stop words and punctuation."""
    return cleaning.clean_basic(Corpus(spark, data_dir).train_pages()).select(
        "id", BASIC
    )


CLEAN_BASIC_SQL = f"SELECT id, body_basica FROM {sql.CLEANED_PAGES}"


def strip_ocr_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all but Latin letters, digits and underscores in the basic text with spaces."""
    return _transform_train_text(spark, data_dir, *_NOISE_STEPS)


STRIP_OCR_NOISE_SQL = f"SELECT id, no_noise AS text FROM {sql.CLEANED_PAGES}"


def drop_numeric_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the denoised text and drop digit-only tokens."""
    filtered_tokens = tokens.remove_numeric_tokens(_tokens())
    return strip_ocr_noise(spark, data_dir).select(
        "id", filtered_tokens.alias("tokens")
    )


DROP_NUMERIC_TOKENS_SQL = rf"""
SELECT id, [t FOR t IN {sql.tokens("no_noise")} IF regexp_matches(t, '\P{{Nd}}')] AS tokens
FROM {sql.CLEANED_PAGES}
"""


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the denoised text and drop tokens found in either stop word list."""
    pages = strip_ocr_noise(spark, data_dir).select("id", _tokens().alias("tokens"))
    return with_kept_tokens(
        pages, F.col("tokens"), Corpus(spark, data_dir).stop_words()
    )


REMOVE_STOPWORDS_SQL = f"""
SELECT id, [t FOR t IN {sql.tokens("no_noise")} IF NOT list_contains(stop_list, t)] AS tokens
FROM {sql.CLEANED_PAGES}
"""


def drop_short_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the denoised text and drop tokens shorter than two characters."""
    filtered_tokens = tokens.remove_short_tokens(_tokens())
    return strip_ocr_noise(spark, data_dir).select(
        "id", filtered_tokens.alias("tokens")
    )


DROP_SHORT_TOKENS_SQL = f"""
SELECT id, [t FOR t IN {sql.tokens("no_noise")} IF length(t) > 1] AS tokens FROM {sql.CLEANED_PAGES}
"""


def clean_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply full cleaning: basic text without noise, numbers, stop words or one-letter tokens."""
    corpus = Corpus(spark, data_dir)
    return cleaning.clean_full(corpus.train_pages(), corpus.stop_words()).select(
        "id", FULL
    )


CLEAN_FULL_SQL = f"SELECT id, body_completa FROM {sql.CLEANED_PAGES}"


def stopwords_keep_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply full cleaning to the valid pages but keep negations, which reverse legal meaning."""
    corpus = Corpus(spark, data_dir)
    pages = valid_pages(corpus.train_pages())
    cleaned = cleaning.clean_keeping_negations(pages, corpus.stop_words())
    return cleaned.select("id", "text", "negations")


STOPWORDS_KEEP_NEGATION_SQL = f"""
SELECT id, {sql.joined("kept")} AS text,
    len([t FOR t IN kept IF t IN ('não', 'nem', 'sem')]) AS negations
FROM (
    SELECT id, [t FOR t IN {sql.tokens("no_noise")}
        IF t IN ('não', 'nem', 'sem') OR list_contains(terms, t)] AS kept
    FROM {sql.CLEANED_VALID_PAGES})
"""


def preprocess_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level: str | None = None,
    table: str = "test_pages",
    column: str = cleaning.RAW,
) -> DataFrame:
    """Clean a table's text column at one or both levels, writing a report for each run."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    pages = corpus.text_table(table)
    stop_words = corpus.stop_words()
    for cleaning_level in [level] if level else cleaning.CLEANING_LEVELS:
        pages = preprocessing.preprocess_corpus(
            pages, stop_words, store, cleaning_level, column
        )
    return pages


PREPROCESS_CORPUS_SQL = f"""
SELECT id, body, body_basica, body_completa FROM {sql.with_cleaning_steps("test_pages")}
"""


def truncate_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the valid pages' basic text to a neural model's input length.

    Returns both a head-and-tail and a head-only truncation.
    """
    pages = cleaning.clean_basic(valid_pages(Corpus(spark, data_dir).train_pages()))
    return cleaning.truncate(pages).select(
        "id", "tokens", "truncated", "head_tail", "head_only"
    )


TRUNCATE_HEAD_TAIL_SQL = f"""
SELECT id, len(words) AS tokens, len(words) > 512 AS truncated,
    {sql.joined("if(len(words) > 512, words[:128] || words[-384:], words)")} AS head_tail,
    {sql.joined("words[:500]")} AS head_only
FROM (SELECT id, {sql.tokens("body_basica")} AS words FROM {sql.CLEANED_VALID_PAGES})
"""


def _transform_train_text(
    spark: SparkSession, data_dir: str, *steps: cleaning.Step
) -> DataFrame:
    return cleaning.apply_steps(Corpus(spark, data_dir).train_pages(), steps).select(
        "id", "text"
    )


def _tokens() -> Column:
    return tokens.whitespace_tokens(F.col("text"))
