"""Vocabulary queries over the valid training pages, before and after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauda.functions import tokens
from lauda.operators import cleaning, sketches, terms
from lauda.operators.gapped_phrases import PhraseMiningConfig, mine_frequent_phrases
from lauda.operators.labels import class_sizes, filter_labelled, valid_pages
from lauda.operators.stop_lists import drop_stop_terms, with_kept_tokens
from lauda.plans import profiling
from lauda.plans.profiling import get_valid_texts
from lauda.plans.training import prepare_full_training_text
from lauda.queries import sql
from lauda.sources.corpus import Corpus

_CLEAN_WORDS = (
    f"(SELECT id, category, unnest(terms) AS term FROM {sql.CLEANED_VALID_PAGES})"
)
_CLEAN_COUNTS = (
    f"(SELECT category, term, count(*) AS freq FROM {_CLEAN_WORDS} GROUP BY ALL)"
)


def _profiling_words_sql(table: str, text_expr: str) -> str:
    return f"""
SELECT id, category, [run FOR run IN {sql.extract_all(f"lower({text_expr})", f"[{sql.WORD}]+")}
    IF regexp_full_match(run, '[a-zàáâãçèéêìíîòóôõùúû]{{3,}}') AND NOT list_contains(general, run)
] AS tokens
FROM (
    SELECT *,
        (SELECT coalesce(list(word), []) FROM stop_words WHERE word_list = 'general') AS general
    FROM {table})
"""


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each page's raw text on whitespace."""
    pages = valid_pages(Corpus(spark, data_dir).train_pages())
    return pages.select(
        "id", "category", tokens.whitespace_tokens(F.col("body")).alias("tokens")
    )


WHITESPACE_TOKENS_SQL = (
    f"SELECT id, category, {sql.tokens('body')} AS tokens FROM {sql.VALID_PAGES}"
)


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's raw words of three or more letters, excluding general stop words."""
    corpus = Corpus(spark, data_dir)
    words = tokens.extract_profiling_words(F.coalesce("body", F.lit("")))
    pages = valid_pages(corpus.train_pages()).select(
        "id", "category", words.alias("tokens")
    )
    return with_kept_tokens(pages, F.col("tokens"), corpus.stop_words("general"))


WORD_TOKENS_SQL = _profiling_words_sql(sql.VALID_PAGES, "coalesce(body, '')")
_RAW_WORDS = f"(SELECT category, unnest(tokens) AS term FROM ({WORD_TOKENS_SQL}))"
_RAW_COUNTS = (
    f"(SELECT category, term, count(*) AS freq FROM {_RAW_WORDS} GROUP BY ALL)"
)


def term_frequencies(
    spark: SparkSession, data_dir: str, merge_copies: bool = True
) -> DataFrame:
    """Count the occurrences of each raw word."""
    corpus = Corpus(spark, data_dir)
    words = tokens.extract_profiling_words(F.col("body"))
    tokenized = with_kept_tokens(
        get_valid_texts(corpus, merge_copies), words, corpus.stop_words("general")
    )
    return terms.count_terms(tokenized, F.col("tokens"))


TERM_FREQUENCIES_SQL = f"SELECT term, count(*) AS freq FROM {_RAW_WORDS} GROUP BY term"


def vocabulary_totals(
    spark: SparkSession, data_dir: str, merge_copies: bool = True
) -> DataFrame:
    """Return the raw vocabulary size and the total token count."""
    return terms.vocabulary_totals(term_frequencies(spark, data_dir, merge_copies))


VOCABULARY_TOTALS_SQL = f"""
SELECT count(DISTINCT term) AS vocabulary, count(*) AS total_terms FROM {_RAW_WORDS}
"""


def top_terms(
    spark: SparkSession, data_dir: str, top_n: int = 20, merge_copies: bool = True
) -> DataFrame:
    """Return the ``top_n`` most frequent raw words."""
    return terms.top_terms(term_frequencies(spark, data_dir, merge_copies), top_n)


TOP_TERMS_SQL = (
    f"SELECT term_rank, term, freq FROM {sql.top(f'({TERM_FREQUENCIES_SQL})', 20)}"
)


def top_terms_by_class(
    spark: SparkSession, data_dir: str, top_n: int = 10, merge_copies: bool = True
) -> DataFrame:
    """Return the ``top_n`` most frequent raw words per class."""
    corpus = Corpus(spark, data_dir)
    pages = corpus.table("train_pages")
    counts = profiling.raw_term_counts(
        get_valid_texts(corpus, merge_copies), corpus.stop_words("general")
    )
    return terms.top_terms_by_class(counts, pages, corpus.table("class_labels"), top_n)


TOP_TERMS_BY_CLASS_SQL = f"""
SELECT category, class_name, class_pages, term_rank, term, freq
FROM {sql.top(_RAW_COUNTS, 10, "category")} JOIN class_labels USING (category)
JOIN (SELECT category, count(*) AS class_pages FROM train_pages GROUP BY ALL) USING (category)
"""


def garbled_terms(
    spark: SparkSession, data_dir: str, top_n: int = 20, merge_copies: bool = True
) -> DataFrame:
    """Return the ``top_n`` raw words with the most occurrences caused by mis-encoded accents."""
    corpus = Corpus(spark, data_dir)
    texts = get_valid_texts(corpus, merge_copies)
    return profiling.garbled_terms(texts, corpus.stop_words("general"), top_n)


GARBLED_TERMS_SQL = f"""
WITH sound AS (
    SELECT term, count(*) AS n
    FROM (SELECT unnest(tokens) AS term
        FROM ({_profiling_words_sql(sql.CLEANED_VALID_PAGES, "nfc_normalize(repaired)")}))
    GROUP BY term),
losses AS (
    SELECT term, raw.freq AS raw_freq, coalesce(n, 0) AS repaired_freq,
        raw_freq - repaired_freq AS freq
    FROM ({TERM_FREQUENCIES_SQL}) raw LEFT JOIN sound USING (term) WHERE raw_freq > repaired_freq)
SELECT term_rank, term, raw_freq, repaired_freq FROM {sql.top("losses", 20)}
"""


def top_clean_words(
    spark: SparkSession, data_dir: str, top_n: int = 20, merge_copies: bool = True
) -> DataFrame:
    """Return the ``top_n`` most frequent words after full cleaning."""
    corpus = Corpus(spark, data_dir)
    counts = terms.count_terms(
        _load_clean_tokens(corpus, merge_copies), F.col("tokens")
    )
    return terms.top_terms(counts, top_n)


TOP_CLEAN_WORDS_SQL = f"""
WITH counts AS (SELECT term, count(*) AS freq FROM {_CLEAN_WORDS} GROUP BY term)
SELECT term_rank, term, freq FROM {sql.top("counts", 20)}
"""


def top_clean_words_by_class(
    spark: SparkSession, data_dir: str, top_n: int = 10, merge_copies: bool = True
) -> DataFrame:
    """Return the ``top_n`` most frequent words per class after full cleaning."""
    corpus = Corpus(spark, data_dir)
    counts = terms.count_terms(
        _load_clean_tokens(corpus, merge_copies), F.col("tokens"), ["category"]
    )
    return terms.top_clean_words_by_class(counts, corpus.table("class_labels"), top_n)


TOP_CLEAN_WORDS_BY_CLASS_SQL = f"""
SELECT category, coalesce(plain_name, 'Classe ' || category) AS class_name, term_rank, term, freq
FROM {sql.top(_CLEAN_COUNTS, 10, "category")} JOIN class_labels USING (category)
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent cleaned words per class without a counter for every OCR error."""
    corpus = Corpus(spark, data_dir)
    pages = cleaning.with_full_tokens(
        valid_pages(corpus.train_pages()), corpus.stop_words()
    )
    return sketches.approx_frequent_words(pages, F.col("tokens"))


def ngrams_by_class(
    spark: SparkSession, data_dir: str, top_n: int = 10, merge_copies: bool = True
) -> DataFrame:
    """Return the ``top_n`` most frequent bigrams and trigrams per class."""
    corpus = Corpus(spark, data_dir)
    return terms.top_ngrams_by_class(
        _load_clean_tokens(corpus, merge_copies), F.col("tokens"), count=top_n
    )


NGRAMS_BY_CLASS_SQL = f"""
WITH sized AS (SELECT category, terms, unnest([2, 3]) AS n FROM {sql.CLEANED_VALID_PAGES}),
phrases AS (
    SELECT category, n, unnest(
        [concat_ws(' ', run[1], run[2], if(n = 3, run[3], NULL))
            FOR run IN list_zip(terms, terms[2:], terms[n:], true)]) AS term
    FROM sized),
counts AS (SELECT category, n, term, count(*) AS freq FROM phrases GROUP BY ALL)
SELECT category, n, term_rank AS ngram_rank, term AS ngram, freq
FROM {sql.top("counts", 10, "category, n")}
"""


def tfidf_terms_by_class(
    spark: SparkSession, data_dir: str, top_n: int = 10, merge_copies: bool = True
) -> DataFrame:
    """Return the ``top_n`` terms with the highest mean TF-IDF per class."""
    corpus = Corpus(spark, data_dir)
    term_stats = terms.term_statistics(
        _load_clean_tokens(corpus, merge_copies), F.col("tokens"), ["category"]
    )
    return terms.top_tfidf_by_class(
        term_stats, class_sizes(corpus.table("train_pages")), top_n
    )


TFIDF_TERMS_BY_CLASS_SQL = f"""
WITH words AS {_CLEAN_WORDS},
counts AS (SELECT category, term, count(*) AS freq FROM words GROUP BY ALL),
spread AS (SELECT term, count(DISTINCT id) AS doc_freq FROM words GROUP BY term),
sizes AS (
    SELECT category, count(*) AS n, sum(count(*)) OVER () AS total FROM {sql.VALID_PAGES} GROUP BY 1),
scored AS (
    SELECT *, freq * ln((total + 1) / (doc_freq + 1)) / n AS mean_tfidf
    FROM counts JOIN spread USING (term) JOIN sizes USING (category))
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY mean_tfidf DESC, term)::INT AS term_rank,
    term, doc_freq, mean_tfidf
FROM scored QUALIFY term_rank <= 10
"""


def legal_citations(
    spark: SparkSession, data_dir: str, merge_copies: bool = True
) -> DataFrame:
    """Count the citations of each law and article, and the pages citing it, per class."""
    corpus = Corpus(spark, data_dir)
    texts = cleaning.apply_steps(
        get_valid_texts(corpus, merge_copies), cleaning.BLANKING_STEPS
    )
    citation_stats = terms.term_statistics(
        texts, tokens.extract_citations(F.col("text")), ["category"]
    )
    filtered_stats = drop_stop_terms(citation_stats, corpus.stop_words())
    return filtered_stats.withColumnsRenamed({"term": "citation", "doc_freq": "pages"})


LEGAL_CITATIONS_SQL = f"""
SELECT category, term AS citation, count(*) AS freq, count(DISTINCT id) AS pages
FROM {_CLEAN_WORDS} WHERE regexp_full_match(term, '(lei|artigo)_[0-9]+') GROUP BY ALL
"""


def class_term_similarity(
    spark: SparkSession, data_dir: str, merge_copies: bool = True
) -> DataFrame:
    """Compute the vocabulary overlap and cosine similarity of each pair of classes.

    Similar classes are more likely to be confused by a classifier.
    """
    corpus = Corpus(spark, data_dir)
    texts = filter_labelled(get_valid_texts(corpus, merge_copies))
    cleaned = cleaning.with_full_tokens(texts, corpus.stop_words())
    return terms.class_similarity(
        terms.count_terms(cleaned, F.col("tokens"), ["category"])
    )


CLASS_TERM_SIMILARITY_SQL = f"""
WITH counts AS (SELECT * FROM {_CLEAN_COUNTS} WHERE category >= 0),
norms AS (SELECT category, sqrt(sum(freq * freq)) AS norm FROM counts GROUP BY category),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, a.norm * b.norm AS norms
    FROM norms a JOIN norms b ON a.category < b.category),
dots AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS n,
        sum(a.freq * b.freq) AS dot
    FROM counts a JOIN counts b USING (term) GROUP BY ALL)
SELECT category_a, category_b, coalesce(n, 0) AS shared_terms, coalesce(dot, 0) / norms AS cosine
FROM pairs LEFT JOIN dots USING (category_a, category_b)
"""


def gapped_phrases_by_class(
    spark: SparkSession,
    data_dir: str,
    max_length: int = PhraseMiningConfig.max_length,
    max_gap: int = PhraseMiningConfig.max_gap,
    min_pages: int = PhraseMiningConfig.min_pages,
    min_share: float = PhraseMiningConfig.min_share,
) -> DataFrame:
    """Mine all frequent gapped phrases per class and count their support in the other classes."""
    corpus = Corpus(spark, data_dir)
    config = PhraseMiningConfig(max_length, max_gap, min_pages, min_share)
    pages = prepare_full_training_text(corpus.table("train_pages"), corpus.stop_words())
    return mine_frequent_phrases(
        pages, tokens.clean_tokens(F.col(cleaning.FULL)), config
    )


GAPPED_PHRASES_BY_CLASS_SQL = f"""
WITH RECURSIVE pages AS MATERIALIZED (
    SELECT id, category, terms, count(*) OVER (PARTITION BY category) AS class_pages
    FROM {sql.with_cleaning_steps(sql.TRAINING_SET)}),
words AS MATERIALIZED (
    SELECT id, unnest(terms) AS word, generate_subscripts(terms, 1) AS place FROM pages),
held(id, phrase, n, place) AS (
    SELECT id, word, 1, place FROM words
    UNION
    SELECT words.id, phrase || ' ' || word, n + 1, words.place
    FROM (
        SELECT id, phrase, n, place + unnest([1, 2, 3]) AS wanted FROM held
        WHERE n < 5 QUALIFY count(DISTINCT id) OVER (PARTITION BY phrase) >= 5) shorter
    JOIN words ON words.id = shorter.id AND words.place = wanted)
SELECT category, phrase, n, count(DISTINCT id) AS pages, pages / class_pages AS page_share,
    (sum(pages) OVER (PARTITION BY phrase) - pages)::BIGINT AS other_pages
FROM held JOIN pages page USING (id) WHERE n > 1 GROUP BY category, phrase, n, class_pages
QUALIFY pages >= 5 AND 50 * pages >= class_pages
"""


def _load_clean_tokens(corpus: Corpus, merge_copies: bool) -> DataFrame:
    return cleaning.with_full_tokens(
        get_valid_texts(corpus, merge_copies), corpus.stop_words()
    )
