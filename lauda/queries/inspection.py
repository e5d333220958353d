"""Exploratory corpus profiling: schema, duplicates and class distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauda.operators import duplicates, labels, quality
from lauda.plans import profiling
from lauda.queries import sql
from lauda.queries.vocabulary import TERM_FREQUENCIES_SQL
from lauda.sources.corpus import Corpus
from lauda.sources.store import TableStore


def head_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` training pages, ordered by id."""
    return quality.first_rows_by_id(Corpus(spark, data_dir).table("train_pages"), count)


HEAD_ROWS_SQL = "SELECT id, body, category FROM train_pages ORDER BY id LIMIT 5"


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, column types and null counts of both splits."""
    return quality.table_profile(Corpus(spark, data_dir).splits())


TABLE_PROFILE_SQL = """
SELECT *, n_rows - n_filled AS n_null FROM (
    SELECT 'train' AS split_name, unnest(['id', 'body', 'category']) AS column_name,
        unnest(['bigint', 'string', 'bigint']) AS data_type, 3 AS n_columns, count(*) AS n_rows,
        unnest([count(id), count(body), count(category)]) AS n_filled
    FROM train_pages
    UNION ALL
    SELECT 'test', unnest(['id', 'body']), unnest(['bigint', 'string']), 2, count(*),
        unnest([count(id), count(body)])
    FROM test_pages)
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values per split and column."""
    return table_profile(spark, data_dir).select("split_name", "column_name", "n_null")


NULL_COUNTS_SQL = f"SELECT split_name, column_name, n_null FROM ({TABLE_PROFILE_SQL})"


def drop_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop training pages with a null body. Empty strings are kept."""
    return quality.drop_null_text(Corpus(spark, data_dir).table("train_pages"))


DROP_NULL_TEXT_SQL = "SELECT id, body, category FROM train_pages WHERE body IS NOT NULL"


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages in each split that duplicate another page's text."""
    return duplicates.duplicate_count(Corpus(spark, data_dir).splits())


DUPLICATE_COUNT_SQL = f"""
SELECT split_name, count(*) AS pages, count(DISTINCT [body]) AS distinct_bodies,
    count(*) - count(DISTINCT [body]) AS duplicates
FROM {sql.BOTH_SPLITS} GROUP BY split_name
"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each group of duplicate training texts, including any label conflicts."""
    return duplicates.duplicate_groups(Corpus(spark, data_dir).table("train_pages"))


DUPLICATE_GROUPS_SQL = """
WITH texts AS (
    SELECT body, min(id) AS first_id, count(*) AS copies FROM train_pages
    WHERE body IS NOT NULL GROUP BY body HAVING copies > 1),
votes AS (
    SELECT body, category, count(*) AS n FROM train_pages
    WHERE category BETWEEN 0 AND 4 GROUP BY ALL)
SELECT first_id, copies, coalesce(sum(n), 0)::BIGINT AS labelled_copies, count(n) AS n_classes,
    first(category ORDER BY n DESC, category) AS top_category
FROM texts LEFT JOIN votes USING (body) GROUP BY first_id, copies
"""


def encoding_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wrapped pages and pages with repairable or unrepairable mojibake, per split."""
    corpus = Corpus(spark, data_dir)
    return quality.count_encoding_states(
        {"train": corpus.train_pages(), "test": corpus.test_pages()}
    )


ENCODING_DAMAGE_REPORT_SQL = rf"""
SELECT split_name, CASE
        WHEN unwrapped = '' THEN 'empty'
        WHEN strlen(unwrapped) = length(unwrapped) THEN 'ascii'
        WHEN repaired <> unwrapped THEN 'repaired'
        WHEN regexp_matches(unwrapped, '[ÂÃ][\x{{80}}-\x{{bf}}]') THEN 'unrepairable'
        ELSE 'sound' END AS encoding_state,
    count(*) AS pages, count(*) FILTER (wrapped) AS wrapped_pages
FROM {sql.with_cleaning_steps(sql.BOTH_SPLITS)} GROUP BY ALL
"""


def check_submission_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the submission template lists each test page exactly once with a valid class."""
    corpus = Corpus(spark, data_dir)
    return quality.validate_submission(
        corpus.table("submission_template"), corpus.table("test_pages")
    )


CHECK_SUBMISSION_IDS_SQL = """
SELECT coalesce(form.id, page.id) AS id, count(form.id) AS listed_rows, CASE
    WHEN count(form.id) = 0 THEN 'missing'
    WHEN count(page.id) = 0 THEN 'unknown'
    WHEN count(form.id) > 1 THEN 'repeated'
    WHEN max(category) BETWEEN 0 AND 4 THEN 'ok'
    ELSE 'bad_category' END AS status
FROM submission_template form FULL JOIN test_pages page ON form.id = page.id GROUP BY 1
"""


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training pages per raw class code, including codes missing from the lookup table."""
    return labels.label_counts(Corpus(spark, data_dir).table("train_pages"))


LABEL_COUNTS_SQL = """
SELECT category, count(*) AS pages FROM train_pages WHERE category IS NOT NULL GROUP BY category
"""


def filter_valid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training pages with a valid class code, joined to their class name."""
    corpus = Corpus(spark, data_dir)
    valid_df = labels.valid_pages(corpus.table("train_pages"))
    named_df = labels.with_class_name(valid_df, corpus.table("class_labels"))
    return named_df.select("id", "body", "category", "class_name")


FILTER_VALID_LABELS_SQL = """
SELECT id, body, category, class_name FROM train_pages JOIN class_labels USING (category)
"""


def filter_by_class(spark: SparkSession, data_dir: str, category: int = 0) -> DataFrame:
    """Return the training pages of the given class."""
    return labels.pages_of_class(Corpus(spark, data_dir).table("train_pages"), category)


FILTER_BY_CLASS_SQL = "SELECT id, body, category FROM train_pages WHERE category = 0"


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up both class names for each training page; unknown codes get a fallback plain name."""
    corpus = Corpus(spark, data_dir)
    class_labels = corpus.table("class_labels")
    class_name_df = labels.with_class_name(corpus.table("train_pages"), class_labels)
    named_df = labels.with_plain_name(class_name_df, class_labels)
    return named_df.select("id", "category", "class_name", "plain_name")


LABEL_LOOKUP_SQL = """
SELECT id, category, class_name, coalesce(plain_name, 'Classe ' || category) AS plain_name
FROM train_pages LEFT JOIN class_labels USING (category)
"""


def complete_class_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training pages for every class in the lookup table, with null for empty classes."""
    corpus = Corpus(spark, data_dir)
    counts = labels.label_counts(labels.valid_pages(corpus.table("train_pages")))
    return labels.fill_missing_classes(counts, corpus.table("class_labels"))


COMPLETE_CLASS_DOMAIN_SQL = f"""
SELECT category, class_name, pages FROM class_labels LEFT JOIN ({LABEL_COUNTS_SQL}) USING (category)
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of valid training pages per class."""
    corpus = Corpus(spark, data_dir)
    return labels.class_distribution(
        corpus.table("train_pages"), corpus.table("class_labels")
    )


CLASS_DISTRIBUTION_SQL = f"""
SELECT *, {sql.rounded("100 * pages / sum(pages) OVER ()", 2)} AS pct
FROM ({COMPLETE_CLASS_DOMAIN_SQL})
"""


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest and smallest classes and their imbalance ratio."""
    corpus = Corpus(spark, data_dir)
    return labels.class_imbalance(
        corpus.table("train_pages"), corpus.table("class_labels")
    )


CLASS_IMBALANCE_SQL = f"""
SELECT coalesce(sum(pages), 0)::BIGINT AS valid_pages,
    first(class_name ORDER BY pages DESC, category) AS largest_class, max(pages) AS largest_pages,
    first(class_name ORDER BY pages, category) AS smallest_class, min(pages) AS smallest_pages,
    {sql.rounded("max(pages) / min(pages)", 2)} AS ratio
FROM ({COMPLETE_CLASS_DOMAIN_SQL}) WHERE pages > 0
"""


def class_examples(spark: SparkSession, data_dir: str, n_chars: int = 400) -> DataFrame:
    """Return the first ``n_chars`` characters of the lowest-id page in each class."""
    corpus = Corpus(spark, data_dir)
    return labels.class_examples(
        corpus.table("train_pages"), corpus.table("class_labels"), n_chars
    )


CLASS_EXAMPLES_SQL = f"""
SELECT category, class_name, id, {sql.trim("left(body, 400)")} AS excerpt
FROM train_pages JOIN class_labels USING (category)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY id) = 1
"""


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize split sizes, vocabulary size, page length and class balance in one row."""
    corpus = Corpus(spark, data_dir)
    train = corpus.train_pages()
    test = corpus.table("test_pages")
    class_labels = corpus.table("class_labels")
    stop_words = corpus.stop_words("general")
    return profiling.summarize_corpus(train, test, class_labels, stop_words)


CORPUS_SUMMARY_SQL = f"""
WITH terms AS ({TERM_FREQUENCIES_SQL}),
words AS (SELECT len({sql.tokens("body")}) AS n FROM {sql.VALID_PAGES})
SELECT valid_pages AS train_rows, (SELECT count(*) FROM test_pages) AS test_rows,
    (SELECT count(*) FROM class_labels) AS n_classes, (SELECT count(*) FROM terms) AS vocabulary,
    (SELECT coalesce(sum(freq), 0)::BIGINT FROM terms) AS total_terms,
    (SELECT {sql.whole("avg(n)")} FROM words) AS mean_words,
    (SELECT {sql.whole("median(n)")} FROM words) AS median_words,
    largest_class, largest_pages,
    {sql.rounded("100 * largest_pages / valid_pages", 1)} AS largest_pct,
    smallest_class, smallest_pages,
    {sql.rounded("100 * smallest_pages / valid_pages", 1)} AS smallest_pct
FROM ({CLASS_IMBALANCE_SQL})
"""


def profile_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = 20,
    n_chars: int = 400,
) -> DataFrame:
    """Write all exploratory analysis reports and return the corpus summary."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    train = corpus.train_pages()
    test = corpus.table("test_pages")
    class_labels = corpus.table("class_labels")
    stop_words = corpus.stop_words("general")
    return profiling.profile_corpus(
        train, test, class_labels, stop_words, store, top_n, n_chars
    )


PROFILE_CORPUS_SQL = CORPUS_SUMMARY_SQL
