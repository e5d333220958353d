"""Jobs that build and compare the raw, basic and full cleaning stages of valid training pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lauda.operators import cleaning, drift, sketches, stages
from lauda.operators.duplicates import deduplicate_within_partitions
from lauda.operators.labels import pages_of_class, valid_pages
from lauda.operators.splits import union_with_source
from lauda.plans import preprocessing
from lauda.plans.profiling import get_valid_texts
from lauda.queries import sql
from lauda.session import run_concurrently
from lauda.sources.corpus import Corpus
from lauda.sources.store import TableStore

_STAGES = f"""(
    SELECT *, {sql.tokens("text")} AS words FROM (
        SELECT id, category, unnest(['Original', 'Limpeza Basica', 'Limpeza Completa']) AS stage,
            unnest([body, body_basica, body_completa]) AS text
        FROM {sql.CLEANED_VALID_PAGES})
)"""


def project_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage table as a single-pass projection, with no writes or shuffles."""
    corpus = Corpus(spark, data_dir)
    pages = valid_pages(corpus.train_pages())
    return stages.project_stages(cleaning.clean_both_levels(pages, corpus.stop_words()))


PROJECT_STAGES_SQL = f"""
SELECT id, category, body, body_basica, body_completa FROM {sql.CLEANED_VALID_PAGES}
"""


def consolidate_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store both cleaning levels, align them with the raw pages, and write the stage table."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    return preprocessing.consolidate_stages(
        corpus.train_pages(), corpus.stop_words(), store
    )


CONSOLIDATE_STAGES_SQL = PROJECT_STAGES_SQL


def cleaning_preview(
    spark: SparkSession, data_dir: str, category: int = 0
) -> DataFrame:
    """Preview the output of each cleaning level for the pages of one class."""
    corpus = Corpus(spark, data_dir)
    pages = pages_of_class(corpus.train_pages(), category)
    return stages.preview_stages(cleaning.clean_both_levels(pages, corpus.stop_words()))


CLEANING_PREVIEW_SQL = f"""
SELECT id, stage, len(words) AS tokens, left(text, 300) AS excerpt FROM {_STAGES} WHERE category = 0
"""


def stage_vocabulary(
    spark: SparkSession, data_dir: str, deduplicate: bool = True
) -> DataFrame:
    """Count the distinct tokens in each stage."""
    stages_df = _build_stage_table(Corpus(spark, data_dir), deduplicate)
    return stages.stage_vocabulary(
        stages.stage_term_counts(stages_df), stages.stage_columns(stages_df)
    )


STAGE_VOCABULARY_SQL = f"""
SELECT stage, list_unique(flatten(list(words)))::BIGINT AS vocabulary FROM {_STAGES} GROUP BY stage
"""


def approx_stage_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per stage and class without shuffling texts or terms."""
    return sketches.approx_stage_vocabulary(
        _build_stage_table(Corpus(spark, data_dir), False)
    )


def stage_token_histogram(
    spark: SparkSession,
    data_dir: str,
    bins: int = 40,
    clip_percent: float = 99,
    deduplicate: bool = True,
) -> DataFrame:
    """Compute each stage's histogram of tokens per page, clipped at percentile ``clip_percent``."""
    stages_df = _build_stage_table(Corpus(spark, data_dir), deduplicate)
    return stages.stage_token_histogram(
        stages.stage_length_counts(stages_df), bins, clip_percent
    )


STAGE_TOKEN_HISTOGRAM_SQL = f"""
WITH counts AS (SELECT stage, len(words) AS x FROM {_STAGES} WHERE text IS NOT NULL),
ranges AS (
    SELECT stage, min(x) AS least, floor(round(quantile_cont(x, 0.99), 6))::BIGINT AS cap,
        {sql.whole("avg(x)")} AS mean_tokens, {sql.whole("median(x)")} AS median_tokens
    FROM counts GROUP BY stage),
bins AS (
    SELECT *, least - (least = cap)::INT / 2 AS lo, cap + (least = cap)::INT / 2 AS hi,
        unnest(range(40))::INT AS bin_no
    FROM ranges)
SELECT stage, bin_no, lo + bin_no * (hi - lo) / 40 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 40 AS bin_high,
    count(*) FILTER (least(floor((least(x, cap) - lo) * 40 / (hi - lo)), 39) = bin_no) AS pages,
    cap, mean_tokens, median_tokens
FROM bins JOIN counts USING (stage) GROUP BY ALL
"""


def stage_comparison(
    spark: SparkSession, data_dir: str, deduplicate: bool = False
) -> DataFrame:
    """Report each stage's tokens per page, vocabulary size and reduction from the raw text."""
    stages_df = _build_weighted_stages(Corpus(spark, data_dir), deduplicate)
    term_counts, length_counts = stages.stage_counts(stages_df)
    return stages.stage_comparison(
        length_counts, term_counts, stages.stage_columns(stages_df)
    )


STAGE_COMPARISON_SQL = f"""
WITH figures AS (
    SELECT stage, count(text) AS pages, avg(len(words)) AS mean, median(len(words)) AS middle,
        list_unique(flatten(list(words)))::BIGINT AS vocabulary
    FROM {_STAGES} GROUP BY stage),
raw AS (SELECT nullif(mean, 0) AS mean, nullif(vocabulary, 0) AS n FROM figures
    WHERE stage = 'Original')
SELECT stage, pages, {sql.rounded("mean", 1)} AS mean_tokens,
    {sql.rounded("middle", 1)} AS median_tokens, vocabulary,
    {sql.rounded("100 * (1 - mean / (SELECT mean FROM raw))", 1)} AS token_reduction_pct,
    {sql.rounded("100 * (1 - vocabulary / (SELECT n FROM raw))", 1)} AS vocabulary_reduction_pct
FROM figures
"""


def compare_cleaning_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = 20,
    clip_percent: float = 99,
    deduplicate: bool = False,
) -> DataFrame:
    """Write all reports on what cleaning removes and return the stage comparison."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    stages_df = _build_weighted_stages(corpus, deduplicate, "category")
    class_labels = corpus.table("class_labels")
    return preprocessing.compare_stages(
        stages_df, class_labels, store, top_n, clip_percent
    )


COMPARE_CLEANING_STAGES_SQL = STAGE_COMPARISON_SQL


def token_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pages, mean tokens before and after, and vocabulary per split and cleaning level."""
    corpus = Corpus(spark, data_dir)
    splits = preprocessing.clean_splits(
        corpus.train_pages(), corpus.test_pages(), corpus.stop_words()
    )
    tasks = (partial(stages.cleaning_summary, split_df) for split_df in splits.values())
    return union_with_source(dict(zip(splits, run_concurrently(spark, tasks))))


TOKEN_REDUCTION_SQL = f"""
SELECT split_name, clean_level, count(*) AS pages, {sql.whole("avg(raw)")} AS mean_before,
    {sql.whole("avg(len(words))")} AS mean_after,
    {sql.rounded("100 * (1 - avg(len(words)) / nullif(avg(raw), 0))", 1)} AS reduction_pct,
    list_unique(flatten(list(words)))::BIGINT AS vocabulary
FROM (
    SELECT split_name, len({sql.tokens("body")}) AS raw,
        unnest(['basica', 'completa']) AS clean_level,
        unnest([{sql.tokens("body_basica")}, terms]) AS words
    FROM {sql.with_cleaning_steps(sql.VALID_SPLITS)})
GROUP BY split_name, clean_level
"""


def preprocess_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cleaning of the training corpus, with one row per cleaning level."""
    return stages.cleaning_summary(
        _build_weighted_stages(Corpus(spark, data_dir), False)
    )


PREPROCESS_SUMMARY_SQL = f"""
SELECT * EXCLUDE (split_name) FROM ({TOKEN_REDUCTION_SQL}) WHERE split_name = 'train'
"""


def compare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift per stage between mis-encoded training and correctly encoded test pages."""
    corpus = Corpus(spark, data_dir)
    train, test = corpus.splits().values()
    return drift.compare_splits(valid_pages(train), test, corpus.stop_words())


COMPARE_SPLITS_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT split_name = 'train' AS in_train,
        unnest(['Original', 'Limpeza Basica', 'Limpeza Completa']) AS stage,
        unnest([{sql.tokens("body")}, {sql.tokens("body_basica")}, terms]) AS words
    FROM {sql.with_cleaning_steps(sql.VALID_SPLITS)}),
counts AS (
    SELECT stage, count(*) FILTER (in_train) AS a, count(*) FILTER (NOT in_train) AS b,
        a / nullif(sum(a) OVER (PARTITION BY stage), 0)
            - b / nullif(sum(b) OVER (PARTITION BY stage), 0) AS gap
    FROM (SELECT in_train, stage, unnest(words) AS word FROM texts) GROUP BY stage, word),
known AS (
    SELECT stage, count(*) AS pages FROM (FROM texts WHERE NOT in_train AND words <> [])
    SEMI JOIN (FROM texts WHERE in_train) USING (stage, words) GROUP BY stage)
SELECT stage, count(*) FILTER (a > 0) AS train_vocabulary,
    count(*) FILTER (b > 0) AS test_vocabulary,
    count(*) FILTER (a > 0 AND b > 0) AS shared_vocabulary,
    coalesce(sum(b), 0)::BIGINT AS test_tokens,
    coalesce(sum(b) FILTER (a = 0), 0)::BIGINT AS unseen_tokens,
    sum(abs(gap)) / 2 AS distance, coalesce(max(pages), 0) AS known_pages
FROM (SELECT unnest(['Original', 'Limpeza Basica', 'Limpeza Completa']) AS stage)
LEFT JOIN counts USING (stage) LEFT JOIN known USING (stage) GROUP BY stage
"""


def _build_stage_table(corpus: Corpus, deduplicate: bool) -> DataFrame:
    return cleaning.clean_both_levels(
        get_valid_texts(corpus, deduplicate), corpus.stop_words()
    )


def _build_weighted_stages(
    corpus: Corpus, deduplicate: bool, *group_cols: str
) -> DataFrame:
    """Build the stage table with ``copies`` counts, always deduplicating within each partition."""
    if deduplicate:
        return _build_stage_table(corpus, deduplicate)
    texts = deduplicate_within_partitions(
        get_valid_texts(corpus, deduplicate), group_cols
    )
    return cleaning.clean_both_levels(texts, corpus.stop_words())
