"""Streaming jobs over the page feed. A job resumes when rerun with the same output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauda.models.naive_bayes import NaiveBayes
from lauda.operators.terms import top_terms
from lauda.plans.training import prepare_full_training_text
from lauda.queries import sql
from lauda.queries.features import TFIDF_VOCABULARY_SQL
from lauda.sources.corpus import Corpus
from lauda.sources.store import TableStore
from lauda.streaming import jobs
from lauda.streaming.feed import BATCH_BYTES, replay_feed

_DELIVERIES = "(SELECT DISTINCT * FROM page_feed)"


def stream_clean_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Clean incoming pages at both levels and append each delivery exactly once."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    return jobs.clean_pages(
        replay_feed(corpus, store, batch_bytes), corpus.stop_words(), store
    )


STREAM_CLEAN_PAGES_SQL = f"""
SELECT delivery_id, id, category, body_basica, body_completa FROM {sql.with_cleaning_steps(_DELIVERIES)}
"""


def stream_distinct_texts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain a table of distinct labelled texts and their delivery counts."""
    store = TableStore(spark, output_dir)
    return jobs.distinct_texts(
        replay_feed(Corpus(spark, data_dir), store, batch_bytes), store
    )


STREAM_DISTINCT_TEXTS_SQL = f"""
SELECT delivery_id, id, category, count(*) OVER (PARTITION BY body) AS deliveries
FROM {_DELIVERIES} WHERE category BETWEEN 0 AND 4 AND body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY body ORDER BY id, delivery_id) = 1
"""


def stream_daily_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track volume, class distribution, null and short texts and late data per extraction date."""
    store = TableStore(spark, output_dir)
    return jobs.daily_profile(
        replay_feed(Corpus(spark, data_dir), store, batch_bytes), store
    )


STREAM_DAILY_PROFILE_SQL = f"""
SELECT coalesce(extracted_at, received_at)::DATE AS page_day,
    if(category BETWEEN 0 AND 4, category, -1) AS category, count(*) AS deliveries,
    count(*) FILTER (received_at - extracted_at > INTERVAL 24 HOURS) AS late_deliveries,
    count(*) - count(body) AS null_bodies, count(*) FILTER (words < 10) AS short_bodies,
    avg(words) AS mean_words
FROM (SELECT *, len({sql.tokens("body")}) AS words FROM {_DELIVERIES}) GROUP BY 1, 2
"""


def stream_top_words_by_class(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain running word counts and return the ten most frequent words per class."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    counts = jobs.word_counts(
        replay_feed(corpus, store, batch_bytes), corpus.stop_words(), store
    )
    return top_terms(counts, 10, ["category"])


STREAM_TOP_WORDS_BY_CLASS_SQL = f"""
WITH words AS (SELECT category, unnest(terms) AS term FROM {sql.with_cleaning_steps(_DELIVERIES)}),
counts AS (
    SELECT category, term, count(*) AS freq FROM words WHERE category BETWEEN -1 AND 4 GROUP BY ALL)
SELECT category, term_rank, term, freq FROM {sql.top("counts", 10, "category")}
"""


def stream_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Classify incoming pages into the five classes with a naive Bayes model fitted once."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    stop_words = corpus.stop_words()
    if store.find("model") is None:
        pages = prepare_full_training_text(corpus.table("train_pages"), stop_words)
        NaiveBayes.fit(pages).save(store, "model")
    model = NaiveBayes.load(store, "model")
    return jobs.triage(
        replay_feed(corpus, store, batch_bytes), model, stop_words, store
    )


STREAM_TRIAGE_SQL = f"""
WITH training AS (SELECT category AS class, terms FROM {sql.with_cleaning_steps(sql.TRAINING_SET)}),
arrived AS (SELECT delivery_id, id, terms FROM {sql.with_cleaning_steps(_DELIVERIES)}),
priors AS (SELECT class, ln(count(*) / sum(count(*)) OVER ()) AS prior FROM training GROUP BY 1),
seen AS (
    SELECT class, term, count(*) AS n FROM (SELECT class, unnest(terms) AS term FROM training)
    GROUP BY ALL),
smoothed AS (
    SELECT *, coalesce(n, 0) * idf + 1 AS mass
    FROM (SELECT term, idf, unnest(range(5)) AS class FROM ({TFIDF_VOCABULARY_SQL}))
    LEFT JOIN seen USING (term, class)),
weights AS (SELECT *, idf * ln(mass / sum(mass) OVER (PARTITION BY class)) AS weight FROM smoothed),
likelihoods AS (
    SELECT delivery_id, class, sum(weight) AS likelihood, count(*) AS known
    FROM (SELECT delivery_id, unnest(terms) AS term FROM arrived) JOIN weights USING (term)
    GROUP BY ALL)
SELECT delivery_id, id, class AS predicted, prior + coalesce(likelihood, 0) AS log_score,
    coalesce(known, 0) AS known_tokens
FROM (SELECT delivery_id, id, unnest(range(5)) AS class FROM arrived)
JOIN priors USING (class) LEFT JOIN likelihoods USING (delivery_id, class)
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY log_score DESC, class) = 1
"""


def stream_upsert_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert new, rescanned and relabelled pages into the stage table, cleaning only those rows."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    deliveries = replay_feed(corpus, store, batch_bytes)
    return jobs.upsert_stages(
        deliveries, corpus.train_pages(), corpus.stop_words(), store
    )


STREAM_UPSERT_STAGES_SQL = f"""
WITH latest AS (
    SELECT * FROM (SELECT * FROM page_feed UNION ALL BY NAME SELECT * FROM train_pages)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, delivery_id DESC NULLS LAST))
SELECT id, delivery_id, category, body_basica, body_completa FROM {sql.with_cleaning_steps("latest")}
WHERE category BETWEEN -1 AND 4
"""
