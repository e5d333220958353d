"""Feature extraction jobs: linguistic features, sparse vectors and dense embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauda.functions import tokens
from lauda.operators import cleaning, lengths, lexicon, tfidf
from lauda.operators.cleaning import BASIC, FULL
from lauda.operators.labels import valid_pages
from lauda.operators.splits import union_with_source
from lauda.operators.terms import count_terms
from lauda.plans import features, training
from lauda.plans.profiling import get_valid_texts
from lauda.queries import sql
from lauda.sources.corpus import Corpus
from lauda.sources.store import TableStore


def surface_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and all-caps words in each valid training page and each test page."""
    corpus = Corpus(spark, data_dir)
    train = valid_pages(corpus.train_pages()).drop("category")
    pages = union_with_source({"train": train, "test": corpus.test_pages()})
    return lengths.with_surface_features(pages).drop("body")


SURFACE_FEATURES_SQL = rf"""
SELECT *, caps_words / greatest(num_words, 1) AS caps_share FROM (
    SELECT split_name, id, len({sql.tokens("repaired")}) AS num_words,
        len([word FOR word IN {sql.tokens("repaired")}
            IF regexp_matches(word, '\p{{Lu}}.*\p{{Lu}}') AND NOT regexp_matches(word, '\p{{Ll}}')
        ]) AS caps_words
    FROM {sql.with_cleaning_steps(sql.VALID_SPLITS)})
"""


def lemmatize_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize the fully cleaned text of the valid pages."""
    corpus = Corpus(spark, data_dir)
    pages = cleaning.with_full_tokens(
        valid_pages(corpus.train_pages()), corpus.stop_words()
    )
    return lexicon.lemmatize(pages, F.col("tokens"), corpus.table("word_forms"))


LEMMATIZE_PAGES_SQL = f"""
WITH words AS (
    SELECT id, unnest(terms) AS form, generate_subscripts(terms, 1) AS place
    FROM {sql.CLEANED_VALID_PAGES})
SELECT id, coalesce(string_agg(coalesce(lemma, form), ' ' ORDER BY place), '') AS text,
    count(form) AS tokens, count(*) FILTER (lemma <> form) AS changed
FROM {sql.VALID_PAGES} LEFT JOIN words USING (id) LEFT JOIN {sql.PREFERRED_WORD_FORMS} USING (form) GROUP BY id
"""


def lemma_vocabulary_reduction(
    spark: SparkSession, data_dir: str, merge_copies: bool = True
) -> DataFrame:
    """Measure how much lemmatization reduces the cleaned vocabulary of each class."""
    corpus = Corpus(spark, data_dir)
    texts = cleaning.with_full_tokens(
        get_valid_texts(corpus, merge_copies), corpus.stop_words()
    )
    counts = count_terms(texts, F.col("tokens"), ["category"])
    return lexicon.vocabulary_reduction(counts, corpus.table("word_forms"))


LEMMA_VOCABULARY_REDUCTION_SQL = f"""
SELECT category, count(DISTINCT form) AS forms, count(DISTINCT coalesce(lemma, form)) AS lemmas,
    {sql.rounded("100 * (1 - lemmas / forms)", 1)} AS reduction_pct
FROM (SELECT category, unnest(terms) AS form FROM {sql.CLEANED_VALID_PAGES})
LEFT JOIN {sql.PREFERRED_WORD_FORMS} USING (form) GROUP BY category
"""


def part_of_speech_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the part-of-speech distribution of each valid page."""
    corpus = Corpus(spark, data_dir)
    pages = cleaning.clean_basic(valid_pages(corpus.train_pages()))
    words = tokens.extract_words(F.col(BASIC))
    return lexicon.part_of_speech_distribution(pages, words, corpus.table("word_forms"))


PART_OF_SPEECH_FEATURES_SQL = f"""
WITH runs AS (
    SELECT id, unnest({sql.extract_all("body_basica", f"[{sql.WORD}]+")}) AS form
    FROM {sql.CLEANED_VALID_PAGES}),
tags AS (
    SELECT id, coalesce(pos_tag, 'X') AS pos_tag FROM runs LEFT JOIN {sql.PREFERRED_WORD_FORMS} USING (form))
SELECT id, pos_tag, count(*) AS words, count(*) / sum(count(*)) OVER (PARTITION BY id) AS word_share
FROM tags GROUP BY id, pos_tag
"""


def named_entity_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_marks: bool = False,
) -> DataFrame:
    """Count person, organisation and location mentions per page in both splits.

    With ``use_marks``, entities are detected by a tagger trained on ``marked_pages``.
    """
    corpus = Corpus(spark, data_dir)
    splits = {"train": corpus.train_pages(), "test": corpus.test_pages()}
    annotated_pages = corpus.text_table("marked_pages") if use_marks else None
    return features.count_entities(
        splits, TableStore(spark, output_dir), annotated_pages
    )


def named_entity_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the gazetteer and the tagger against the entities annotated on held-out pages."""
    corpus = Corpus(spark, data_dir)
    return features.score_entities(
        corpus.train_pages(), corpus.text_table("marked_pages")
    )


def tfidf_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_df: int = tfidf.MIN_DF,
    max_df_pct: int = tfidf.MAX_DF_PCT,
) -> DataFrame:
    """Fit and save the vocabulary and IDF weights of the training pages."""
    corpus = Corpus(spark, data_dir)
    pages = training.prepare_full_training_text(
        corpus.table("train_pages"), corpus.stop_words()
    )
    vocabulary = tfidf.fit_vocabulary(
        pages, tokens.clean_tokens(F.col(FULL)), min_df, max_df_pct
    )
    return TableStore(spark, output_dir).write("vocabulary", vocabulary)


TFIDF_VOCABULARY_SQL = f"""
WITH sized AS (SELECT id, terms, count(*) OVER () AS n FROM {sql.with_cleaning_steps(sql.TRAINING_SET)})
SELECT term, count(DISTINCT id) AS doc_freq, count(*) AS freq, ln((n + 1) / (doc_freq + 1)) AS idf
FROM (SELECT id, n, unnest(terms) AS term FROM sized)
GROUP BY term, n HAVING doc_freq >= 5 AND doc_freq <= 0.9 * n
"""


def bow_tfidf_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sparse count and TF-IDF vectors for both splits, and return their entries."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    train = corpus.table("train_pages")
    test = corpus.test_pages()
    return features.vectorize_splits(train, test, corpus.stop_words(), store)


BOW_TFIDF_VECTORS_SQL = f"""
WITH words AS (
    SELECT 'train' AS split_name, id, unnest(terms) AS term FROM {sql.with_cleaning_steps(sql.TRAINING_SET)}
    UNION ALL SELECT 'test', id, unnest(terms) FROM {sql.with_cleaning_steps("test_pages")}),
counts AS (SELECT split_name, id, term, count(*) AS term_count FROM words GROUP BY ALL)
SELECT split_name, id, term, term_count,
    term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY split_name, id))
        AS weight
FROM counts JOIN ({TFIDF_VOCABULARY_SQL}) USING (term)
"""


def pretrained_page_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each training page as its mean pretrained word vector and report token coverage."""
    corpus = Corpus(spark, data_dir)
    pages = corpus.table("train_pages")
    word_vectors = corpus.table("word_vectors")
    return training.pretrained_page_vectors(pages, word_vectors)


PRETRAINED_PAGE_VECTORS_SQL = f"""
WITH split AS (
    SELECT id, category, {sql.tokens("body_basica")} AS words FROM {sql.with_cleaning_steps(sql.TRAINING_SET)}),
numbers AS (
    SELECT id, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS place
    FROM (SELECT id, unnest(words) AS word FROM split) JOIN word_vectors USING (word)),
means AS (
    SELECT id, max(n) AS known, list(mean ORDER BY place) AS embedding
    FROM (SELECT id, place, count(*) AS n, avg(x) AS mean FROM numbers GROUP BY ALL) GROUP BY id)
SELECT id, category, len(words) AS tokens, coalesce(known, 0) AS known_tokens, embedding
FROM split LEFT JOIN means USING (id)
"""


def word2vec_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train Word2Vec on the training pages, and write the word vectors and page embeddings."""
    train = Corpus(spark, data_dir).table("train_pages")
    return features.train_word_vectors(train, TableStore(spark, output_dir))


def subword_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a subword model, then embed all test tokens, including out-of-vocabulary ones."""
    train, test = Corpus(spark, data_dir).splits().values()
    return features.train_subword_vectors(train, test, TableStore(spark, output_dir))


def page_theme_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the training pages into eight topic clusters and write the counts per class."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    return features.cluster_themes(
        corpus.table("train_pages"), corpus.table("word_vectors"), store
    )
