"""Queries that build the training set: page selection, fold assignment and class balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauda.operators import balancing, duplicates, families, labels, lengths
from lauda.operators.neighbours import POINTS_PER_BLOCK
from lauda.operators.training_set import select_training_pages, with_stratified_folds
from lauda.plans import experiments, training
from lauda.queries import sql
from lauda.queries.features import PRETRAINED_PAGE_VECTORS_SQL
from lauda.session import materialize
from lauda.sources.corpus import Corpus
from lauda.sources.store import TableStore


def drop_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages labelled with one of the five document types."""
    return labels.filter_labelled(Corpus(spark, data_dir).table("train_pages"))


DROP_UNLABELED_SQL = (
    "SELECT id, body, category FROM train_pages WHERE category BETWEEN 0 AND 4"
)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pages by text, keeping the row with the lowest id and counting the copies."""
    return duplicates.deduplicate_keep_first(
        Corpus(spark, data_dir).table("train_pages")
    )


DEDUP_EXACT_SQL = """
SELECT id, body, category, count(*) OVER (PARTITION BY body) AS copies FROM train_pages
QUALIFY row_number() OVER (PARTITION BY body ORDER BY id) = 1
"""


def filter_short_texts(
    spark: SparkSession, data_dir: str, min_words: int = lengths.MIN_WORDS
) -> DataFrame:
    """Return the valid pages that have enough words to classify."""
    pages = labels.valid_pages(Corpus(spark, data_dir).train_pages())
    with_lengths = lengths.with_length_metrics(
        lengths.drop_short_pages(pages, min_words)
    )
    return with_lengths.select("id", "body", "category", "num_words")


FILTER_SHORT_TEXTS_SQL = f"""
SELECT id, body, category, len({sql.tokens("body")}) AS num_words FROM {sql.VALID_PAGES}
WHERE num_words >= 10
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights, which penalise errors on rare classes more heavily."""
    return labels.class_weights(Corpus(spark, data_dir).table("train_pages"))


CLASS_WEIGHTS_SQL = f"""
SELECT category, count(*) AS pages, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ({DROP_UNLABELED_SQL}) GROUP BY category
"""


def prepare_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training set: labelled, deduplicated, length-filtered, cleaned and weighted."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    return training.prepare_training_set(
        corpus.table("train_pages"), corpus.stop_words(), store
    )


PREPARE_TRAINING_SET_SQL = f"""
SELECT id, category, body_completa,
    count(*) OVER () / count(DISTINCT category) OVER () / count(*) OVER (PARTITION BY category)
        AS weight
FROM {sql.with_cleaning_steps(sql.TRAINING_SET)}
"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training pages to five folds, stratified by class."""
    return with_stratified_folds(_load_training_ids(Corpus(spark, data_dir)))


STRATIFIED_FOLDS_SQL = f"SELECT id, category, fold FROM {sql.TRAINING_FOLDS}"


def undersample_classes(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly undersample every class to the size of the smallest."""
    undersampled = balancing.undersample(
        _load_training_ids(Corpus(spark, data_dir)), seed
    )
    return undersampled.select("category", "draw_no", "id")


def oversample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample every class to the size of the largest by repeating its training pages."""
    oversampled = balancing.oversample(_load_training_ids(Corpus(spark, data_dir)))
    return oversampled.select("id", "copy_no", "category")


OVERSAMPLE_CLASSES_SQL = f"""
WITH ranked AS (
    SELECT id, category, row_number() OVER (PARTITION BY category ORDER BY id) AS place,
        count(*) OVER (PARTITION BY category) AS n
    FROM {sql.TRAINING_SET}),
sized AS (SELECT *, max(n) OVER () AS largest FROM ranked)
SELECT id, unnest(generate_series(1, largest // n + (place <= largest % n)::INT)) AS copy_no,
    category
FROM sized
"""


def synthetic_oversample(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    block_points: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Generate SMOTE samples for minority classes by interpolating between same-class neighbours.

    Neighbours are searched in blocks of ``block_points``. Larger blocks cost more but improve
    recall.
    """
    return balancing.generate_smote_samples(
        _load_training_points(Corpus(spark, data_dir)),
        seed=seed,
        block_points=block_points,
    )


def targeted_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the classes to equal size, keeping the pages closest to each class centroid."""
    return balancing.undersample_by_centroid(
        _load_training_points(Corpus(spark, data_dir))
    )


TARGETED_UNDERSAMPLE_SQL = f"""
WITH numbers AS (
    SELECT id, category, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS place
    FROM ({PRETRAINED_PAGE_VECTORS_SQL})),
gaps AS (SELECT *, x - avg(x) OVER (PARTITION BY category, place) AS gap FROM numbers),
points AS (
    SELECT id, category, sqrt(sum(gap * gap ORDER BY place)) AS distance,
        count(*) OVER (PARTITION BY category) AS n
    FROM gaps GROUP BY id, category)
SELECT id, category, distance FROM points
QUALIFY row_number() OVER (PARTITION BY category ORDER BY distance, id) <= min(n) OVER ()
"""


def template_families(
    spark: SparkSession, data_dir: str, min_share: float = families.MIN_JACCARD
) -> DataFrame:
    """Cluster training and feed pages into near-duplicate families and assign each to a fold."""
    corpus = Corpus(spark, data_dir)
    feed_pages = (
        corpus.table("page_feed").drop("id").withColumnRenamed("delivery_id", "id")
    )
    sources = {"train": corpus.table("train_pages"), "feed": feed_pages}
    return families.find_template_families(sources, corpus.stop_words(), min_share)


_TRAIN_AND_FEED_PAGES = """(
    SELECT 'train' AS source_name, id AS row_id, category, body FROM train_pages
    UNION SELECT 'feed', delivery_id, category, body FROM page_feed
)"""


def _families_sql(sources: str) -> str:
    return f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT source_name, row_id, category, terms,
        row_number() OVER (ORDER BY source_name DESC, row_id) AS page
    FROM {sql.with_cleaning_steps(sources)} WHERE category BETWEEN 0 AND 4),
pages AS MATERIALIZED (
    SELECT *, if(terms = [], page, min(page) OVER (PARTITION BY terms)) AS text FROM numbered),
phrases AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY text) AS size FROM (
        SELECT DISTINCT text,
            unnest([terms[i : i + 2] FOR i IN range(1, greatest(len(terms) - 1, 2))]) AS phrase
        FROM pages WHERE page = text AND terms <> [])),
links AS MATERIALIZED (
    SELECT a.text, b.text AS partner FROM phrases a JOIN phrases b USING (phrase)
    GROUP BY a.text, b.text, a.size, b.size
    HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))),
reached(text, origin) AS (
    SELECT text, text FROM pages UNION SELECT partner, origin FROM reached JOIN links USING (text)),
members AS (
    SELECT source_name, row_id, category, head
    FROM pages JOIN (SELECT text, min(origin) AS head FROM reached GROUP BY text) USING (text)),
heads AS (
    SELECT head, source_name AS head_source, row_id AS head_id, family_size,
        ((row_number() OVER (PARTITION BY category ORDER BY family_size DESC, head) - 1) % 5)::INT
            AS fold
    FROM (SELECT head, count(*) AS family_size FROM members GROUP BY head)
    JOIN pages ON page = head)
SELECT * EXCLUDE (head) FROM members JOIN heads USING (head)
"""


TEMPLATE_FAMILIES_SQL = _families_sql(_TRAIN_AND_FEED_PAGES)


def family_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_share: float = families.MIN_JACCARD,
) -> DataFrame:
    """Compare F1 on stratified and family-grouped folds to measure near-duplicate leakage."""
    corpus = Corpus(spark, data_dir)
    pages = training.prepare_training_text_with_folds(
        corpus.table("train_pages"), corpus.stop_words()
    )
    return experiments.compare_fold_strategies(
        pages, TableStore(spark, output_dir), min_share
    )


def _evaluate_fold_strategy_sql(strategy: str, pages: str) -> str:
    return f"""({sql.naive_bayes(sql.ALL_FOLD_TRIALS, pages=sql.with_cleaning_steps(pages))},
leaks AS (
    SELECT trial, count(*) FILTER (is_torn) AS leaked_pages,
        count(*) FILTER (is_torn AND category = predicted) AS leaked_correct
    FROM (
        SELECT *, count(DISTINCT trial) OVER (PARTITION BY head_id) > 1 AS is_torn
        FROM predictions JOIN families USING (id))
    GROUP BY trial)
SELECT '{strategy}' AS folding, held AS fold, fit_pages, vocabulary, pages, correct, macro_f1,
    weighted_f1, leaked_pages, leaked_correct
FROM sizes JOIN trial_scores USING (trial) JOIN leaks USING (trial))"""


_TRAINING_SOURCE = (
    f"(SELECT 'train' AS source_name, id AS row_id, * FROM {sql.TRAINING_SET})"
)

FAMILY_CROSS_VALIDATION_SQL = f"""
WITH families AS MATERIALIZED (
    SELECT row_id AS id, head_id, fold FROM ({_families_sql(_TRAINING_SOURCE)}))
{_evaluate_fold_strategy_sql("stratified", sql.TRAINING_FOLDS)}
UNION ALL {_evaluate_fold_strategy_sql("family", f"(FROM {sql.TRAINING_SET} JOIN families USING (id))")}
"""


def _load_training_ids(corpus: Corpus) -> DataFrame:
    return materialize(
        select_training_pages(corpus.table("train_pages"), keep_text=False)
    )


def _load_training_points(corpus: Corpus) -> DataFrame:
    return training.embed_training_pages(
        corpus.table("train_pages"), corpus.table("word_vectors")
    )
