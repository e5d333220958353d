"""Jobs that fit feature representations of the pages and save them for later use."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauda.functions import vectors
from lauda.functions.tokens import clean_tokens
from lauda.models import subwords, themes
from lauda.models.name_tagger import NameTagger
from lauda.models.word_vectors import fit_word_vectors
from lauda.operators import cleaning, entities, tfidf
from lauda.operators.cleaning import BASIC, FULL
from lauda.operators.duplicates import deduplicate_with_counts
from lauda.operators.page_vectors import page_vectors
from lauda.operators.splits import union_with_source
from lauda.operators.stop_lists import StopWords
from lauda.operators.terms import count_terms
from lauda.operators.training_set import NUM_FOLDS
from lauda.plans import training
from lauda.session import materialize, run_concurrently
from lauda.sources.store import TableStore


def vectorize_splits(
    train: DataFrame, test: DataFrame, stop_words: StopWords, store: TableStore
) -> DataFrame:
    """Write the training ``vocabulary`` and the sparse TF-IDF vectors of both splits.

    Returns one row per split, page and term. Load the vectors with :func:`read_sparse_vectors`.
    """
    tokens = clean_tokens(F.col(FULL))
    splits = {
        "train": training.prepare_full_training_text(train, stop_words),
        "test": cleaning.clean_full(test, stop_words),
    }
    fitted_vocabulary = materialize(tfidf.fit_vocabulary(splits["train"], tokens))
    vocabulary = store.write("vocabulary", tfidf.with_term_index(fitted_vocabulary))

    def vectorize(split: str) -> DataFrame:
        sparse_vectors = materialize(
            tfidf.build_sparse_vectors(splits[split], tokens, vocabulary)
        )
        counts = _to_mllib_vector("term_counts")
        weights = _to_mllib_vector("weights")
        store.write(f"{split}_vectors", sparse_vectors.select("id", counts, weights))
        return tfidf.explode_sparse_vectors(sparse_vectors)

    exploded_vectors = run_concurrently(
        store.spark, (partial(vectorize, split) for split in splits)
    )
    return union_with_source(dict(zip(splits, exploded_vectors)))


def read_sparse_vectors(store: TableStore, split: str) -> DataFrame:
    """Read a split's ``id`` with its ``term_counts`` and ``weights`` as MLlib vectors."""
    schema = StructType().add("id", "long")
    schema = schema.add("term_counts", VectorUDT()).add("weights", VectorUDT())
    return store.spark.read.schema(schema).parquet(store.location(f"{split}_vectors"))


def train_word_vectors(train: DataFrame, store: TableStore) -> DataFrame:
    """Fit and write ``word_vectors`` on the training pages, along with their ``page_vectors``."""
    pages = materialize(training.prepare_basic_training_text(train))
    tokens = clean_tokens(F.col(BASIC))
    word_vectors = store.write("word_vectors", fit_word_vectors(pages, tokens))
    vectors_by_word = word_vectors.withColumnRenamed("term", "word")
    store.write(
        "page_vectors", page_vectors(pages, tokens, vectors_by_word, frequency="freq")
    )
    return word_vectors.drop("trained")


def train_subword_vectors(
    train: DataFrame, test: DataFrame, store: TableStore
) -> DataFrame:
    """Fit and write ``piece_vectors`` on the training pages, and embed the test vocabulary."""
    pages = materialize(training.prepare_basic_training_text(train))
    tokens = clean_tokens(F.col(BASIC))
    word_vectors = fit_word_vectors(pages, tokens)
    subword_vectors = store.write(
        "piece_vectors", subwords.fit_subword_vectors(word_vectors)
    )

    test_terms = count_terms(
        cleaning.clean_basic(deduplicate_with_counts(test)), tokens
    )
    train_freq = F.coalesce("freq", F.lit(0)).alias("train_freq")
    return (
        subwords.embed_terms(test_terms, subword_vectors)
        .join(count_terms(pages, tokens), "term", "left")
        .select("term", train_freq, "embedding")
    )


def cluster_themes(
    train: DataFrame, word_vectors: DataFrame, store: TableStore
) -> DataFrame:
    """Cluster the training pages by topic, and write ``themes_by_class`` with page counts."""
    clustered = materialize(
        themes.cluster_pages(training.embed_training_pages(train, word_vectors))
    )
    counts = clustered.groupBy("cluster_no", "category").agg(
        F.count("*").alias("pages")
    )
    store.write("themes_by_class", counts)
    return clustered


def count_entities(
    splits: Mapping[str, DataFrame],
    store: TableStore,
    annotations: DataFrame | None = None,
) -> DataFrame:
    """Write all named entity ``mentions``, and return the counts per page.

    Uses a tagger trained on ``annotations`` if given. Otherwise, builds and writes a
    ``gazetteer`` of names extracted from the pages, and matches against it.
    """
    keys = ["split_name", "id"]
    raw_pages = union_with_source(
        {name: pages.select("id", "body") for name, pages in splits.items()}
    )
    pages = materialize(
        cleaning.apply_steps(raw_pages, cleaning.UNICODE_STEPS).drop("body")
    )
    if annotations is None:
        mentions = entities.mentions(
            pages, store.write("gazetteer", entities.gazetteer(pages)), keys
        )
    else:
        mentions = NameTagger.fit(annotations.filter(F.isnotnull("marks"))).mentions(
            pages, keys
        )
    return entities.entity_counts(raw_pages, store.write("mentions", mentions), keys)


def score_entities(train: DataFrame, annotations: DataFrame) -> DataFrame:
    """Evaluate the gazetteer and the tagger on a held-out fifth of the annotated texts.

    The tagger is trained on the remaining annotated texts. The gazetteer is built from all
    texts, without using their annotations.
    """
    annotated = annotations.filter(F.isnotnull("marks"))
    is_held_out = F.xxhash64("text") % NUM_FOLDS == 0
    held_out = annotated.filter(is_held_out)
    texts = cleaning.apply_steps(train, cleaning.UNICODE_STEPS).select("text")
    gazetteer, tagger = run_concurrently(
        train.sparkSession,
        [
            lambda: materialize(
                entities.gazetteer(texts.union(annotated.select("text")))
            ),
            lambda: NameTagger.fit(annotated.filter(~is_held_out)),
        ],
    )
    mentions = {
        "gazetteer": entities.mentions(held_out, gazetteer, ["id"]),
        "tagger": tagger.mentions(held_out, ["id"]),
    }
    return union_with_source(
        {
            method: entities.score_mentions(mentions[method], held_out)
            for method in mentions
        },
        "method",
    )


def _to_mllib_vector(values_column: str) -> Column:
    return vectors.sparse_vector(
        F.col("size"), F.col("indices"), F.col(values_column)
    ).alias(values_column)
