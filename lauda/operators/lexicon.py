"""Lemmatization and part-of-speech tagging using a dictionary of inflected forms."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import percentage
from lauda.operators.joins import fits_broadcast, lookup
from lauda.operators.ranking import top_n_per_group
from lauda.operators.terms import explode_terms
from lauda.session import materialize

UNKNOWN_TAG = "X"
TAGS = ("ADJ", "ADP", "ADV", "AUX", "CONJ", "DET", "NOUN", "PRON", "VERB", UNKNOWN_TAG)


def select_preferred_analyses(word_forms: DataFrame) -> DataFrame:
    """Select the most frequent analysis of each ``form``, breaking ties by lemma and tag."""
    order_by = [F.desc_nulls_last("usage_count"), "lemma", "pos_tag"]
    return top_n_per_group(word_forms, 1, order_by, "choice", by=["form"]).select(
        "form", "lemma", "pos_tag"
    )


def lemmatize(
    pages: DataFrame,
    tokens: Column,
    word_forms: DataFrame,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Return each page's lemmatized ``text``, its number of ``tokens`` and how many ``changed``."""
    analyses = select_preferred_analyses(word_forms).filter(
        F.col("form") != F.col("lemma")
    )
    return replace_tokens(
        pages, tokens, materialize(analyses.select("form", "lemma")), keys
    )


def replace_tokens(
    pages: DataFrame,
    tokens: Column,
    replacements: DataFrame,
    keys: Sequence[str],
    separator: str = " ",
) -> DataFrame:
    """Replace tokens and return each page's ``text`` with its ``tokens`` and ``changed`` counts.

    ``replacements`` is a materialized table of two columns: a unique token and its replacement.
    If it fits in a broadcast, it is applied without a shuffle. Otherwise it is joined to the
    exploded tokens, which must then be shuffled to reassemble the pages.
    """
    replace_fn = (
        _replace_by_broadcast if fits_broadcast(replacements) else _replace_by_join
    )
    tokenized = pages.select(*keys, tokens.alias("forms"))
    return replace_fn(tokenized, replacements.toDF("form", "lemma"), separator)


def vocabulary_reduction(class_counts: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Count the distinct ``forms`` and ``lemmas`` per class. Takes term counts, not pages."""
    analyses = materialize(select_preferred_analyses(word_forms).drop("pos_tag"))
    terms = lookup(class_counts.withColumnRenamed("term", "form"), analyses, ["form"])
    vocab_sizes = terms.groupBy("category").agg(
        F.count("*").alias("forms"),
        F.count_distinct(F.coalesce("lemma", "form")).alias("lemmas"),
    )
    reduction = F.col("forms") - F.col("lemmas")
    return vocab_sizes.withColumn(
        "reduction_pct", percentage(reduction, F.col("forms"), 1)
    )


def part_of_speech_distribution(
    pages: DataFrame, tokens: Column, word_forms: DataFrame
) -> DataFrame:
    """Count the ``words`` per page and ``pos_tag``, with their share of the page."""
    tags = materialize(select_preferred_analyses(word_forms).drop("lemma"))
    tokenized = pages.select("id", tokens.alias("forms")).withColumn(
        "page_words", F.size("forms")
    )
    terms = explode_terms(tokenized, F.col("forms"), ["id", "page_words"])
    words = terms.withColumnRenamed("term", "form")
    return (
        lookup(words, tags, ["form"])
        .groupBy(
            "id",
            "page_words",
            F.coalesce("pos_tag", F.lit(UNKNOWN_TAG)).alias("pos_tag"),
        )
        .agg(F.count("*").alias("words"))
        .withColumn("word_share", F.col("words") / F.col("page_words"))
        .drop("page_words")
    )


def _replace_by_broadcast(
    pages: DataFrame, inflected: DataFrame, separator: str
) -> DataFrame:
    key_schema = pages.drop("forms").schema
    dictionary = pages.sparkSession.sparkContext.broadcast(inflected.toArrow())

    def replace_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forms, lemmas = (column.combine_chunks() for column in dictionary.value.columns)
        for batch in batches:
            words = batch["forms"].flatten()
            lengths = (
                batch["forms"].value_lengths().fill_null(0).to_numpy().astype(np.int64)
            )
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            matches = lemmas.take(pc.index_in(words, forms))
            cumulative_changes = np.concatenate(
                [[0], np.cumsum(np.asarray(matches.is_valid()))]
            )
            replaced_tokens = pa.ListArray.from_arrays(
                offsets, pc.coalesce(matches, words)
            )
            texts = pc.binary_join(replaced_tokens, pa.scalar(separator, words.type))
            columns = [
                *batch.select(key_schema.names).columns,
                texts,
                lengths,
                np.diff(cumulative_changes[offsets]),
            ]
            yield pa.record_batch(
                columns, names=[*key_schema.names, "text", "tokens", "changed"]
            )

    return pages.mapInArrow(
        replace_partition,
        f"{key_schema.toDDL()}, text string, tokens long, changed long",
    )


def _replace_by_join(
    pages: DataFrame, inflected: DataFrame, separator: str
) -> DataFrame:
    keys = pages.drop("forms").columns
    words = pages.select(*keys, F.posexplode_outer("forms").alias("position", "form"))
    replaced_token = F.coalesce("lemma", "form").alias("word")
    ordered_tokens = F.sort_array(F.collect_list(F.struct("position", replaced_token)))
    return (
        lookup(words, inflected, ["form"])
        .groupBy(*keys)
        .agg(
            F.array_join(ordered_tokens["word"], separator).alias("text"),
            F.count("form").alias("tokens"),
            F.count("lemma").alias("changed"),
        )
    )
