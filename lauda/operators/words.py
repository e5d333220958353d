"""Whole-word counting and replacement over Arrow batches of pages."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauda.functions import batches, patterns, word_parts
from lauda.functions.tokens import extract_words_and_separators
from lauda.operators.joins import fits_broadcast
from lauda.operators.lexicon import replace_tokens
from lauda.session import create_literal_df

WORD_COUNTS_SCHEMA = "word string, seen long, freq long"


@lru_cache(1)
def character_kinds(spark: SparkSession) -> Broadcast[np.ndarray]:
    """Broadcast a lookup table from code point to character kind.

    Characters are classified in Spark because Python may use a different Unicode version.
    """
    kinds = np.full(sys.maxunicode + 1, word_parts.GAP, np.uint8)
    all_chars = (
        np.r_[:0xD800, 0xE000 : len(kinds)].astype("<u4").tobytes().decode("utf-32-le")
    )
    char_classes = {word_parts.WORD: patterns.WORD, word_parts.LETTERS: patterns.LETTER}
    match_exprs = (
        F.regexp_replace("text", f"[^{char_class}]+", "")
        for char_class in char_classes.values()
    )
    matches = (
        create_literal_df(spark, [(all_chars,)], "text string")
        .select(*match_exprs)
        .first()
    )
    for kind, characters in zip(char_classes, matches):
        kinds[list(map(ord, characters))] = kind
    return spark.sparkContext.broadcast(kinds)


def count_words(
    pages: DataFrame,
    column: str,
    is_training: Column | bool = True,
    kind: int = word_parts.WORD,
) -> DataFrame:
    """Count each ``word`` across all pages (``seen``) and training pages (``freq``).

    Set ``kind`` to ``word_parts.LETTERS`` to count only alphabetic words.
    """
    char_kinds = character_kinds(pages.sparkSession)

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            segments = word_parts.split(batch["text"], char_kinds.value)
            word_mask = segments.kinds >= kind
            words = segments.texts.filter(word_mask).dictionary_encode()
            word_ids = words.indices.to_numpy()
            training_mask = np.asarray(batch["teaches"])
            total_freq = np.bincount(word_ids)
            training_freq = np.bincount(
                word_ids[training_mask[segments.rows[word_mask]]],
                minlength=len(total_freq),
            )
            yield pa.record_batch(
                {"word": words.dictionary, "seen": total_freq, "freq": training_freq}
            )

    partial_counts = select_text_with_training_flag(
        pages, column, is_training
    ).mapInArrow(count_partition, WORD_COUNTS_SCHEMA)
    return merge_word_counts(partial_counts)


def select_text_with_training_flag(
    pages: DataFrame, column: str, is_training: Column | bool
) -> DataFrame:
    """Select each page's ``text`` as valid UTF-8 and a non-null training flag, ``teaches``."""
    training_flag = F.coalesce(F.lit(is_training), F.lit(False))
    return pages.select(
        F.make_valid_utf8(column).alias("text"), training_flag.alias("teaches")
    )


def merge_word_counts(counts: DataFrame) -> DataFrame:
    """Aggregate per-batch counts into one row per ``word``."""
    return counts.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("freq").alias("freq")
    )


def replace_words(
    pages: DataFrame, replacements: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Replace whole words and return each page's ``text`` and replacement count (``changed``).

    ``replacements`` has the same schema as in :func:`replace_tokens`, which is the join-based
    fallback when the table is too large to broadcast.
    """
    if not fits_broadcast(replacements):
        tokens = extract_words_and_separators(F.col(column))
        return replace_tokens(pages, tokens, replacements, keys, "").drop("tokens")
    char_kinds = character_kinds(pages.sparkSession)
    broadcast_replacements = pages.sparkSession.sparkContext.broadcast(
        replacements.toArrow()
    )
    schema = StructType(list(pages.select(*keys).schema)).add("text", "string")
    schema.add("changed", "long")

    def replace_in_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        old_words, new_words = (
            words.combine_chunks() for words in broadcast_replacements.value.columns
        )
        for *key_arrays, texts in (batch.columns for batch in record_batches):
            segments = word_parts.split(texts, char_kinds.value)
            matches = new_words.take(pc.index_in(segments.texts, old_words)).cast(
                pa.string()
            )
            replaced = batches.build_list_array(
                pc.coalesce(matches, segments.texts), segments.rows, len(texts)
            )
            change_counts = np.bincount(
                segments.rows[np.asarray(matches.is_valid())], minlength=len(texts)
            )
            yield pa.record_batch(
                [*key_arrays, pc.binary_join(replaced, ""), change_counts], schema.names
            )

    return pages.select(*keys, F.make_valid_utf8(column).alias("text")).mapInArrow(
        replace_in_partition, schema
    )
