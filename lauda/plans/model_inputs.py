"""Tokenize and truncate pages for models with a subword vocabulary and a fixed input length."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.models.byte_pairs import BytePairEncoding, words_after_truncation
from lauda.operators.cleaning import (
    BASIC,
    FULL,
    RAW,
    clean_basic,
    clean_full_from_basic,
)
from lauda.operators.labels import valid_pages
from lauda.operators.splits import union_with_source
from lauda.operators.stop_lists import StopWords
from lauda.operators.training_set import (
    get_train_split,
    select_training_pages_with_folds,
)
from lauda.plans.experiments import compare_text_variants
from lauda.plans.training import prepare_basic_training_text
from lauda.session import materialize, create_literal_df
from lauda.sources.store import TableStore

INPUT_LENGTHS = (128, 512)

_TRUNCATION_SCHEMA = (
    "cut string, head_pieces int, tail_pieces int, truncated_pages bigint"
)


def tokenize_and_truncate(
    train: DataFrame,
    test: DataFrame,
    store: TableStore,
    num_merges: int,
    head_length: int,
    tail_length: int,
) -> DataFrame:
    """Fit a BPE tokenizer on the training set, then tokenize and truncate both splits.

    Writes the ``merges``, the returned ``model_inputs``, and a ``length_report`` per split.
    """
    tokenizer = BytePairEncoding.fit(prepare_basic_training_text(train), num_merges)
    tokenizer.save(store, "merges")
    pages = union_with_source(
        {"train": valid_pages(train).select("id", RAW), "test": test.select("id", RAW)}
    )
    truncated = tokenizer.truncate(
        clean_basic(pages).drop(RAW), head_length, tail_length
    )
    inputs = store.write("model_inputs", truncated.drop(BASIC))
    report = inputs.groupBy("split_name").agg(
        F.count("*").alias("pages"),
        F.avg("pieces").alias("mean_pieces"),
        F.max("pieces").alias("max_pieces"),
        F.try_divide(F.sum("pieces"), F.sum("words")).alias("pieces_per_word"),
        F.count_if("truncated").alias("truncated_pages"),
    )
    store.write("length_report", report)
    return inputs


def compare_truncations(
    train: DataFrame,
    stop_words: StopWords,
    num_merges: int,
    lengths: Sequence[int] = INPUT_LENGTHS,
) -> DataFrame:
    """Return held-out naive Bayes scores for ``whole`` pages and each truncation (``cut``).

    For each input length in subword tokens, a strategy keeps a page's ``head``, its ``tail``, or a
    quarter from the head and the rest from the tail (``ends``). ``truncated_pages`` counts the
    pages exceeding that length across all folds. The tokenizer is fitted on the training folds,
    and each page is tokenized once. A page is re-cleaned only for strategies that truncate it.
    """
    if min(lengths, default=0) < 1:
        raise ValueError("There must be an input length, and each must be at least 1.")
    pages = materialize(clean_basic(select_training_pages_with_folds(train)).drop(RAW))
    tokenizer = BytePairEncoding.fit(get_train_split(pages), num_merges)
    text, word_ends = F.col(BASIC), F.col("ends")
    untruncated = clean_full_from_basic(
        pages.withColumn("ends", tokenizer.word_ends(text)), stop_words, BASIC
    )
    tokenized = materialize(untruncated.withColumnRenamed(FULL, "uncut"))
    keys = ["id", "category", "fold"]

    def truncate_and_clean(head_length: int, tail_length: int) -> DataFrame:
        truncated_text = F.when(
            F.element_at(word_ends, -1) > head_length + tail_length,
            words_after_truncation(text, word_ends, head_length, tail_length),
        )
        cleaned = clean_full_from_basic(
            tokenized.withColumn(BASIC, truncated_text), stop_words, BASIC
        )
        return cleaned.select(*keys, F.coalesce(FULL, "uncut").alias(FULL))

    count_exprs = (
        F.count_if(F.element_at(word_ends, -1) > length) for length in lengths
    )
    truncated_counts = dict(zip(lengths, tokenized.agg(*count_exprs).first()))
    strategies = [
        (f"{name}_{length}", head_length, length - head_length, count)
        for length, count in truncated_counts.items()
        for name, head_length in (("head", length), ("tail", 0), ("ends", length // 4))
    ]
    variants = {"whole": partial(tokenized.select, *keys, F.col("uncut").alias(FULL))}
    variants |= {
        strategy: partial(truncate_and_clean, *sizes)
        for strategy, *sizes, _ in strategies
    }
    strategy_metadata = create_literal_df(
        train.sparkSession, [("whole", None, None, 0), *strategies], _TRUNCATION_SCHEMA
    )
    return strategy_metadata.join(
        compare_text_variants(train.sparkSession, variants, "cut"), "cut"
    )
