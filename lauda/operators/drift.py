"""Data drift between the train and test splits at each cleaning stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import total, lookup_value
from lauda.operators.cleaning import RAW, clean_both_levels
from lauda.operators.splits import union_with_source
from lauda.operators.stages import STAGE_NAMES, stage_tokens
from lauda.operators.stop_lists import StopWords
from lauda.session import materialize, create_literal_df

_SPLITS = ("train", "test")


def compare_splits(
    train: DataFrame, test: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Compute vocabulary sizes, overlap and out-of-vocabulary token counts per ``stage``.

    ``distance`` is the total variation distance between the two token distributions, or null if
    either split has no tokens. ``known_pages`` counts test pages whose tokens exactly match those
    of a training page. Each distinct text is cleaned once, and only counts are materialized.
    """
    pages = union_with_source(dict(zip(_SPLITS, (train.select(RAW), test.select(RAW)))))
    split_counts = [
        F.count_if(F.col("split_name") == split).alias(split) for split in _SPLITS
    ]
    tokens_df = stage_tokens(
        clean_both_levels(pages.groupBy(RAW).agg(*split_counts), stop_words), _SPLITS
    )

    # Count each text's hash alongside its tokens. The leading space prevents collisions with tokens.
    text_hash = F.concat(F.lit(" "), F.sha2(F.array_join("tokens", " "), 256))
    items = F.when(F.size("tokens") > 0, F.array_append("tokens", text_hash))
    counts_df = materialize(
        tokens_df.select("stage", *_SPLITS, F.explode(items).alias("item"))
        .groupBy("stage", "item")
        .agg(*(F.sum(split).alias(split) for split in _SPLITS))
        .select("stage", *_SPLITS, (~F.col("item").startswith(" ")).alias("is_token"))
    )
    is_token = F.col("is_token")
    in_train = F.col("train") > 0
    in_test = F.col("test") > 0
    stage_totals = (
        counts_df.filter(is_token)
        .groupBy("stage")
        .sum(*_SPLITS)
        .toDF("stage", *_SPLITS)
        .collect()
    )

    def relative_frequency(split: str) -> Column:
        total_tokens = lookup_value(
            F.col("stage"), {row.stage: row[split] for row in stage_totals}, "long"
        )
        return F.try_divide(F.when(is_token, F.col(split)), total_tokens)

    distance = (
        F.sum(F.abs(relative_frequency("train") - relative_frequency("test"))) / 2
    )
    metrics_df = counts_df.groupBy("stage").agg(
        F.count_if(is_token & in_train).alias("train_vocabulary"),
        F.count_if(is_token & in_test).alias("test_vocabulary"),
        F.count_if(is_token & in_train & in_test).alias("shared_vocabulary"),
        total(F.when(is_token, F.col("test"))).alias("test_tokens"),
        total(F.when(is_token & ~in_train, F.col("test"))).alias("unseen_tokens"),
        F.when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        total(F.when(~is_token & in_train, F.col("test"))).alias("known_pages"),
    )
    stages_df = create_literal_df(
        train.sparkSession, list(zip(STAGE_NAMES.values())), "stage string"
    )
    return stages_df.join(metrics_df, "stage", "left").fillna(
        0, metrics_df.drop("distance").columns
    )
