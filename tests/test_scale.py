"""Tests for the query plan and partitioning properties that let jobs scale to a large corpus."""

import re

import pytest
from pyspark.sql import functions as F

from lauda.functions.tokens import extract_content_tokens, remove_stop_words
from lauda.models.naive_bayes import NaiveBayes
from lauda.operators import balancing, cleaning, labels, terms
from lauda.operators.joins import lookup
from lauda.operators.ranking import with_position
from lauda.plans.training import prepare_full_training_text
from lauda.queries import catalog
from lauda.sources.corpus import Corpus
from tests.support import STOP_WORDS, assert_same_rows, physical_plan

TEXT_REPORT_JOBS = [
    "approx_stage_vocabulary",
    "compare_cleaning_stages",
    "corpus_summary",
    "preprocess_summary",
    "profile_corpus",
    "stage_comparison",
    "token_reduction",
]


@pytest.fixture
def pages(spark, small_corpus):
    return Corpus(spark, small_corpus).table("train_pages")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that partition sizes reveal data skew."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_cleaning_avoids_shuffles_and_python_udfs(pages):
    plan = physical_plan(
        cleaning.clean_both_levels(labels.valid_pages(pages), STOP_WORDS)
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters: [In(category" in plan


def test_top_terms_cleans_once_and_limits_before_shuffle(pages):
    tokens = remove_stop_words(
        extract_content_tokens(F.col(cleaning.BASIC)), STOP_WORDS
    )
    counts_df = terms.count_terms(cleaning.clean_basic(pages), tokens, ["category"])
    plan = physical_plan(terms.top_terms(counts_df, 10, ["category"]))
    assert plan.count("Normalizer") == plan.count("regexp_extract_all") == 1
    assert "partial_sum" in plan and ", 10, Partial" in plan


def test_class_weights_prunes_text_column(pages):
    assert "ReadSchema: struct<category:bigint>" in physical_plan(
        labels.class_weights(pages)
    )


def test_single_model_scoring_avoids_cross_join(pages):
    cleaned_df = prepare_full_training_text(pages, STOP_WORDS)
    plan = physical_plan(NaiveBayes.fit(cleaned_df).classify(cleaned_df, ["id"]))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_with_position_is_exact_and_avoids_partition_skew(spark, uncoalesced):
    df = spark.range(20_000).select(
        (F.col("id") * 7919 % 20_011).alias("id"),
        (F.col("id") % 10 == 0).cast("long").alias("c"),
    )
    ranked_df = with_position(df, ["c"], ["id"])
    expected = []
    for label in (0, 1):
        ids = sorted(row.id for row in df.collect() if row.c == label)
        expected += [
            (page_id, label, position, len(ids)) for position, page_id in enumerate(ids)
        ]
    assert_same_rows(ranked_df, expected)
    assert largest_partition_share(ranked_df) < 0.25


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_avoids_skew_on_hot_and_null_keys(
    spark, limit_broadcasts, uncoalesced, how
):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(30_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = spark.range(0, 30_000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("v")
    )
    limit_broadcasts(1_000)
    joined_df = lookup(df, lookup_df, ["key"], how)
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert largest_partition_share(joined_df) < 0.2
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_large_lookup_with_known_frequencies_evaluates_input_once(
    pages, limit_broadcasts
):
    model = NaiveBayes.fit(prepare_full_training_text(pages, STOP_WORDS))
    limit_broadcasts(100)
    plan = physical_plan(model.classify(cleaning.clean_full(pages, STOP_WORDS), ["id"]))
    assert "SortMergeJoin" in plan and plan.count("Normalizer") == 1


@pytest.mark.parametrize("name", TEXT_REPORT_JOBS)
def test_reports_do_not_shuffle_or_checkpoint_text(
    spark, small_corpus, monkeypatch, name
):
    df_class, checkpointed = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpointed.append(df) or checkpoint(df)
    )
    monkeypatch.setattr("lauda.sources.corpus._SMALL_TABLE_BYTES_PER_CORE", 0)
    result = catalog()[name](spark, small_corpus)

    for df in [result, *checkpointed]:
        assert not re.search(r"Exchange \w+\(.*body", physical_plan(df))
    for df in checkpointed:
        text_cols = [
            column
            for column, dtype in df.dtypes
            if dtype == "string" and column != "term"
        ]
        assert all(df.filter(F.length(column) > 64).isEmpty() for column in text_cols)


def test_repeat_rows_distributes_copies_across_partitions(table):
    df = table([(1, 10_001), (2, 0)], "id long, times long")
    repeated_df = balancing.repeat_rows(df, "times", "copy_no", chunk=100)
    assert_same_rows(repeated_df, [(1, copy_no) for copy_no in range(1, 10_002)])
    assert largest_partition_share(repeated_df) < 0.7
