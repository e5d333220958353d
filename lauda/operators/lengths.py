"""Page length metrics and reports. The reports take the output of :func:`with_length_metrics`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions import measures
from lauda.functions.measures import LENGTH_METRICS
from lauda.functions.numbers import share
from lauda.operators import distributions
from lauda.operators.cleaning import RAW, REPAIR_STEPS, apply_steps
from lauda.operators.labels import fill_missing_classes
from lauda.operators.metrics import class_means, metric_counts
from lauda.session import create_literal_df

MIN_WORDS = 10

# Lower and upper estimates of the subword tokens needed for ten Portuguese words.
_LEAST_TOKENS_PER_TEN_WORDS = 12
_MOST_TOKENS_PER_TEN_WORDS = 15


def with_length_metrics(pages: DataFrame, column: str = RAW) -> DataFrame:
    """Add ``num_chars``, ``num_words`` and ``num_sentences``."""
    return pages.withColumns(measures.length_metrics(F.col(column)))


def drop_short_pages(pages: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Drop pages too short to classify, which indicate a failed text extraction."""
    return pages.filter(measures.has_words(F.col(RAW), min_words))


def with_surface_features(pages: DataFrame) -> DataFrame:
    """Add the word count, uppercase word count and uppercase share of the repaired text."""
    repaired = F.col("repaired_text")
    return (
        apply_steps(pages, REPAIR_STEPS, output="repaired_text")
        .withColumn("num_words", measures.word_count(repaired))
        .withColumn("caps_words", measures.count_uppercase_words(repaired))
        .withColumn("caps_share", share("caps_words", "num_words"))
        .drop("repaired_text")
    )


def length_describe(measured: DataFrame) -> DataFrame:
    """Return the count, mean, stddev, min, quartiles and max of each metric, to one decimal."""
    summary = distributions.summarize(
        metric_counts(measured, LENGTH_METRICS), ["metric"]
    )
    stat_names = (
        "mean_value",
        "std_value",
        "min_value",
        *distributions.QUARTILES,
        "max_value",
    )
    rounded_cols = [F.bround(name, 1).alias(name) for name in stat_names]
    rounded = summary.select("metric", "pages", *rounded_cols)
    metrics = create_literal_df(
        measured.sparkSession, list(zip(LENGTH_METRICS)), "metric string"
    )
    return metrics.join(rounded, "metric", "left").fillna(0, ["pages"])


def length_by_class(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the mean character, word and sentence counts per class, to one decimal."""
    means = class_means(measured, LENGTH_METRICS, decimals=1)
    renames = {metric: metric.replace("num_", "mean_") for metric in LENGTH_METRICS}
    return fill_missing_classes(means.withColumnsRenamed(renames), labels)


def length_box_stats(measured: DataFrame) -> DataFrame:
    """Return box-plot statistics of words per page for each class."""
    counts = metric_counts(measured, ["num_words"], by=["category"])
    return distributions.box_stats(counts, ["category"])


def length_histogram(measured: DataFrame, bins: int = 50) -> DataFrame:
    """Return a histogram of words per page, with the mean and median."""
    histogram = distributions.histogram(
        metric_counts(measured, ["num_words"]), ["metric"], bins
    )
    renames = {"mean": "mean_words", "median": "median_words"}
    return histogram.drop("metric", "cap").withColumnsRenamed(renames)


def token_limit_by_class(measured: DataFrame, limit: int = 512) -> DataFrame:
    """Count the pages per class that definitely or possibly exceed a model's token limit."""
    counts = metric_counts(measured, ["num_words"], by=["category"])

    def count_over_limit(tokens_per_ten_words: int) -> Column:
        exceeds_limit = F.col("value") * tokens_per_ten_words > limit * 10
        return F.sum(F.when(exceeds_limit, F.col("pages")).otherwise(0))

    over_limit_counts = counts.groupBy("category").agg(
        F.max("value").alias("max_words"),
        count_over_limit(_LEAST_TOKENS_PER_TEN_WORDS).alias("surely_over"),
        count_over_limit(_MOST_TOKENS_PER_TEN_WORDS).alias("maybe_over"),
    )
    summary = distributions.summarize(counts, ["category"], {"p75_words": 75})
    return summary.select("category", "pages", "p75_words").join(
        over_limit_counts, "category"
    )
