"""Single-pass, bounded-memory approximate aggregations that shuffle only small per-group sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import total
from lauda.operators.stages import stage_tokens
from lauda.operators.terms import explode_terms

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_REGISTER_BITS = 15


def approx_stage_vocabulary(stage_table: DataFrame) -> DataFrame:
    """Count tokens and estimate the vocabulary size per stage, for each class and for ``all``."""
    terms = stage_tokens(stage_table, ["category"]).select(
        "stage", "category", "copies", F.explode_outer("tokens").alias("term")
    )
    by_class = terms.groupBy("stage", "category").agg(
        total(F.when(F.col("term").isNotNull(), F.col("copies"))).alias("tokens"),
        F.hll_sketch_agg(F.col("term").cast("binary"), _REGISTER_BITS).alias("sketch"),
    )
    scopes = F.explode(F.array(F.col("category").cast("string"), F.lit("all")))
    return (
        by_class.withColumn("class_scope", scopes)
        .groupBy("stage", "class_scope")
        .agg(
            F.sum("tokens").alias("tokens"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "vocabulary_estimate"
            ),
        )
    )


def approx_metric_quantiles(
    page_metrics: DataFrame,
    metrics: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per class and metric, to within ``rank_error`` of the exact rank."""
    quantiles = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        F.struct(
            F.lit(name).alias("metric"),
            F.count(name).alias("pages"),
            F.percentile_approx(F.col(name).cast("double"), quantiles, accuracy).alias(
                "estimate"
            ),
        )
        for name in metrics
    ]
    estimates = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "estimate")
    return (
        page_metrics.groupBy("category")
        .agg(F.array(*summaries).alias("summaries"))
        .select("category", F.inline("summaries"))
        .select("category", "metric", "pages", F.inline(estimates))
        .select("category", "metric", "pct", "pages", "estimate")
    )


def approx_frequent_words(
    pages: DataFrame, tokens: Column, min_share: float = 0.002
) -> DataFrame:
    """Return all terms with at least ``min_share`` of a class's tokens, and none below half of that.

    The error of a frequent-items sketch is at most 3.5 times the token count divided by the
    sketch size. The size chosen here keeps it under a fifth of ``min_share``, so a threshold of
    ``0.75 * min_share`` satisfies both guarantees.
    """
    top_k = math.ceil(2 / min_share)
    sketch_size = math.ceil(20 / min_share)
    return (
        explode_terms(pages, tokens, ["category"])
        .groupBy("category")
        .agg(
            F.expr(f"approx_top_k(term, {top_k}, {sketch_size})").alias("frequent"),
            F.count("*").alias("class_tokens"),
        )
        .select(
            "category",
            F.inline("frequent").alias("term", "freq_estimate"),
            "class_tokens",
        )
        .filter(F.col("freq_estimate") >= 0.75 * min_share * F.col("class_tokens"))
    )
