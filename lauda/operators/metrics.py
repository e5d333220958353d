"""Reshape and aggregate per-page metrics for the length and noise reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.operators.distributions import value_counts
from lauda.operators.duplicates import copies


def unpivot_metrics(
    page_metrics: DataFrame, metrics: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the metric columns into one ``metric``/``value`` row per input row and metric."""
    weighted = page_metrics.withColumn("copies", copies(page_metrics))
    return weighted.unpivot([*id_cols, "copies"], list(metrics), "metric", "value")


def metric_counts(
    page_metrics: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return value counts per ``metric`` and group."""
    return value_counts(unpivot_metrics(page_metrics, metrics, by), ["metric", *by])


def class_means(
    page_metrics: DataFrame, metrics: Sequence[str], decimals: int
) -> DataFrame:
    """Return each metric's rounded mean per class, weighted by copy count and ignoring nulls."""
    weight = copies(page_metrics)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))

    means = [
        F.bround(weighted_mean(F.col(metric)), decimals).alias(metric)
        for metric in metrics
    ]
    return page_metrics.groupBy("category").agg(*means)
