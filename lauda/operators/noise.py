"""OCR noise metrics. The report functions take the output of :func:`with_noise_metrics`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.functions import measures
from lauda.functions.measures import NOISE_METRICS
from lauda.operators import distributions
from lauda.operators.cleaning import RAW
from lauda.operators.labels import fill_missing_classes
from lauda.operators.metrics import class_means, metric_counts, unpivot_metrics
from lauda.session import materialize

_GROUP_KEYS = ["metric", "category"]


def with_noise_metrics(pages: DataFrame, column: str = RAW) -> DataFrame:
    """Add the ratios of special characters, digits and uppercase letters."""
    return pages.withColumns(measures.noise_metrics(F.col(column)))


def noise_by_class(page_metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the mean noise ratios per class, to four decimals and not weighted by page length."""
    return fill_missing_classes(
        class_means(page_metrics, NOISE_METRICS, decimals=4), labels
    )


def noise_box_stats(page_metrics: DataFrame) -> DataFrame:
    """Compute box-plot statistics for each noise metric and class."""
    return distributions.box_stats(
        metric_counts(page_metrics, NOISE_METRICS, ["category"]), _GROUP_KEYS
    )


def find_noise_outliers(page_metrics: DataFrame) -> DataFrame:
    """Return one row per page and metric that exceeds the upper fence of the page's class."""
    ratios = materialize(page_metrics.select("id", "category", *NOISE_METRICS))
    fences = distributions.compute_outlier_fences(
        metric_counts(ratios, NOISE_METRICS, ["category"]), _GROUP_KEYS
    )
    return (
        unpivot_metrics(ratios, NOISE_METRICS, ["id", "category"])
        .join(F.broadcast(fences), _GROUP_KEYS)
        .filter(F.col("value") > F.col("upper_fence"))
        .select("id", *_GROUP_KEYS, F.col("value").alias("metric_value"), "upper_fence")
    )
