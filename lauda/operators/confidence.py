"""Bootstrap confidence intervals for F1.

F1 depends only on the confusion matrix, and sampling pages with replacement is equivalent to
drawing the cell counts from a multinomial distribution. The predictions are therefore scanned
once, and the cost of a resample is independent of the number of pages.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.operators.duplicates import copies
from lauda.operators.evaluation import f1_report
from lauda.operators.labels import CLASSES
from lauda.session import materialize

CONFIDENCE_LEVEL = 0.95
NUM_RESAMPLES = 4000

_CONFUSION_KEYS = ("category", "predicted")


def bootstrap_f1_intervals(
    predictions: DataFrame,
    level: float = CONFIDENCE_LEVEL,
    resamples: int = NUM_RESAMPLES,
    seed: int = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a percentile bootstrap interval at confidence ``level`` for each F1 report row.

    Returns ``report_line``, ``support``, ``f1_score``, ``f1_low`` and ``f1_high`` for each group.
    The result is deterministic for the same predictions and seed, regardless of row order.
    """
    if not 0 < level < 1 or resamples < 1:
        raise ValueError(
            "The level must lie between 0 and 1, and there must be a resample."
        )
    valid_labels = [
        F.when(F.col(name).isin(*CLASSES), F.col(name)).alias(name)
        for name in _CONFUSION_KEYS
    ]
    page_count = F.sum(copies(predictions)).alias("copies")
    confusion_df = materialize(predictions.groupBy(*by, *valid_labels).agg(page_count))

    observed_df = f1_report(confusion_df, by).withColumn("resample", F.lit(None))
    resampled_df = f1_report(
        resample_confusion_matrix(confusion_df, resamples, seed, by), [*by, "resample"]
    )
    is_observed = F.isnull("resample")
    score = F.col("f1_score")
    bounds = {"f1_low": (1 - level) / 2, "f1_high": (1 + level) / 2}
    return (
        resampled_df.unionByName(observed_df)
        .groupBy(*by, "report_line")
        .agg(
            F.max(F.when(is_observed, F.col("support"))).alias("support"),
            F.max(F.when(is_observed, score)).alias("f1_score"),
            *(
                F.percentile(F.when(~is_observed, score), q).alias(name)
                for name, q in bounds.items()
            ),
        )
        .fillna(0.0, list(bounds))
    )


def resample_confusion_matrix(
    confusion_df: DataFrame, resamples: int, seed: int, by: Sequence[str]
) -> DataFrame:
    """Resample each group's confusion matrix, returning ``copies`` per cell and ``resample``."""

    def resample_group(matrix: pa.Table) -> pa.Table:
        matrix = matrix.sort_by([(name, "ascending") for name in _CONFUSION_KEYS])
        counts = matrix["copies"].to_numpy()
        samples = np.random.default_rng(seed).multinomial(
            counts.sum(), counts / counts.sum(), resamples
        )
        resample_idx, cell_idx = np.nonzero(samples)
        resampled = matrix.drop_columns("copies").take(cell_idx)
        resampled = resampled.append_column(
            "copies", pa.array(samples[resample_idx, cell_idx])
        )
        return resampled.append_column("resample", pa.array(resample_idx))

    return confusion_df.groupBy(*by).applyInArrow(
        resample_group, f"{confusion_df.schema.toDDL()}, resample long"
    )
