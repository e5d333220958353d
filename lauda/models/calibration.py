"""Calibrate classifier scores into probabilities and decisions using isotonic regression.

Naive Bayes ranks pages well but is overconfident. For each class, a monotonically increasing curve
is fitted from a page's margin to the fraction of such pages that belong to the class. Adjacent
violators can be pooled in any order, so each task pools its own range of margins, and only the few
remaining steps are shuffled to one partition per class. The threshold that maximises F1 is always
at the start of a step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauda.operators.joins import lookup
from lauda.session import materialize
from lauda.sources.store import TableStore

MARGIN_DECIMALS = 6

_STEP_COLUMNS = ("class_code", "low", "high", "pages", "members")
_BUCKETS_PER_LOG, _WIDEST_MARGIN = 64, 1e6


def class_margins(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``margin`` per row and ``class_code``: its score minus the best other score.

    ``scores`` has one element per class. Rows where either score is null are dropped.
    """
    other_scores = F.filter("scores", lambda _, code: code != F.col("class_code"))
    margin = F.round(F.col("score") - F.array_max(other_scores), MARGIN_DECIMALS)
    return (
        scored.select(
            *keys, "scores", F.posexplode("scores").alias("class_code", "score")
        )
        .select(*keys, F.col("class_code").cast("long"), margin.alias("margin"))
        .dropna(subset="margin")
    )


@dataclass(frozen=True)
class Calibration:
    """Per-class isotonic calibration curves, held as a materialized table of ``steps``.

    Each step maps the margins from ``low`` to ``high`` to a ``probability``: the number of
    positives (``members``) divided by the number of ``pages`` in that range. Each row also holds
    the class's decision ``threshold``.
    """

    steps: DataFrame

    @classmethod
    def fit(cls, margins: DataFrame) -> Calibration:
        """Fit on the margins and true ``category`` of held-out pages.

        The threshold is the margin cutoff that maximises F1. Ties go to the highest cutoff.
        """
        margin = F.col("margin")
        is_positive = F.col("category") == F.col("class_code")
        points = (
            margins.groupBy("class_code", margin)
            .agg(F.count("*").alias("pages"), F.count_if(is_positive).alias("members"))
            .select(
                "class_code",
                margin.alias("low"),
                margin.alias("high"),
                "pages",
                "members",
            )
        )
        partial_steps = _pool_adjacent_violators(
            points.repartitionByRange("class_code", "low")
        )
        steps = _pool_adjacent_violators(partial_steps.repartition("class_code"))

        class_window = Window.partitionBy("class_code")
        cumulative_window = class_window.orderBy(F.desc("low"))
        support = F.sum("members").over(class_window)
        f1 = (
            2
            * F.sum("members").over(cumulative_window)
            / (F.sum("pages").over(cumulative_window) + support)
        )
        # For a class with no positives, F1 is 0 at every threshold.
        cutoff = F.when(support > 0, F.col("low")).otherwise(F.col("high"))
        fitted_columns = {
            "probability": F.col("members") / F.col("pages"),
            "threshold": F.max("choice").over(class_window)["cut"],
        }
        candidates = steps.withColumn("choice", F.struct(f1, cutoff.alias("cut")))
        return cls(materialize(candidates.withColumns(fitted_columns).drop("choice")))

    def decide(self, margins: DataFrame) -> DataFrame:
        """Add ``probability``, ``threshold`` and ``accepted`` to the margins of the fitted classes.

        Probabilities are linearly interpolated between steps and constant outside the fitted range.
        Margins are range-joined to steps using log-scale buckets, each holding only a few steps.
        """
        step_window = Window.partitionBy("class_code").orderBy("low")
        margin = F.col("margin")
        is_first = F.row_number().over(step_window) == 1
        intervals = self.steps.withColumns(
            {
                "low": F.when(is_first, -math.inf).otherwise(F.col("low")),
                "next_low": F.lead("low", 1, math.inf).over(step_window),
                "rise": F.lead("probability").over(step_window) - F.col("probability"),
            }
        )
        buckets = F.sequence(
            _margin_bucket(F.col("low")), _margin_bucket(F.col("next_low"))
        )
        bucketed_intervals = materialize(
            intervals.withColumn("bucket", F.explode(buckets))
        )

        excess_margin = F.greatest(margin - F.col("high"), F.lit(0.0))
        interpolated_delta = (
            F.col("rise") * excess_margin / (F.col("next_low") - F.col("high"))
        )
        bucketed_margins = margins.withColumn("bucket", _margin_bucket(margin))
        return (
            lookup(
                bucketed_margins, bucketed_intervals, ["class_code", "bucket"], "inner"
            )
            .filter((F.col("low") <= margin) & (margin < F.col("next_low")))
            .select(
                *margins.columns,
                (
                    F.col("probability") + F.coalesce(interpolated_delta, F.lit(0.0))
                ).alias("probability"),
                "threshold",
                (margin >= F.col("threshold")).alias("accepted"),
            )
        )

    def save(self, store: TableStore, name: str) -> None:
        """Write the calibration curves and thresholds to the store."""
        store.write(name, self.steps)

    @classmethod
    def load(cls, store: TableStore, name: str) -> Calibration:
        return cls(store.read(name))


def _pool_adjacent_violators(steps: DataFrame) -> DataFrame:
    """Merge adjacent steps within each partition until the positive rate strictly increases."""

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for class_code, points in groupby(rows, itemgetter(0)):
            stack = []
            for _, low, high, pages, positives in points:
                while stack:
                    _, prev_low, _, prev_pages, prev_positives = stack[-1]
                    if prev_positives * pages < positives * prev_pages:
                        break
                    low, pages = prev_low, pages + prev_pages
                    positives += prev_positives
                    stack.pop()
                stack.append((class_code, low, high, pages, positives))
            yield pa.record_batch(dict(zip(_STEP_COLUMNS, zip(*stack))))

    return steps.sortWithinPartitions("class_code", "low").mapInArrow(
        pool_partition, steps.schema
    )


def _margin_bucket(margin: Column) -> Column:
    magnitude = F.least(F.abs(margin), F.lit(_WIDEST_MARGIN))
    return F.floor(F.signum(margin) * F.log1p(magnitude) * _BUCKETS_PER_LOG)
