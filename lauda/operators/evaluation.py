"""Classification metrics for DataFrames with true (``category``) and ``predicted`` labels.

The classes are heavily imbalanced, so macro F1 is the primary metric rather than accuracy. If a
``copies`` column is present, the scores use it as the row weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import share, total, lookup_value
from lauda.operators.duplicates import copies
from lauda.operators.labels import CLASSES

SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")

# Critical values of Student's t (two-sided, 5%) by fold count. Other counts are never significant.
CRITICAL_T = {5: 2.776, 10: 2.262}


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count pages per true and predicted class, with ``row_share`` normalized by true class."""
    cells_sql = ", ".join(
        f"struct({true_label}L AS category, {predicted_label}L AS predicted,"
        f" count_if(category = {true_label} AND predicted = {predicted_label}) AS pages,"
        f" count_if(category = {true_label}) AS support)"
        for true_label in CLASSES
        for predicted_label in CLASSES
    )
    return (
        predictions.groupBy(*by)
        .agg(F.expr(f"array({cells_sql})").alias("cells"))
        .select(*by, F.inline("cells"))
        .withColumn("row_share", F.try_divide("pages", "support"))
        .drop("support")
    )


def class_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 per group and class.

    The result also includes the ``support``, ``predictions`` and ``correct`` counts.
    """

    def count_pages(condition: Column) -> Column:
        return total(F.when(condition, copies(predictions)))

    def build_class_counts(label: int) -> Column:
        is_actual = F.col("category") == label
        is_predicted = F.col("predicted") == label
        return F.struct(
            F.lit(label).cast("long").alias("category"),
            count_pages(is_actual).alias("support"),
            count_pages(is_predicted).alias("predictions"),
            count_pages(is_actual & is_predicted).alias("correct"),
        )

    scores = {
        "precision_score": share("correct", "predictions"),
        "recall_score": share("correct", "support"),
        "f1_score": share(
            2 * F.col("correct"), F.col("support") + F.col("predictions")
        ),
    }
    counts_df = predictions.groupBy(*by).agg(
        F.array(*map(build_class_counts, CLASSES)).alias("tallies")
    )
    return counts_df.select(*by, F.inline("tallies")).withColumns(scores)


def f1_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report precision, recall and F1 per class, with their ``macro`` and ``weighted`` averages."""

    def build_report_line(name: Column, weight: Column) -> Column:
        return F.struct(name.alias("report_line"), weight.cast("long").alias("weight"))

    report_lines = F.array(
        build_report_line(F.col("category").cast("string"), F.lit(1)),
        build_report_line(F.lit("macro"), F.lit(1)),
        build_report_line(F.lit("weighted"), F.col("support")),
    )
    weight = F.col("weight")
    averages = [
        share(F.sum(F.col(score) * weight), F.sum(weight)).alias(score)
        for score in SCORE_COLUMNS
    ]
    return (
        class_scores(predictions, by)
        .select("*", F.inline(report_lines))
        .groupBy(*by, "report_line")
        .agg(F.sum("support").alias("support"), *averages)
    )


def overall_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``pages`` and ``correct`` counts, ``macro_f1`` and ``weighted_f1`` per group."""
    weighted_f1 = share(F.sum(F.col("f1_score") * F.col("support")), F.sum("support"))
    return (
        class_scores(predictions, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("pages"),
            F.sum("correct").alias("correct"),
            F.avg("f1_score").alias("macro_f1"),
            weighted_f1.alias("weighted_f1"),
        )
    )


def paired_t_tests(
    fold_scores: DataFrame, column: str, candidates: Sequence[str]
) -> DataFrame:
    """Run a paired t-test on macro F1 over shared folds for each pair of candidates in ``column``."""
    pivoted_df = (
        fold_scores.groupBy("fold").pivot(column, list(candidates)).max("macro_f1")
    )

    def build_t_test(first: str, second: str) -> Column:
        diff = pivoted_df[first] - pivoted_df[second]
        t_statistic = F.try_divide(
            F.avg(diff) * F.sqrt(F.count(diff)), F.stddev_samp(diff)
        )
        return F.struct(
            F.lit(first).alias("first"),
            F.lit(second).alias("second"),
            F.count(diff).cast("int").alias("folds"),
            F.avg(first).alias("mean_f1_first"),
            F.avg(second).alias("mean_f1_second"),
            F.avg(diff).alias("mean_difference"),
            F.when(F.min(diff) < F.max(diff), t_statistic).alias("t_statistic"),
        )

    t_tests = F.array(*[build_t_test(*pair) for pair in combinations(candidates, 2)])
    is_significant = F.abs("t_statistic") > lookup_value(
        F.col("folds"), CRITICAL_T, "double"
    )
    return (
        pivoted_df.agg(t_tests.alias("tests"))
        .select(F.inline("tests"))
        .withColumn("significant", F.coalesce(is_significant, F.lit(False)))
    )
