"""Detect mislabelled pages with confident learning.

Models are more confident on large classes than on small ones, so each class has its own threshold:
its mean predicted probability over the pages with that label (Northcutt, Jiang and Chuang, 2021).
A page that meets another class's threshold is a candidate for manual review. Misclassification
alone is not enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import lookup_value
from lauda.operators.evaluation import confusion_matrix
from lauda.operators.labels import filter_labelled

# A probability equal to its threshold must pass, regardless of floating-point summation order.
_ROUNDING_TOLERANCE = 1e-9


def flag_suspect_labels(probabilities: DataFrame) -> DataFrame:
    """Return one row per page, with a ``suspect`` flag for likely label errors.

    The input must be materialized and hold each page's ``id``, ``category`` and out-of-sample
    ``probability`` per ``class_code``, from any model. ``likely_category`` is the most probable
    class whose threshold the page meets, or null if there is none. Ties go to the page's own class,
    then to the lowest code. The label is suspect if that class's ``likely_probability`` exceeds
    ``own_probability``, which is 0 if the page's class is unknown to the model.
    """
    code = F.col("class_code")
    probability = F.col("probability")
    labelled = filter_labelled(probabilities)
    is_own_class = code == F.col("category")
    thresholds = dict(
        labelled.filter(is_own_class).groupBy(code).avg("probability").collect()
    )
    meets_threshold = (
        probability >= lookup_value(code, thresholds, "double") - _ROUNDING_TOLERANCE
    )
    best_candidate = F.max(
        F.when(meets_threshold, F.struct(probability, is_own_class, -code, code))
    )
    page_scores = labelled.groupBy("id", "category").agg(
        F.max(F.when(is_own_class, probability).otherwise(0.0)).alias(
            "own_probability"
        ),
        best_candidate["class_code"].alias("likely_category"),
        best_candidate["probability"].alias("likely_probability"),
    )
    is_suspect = F.col("likely_probability") > F.col("own_probability")
    return page_scores.withColumn("suspect", is_suspect.eqNullSafe(True))


def noise_matrix(flagged: DataFrame) -> DataFrame:
    """Count pages by given label and likely class, to show common labelling errors."""
    likely_label = F.when(F.col("suspect"), F.col("likely_category")).otherwise(
        F.col("category")
    )
    matrix = confusion_matrix(flagged.withColumn("predicted", likely_label))
    return matrix.withColumnRenamed("predicted", "likely_category")
