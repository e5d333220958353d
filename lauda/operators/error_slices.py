"""Classifier error analysis, sliced by page length, encoding and duplicate status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.functions.measures import word_count
from lauda.functions.numbers import integer_divide
from lauda.functions.text import digest
from lauda.operators.cleaning import RAW, unwrap_body
from lauda.operators.evaluation import overall_scores
from lauda.operators.joins import lookup
from lauda.operators.labels import is_labelled
from lauda.operators.quality import encoding_state
from lauda.operators.ranking import top_n_per_group
from lauda.session import materialize

SLICE_KINDS = ("length", "encoding", "copies")
LENGTH_BUCKET_WIDTH = 100

_SLICE_KEYS = ["slice_kind", "slice_name"]


def with_slices(predictions: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``length_slice``, ``encoding_slice`` and ``copies_slice`` by joining pages on ``id``.

    ``copies_slice`` is ``single``, ``copied``, or ``conflicting`` if the duplicates have different
    labels. Predictions whose ID is missing from the corpus get ``unknown`` in every slice column.
    """
    num_words = F.coalesce(word_count(F.col(RAW)), F.lit(0))
    attributes_df = materialize(
        unwrap_body(pages).select(
            "id",
            F.when(is_labelled(), F.col("category")).alias("label"),
            digest(F.col(RAW)).alias("digest"),
            (integer_divide(num_words, LENGTH_BUCKET_WIDTH) * LENGTH_BUCKET_WIDTH)
            .cast("string")
            .alias("length_slice"),
            encoding_state(F.col("text")).alias("encoding_slice"),
        )
    )
    duplicate_status = F.when(F.min("label") < F.max("label"), "conflicting").otherwise(
        "copied"
    )
    duplicates_df = materialize(
        attributes_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.count("*").alias("rows"), duplicate_status.alias("copies_slice"))
        .filter(F.col("rows") > 1)
    )
    slice_columns = [f"{kind}_slice" for kind in SLICE_KINDS]
    sliced_df = lookup(
        attributes_df, duplicates_df, ["digest"], frequency="rows"
    ).fillna("single", "copies_slice")
    return predictions.join(
        sliced_df.select("id", *slice_columns), "id", "left"
    ).fillna("unknown", slice_columns)


def slice_scores(sliced_df: DataFrame) -> DataFrame:
    """Compute the scores and most frequent misclassification per slice and for ``all`` pages.

    Ties are broken by the lowest true class, then the lowest predicted class.
    """
    kinds, slice_columns = zip(
        ("all", F.lit("all")), *((kind, f"{kind}_slice") for kind in SLICE_KINDS)
    )
    slices = F.explode(
        F.map_from_arrays(F.lit(list(kinds)), F.array(*slice_columns))
    ).alias(*_SLICE_KEYS)
    confusion_df = materialize(
        sliced_df.select("category", "predicted", slices)
        .groupBy(*_SLICE_KEYS, "category", "predicted")
        .agg(F.count("*").alias("copies"))
    )
    errors_df = confusion_df.filter(F.col("category") != F.col("predicted"))
    ranked_df = top_n_per_group(
        errors_df, 1, [F.desc("copies"), "category", "predicted"], "rank", _SLICE_KEYS
    )
    top_errors_df = ranked_df.drop("rank").toDF(
        *_SLICE_KEYS, "worst_category", "worst_predicted", "worst_pages"
    )
    return (
        overall_scores(confusion_df, _SLICE_KEYS)
        .join(top_errors_df, _SLICE_KEYS, "left")
        .fillna(0, "worst_pages")
    )
