"""Group near-duplicate pages into template families and assign group-aware validation folds.

Mass-filed or rescanned pages from one template differ only in a name or an OCR error. Splitting
them between training and validation leaks data, and exact deduplication does not prevent that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauda.functions.tokens import clean_tokens, build_ngrams
from lauda.operators.cleaning import FULL, RAW, with_full_tokens
from lauda.operators.duplicates import (
    BODY_KEY,
    distinct_bodies,
    join_results_to_duplicates,
)
from lauda.operators.joins import salted_join
from lauda.operators.labels import filter_labelled
from lauda.operators.ranking import with_position
from lauda.operators.similar_sets import cluster_similar_sets
from lauda.operators.splits import union_with_source
from lauda.operators.stop_lists import StopWords
from lauda.operators.training_set import NUM_FOLDS
from lauda.session import materialize

MIN_JACCARD = 0.7
SHINGLE_SIZE = 3


def find_template_families(
    sources: Mapping[str, DataFrame],
    stop_words: StopWords,
    min_jaccard: float = MIN_JACCARD,
    shingle_size: int = SHINGLE_SIZE,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Assign each labelled page in the sources to a template family and that family's ``fold``.

    Pages are linked if the shingles of their fully cleaned texts have a Jaccard similarity of at
    least ``min_jaccard``, and each connected component is a family. A page without tokens is a
    singleton, and duplicate rows within a source count once. A family's head is its first page by
    source order, then id. Folds are assigned round-robin, largest family first, stratified by the
    head's class.

    Returns ``source_name``, ``row_id``, ``category``, ``head_source``, ``head_id``, ``family_size``
    and ``fold``.
    """
    columns = (F.col("id").alias("row_id"), "category", RAW)
    labelled = {
        name: filter_labelled(df).select(*columns) for name, df in sources.items()
    }
    pages = union_with_source(labelled, "source_name")
    texts = materialize(
        with_full_tokens(distinct_bodies(pages), stop_words).select(
            BODY_KEY,
            "copies",
            F.monotonically_increasing_id().alias("node"),
            _shingle_hashes(F.col("tokens"), shingle_size).alias("elements"),
        )
    )
    clusters = cluster_similar_sets(texts.filter(F.size("elements") > 0), min_jaccard)
    clustered = materialize(
        texts.join(clusters, "node", "left").select(BODY_KEY, "copies", "root")
    )

    order_by = ["source_no", "row_id", "source_name"]
    singleton_key = F.when(F.isnull("root"), F.struct(*order_by, "category")).alias(
        "lone_page"
    )
    members = (
        materialize(join_results_to_duplicates(pages, clustered).distinct())
        .withColumn(
            "source_no", F.array_position(F.lit(list(sources)), F.col("source_name"))
        )
        .withColumn("family", F.struct("root", singleton_key))
    )
    head_cols = F.col("head.source_name").alias("head_source"), F.col(
        "head.row_id"
    ).alias("head_id")
    assigned = _assign_group_folds(members, order_by, num_folds)
    return assigned.select(
        "source_name", "row_id", "category", *head_cols, "family_size", "fold"
    )


def assign_family_folds(
    pages: DataFrame,
    min_jaccard: float = MIN_JACCARD,
    shingle_size: int = SHINGLE_SIZE,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Like :func:`find_template_families`, for a materialized, cleaned, deduplicated training set.

    Returns ``id``, ``head_id``, ``family_size`` and ``fold``.
    """
    tokenized = pages.select(
        F.col("id").alias("node"), clean_tokens(F.col(FULL)).alias("tokens")
    )
    shingles = tokenized.select(
        "node", _shingle_hashes(F.col("tokens"), shingle_size).alias("elements")
    )
    clusters = cluster_similar_sets(materialize(shingles), min_jaccard).toDF(
        "id", "family"
    )
    members = materialize(pages.select("id", "category").join(clusters, "id"))
    assigned = _assign_group_folds(members, ["id"], num_folds)
    return assigned.select(
        "id", F.col("head.id").alias("head_id"), "family_size", "fold"
    )


def count_leaked_pages(predictions: DataFrame) -> DataFrame:
    """Count the pages per ``fold`` whose family (``head_id``) also appears in another fold."""
    family_fold_counts = predictions.groupBy("head_id", "fold").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("category") == F.col("predicted")).alias("correct"),
    )
    return (
        family_fold_counts.withColumn(
            "folds", F.count("*").over(Window.partitionBy("head_id"))
        )
        .filter(F.col("folds") > 1)
        .groupBy("fold")
        .agg(
            F.sum("pages").alias("leaked_pages"),
            F.sum("correct").alias("leaked_correct"),
        )
    )


def _assign_group_folds(
    members: DataFrame, order_by: Sequence[str], num_folds: int
) -> DataFrame:
    """Add each family's ``head`` (first member by ``order_by``), ``family_size`` and ``fold``."""
    families = members.groupBy("family").agg(
        F.min(F.struct(*order_by, "category")).alias("head"),
        F.count("*").alias("family_size"),
    )
    heads = families.select("*", "head.*")
    ranked = with_position(heads, ["category"], [F.desc("family_size"), *order_by])
    family_folds = ranked.select(
        *families.columns, (F.col("position") % num_folds).cast("int").alias("fold")
    )
    return salted_join(members, family_folds, ["family"], frequency="family_size")


def _shingle_hashes(tokens: Column, size: int) -> Column:
    """Return distinct 64-bit shingle hashes. A text shorter than ``size`` forms one shingle."""
    shingles = build_ngrams(
        tokens, F.greatest(F.least(F.size(tokens), F.lit(size)), F.lit(1))
    )
    return F.array_distinct(F.transform(shingles, lambda shingle: F.xxhash64(shingle)))
