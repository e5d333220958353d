"""Class codes, class names and label distribution statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauda.functions import text
from lauda.functions.numbers import percentage, total, lookup_value

UNLABELLED = -1
CLASSES = (0, 1, 2, 3, 4)
VALID_CODES = (UNLABELLED, *CLASSES)


def is_valid() -> Column:
    """Check whether ``category`` is in the class dictionary, which includes the unlabelled code."""
    return F.col("category").isin(*VALID_CODES)


def is_labelled() -> Column:
    """Check whether ``category`` is one of the five document types."""
    return F.col("category").isin(*CLASSES)


def valid_pages(pages: DataFrame) -> DataFrame:
    """Drop pages with a null or undefined code. Unlabelled pages are kept."""
    return pages.filter(is_valid())


def filter_labelled(pages: DataFrame) -> DataFrame:
    """Keep the pages labelled with one of the document types."""
    return pages.filter(is_labelled())


def pages_of_class(pages: DataFrame, category: int) -> DataFrame:
    """Keep the pages of one class."""
    return pages.filter(F.col("category") == category)


def with_class_name(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the accented ``class_name``; null for a code outside the dictionary."""
    return df.join(_class_name_lookup(labels, "class_name"), "category", "left")


def with_plain_name(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the unaccented ``plain_name``, or ``Classe <code>`` where the dictionary has none."""
    fallback = F.concat(F.lit("Classe "), F.col("category").cast("string"))
    joined = df.join(_class_name_lookup(labels, "plain_name"), "category", "left")
    return joined.withColumn("plain_name", F.coalesce("plain_name", fallback))


def fill_missing_classes(class_stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per class with its name and statistics; missing classes get nulls."""
    return labels.select("category", "class_name").join(class_stats, "category", "left")


def label_counts(pages: DataFrame) -> DataFrame:
    """Count pages per non-null code, including undefined codes."""
    non_null = pages.filter(F.col("category").isNotNull())
    return non_null.groupBy("category").agg(F.count("*").alias("pages"))


def class_sizes(pages: DataFrame) -> dict[int, int]:
    """Collect the page count of each valid code present, sorted by code (at most six entries)."""
    return dict(sorted(label_counts(valid_pages(pages)).collect()))


def class_distribution(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the count and percentage of valid pages in each class."""
    total_pages = F.sum("pages").over(Window.partitionBy())
    counts = label_counts(valid_pages(pages))
    distribution = counts.withColumn("pct", percentage(F.col("pages"), total_pages, 2))
    return fill_missing_classes(distribution, labels)


def class_imbalance(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the largest and smallest class and their size ratio.

    Ties go to the lowest code.
    """
    counts = with_class_name(label_counts(valid_pages(pages)), labels)
    return counts.agg(
        total("pages").alias("valid_pages"),
        F.min_by("class_name", F.struct(-F.col("pages"), "category")).alias(
            "largest_class"
        ),
        F.max("pages").alias("largest_pages"),
        F.min_by("class_name", F.struct("pages", "category")).alias("smallest_class"),
        F.min("pages").alias("smallest_pages"),
        F.bround(F.max("pages") / F.min("pages"), 2).alias("ratio"),
    )


def class_examples(
    pages: DataFrame, labels: DataFrame, max_chars: int = 400
) -> DataFrame:
    """Return the start of each class's lowest-id page. The ids are found without scanning text."""
    valid = valid_pages(pages)
    first_ids = valid.groupBy("category").agg(F.min("id").alias("id"))
    first_pages = valid.join(F.broadcast(first_ids), ["category", "id"])
    # Freshly loaded files may contain duplicate ids, so aggregate to one example per class.
    examples = first_pages.groupBy("category", "id").agg(
        F.min(text.trim(F.substring("body", 1, max_chars))).alias("excerpt")
    )
    return with_class_name(examples, labels).select(
        "category", "class_name", "id", "excerpt"
    )


def class_weights(pages: DataFrame) -> DataFrame:
    """Compute a balanced ``weight`` per document type, so every type has the same total weight."""
    mean_size = F.avg("pages").over(Window.partitionBy())
    return label_counts(filter_labelled(pages)).withColumn(
        "weight", mean_size / F.col("pages")
    )


def balanced_weight(sizes: Mapping[int, int]) -> Column:
    """Return the :func:`class_weights` weight for a row's ``category``, from known class sizes."""
    total_pages = sum(sizes.values())
    weights = {
        category: total_pages / (len(sizes) * size) for category, size in sizes.items()
    }
    return lookup_value(F.col("category"), weights, "double")


def _class_name_lookup(labels: DataFrame, name_col: str) -> DataFrame:
    """Return a broadcast lookup table with one name per valid code (six rows)."""
    return F.broadcast(labels.filter(is_valid()).select("category", name_col))
