"""Exact deduplication. Courts file identical text in bulk, so one text can dominate a corpus.

The aggregations here are hash aggregates with a small buffer per text. Duplicates are partially
aggregated within each task before the shuffle, so a hot key does not produce a skewed partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions import batches
from lauda.functions.numbers import total
from lauda.functions.text import digest
from lauda.functions.vectors import argmax
from lauda.operators.joins import salted_join
from lauda.operators.labels import CLASSES
from lauda.operators.splits import union_with_source

BODY_KEY = "body_key"

_NEARBY_BYTES = 32 * 1024 * 1024


def deduplicate_with_counts(pages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``body`` and group, with its occurrence count in ``copies``.

    Term and length reports use ``copies`` as a row weight, so deduplicating first produces the
    same report while cleaning and tokenizing each text only once.
    """
    return pages.groupBy(*by, "body").agg(F.sum(copies(pages)).alias("copies"))


def deduplicate_within_partitions(
    pages: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_with_counts`, but without a shuffle.

    Each task only merges duplicates within a bounded buffer, so a text may still have several rows.
    """
    keys = [*by, "body"]
    weighted_df = pages.select(*keys, copies(pages).cast("long").alias("copies"))

    def aggregate_batches(record_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(record_batches)
        sums = batches.sum_by(
            {key: table[key] for key in keys}, {"copies": table["copies"]}
        )
        return sums.to_batches()

    def deduplicate_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in record_batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _NEARBY_BYTES:
                yield from aggregate_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from aggregate_batches(buffer)

    return weighted_df.mapInArrow(
        deduplicate_partition, weighted_df.schema.toNullable()
    )


def copies(df: DataFrame) -> Column:
    """Return the row weight in pages: the ``copies`` column if present, otherwise 1."""
    return F.col("copies") if "copies" in df.columns else F.lit(1).cast("long")


def distinct_bodies(pages: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per ``body``, with ``body_key``, ``copies`` and any extra aggregates.

    Run expensive transformations on these rows, then join the results back to the pages with
    :func:`join_results_to_duplicates`. A null body is treated as an empty string.
    """
    filled_df = pages.fillna("", "body")
    distinct_df = filled_df.groupBy("body").agg(
        F.count("*").alias("copies"), *aggregates
    )
    return distinct_df.withColumn(BODY_KEY, digest(F.col("body")))


def join_results_to_duplicates(pages: DataFrame, results: DataFrame) -> DataFrame:
    """Replace each page's ``body`` with the matching row of ``results``.

    ``results`` must be materialized and contain ``body_key`` and ``copies``.
    """
    keyed_df = (
        pages.fillna("", "body")
        .withColumn(BODY_KEY, digest(F.col("body")))
        .drop("body")
    )
    return salted_join(keyed_df, results, [BODY_KEY], frequency="copies").drop(
        BODY_KEY, "copies"
    )


def deduplicate_keep_first(pages: DataFrame, keep_text: bool = True) -> DataFrame:
    """Keep the lowest ``id`` per text, with its ``category`` and the number of ``copies``.

    If ``keep_text`` is false, ``body`` is omitted and only its hash is shuffled.
    """
    deduplicated_df = pages.groupBy("body" if keep_text else digest(F.col("body"))).agg(
        F.min("id").alias("id"),
        F.min_by("category", "id").alias("category"),
        F.count("*").alias("copies"),
    )
    return deduplicated_df.select(
        "id", *(["body"] if keep_text else []), "category", "copies"
    )


def duplicate_count(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Count the duplicate pages in each split. All null bodies count as one text."""

    def count_duplicates(pages: DataFrame) -> DataFrame:
        body_counts_df = pages.groupBy(digest(F.col("body"))).count()
        return body_counts_df.agg(
            total("count").alias("pages"),
            F.count("*").alias("distinct_bodies"),
            total(F.col("count") - 1).alias("duplicates"),
        )

    return union_with_source(
        {name: count_duplicates(pages) for name, pages in splits.items()}
    )


def duplicate_groups(pages: DataFrame) -> DataFrame:
    """Return one row per duplicated text, showing whether its duplicates have consistent labels."""
    grouped = pages.filter(F.col("body").isNotNull()).groupBy(digest(F.col("body")))
    groups_df = grouped.agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        F.array(*[F.count_if(F.col("category") == label) for label in CLASSES]).alias(
            "votes"
        ),
    )
    label_counts = F.col("votes")
    return groups_df.filter(F.col("copies") > 1).select(
        "first_id",
        "copies",
        sum(label_counts[label] for label in CLASSES).alias("labelled_copies"),
        F.size(F.filter(label_counts, lambda count: count > 0))
        .cast("long")
        .alias("n_classes"),
        F.when(F.array_max(label_counts) > 0, argmax(label_counts)).alias(
            "top_category"
        ),
    )
