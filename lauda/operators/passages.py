"""Detect letterheads and boilerplate as long token sequences shared by many distinct pages.

Unlike line matching, this also works on pages that have lost their line breaks. Every part of a
shared passage is also shared, so it is enough to count shingles (token n-grams) of the minimum
length and merge those that overlap on a page. A first counting pass, using four bytes per shingle,
prunes nearly all of them. The rest are pre-aggregated per batch and shuffled as 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions import batches, run_hashes
from lauda.functions.numbers import total
from lauda.functions.tokens import clean_tokens
from lauda.operators.cleaning import BASIC
from lauda.operators.hash_counts import (
    HASH_COLUMNS,
    count_hashes,
    build_frequent_hash_filter,
    broadcast_hash_filter,
)
from lauda.operators.joins import get_broadcast_limit, fits_broadcast, salted_join
from lauda.session import materialize, repartition_across_cores

SHINGLE_SIZE = 10
MIN_TEXTS = 5

_HASH_BYTES = 16
_BYTES_PER_TOKEN = 8


@dataclass(frozen=True)
class SharedPassages:
    """A materialized table of shared shingles (``runs``), each ``run_tokens`` tokens long."""

    runs: DataFrame
    run_tokens: int

    @classmethod
    def find(
        cls,
        pages: DataFrame,
        shingle_size: int = SHINGLE_SIZE,
        min_texts: int = MIN_TEXTS,
        column: str = BASIC,
    ) -> SharedPassages:
        """Find the shingles that occur in at least ``min_texts`` distinct texts.

        ``pages`` must be cleaned and materialized. Duplicate texts and repeats within a text
        count once.
        """
        if shingle_size < 1:
            raise ValueError("A run needs at least one token.")
        texts, text_bytes = _distinct_texts(pages, column)
        tokenized = texts.select(clean_tokens(F.col(column)).alias("tokens"))
        hashed = tokenized.select(*run_hashes.token_hashes(F.col("tokens")))
        estimated_tokens = text_bytes // _BYTES_PER_TOKEN

        def hash_batch(batch: pa.RecordBatch) -> np.ndarray:
            return run_hashes.hash_ngrams(batch.columns, shingle_size)[-1]

        hash_filter = build_frequent_hash_filter(
            hashed.select("highs"), hash_batch, estimated_tokens, min_texts
        )

        def count_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            row_indices, _, high, low = run_hashes.hash_ngrams(
                batch.columns, shingle_size
            )
            mask = run_hashes.might_contain(hash_filter.value, high)
            return run_hashes.count_rows_by_hash(
                high[mask], low[mask], row_indices[mask]
            )

        shingles = count_hashes(hashed, count_batch, estimated_tokens, min_texts)
        return cls(shingles.withColumnRenamed("count", "texts"), shingle_size)

    def strip(
        self, pages: DataFrame, keys: Sequence[str], column: str = BASIC
    ) -> DataFrame:
        """Remove shared passages from any cleaned, materialized pages that are unique by ``keys``.

        Adds the remaining ``text``, the ``tokens_removed`` count, and ``passages_removed``, the
        number of contiguous spans removed. Shingles created by the removal itself are kept.
        """
        # Keep the tokens between the end of one shingle and the start of the next.
        starts = F.col("starts")
        num_tokens = F.size("tokens")
        ends = F.transform(starts, lambda start: start + self.run_tokens)
        gaps = F.zip_with(
            F.array_prepend(ends, 0),
            F.array_append(starts, num_tokens),
            lambda end, start: F.slice(
                "tokens", end + 1, F.greatest(start - end, F.lit(0))
            ),
        )
        inner_gaps = F.filter(
            "kept",
            lambda gap, index: (index > 0)
            & (index < F.size(starts))
            & (F.size(gap) > 0),
        )
        remaining_text = F.array_join(F.flatten("kept"), " ")
        output_columns = {
            "text": F.when(F.size(starts) > 0, remaining_text).otherwise(F.col(column)),
            "tokens_removed": (num_tokens - F.size(F.flatten("kept"))).cast("long"),
            "passages_removed": (F.size(starts) > 0).cast("long") + F.size(inner_gaps),
        }
        return (
            self._with_starts(pages, keys, column)
            .withColumn("tokens", _tokenize_if_matched(column))
            .withColumn("kept", gaps)
            .withColumns(output_columns)
            .drop("starts", "tokens", "kept")
        )

    def locate(
        self, pages: DataFrame, keys: Sequence[str], column: str = BASIC
    ) -> DataFrame:
        """Return one row per span that :meth:`strip` would remove, with its page's other columns.

        Adds the ``passage``, its length in ``tokens``, and the ``tokens_before`` and
        ``tokens_after`` counts.
        """

        def boundary_starts(offset: int) -> Column:
            def is_boundary(start: Column, index: Column) -> Column:
                distance = F.abs(F.get("starts", index + offset) - start)
                return distance.isNull() | (distance > self.run_tokens)

            return F.filter("starts", is_boundary)

        def build_span(first_start: Column, last_start: Column) -> Column:
            length = last_start + self.run_tokens - first_start
            return F.struct(
                F.concat_ws(" ", F.slice("words", first_start + 1, length)).alias(
                    "passage"
                ),
                length.cast("long").alias("tokens"),
                first_start.cast("long").alias("tokens_before"),
                (F.size("words") - first_start - length)
                .cast("long")
                .alias("tokens_after"),
            )

        spans = F.zip_with(boundary_starts(-1), boundary_starts(1), build_span)
        return (
            self._with_starts(pages, keys, column)
            .withColumn("words", _tokenize_if_matched(column))
            .select(*pages.drop(column).columns, F.inline(spans))
        )

    def _with_starts(
        self, pages: DataFrame, keys: Sequence[str], column: str
    ) -> DataFrame:
        """Add ``starts``, the sorted token offsets of all shared shingles in each page.

        Uses a map-side lookup if the shared hashes are small enough to broadcast. Otherwise,
        prunes the pages' shingles with a fixed-size hash filter and joins the rest.
        """
        spark = pages.sparkSession
        shingle_size = self.run_tokens
        hash_filter = broadcast_hash_filter(self.runs)
        hashes = run_hashes.token_hashes(clean_tokens(F.col(column)))

        def prefilter_shingles(highs: pa.Array, lows: pa.Array) -> list[np.ndarray]:
            row_indices, starts, high, low = run_hashes.hash_ngrams(
                [highs, lows], shingle_size
            )
            mask = run_hashes.might_contain(hash_filter.value, high)
            return [values[mask] for values in (row_indices, starts, high, low)]

        if self.runs.count() * _HASH_BYTES <= get_broadcast_limit(spark):
            halves = (
                half.to_numpy()
                for half in self.runs.select(*HASH_COLUMNS).toArrow().columns
            )
            broadcast_hashes = spark.sparkContext.broadcast(
                np.sort(run_hashes.whole(*halves))
            )

            @F.arrow_udf("array<int>")
            def find_shared_starts(highs: pa.Array, lows: pa.Array) -> pa.Array:
                row_indices, starts, high, low = prefilter_shingles(highs, lows)
                shingles = run_hashes.whole(high, low)
                shared = broadcast_hashes.value
                is_shared = shared.searchsorted(
                    shingles, "right"
                ) > shared.searchsorted(shingles)
                return batches.build_list_array(
                    starts[is_shared], row_indices[is_shared], len(highs)
                )

            return pages.withColumn("starts", find_shared_starts(*hashes))

        @F.arrow_udf(
            f"array<struct<start: int, {HASH_COLUMNS[0]}: long, {HASH_COLUMNS[1]}: long>>"
        )
        def find_candidate_shingles(highs: pa.Array, lows: pa.Array) -> pa.Array:
            row_indices, *fields = prefilter_shingles(highs, lows)
            shingles = pa.StructArray.from_arrays(fields, ["start", *HASH_COLUMNS])
            return batches.build_list_array(shingles, row_indices, len(highs))

        candidates = pages.select(*keys, F.inline(find_candidate_shingles(*hashes)))
        matches = (
            salted_join(candidates, self.runs, HASH_COLUMNS, frequency="texts")
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list("start")).alias("starts"))
        )
        joined = pages.join(matches, list(keys), "left")
        return joined.withColumn("starts", F.coalesce("starts", F.array()))


def _tokenize_if_matched(column: str) -> Column:
    """Tokenize texts with non-empty ``starts``. Others get an empty array, and null stays null."""
    is_unmatched = (F.size("starts") == 0) & F.isnotnull(column)
    return F.when(is_unmatched, F.array()).otherwise(clean_tokens(F.col(column)))


def _distinct_texts(pages: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Return the deduplicated texts and their approximate total size in bytes.

    Texts with a unique hash skip the shuffle if the duplicate hashes can be broadcast.
    """
    hashed = pages.select(column, F.xxhash64(column).alias("text_hash"))
    aggregates = F.count("*").alias("copies"), F.max(F.octet_length(column)).alias(
        "bytes"
    )
    hash_stats = materialize(hashed.groupBy("text_hash").agg(*aggregates))
    [(text_bytes,)] = hash_stats.agg(total("bytes")).collect()
    duplicate_hashes = hash_stats.filter(F.col("copies") > 1).select("text_hash")
    if not fits_broadcast(duplicate_hashes):
        return (
            repartition_across_cores(pages.select(column), column).distinct(),
            text_bytes,
        )
    unique_texts, duplicate_texts = (
        hashed.join(F.broadcast(duplicate_hashes), "text_hash", how).select(column)
        for how in ("left_anti", "left_semi")
    )
    return unique_texts.union(duplicate_texts.distinct()), text_bytes
