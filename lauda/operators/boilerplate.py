"""Boilerplate removal: letterheads, footers and seals, detected as lines shared by many pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.functions import tokens
from lauda.functions.text import digest
from lauda.operators.cleaning import RAW, REPAIR_STEPS, apply_steps
from lauda.operators.joins import lookup
from lauda.session import materialize


def shared_lines(pages: DataFrame, min_texts: int = 5) -> DataFrame:
    """Return digests of the lines found in at least ``min_texts`` distinct multi-line texts."""
    texts = _with_lines(pages.filter(F.col(RAW).contains("\n")))
    distinct_lines = F.when(F.size("lines") > 1, F.array_distinct("lines"))
    return (
        texts.select(digest(F.col("text")).alias("text_digest"), "lines")
        .select("text_digest", F.explode(distinct_lines).alias("line"))
        .groupBy(digest(F.col("line")).alias("line_digest"))
        .agg(F.count_distinct("text_digest").alias("texts"))
        .filter(F.col("texts") >= min_texts)
    )


def strip_repeated_lines(pages: DataFrame, min_texts: int = 5) -> DataFrame:
    """Return each page's repaired ``text`` without shared lines, and a ``lines_removed`` count."""
    return strip_boilerplate_lines(
        pages, materialize(shared_lines(pages, min_texts)), ["id"]
    )


def strip_boilerplate_lines(
    pages: DataFrame, boilerplate: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the lines in a materialized :func:`shared_lines` table, possibly from other pages.

    Single-line pages are never boilerplate. Most pages have no line break and bypass the join.
    """
    has_newline = F.coalesce(F.col(RAW).contains("\n"), F.lit(False))

    single_line_pages = _with_lines(pages.filter(~has_newline)).select(
        *keys,
        F.array_join("lines", "").alias("text"),
        F.lit(0).cast("long").alias("lines_removed"),
    )
    lines = (
        _with_lines(pages.filter(has_newline))
        .select(*keys, "lines", (F.size("lines") > 1).alias("multi_line"))
        .select(
            *keys, "multi_line", F.posexplode_outer("lines").alias("line_no", "line")
        )
        .withColumn("line_digest", digest(F.col("line")))
    )
    is_boilerplate = F.col("multi_line") & F.col("texts").isNotNull()
    content_lines = F.sort_array(
        F.collect_list(F.when(~is_boilerplate, F.struct("line_no", "line")))
    )
    stripped_pages = (
        lookup(lines, boilerplate, ["line_digest"])
        .groupBy(*keys)
        .agg(
            F.array_join(content_lines["line"], "\n").alias("text"),
            F.count_if(is_boilerplate).alias("lines_removed"),
        )
    )
    return single_line_pages.unionByName(stripped_pages)


def _with_lines(pages: DataFrame) -> DataFrame:
    return apply_steps(pages, REPAIR_STEPS).withColumn(
        "lines", tokens.lines(F.col("text"))
    )
