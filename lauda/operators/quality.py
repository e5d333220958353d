"""Data quality checks on raw tables: shape, missing values, encoding and ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions import patterns, text
from lauda.operators.cleaning import RAW, unwrap_body
from lauda.operators.labels import is_labelled
from lauda.operators.splits import union_with_source


def first_rows_by_id(pages: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the lowest ids, since a DataFrame has no inherent row order."""
    return pages.orderBy("id", *pages.drop("id").columns).limit(n)


def drop_null_text(pages: DataFrame, column: str = RAW) -> DataFrame:
    """Drop rows whose text is null. Empty strings are kept."""
    return pages.filter(F.col(column).isNotNull())


def table_profile(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, table shape, and non-null and null counts per split and column."""

    def profile(df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.lit(len(df.columns)).alias("n_columns"),
                F.count("*").alias("n_rows"),
                F.count(name).alias("n_filled"),
                (F.count("*") - F.count(name)).alias("n_null"),
            )
            for name, data_type in df.dtypes
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_with_source({name: profile(df) for name, df in splits.items()})


def encoding_state(page_text: Column) -> Column:
    """Classify unwrapped text as empty, ASCII, repairable, unrepairable or correctly encoded."""
    return (
        F.when(page_text == "", "empty")
        .when(page_text.rlike(patterns.ASCII_TEXT), "ascii")
        .when(text.repair_encoding(page_text) != page_text, "repaired")
        .when(page_text.rlike(patterns.MOJIBAKE_PAIR), "unrepairable")
        .otherwise("sound")
    )


def count_encoding_states(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Count pages per split and :func:`encoding_state`."""
    pages = unwrap_body(
        union_with_source({name: df.select(RAW) for name, df in splits.items()})
    )
    return pages.groupBy(
        "split_name", encoding_state(F.col("text")).alias("encoding_state")
    ).agg(F.count("*").alias("pages"), F.count_if("wrapped").alias("wrapped_pages"))


def validate_submission(submission: DataFrame, test_pages: DataFrame) -> DataFrame:
    """Return a ``status`` for every id in either table. The submission is valid if all are ``ok``."""
    submitted_counts = submission.groupBy("id").agg(
        F.count("*").alias("listed_rows"),
        F.count_if(is_labelled()).alias("classed_rows"),
    )
    expected_ids = test_pages.select("id", F.lit(True).alias("expected"))
    status = (
        F.when(F.col("listed_rows").isNull(), "missing")
        .when(F.col("expected").isNull(), "unknown")
        .when(F.col("listed_rows") > 1, "repeated")
        .when(F.col("classed_rows") == 0, "bad_category")
        .otherwise("ok")
    )
    return submitted_counts.join(expected_ids, "id", "full").select(
        "id",
        F.coalesce("listed_rows", F.lit(0)).alias("listed_rows"),
        status.alias("status"),
    )
