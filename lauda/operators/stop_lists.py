"""Stop word removal for stop lists of any size.

A list small enough to broadcast is an in-memory collection. A larger one remains a stored table of
distinct words in a ``word`` column and is applied with an anti join. Both give the same result.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauda.functions.tokens import remove_stop_words
from lauda.operators.joins import salted_join
from lauda.session import materialize, create_literal_df

StopWords = Collection[str] | DataFrame


def to_stop_words_df(spark: SparkSession, stop_words: StopWords) -> DataFrame:
    """Return the stop words as a DataFrame with a ``word`` column."""
    if isinstance(stop_words, DataFrame):
        return stop_words
    return create_literal_df(
        spark, [(word,) for word in sorted(stop_words)], "word string"
    )


def exclude_from_stop_words(
    stop_words: StopWords, allowlist: Collection[str]
) -> StopWords:
    """Remove a small ``allowlist`` from the stop words so that those words stay in the text."""
    if isinstance(stop_words, DataFrame):
        return stop_words.filter(~F.col("word").isin(sorted(allowlist)))
    return frozenset(stop_words).difference(allowlist)


def drop_stop_terms(counts: DataFrame, stop_words: StopWords) -> DataFrame:
    """Drop rows whose ``term`` is a stop word. With few rows per term, the join is not skewed."""
    stop_words_df = to_stop_words_df(counts.sparkSession, stop_words)
    return counts.join(stop_words_df, F.col("term") == F.col("word"), "left_anti")


def with_kept_tokens(
    pages: DataFrame, tokens: Column, stop_words: StopWords, output_col: str = "tokens"
) -> DataFrame:
    """Add ``output_col``: the tokens without stop words, preserving order, duplicates and nulls.

    A collection is applied without a shuffle. A DataFrame is joined to the exploded tokens, which
    are then shuffled to regroup them by page, so a stream must be processed per micro-batch.
    """
    if isinstance(stop_words, DataFrame):
        return _drop_by_join(
            pages.withColumn(output_col, tokens), output_col, stop_words
        )
    return pages.withColumn(output_col, remove_stop_words(tokens, stop_words))


def _drop_by_join(pages: DataFrame, column: str, stop_words_df: DataFrame) -> DataFrame:
    # Ids may be missing or duplicated, so add a surrogate key and materialize to keep it stable.
    row_id = F.monotonically_increasing_id().alias("row")
    rows = materialize(pages.select(row_id, F.struct("*").alias("page")))
    tokens = F.col("page")[column]

    words = rows.select("row", F.posexplode(tokens).alias("position", "word"))
    ordered_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    filtered_words = salted_join(words, stop_words_df, ["word"], "left_anti")
    regrouped = filtered_words.groupBy("row").agg(ordered_words.alias("kept"))

    filtered_tokens = F.when(tokens.isNotNull(), F.coalesce("kept", F.array()))
    joined = rows.join(regrouped, "row", "left")
    return joined.select(
        F.col("page").withField(column, filtered_tokens).alias("page")
    ).select("page.*")
