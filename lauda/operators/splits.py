"""Helpers for combining several DataFrames into one report."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_source(
    tables: Mapping[str, DataFrame], column: str = "split_name"
) -> DataFrame:
    """Union tables with the same columns, adding each row's source name as the first column."""
    tagged_dfs = (
        df.select(F.lit(name).alias(column), "*") for name, df in tables.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), tagged_dfs)


def merge_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return unioned.agg(*[F.max(column).alias(column) for column in unioned.columns])
