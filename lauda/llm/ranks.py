"""Exact ranking within groups of any size and number, for sort keys uniform over [0, 1)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    fraction_col: str,
    tiebreak_cols: Sequence[str],
    num_slices: Column | int = 8192,
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group, and the group size as ``group_rows``.

    Rows are ordered by ``fraction_col`` and then by ``tiebreak_cols``. Each group is split into
    ``num_slices`` equal-width ranges that are ranked independently, so only a group's per-slice
    counts pass through a single task. Null group keys form their own group.
    """
    slice_index = F.floor(F.col(fraction_col) * num_slices).alias("number")
    sliced = df.withColumn("slice", F.struct(*group_cols, slice_index))
    group_window = Window.partitionBy(*(F.col("slice")[name] for name in group_cols))
    rows_before = F.sum("count").over(group_window.orderBy("slice.number")) - F.col(
        "count"
    )
    offset_cols = {
        "before": rows_before,
        "group_rows": F.sum("count").over(group_window),
    }
    offsets = sliced.groupBy("slice").count().withColumns(offset_cols).drop("count")
    rank_in_slice = (
        F.row_number().over(
            Window.partitionBy("slice").orderBy(fraction_col, *tiebreak_cols)
        )
        - 1
    )
    return (
        sliced.withColumn("within", rank_in_slice)
        .join(offsets, "slice")
        .select(
            *df.columns, (F.col("before") + F.col("within")).alias("rank"), "group_rows"
        )
    )
