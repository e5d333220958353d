"""Ranking within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauda.session import materialize


def top_n_per_group(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    rank_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit within each partition before shuffling the groups.
    """
    if not by:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def with_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    Intended for a few large groups, such as classes, with non-null keys. A plain window would
    sort each group in a single task. Instead, the rows are range-partitioned, numbered within
    each partition, and offset by the group's row count in earlier partitions. The offset table
    has fewer rows than the number of partitions plus the number of groups.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumn("slice_no", F.spark_partition_id())
        .withColumn("serial", F.monotonically_increasing_id())
    )
    group_window = Window.partitionBy(*by)
    rows_before = F.sum("slice_rows").over(group_window.orderBy("slice_no")) - F.col(
        "slice_rows"
    )
    offsets = (
        partitioned.groupBy(*by, "slice_no")
        .agg(F.count("*").alias("slice_rows"), F.min("serial").alias("first_serial"))
        .select(
            *by,
            "slice_no",
            (rows_before - F.col("first_serial")).alias("shift"),
            F.sum("slice_rows").over(group_window).alias("group_size"),
        )
    )
    return partitioned.join(F.broadcast(offsets), [*by, "slice_no"]).select(
        *df.columns, (F.col("serial") + F.col("shift")).alias("position"), "group_size"
    )
