"""Exact quantiles, box plots and histograms of a metric over a few large groups.

Spark's exact ``percentile`` holds all distinct values of a group in the memory of a single task.
To avoid that, rows are first aggregated into value counts. The values are then partitioned into
narrow log-scale buckets (``band``), each bucket is sorted independently, and the cumulative size
of the preceding buckets gives every value its exact rank.

Groups are classes, metrics or stages: at most a few dozen, with non-null keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauda.functions.numbers import round_to_long, integer_divide
from lauda.operators.duplicates import copies
from lauda.session import materialize

QUARTILES = {"q1": 25, "q2": 50, "q3": 75}
IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``pages`` per group and non-null ``value``, as input for the other functions here."""
    counts = df.groupBy(*by, "value").agg(F.sum(copies(df)).alias("pages"))
    return materialize(counts).filter(F.col("value").isNotNull())


def summarize(
    counts: DataFrame, by: Sequence[str], percentiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute count, sum, mean, sample standard deviation, min, max and percentiles per group."""
    page_count = F.sum("pages")
    value = F.col("value").cast("double")
    value_sum = F.sum(value * F.col("pages"))
    square_sum = F.sum(value * value * F.col("pages"))
    variance_numerator = F.greatest(
        square_sum * page_count - value_sum * value_sum, F.lit(0.0)
    )
    return (
        _with_first_position(counts, by)
        .groupBy(*by)
        .agg(
            page_count.alias("pages"),
            value_sum.alias("sum_value"),
            (value_sum / page_count).alias("mean_value"),
            F.sqrt(
                F.try_divide(variance_numerator, page_count * (page_count - 1.0))
            ).alias("std_value"),
            F.min(value).alias("min_value"),
            *[
                _percentile(percent).alias(name)
                for name, percent in percentiles.items()
            ],
            F.max(value).alias("max_value"),
        )
    )


def compute_outlier_fences(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the quartiles and the IQR-based outlier fences for each group."""
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return summarize(counts, by).select(
        *by,
        *QUARTILES,
        (F.col("q1") - fence_offset).alias("lower_fence"),
        (F.col("q3") + fence_offset).alias("upper_fence"),
    )


def box_stats(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics for each group. Whiskers never end inside the box."""
    value = F.col("value").cast("double")
    within_lower = value >= F.col("lower_fence")
    within_upper = value <= F.col("upper_fence")
    return (
        counts.join(F.broadcast(compute_outlier_fences(counts, by)), list(by))
        .groupBy(*by, *QUARTILES)
        .agg(
            F.sum("pages").alias("pages"),
            F.least(F.min(F.when(within_lower, value)), "q1").alias("whisker_low"),
            F.greatest(F.max(F.when(within_upper, value)), "q3").alias("whisker_high"),
            F.sum(
                F.when(within_lower & within_upper, 0).otherwise(F.col("pages"))
            ).alias("outliers"),
        )
        .select(*by, "pages", *QUARTILES, "whisker_low", "whisker_high", "outliers")
    )


def histogram(
    counts: DataFrame, by: Sequence[str], bins: int, clip_percent: float = 100
) -> DataFrame:
    """Compute an equal-width histogram of an integer metric per group, including empty bins.

    Bins span from the minimum to ``cap``, the ``clip_percent`` percentile rounded down; larger
    values are clipped to ``cap``. If the two are equal, a range of width 1 is centered on that
    value. The rounded ``mean`` and ``median`` are computed before clipping.
    """
    ranges_df = summarize(counts, by, {"median": 50, "cap": clip_percent}).select(
        *by,
        F.col("min_value").cast("long").alias("least"),
        F.floor("cap").alias("cap"),
        round_to_long("mean_value").alias("mean"),
        round_to_long("median").alias("median"),
    )
    min_value = F.col("least")
    span = F.col("cap") - F.col("least")
    bin_index = F.when(span == 0, bins // 2).otherwise(
        F.least(
            integer_divide((F.col("value").cast("long") - min_value) * bins, span),
            F.lit(bins - 1),
        )
    )
    bin_counts_df = (
        counts.join(F.broadcast(ranges_df), list(by))
        .groupBy(*ranges_df.columns, bin_index.cast("int").alias("bin_no"))
        .agg(F.sum("pages").alias("pages"))
        .groupBy(*ranges_df.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "pages"))).alias(
                "filled"
            )
        )
    )

    def get_bin_edge(bin_no: Column) -> Column:
        unit_range_edge = min_value - 0.5 + bin_no / bins
        return F.when(span == 0, unit_range_edge).otherwise(
            min_value + bin_no * span / bins
        )

    bin_no = F.col("bin_no")
    return bin_counts_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *by,
        "bin_no",
        get_bin_edge(bin_no).alias("bin_low"),
        get_bin_edge(bin_no + 1).alias("bin_high"),
        F.coalesce(F.try_element_at("filled", bin_no), F.lit(0)).alias("pages"),
        "cap",
        "mean",
        "median",
    )


def _with_first_position(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each value's zero-based rank in its group (``first_position``) and ``group_pages``."""
    value = F.col("value").cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value) * 1e9) * 256)
    bucketed_df = counts.withColumn("band", bucket)

    group_window = Window.partitionBy(*by)
    bucket_offsets_df = (
        bucketed_df.groupBy(*by, "band")
        .agg(F.sum("pages").alias("pages"))
        .select(
            *by,
            "band",
            (F.sum("pages").over(group_window.orderBy("band")) - F.col("pages")).alias(
                "below_band"
            ),
            F.sum("pages").over(group_window).alias("group_pages"),
        )
    )
    cumulative_count = F.sum("pages").over(
        Window.partitionBy(*by, "band").orderBy("value")
    )
    return bucketed_df.join(bucket_offsets_df, [*by, "band"]).withColumn(
        "first_position", F.col("below_band") + cumulative_count - F.col("pages")
    )


def _percentile(percent: float) -> Column:
    """Build a linearly interpolated percentile aggregate, using integer arithmetic for the rank."""
    numerator, denominator = (Fraction(str(percent)) / 100).as_integer_ratio()
    scaled_position = (F.col("group_pages") - 1) * numerator
    lower_position = integer_divide(scaled_position, denominator)

    def get_value_at(position: Column) -> Column:
        return F.max(
            F.when(F.col("first_position") <= position, F.col("value").cast("double"))
        )

    low = get_value_at(lower_position)
    high = get_value_at(lower_position + 1)
    return low + (high - low) * F.max(scaled_position % denominator) / denominator
