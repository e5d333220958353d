"""Class balancing for training sets by undersampling and oversampling.

These operators scan their input more than once, so pass a materialized table. Randomness comes from
hashing ids with a seed, so results are deterministic regardless of row order or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import integer_divide
from lauda.operators.labels import class_sizes
from lauda.operators.neighbours import POINTS_PER_BLOCK, find_class_neighbours
from lauda.operators.page_vectors import with_distance_from_mean
from lauda.operators.ranking import with_position
from lauda.session import materialize, repartition_across_cores

_REPEAT_CHUNK_SIZE = 10_000


def undersample(pages: DataFrame, seed: int = 0) -> DataFrame:
    """Randomly sample every class down to the size of the smallest, numbered in ``draw_no``."""
    sampled = _truncate_to_smallest_class(pages, F.xxhash64("id", F.lit(seed)))
    return sampled.select(*pages.columns, (F.col("position") + 1).alias("draw_no"))


def undersample_by_centroid(points: DataFrame) -> DataFrame:
    """Reduce every class to the size of the smallest, keeping the pages nearest its centroid."""
    distances = materialize(
        with_distance_from_mean(points, "category").drop("embedding")
    )
    return _truncate_to_smallest_class(distances, F.col("distance")).select(
        distances.columns
    )


def with_oversampling_counts(pages: DataFrame) -> DataFrame:
    """Add the number of ``appearances`` each page needs for its class to match the largest."""
    max_class_size = max(class_sizes(pages).values(), default=0)
    ranked = with_position(pages, ["category"], ["id"])
    return ranked.select(
        *pages.columns, _allocate_evenly(F.lit(max_class_size)).alias("appearances")
    )


def oversample(pages: DataFrame) -> DataFrame:
    """Repeat pages until every class is as large as the largest, numbered in ``copy_no``."""
    return repeat_rows(with_oversampling_counts(pages), "appearances", "copy_no")


def generate_smote_samples(
    points: DataFrame,
    num_neighbours: int = 5,
    seed: int = 0,
    block_points: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Generate synthetic points so every class matches the largest (SMOTE; Chawla et al., 2002).

    Source points are chosen round-robin within a class. Each sample is a random interpolation
    between its source and one of the source's nearest neighbours. Single-point classes are skipped.
    """
    sizes = class_sizes(points)
    max_class_size = max(sizes.values(), default=0)
    minority_sizes = {
        category: size for category, size in sizes.items() if 2 <= size < max_class_size
    }
    minority_points = points.filter(F.col("category").isin(*minority_sizes)).select(
        "id", "category", "embedding"
    )

    pairs = find_class_neighbours(
        minority_points, minority_sizes, num_neighbours, seed, block_points
    )
    sources = (
        with_position(minority_points, ["category"], ["id"])
        .withColumn("turns", _allocate_evenly(max_class_size - F.col("group_size")))
        .join(_collect_neighbours(minority_points, pairs), "id")
    )
    sample_no = (F.col("turn") - 1) * F.col("group_size") + F.col("position") + 1

    def random_int(salt: str, upper_bound: Column | int) -> Column:
        return F.pmod(
            F.xxhash64("category", sample_no, F.lit(f"{salt} {seed}")), upper_bound
        )

    neighbour = F.get(
        "neighbours", random_int("neighbour", F.size("neighbours")).cast("int")
    )
    samples = repeat_rows(sources, "turns", "turn").withColumns(
        {
            "sample_no": sample_no,
            "neighbour": neighbour,
            "gap": random_int("gap", 2**53) / 2**53,
        }
    )
    gap = F.col("gap")
    interpolated = F.zip_with(
        "embedding", "neighbour.embedding", lambda a, b: a + gap * (b - a)
    )
    return samples.select(
        "category",
        "sample_no",
        F.col("id").alias("source_id"),
        "neighbour.neighbour_id",
        "gap",
        interpolated.alias("embedding"),
    )


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, chunk: int = _REPEAT_CHUNK_SIZE
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Each page of a tiny class may need millions of copies. To avoid skew, the copies are first
    split into chunks, which are repartitioned across the cluster before being exploded.
    """
    first = F.col("first_repeat")
    last = F.col(count_col)
    chunk_starts = F.sequence(F.lit(1).cast("long"), last, F.lit(chunk).cast("long"))
    chunks = df.filter(last > 0).withColumn("first_repeat", F.explode(chunk_starts))
    return (
        repartition_across_cores(chunks, "id", first)
        .withColumn(
            index_col, F.explode(F.sequence(first, F.least(first + chunk - 1, last)))
        )
        .drop(count_col, "first_repeat")
    )


def _truncate_to_smallest_class(pages: DataFrame, order_by: Column) -> DataFrame:
    min_class_size = min(class_sizes(pages).values(), default=0)
    return with_position(pages, ["category"], [order_by, "id"]).filter(
        F.col("position") < min_class_size
    )


def _allocate_evenly(amount: Column) -> Column:
    """Split ``amount`` evenly over a class's ranked rows, giving the remainder to the first rows."""
    size = F.col("group_size")
    return integer_divide(amount, size) + (F.col("position") < amount % size).cast(
        "long"
    )


def _collect_neighbours(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Collect the ids and embeddings of each point's neighbours into one array per ``id``."""
    neighbour_vectors = points.select(F.col("id").alias("neighbour_id"), "embedding")
    neighbours = F.sort_array(F.collect_list(F.struct("neighbour_id", "embedding")))
    return (
        pairs.join(neighbour_vectors, "neighbour_id")
        .groupBy("id")
        .agg(neighbours.alias("neighbours"))
    )
