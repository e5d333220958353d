"""Split a corpus into shards that preserve its source mixture, using stratified interleaving.

Each source's rows are shuffled with a seed and spaced evenly over [0, 1). When the corpus is sorted
by that fractional rank, every contiguous range contains each source in proportion. Splitting it
into equal parts therefore gives shards, and batches within shards, that match the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import integer_divide
from lauda.llm.columns import ColumnOrName, select_as, seeded_uniform
from lauda.llm.ranks import with_rank
from lauda.llm.rows import row_key, join_decisions, unpack_row
from lauda.session import materialize


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    doc_id: ColumnOrName = "doc_id",
    source: ColumnOrName = "source",
) -> DataFrame:
    """Add a ``shard`` and a ``slot`` (position in the shard), both numbered consecutively from 0.

    Shard row counts differ by at most one, so some shards are empty when there are fewer rows than
    shards. All columns pass through the sorts, so use this for narrow rows and ``shard_documents``
    for rows that include their text.

    A null source is treated as its own source. Duplicate rows and rows with null IDs each get their
    own slot, and duplicates are shuffled independently. Ties in the random order are broken by ID,
    and ties in fractional rank by source. Existing ``shard`` and ``slot`` columns are replaced.
    Empty input returns no rows, and the result is deterministic.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed = select_as(df, row=F.struct("*"), key=row_key(doc_id), source=source)
    deduplicated = keyed.groupBy("key", "source").agg(
        F.first("row").alias("row"), F.count("*").alias("copies")
    )
    exploded = deduplicated.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    randomised = materialize(
        exploded.withColumn("draw", seeded_uniform(seed, "key", "copy"))
    )

    # Give each source a random offset so the smallest sources don't all land in the middle shard.
    fraction = (F.col("rank") + seeded_uniform(seed, "source")) / F.col("group_rows")
    ranked = with_rank(randomised, ["source"], "draw", ["key", "copy"])
    fractional_ranks = materialize(
        ranked.select("row", "source", fraction.alias("fraction"))
    )

    position = F.col("rank")
    total_rows = F.col("group_rows")
    shard = integer_divide(position * num_shards, total_rows)
    shard_start = integer_divide(shard * total_rows + num_shards - 1, num_shards)
    assigned = with_rank(fractional_ranks, [], "fraction", ["source"]).withColumns(
        {"shard": shard.cast("int"), "slot": position - shard_start}
    )
    return unpack_row(assigned, "shard", "slot")


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    doc_id: ColumnOrName = "doc_id",
    source: ColumnOrName = "source",
) -> DataFrame:
    """Like ``assign_shards``, but sort only the keys so document text is shuffled just once."""
    join_key = row_key(doc_id)
    assignments = assign_shards(
        select_as(docs, doc_id=join_key, source=source), num_shards, seed=seed
    )
    return join_decisions(docs, join_key, assignments.drop("source"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a Parquet partition ``shard=<n>`` under ``path``, which must not exist.

    Multiple tasks can write one shard. Reading its files in name order yields rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
