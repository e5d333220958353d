"""Broadcast and salted joins for lookup tables of unknown size and skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from lauda.functions.numbers import total
from lauda.session import materialize, task_count

BROADCAST_BYTES = "spark.lauda.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
# Salted slices hash to tasks at random, so many slices per task are needed to balance the load.
_SLICES_PER_TASK, _MAX_SLICES = 64, 2**20
_HOT_KEY = "_hot_key"
_SALT = "_salt"
_USES = "_uses"
_TIERS_PER_DOUBLING = 8
# A row's salt must be deterministic across task retries, but a recomputed float may differ.
_UNSTABLE_HASH_TYPES = re.compile(r"\b(?:double|float|map|variant)\b")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast size limit in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table's estimated size is within the broadcast limit."""
    [(table_bytes,)] = table.agg(total(_estimate_row_bytes(table))).collect()
    return table_bytes <= get_broadcast_limit(table.sparkSession)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    frequency: str | None = None,
) -> DataFrame:
    """Join to a materialized table with few rows per key: ``left``, ``inner`` or ``left_anti``.

    The table's size is estimated first. It is broadcast if it fits the limit; otherwise the join
    falls back to ``salted_join``, which returns the same rows.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, frequency)


def tiered_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    frequency: str | None = None,
) -> DataFrame:
    """Run a ``left`` or ``inner`` :func:`lookup` for rows that are cheap to rescan.

    The table must have one row per key. If it is too large to broadcast, its most frequent keys are
    still broadcast, up to the limit. Only rows with other keys are shuffled.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    if frequency is None:
        table = materialize(
            table.join(rows.groupBy(*keys).agg(F.count("*").alias(_USES)), keys)
        )
    tier = F.floor(
        F.log2(F.greatest(frequency or _USES, F.lit(1))) * _TIERS_PER_DOUBLING
    )
    remaining_bytes = get_broadcast_limit(rows.sparkSession)
    max_rare_tier = -1
    for tier_id, tier_bytes in sorted(
        table.groupBy(tier).agg(total(_estimate_row_bytes(table))).collect()
    )[::-1]:
        remaining_bytes -= tier_bytes
        if remaining_bytes < 0:
            max_rare_tier = tier_id
            break
    frequent_table = table.filter(tier > max_rare_tier).drop(_USES)
    rare_table = table.filter(tier <= max_rare_tier).drop(_USES)
    remaining_rows = rows.join(
        F.broadcast(frequent_table.select(*keys)), keys, "left_anti"
    )
    shuffled = salted_join(remaining_rows, rare_table, keys, how, frequency)
    return rows.join(F.broadcast(frequent_table), keys).unionByName(shuffled)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its share of the rows.

    ``frequency`` names a column of ``table`` with each key's frequency in ``rows``, so that
    ``rows`` is evaluated only once. Without it, the keys are counted in an extra pass. Only the
    hashes of the hot keys are broadcast, and there are fewer hot keys than slices.
    """
    key_hash = F.xxhash64(*keys)
    if frequency is None:
        key_counts = materialize(rows.groupBy(key_hash.alias(_HOT_KEY)).count())
    else:
        key_counts = table.select(
            key_hash.alias(_HOT_KEY), F.col(frequency).alias("count")
        )
    num_slices = min(_SLICES_PER_TASK * task_count(rows.sparkSession), _MAX_SLICES)
    key_share = F.try_divide("count", key_counts.agg(F.sum("count")).scalar())
    hot_keys = materialize(
        key_counts.withColumn(_SALT, F.ceil(key_share * num_slices))
        .filter(F.col(_SALT) > 1)
        .groupBy(_HOT_KEY)
        .agg(F.max(_SALT).alias(_SALT))
    )
    num_salts = F.coalesce(_SALT, F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), key_hash == F.col(_HOT_KEY), "left")
        return joined.select(*df.columns, salt.alias(_SALT))

    stable_cols = [
        name for name, dtype in rows.dtypes if not _UNSTABLE_HASH_TYPES.search(dtype)
    ]
    salted_rows = with_salt(rows, F.pmod(F.xxhash64(key_hash, *stable_cols), num_salts))
    replicated_table = with_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(replicated_table.hint("merge"), [*keys, _SALT], how).drop(
        _SALT
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of a row of numbers, strings and numeric arrays."""
    size = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += 8 * F.coalesce(F.array_size(field.name), F.lit(0))
    return size
