"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

WORD = r"[^\x20\x09-\x0D]+"


def column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def select_as(input_df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Select only the given columns, aliased to their keywords, to avoid name collisions."""
    return input_df.select(
        *(column(source).alias(name) for name, source in columns.items())
    )


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("long")


def in_fold(doc_id: ColumnOrName, fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the string id modulo ``num_folds`` is ``fold``; false for null."""
    assigned_fold = F.crc32(column(doc_id).cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def seeded_uniform(seed: int, *values: ColumnOrName) -> Column:
    """Return a pseudorandom number in [0, 1) that is deterministic across runs and retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(2**53)
