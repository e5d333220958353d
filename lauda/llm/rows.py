"""Helpers for joining decisions made on narrow rows back to full documents in one shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.llm.columns import ColumnOrName, column, select_as


def row_hash() -> Column:
    """Return a hash of the entire row, regardless of its column types."""
    return F.xxhash64(F.to_json(F.struct("*")))


def row_key(doc_id: ColumnOrName) -> Column:
    """Return a non-null key shared only by identical rows. It sorts by ID, nulls last."""
    return F.struct(
        column(doc_id).isNull().alias("no_id"),
        column(doc_id).alias("id"),
        row_hash().alias("content"),
    )


def join_decisions(
    docs: DataFrame, join_key: Column, decisions: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` per decision, matching ``join_key`` to the decision's ``doc_id``.

    The remaining decision columns are appended and replace any columns of the same name.
    """
    deduplicated = select_as(docs, doc_id=join_key, row=F.struct("*")).dropDuplicates(
        ["doc_id"]
    )
    decision_cols = [name for name in decisions.columns if name != "doc_id"]
    return unpack_row(deduplicated.join(decisions, "doc_id"), *decision_cols)


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *extra_cols
    )
