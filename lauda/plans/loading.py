"""Load delivered CSV files into typed tables, quarantining invalid files and records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.session import create_literal_df
from lauda.sources.corpus import Corpus
from lauda.sources.csv_delivery import CsvDelivery, CsvFiles
from lauda.sources.csv_records import HEADERS, accepted
from lauda.sources.schemas import TABLE_SCHEMAS
from lauda.sources.store import TableStore

TABLE_BY_KIND = {
    "train": "train_pages",
    "test": "test_pages",
    "submission": "submission_template",
}


def load_delivery(delivery: CsvDelivery, store: TableStore) -> DataFrame:
    """Write one table per file kind, the ``quarantine`` and a ``load_report``.

    Returns the accepted records.
    """
    records = delivery.records()
    tables = {
        table: accepted(records)
        .filter(F.col("file_kind") == kind)
        .select(*map(str.lower, HEADERS[kind]), "file_id")
        for kind, table in TABLE_BY_KIND.items()
    }
    rejected = records.filter(F.col("problem").isNotNull())
    quarantine = rejected.select(
        "file_id", "file_kind", "file_name", "problem", "rejected"
    )
    store.write_all(
        {**tables, "quarantine": quarantine, "load_report": _build_load_report(records)}
    )
    return accepted(records)


def load_input_tables(
    corpus: Corpus, paths: Mapping[str, str | None], store: TableStore
) -> list[DataFrame]:
    """Return one table per file kind in ``paths``.

    Kinds with a path are loaded from CSV into the store; the rest fall back to the corpus table.
    """
    if csv_paths := {kind: path for kind, path in paths.items() if path}:
        load_delivery(CsvFiles(store.spark, csv_paths), store)
    loaded_corpus = Corpus(store.spark, store.root)
    tables = [
        (loaded_corpus if kind in csv_paths else corpus, TABLE_BY_KIND[kind])
        for kind in paths
    ]
    return [
        source.text_table(name).select(*TABLE_SCHEMAS[name]) for source, name in tables
    ]


def _build_load_report(records: DataFrame) -> DataFrame:
    """Count the columns, accepted rows and quarantine entries for each file kind."""
    column_counts = [(kind, len(header)) for kind, header in HEADERS.items()]
    file_kinds = create_literal_df(
        records.sparkSession, column_counts, "file_kind string, n_columns int"
    )
    row_counts = records.groupBy("file_kind").agg(
        F.count_if(F.col("problem").isNull()).alias("n_rows"),
        F.count("problem").alias("n_rejected"),
    )
    return file_kinds.join(row_counts, "file_kind", "full").fillna(0)
