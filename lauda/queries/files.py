"""Jobs that read and write CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lauda.plans import preprocessing
from lauda.plans.end_to_end import run_end_to_end
from lauda.plans.loading import load_delivery
from lauda.queries import sql
from lauda.sources import csv_records
from lauda.sources.corpus import Corpus
from lauda.sources.csv_delivery import CsvArchive
from lauda.sources.store import TableStore


def csv_corpus_scan(
    spark: SparkSession, data_dir: str, null_markers: Sequence[str] = ()
) -> DataFrame:
    """Parse the archived CSV files directly from their table and return the accepted records."""
    raw_records = csv_records.split_header_and_records(
        Corpus(spark, data_dir).archived_files()
    )
    return csv_records.accepted(csv_records.parse_records(raw_records, null_markers))


def load_corpus_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_markers: Sequence[str] = (),
) -> DataFrame:
    """Load the delivered CSV files into typed tables, quarantining invalid files and records."""
    archive = CsvArchive(Corpus(spark, data_dir).table("corpus_files"), null_markers)
    return load_delivery(archive, TableStore(spark, output_dir))


def clean_and_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both splits at both cleaning levels as CSV and return the exported rows."""
    corpus = Corpus(spark, data_dir)
    return preprocessing.clean_and_export(
        corpus.train_pages(),
        corpus.test_pages(),
        corpus.stop_words(),
        TableStore(spark, output_dir),
    )


CLEAN_AND_EXPORT_SQL = f"""
WITH train AS {sql.CLEANED_VALID_PAGES}, test AS {sql.with_cleaning_steps("test_pages")}
SELECT 'train_basico' AS export_name, id, category, body_basica AS text FROM train
UNION ALL SELECT 'train_completo', id, category, body_completa FROM train
UNION ALL SELECT 'test_basico', id, NULL, body_basica FROM test
UNION ALL SELECT 'test_completo', id, NULL, body_completa FROM test
"""


def csv_cleaned_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four CSV exports and return one summary row per export."""
    return preprocessing.describe_exports(clean_and_export(spark, data_dir, output_dir))


CSV_CLEANED_SINK_SQL = f"""
SELECT export_name, count(*) AS pages, count(DISTINCT id) AS distinct_ids,
    count(*) FILTER (text = '') AS empty_texts, sum(len({sql.tokens("text")}))::BIGINT AS tokens,
    list_unique(flatten(list({sql.tokens("text")})))::BIGINT AS vocabulary
FROM ({CLEAN_AND_EXPORT_SQL}) GROUP BY export_name
"""


def run_corpus_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the delivered CSV files: profile, clean, compare and export."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    return run_end_to_end(CsvArchive(corpus.table("corpus_files")), corpus, store)
