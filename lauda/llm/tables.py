"""Readers for the Parquet tables in a training data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauda.sources.filesystem import FileSystem

# Below this size per core, a table has too few row groups to keep every core busy.
_SMALL_TABLE_BYTES_PER_CORE = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    Text processing is CPU-bound, so a small table is repartitioned across all cores.
    """
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = FileSystem(spark, data_dir).size(f"{data_dir}/documents.parquet")
    if size_bytes < num_cores * _SMALL_TABLE_BYTES_PER_CORE:
        return docs.repartition(num_cores, "doc_id")
    return docs
