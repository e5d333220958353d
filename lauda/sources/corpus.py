"""Reader for a corpus, which is a directory of Parquet tables.

A table is either a file or directory named ``<table>.parquet``, or a table published there by CSV
ingestion. Class names and stop words fall back to the built-in defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauda.functions.tokens import MAX_LITERAL_WORDS
from lauda.operators.joins import fits_broadcast
from lauda.operators.stop_lists import StopWords
from lauda.session import materialize, create_literal_df
from lauda.sources.dictionaries import get_default_rows
from lauda.sources.schemas import TABLE_SCHEMAS, to_ddl, require_columns
from lauda.sources.store import TableStore

# Below this size per core, a table has too few row groups for a scan to use every core.
_SMALL_TABLE_BYTES_PER_CORE = 4 * 1024 * 1024


class Corpus:
    """Reads the tables in a corpus directory and validates their schemas."""

    def __init__(self, spark: SparkSession, corpus_dir: str):
        self.spark = spark
        self._store = TableStore(spark, str(corpus_dir))

    def find(self, table: str) -> str | None:
        """Return the table's path, or None if it does not exist."""
        parquet_path = f"{self._store.root}/{table}.parquet"
        return (
            parquet_path
            if self._store.files.exists(parquet_path)
            else self._store.find(table)
        )

    def path(self, table: str) -> str:
        """Return the table's path, raising ``FileNotFoundError`` if it does not exist."""
        path = self.find(table)
        if path is None:
            raise FileNotFoundError(f"{self._store.root} holds no table {table!r}.")
        return path

    def table(self, name: str) -> DataFrame:
        """Read the table's declared columns without repartitioning."""
        if self.find(name) is None and (default_rows := get_default_rows(name)):
            return create_literal_df(
                self.spark, default_rows, to_ddl(TABLE_SCHEMAS[name])
            )
        df = self.spark.read.parquet(self.path(name))
        require_columns(df, TABLE_SCHEMAS[name], name)
        return df.select(*TABLE_SCHEMAS[name])

    def splits(self) -> dict[str, DataFrame]:
        """Read the ``train`` and ``test`` pages without repartitioning."""
        return {"train": self.table("train_pages"), "test": self.table("test_pages")}

    def train_pages(self) -> DataFrame:
        """Read the labelled pages, partitioned for per-page text processing."""
        return self._on_all_cores("train_pages")

    def test_pages(self) -> DataFrame:
        """Read the unlabelled pages, partitioned for per-page text processing."""
        return self._on_all_cores("test_pages")

    def archived_files(self) -> DataFrame:
        """Read the table of archived CSV files, partitioned for parsing."""
        return self._on_all_cores("corpus_files")

    def text_table(self, name: str) -> DataFrame:
        """Read all columns of any corpus table, partitioned for per-row text processing."""
        return self._dealt_out(self.spark.read.parquet(self.path(name)), name)

    def stop_words(self, word_list: str | None = None) -> StopWords:
        """Return the distinct stop words of one list, or of all lists by default.

        The result is a set if it is small enough to broadcast, otherwise a DataFrame.
        """
        stop_words_df = self.table("stop_words")
        if word_list is not None:
            stop_words_df = stop_words_df.filter(F.col("word_list") == word_list)
        words = [row.word for row in stop_words_df.take(MAX_LITERAL_WORDS + 1)]
        if len(words) <= MAX_LITERAL_WORDS:
            return frozenset(words)
        distinct_df = materialize(stop_words_df.select("word").distinct())
        if not fits_broadcast(distinct_df):
            return distinct_df
        return frozenset(distinct_df.toArrow()["word"].to_pylist())

    def _on_all_cores(self, name: str) -> DataFrame:
        return self._dealt_out(self.table(name), name)

    def _dealt_out(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition the table across all cores if it is small, as text processing is CPU-bound."""
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            self._store.files.size(self.path(name))
            < num_cores * _SMALL_TABLE_BYTES_PER_CORE
        ):
            return df.repartition(num_cores, df.columns[0])
        return df
