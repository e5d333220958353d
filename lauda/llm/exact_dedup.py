"""Exact deduplication against a persistent digest index, using only DataFrame operations.

The index is a Parquet table of ``digest`` and ``keep_id``, bucketed and sorted by digest. Each new
batch is reduced to its distinct digests, and those missing from the index are found with a
sort-merge anti-join and appended. Only the batch is shuffled, never the index or the text itself.

The index consists of two tables. The base table is written once, by the first batch or by
compaction, and is joined in its stored sort order. Only the recent table, which gains files with
each later batch, needs sorting at join time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauda.llm.columns import ColumnOrName, column, null_to_empty, select_as
from lauda.operators.joins import salted_join
from lauda.session import default_settings, materialize, task_count
from lauda.sources.filesystem import FileSystem

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_BUCKETS_PREFIX = "buckets-"
_RECENT_PREFIX = "recent-"

# Lets Spark reuse the stored sort order when each bucket is a single file.
BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def text_digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 of the text with ASCII whitespace collapsed, treating null as empty."""
    return F.unhex(
        F.sha2(F.regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE, " "), 256)
    )


class DigestIndex:
    """An index of the digests of all texts seen so far, persisted at ``path`` across sessions.

    A new index is created with ``buckets`` buckets, by default one per shuffle task. An existing
    index keeps its bucket count. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        fs = FileSystem(spark, path)
        base_dirs = [
            name for name in fs.names(path) if name.startswith(_BUCKETS_PREFIX)
        ]
        if base_dirs:
            self.buckets = int(base_dirs[0].removeprefix(_BUCKETS_PREFIX))
        else:
            self.buckets = buckets or task_count(spark)
        self._base, self._recent = (
            self._open(fs, f"{path}/{prefix}{self.buckets}")
            for prefix in (_BUCKETS_PREFIX, _RECENT_PREFIX)
        )

    def entries(self) -> DataFrame:
        """Return the ``digest`` and retained document id (``keep_id``) of each distinct text."""
        return self._read(self._base).union(self._read(self._recent))

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return self._merged(digests_df, "left_anti")

    def add(
        self,
        docs_df: DataFrame,
        *,
        instalments: int = 1,
        doc_id: ColumnOrName = "doc_id",
        text: ColumnOrName = "text",
    ) -> DataFrame:
        """Deduplicate a batch within itself and against the index, and append its new digests.

        Returns one row per input row with ``doc_id``, ``keep_id`` (the retained document),
        ``group_size`` (the number of identical texts in this batch), ``kept`` and ``text_sha256``.
        An already indexed text keeps its existing document; for a new text, the smallest id is
        retained. The operation is idempotent: retrying a batch, e.g. after a failure, returns the
        same rows. A large batch can be written in ``instalments`` chunks of ascending id, so that
        a failure loses only the chunk in progress.

        Texts are compared in full, and null is treated as empty. A null id is retained only if its
        text has no other id. At most one of a set of duplicate rows is kept. Other columns are
        ignored, and an empty batch returns no rows.
        """
        hashed_df = select_as(
            docs_df, doc_id=column(doc_id).cast("long"), digest=text_digest(text)
        )
        doc_counts_df = materialize(
            hashed_df.groupBy("digest", "doc_id").agg(F.count("*").alias("repeats"))
        )
        for chunk_df in _split_by_id_range(doc_counts_df, instalments):
            self._record(
                chunk_df.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
            )

        group_sizes_df = doc_counts_df.groupBy("digest").agg(
            F.sum("repeats").alias("group_size")
        )
        keep_id = F.coalesce(self._base, self._recent).alias("keep_id")
        with default_settings(self._spark, BUCKET_ORDERING_CONF):
            keep_ids_df = materialize(
                self._merged(group_sizes_df, "left").select(
                    *group_sizes_df.columns, keep_id
                )
            )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
        return (
            salted_join(doc_counts_df, keep_ids_df, ["digest"], frequency="group_size")
            .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
            .withColumns({"kept": is_kept, "text_sha256": F.lower(F.hex("digest"))})
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
        )

    def compact_into(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new path, compacting the per-batch files into one file per bucket."""
        compacted = DigestIndex(self._spark, path, buckets or self.buckets)
        compacted._record(self.entries())
        return compacted

    def _open(self, fs: FileSystem, path: str) -> str:
        """Register the bucketed table at ``path`` if it does not exist, and return its name."""
        location = fs.absolute(path)
        fs.touch(f"{location}/_INDEX")
        table = f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            "LOCATION {location}",
            location=location,
        )
        return table

    def _read(self, table: str) -> DataFrame:
        self._spark.catalog.refreshTable(table)
        return self._spark.table(table)

    def _merged(self, digests_df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join both index tables, renaming each ``keep_id`` column to its table name."""
        digests_df = digests_df.repartition(self.buckets, "digest")
        for table in (self._base, self._recent):
            index_df = self._read(table).withColumnRenamed("keep_id", table)
            digests_df = digests_df.join(index_df.hint("merge"), "digest", how)
        return digests_df

    def _record(self, entries_df: DataFrame) -> None:
        """Append the entries not yet indexed, writing one sorted file per affected bucket."""
        with default_settings(self._spark, BUCKET_ORDERING_CONF):
            new_entries_df = materialize(self.unseen(entries_df))
        table = self._base if self._read(self._base).isEmpty() else self._recent
        new_entries_df.repartition(self.buckets, "digest").write.insertInto(table)


def _split_by_id_range(df: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split rows into ``doc_id`` ranges of roughly equal size, with null ids in the last chunk."""
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = (
        []
        if not quantiles
        else df.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    )
    exceeds_boundary = (
        F.coalesce(F.col("doc_id") > boundary, F.lit(True)).cast("int")
        for boundary in boundaries
    )
    chunk_index = sum(exceeds_boundary, F.lit(0))
    return [df.filter(chunk_index == i) for i in range(len(boundaries) + 1)]
