"""CSV input sources: a directory, explicit paths, or an archive table.

Each accepts ``null_markers``: strings such as ``NA`` that represent a missing value in the files.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lauda.operators.joins import lookup
from lauda.operators.splits import union_with_source
from lauda.session import (
    default_settings,
    materialize,
    new_scratch_dir,
    repartition_across_cores,
)
from lauda.sources.csv_folder import read_csv_folder, read_record_blocks, scan_files
from lauda.sources.csv_records import parse_records

# Most input files hold only a few records. Spark's default would pack just 32 files into a task.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}
_FILES_PER_FOLDER = 256
# Spark numbers the files that one task writes to a directory: part-<task>-<job>.c<serial>.txt.
_EXTRACTED_FILE_PATTERN = r"/folder=(\d+)/[^/]*\.c(\d+)\.txt\z"


@dataclass(frozen=True)
class CsvFolder:
    """A directory of CSV files in the layout described in :mod:`lauda.sources.csv_folder`."""

    spark: SparkSession
    path: str
    null_markers: Sequence[str] = ()

    def records(self) -> DataFrame:
        """Return all accepted and rejected records as a checkpointed DataFrame."""
        with default_settings(self.spark, _SMALL_FILE_SETTINGS):
            return materialize(
                read_csv_folder(self.spark, self.path, None, self.null_markers)
            )

    def listing(self) -> DataFrame:
        """Return one row per file, for detecting changes to the input."""
        return scan_files(self.spark, self.path).drop("content")


@dataclass(frozen=True)
class CsvFiles:
    """An explicit file or directory path for each file kind. The files may have any names."""

    spark: SparkSession
    paths: Mapping[str, str]
    null_markers: Sequence[str] = ()

    def records(self) -> DataFrame:
        """Return all accepted and rejected records as a checkpointed DataFrame."""
        with default_settings(self.spark, _SMALL_FILE_SETTINGS):
            record_dfs = (
                read_csv_folder(self.spark, path, kind, self.null_markers)
                for kind, path in self.paths.items()
            )
            return materialize(reduce(DataFrame.unionByName, record_dfs))

    def listing(self) -> DataFrame:
        """Return one row per file, for detecting changes to the input."""
        files_by_kind = {
            kind: scan_files(self.spark, path) for kind, path in self.paths.items()
        }
        return union_with_source(files_by_kind, "file_kind").drop("content")


@dataclass(frozen=True)
class CsvArchive:
    """A table with the ``file_id``, ``file_kind`` and ``csv_text`` of each file."""

    files: DataFrame
    null_markers: Sequence[str] = ()

    def records(self) -> DataFrame:
        """Extract and parse the files. Return all accepted and rejected records, checkpointed."""
        spark = self.files.sparkSession
        scratch_dir = new_scratch_dir(spark)
        manifest = self._unpack(scratch_dir)
        join_keys = {
            key: F.regexp_extract("file_name", _EXTRACTED_FILE_PATTERN, group).cast(
                "long"
            )
            for group, key in enumerate(("folder", "serial"), start=1)
        }
        with default_settings(spark, _SMALL_FILE_SETTINGS):
            blocks = read_record_blocks(
                spark, scratch_dir, added_line_feed=True
            ).withColumns(join_keys)
            matched_blocks = lookup(blocks, manifest, list(join_keys), "inner").drop(
                *join_keys
            )
            file_name = F.format_string("%s/%d.csv", "file_kind", "file_id")
            named_blocks = matched_blocks.withColumn("file_name", file_name)
            return materialize(parse_records(named_blocks, self.null_markers))

    def listing(self) -> DataFrame:
        """Return one row per file, for detecting changes to the input."""
        return self.files

    def _unpack(self, path: str) -> DataFrame:
        """Write the files to hash-partitioned directories on the executors and return a manifest."""
        num_folders = max(math.ceil(self.files.count() / _FILES_PER_FOLDER), 1)
        bucketed_files = self.files.withColumn(
            "folder", F.pmod(F.xxhash64("file_id"), num_folders)
        )
        sorted_files = repartition_across_cores(
            bucketed_files, "folder"
        ).sortWithinPartitions("folder", "file_id")
        writer = sorted_files.select("folder", "csv_text").write.partitionBy("folder")
        writer.option("maxRecordsPerFile", 1).text(f"{path}/files")
        file_index = (
            F.row_number().over(Window.partitionBy("folder").orderBy("file_id")) - 1
        )
        return materialize(
            bucketed_files.withColumn("serial", file_index.cast("long")).drop(
                "csv_text"
            )
        )


CsvDelivery = CsvFolder | CsvFiles | CsvArchive
