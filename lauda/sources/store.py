"""Versioned table storage with atomic overwrites.

Each write goes to a new directory, such as ``<root>/<name>/v000001``, and finishes by creating
a commit marker. Readers use the latest committed version. A rerun therefore never exposes a
missing or partially written table, and a failed run leaves the previous version in place.
Nothing is ever deleted; expiring old versions is the owner's responsibility.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lauda.session import run_concurrently, new_scratch_dir
from lauda.sources.filesystem import FileSystem

COMMIT_MARKER = "_COMMITTED"
_VERSION_PATTERN = re.compile(r"v\d{6}")


class TableStore:
    """Store of named tables under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_dir(spark)).rstrip("/")
        self.files = FileSystem(spark, self.root)

    def child(self, name: str) -> TableStore:
        """Return a store rooted at a subdirectory."""
        return TableStore(self.spark, f"{self.root}/{name}")

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an error."""
        next_version = (
            max((int(version[1:]) for version in self._versions(name)), default=0) + 1
        )
        path = f"{self.root}/{name}/v{next_version:06d}"
        yield path
        self.files.touch(f"{path}/{COMMIT_MARKER}")

    def find(self, name: str) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        paths = (
            f"{self.root}/{name}/{version}"
            for version in reversed(self._versions(name))
        )
        return next(
            (path for path in paths if self.files.exists(f"{path}/{COMMIT_MARKER}")),
            None,
        )

    def location(self, name: str) -> str:
        """Return the path of the latest committed version, or raise ``FileNotFoundError``."""
        path = self.find(name)
        if path is None:
            raise FileNotFoundError(
                f"{self.root} holds no complete version of {name!r}."
            )
        return path

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a Parquet table."""
        return self.spark.read.parquet(self.location(name))

    def write(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame that reads the new version.

        ``compression`` defaults to the session's codec.
        """
        with self.new_version(name) as path:
            df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Overwrite tables concurrently. Each value is a DataFrame or a callable returning one."""

        def write_table(name: str) -> DataFrame:
            table = tables[name]
            return self.write(name, table if isinstance(table, DataFrame) else table())

        write_tasks = (partial(write_table, name) for name in tables)
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def _versions(self, name: str) -> list[str]:
        return list(
            filter(_VERSION_PATTERN.fullmatch, self.files.names(f"{self.root}/{name}"))
        )
