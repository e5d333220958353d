"""Parquet table sinks with exactly-once micro-batch writes.

A table is a sequence of parts. Each part is a directory named after the batch range it covers
and is visible only once its commit marker exists. Readers therefore never see a partial batch,
and a batch that Spark replays after a restart is either already committed or written again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.operators.joins import lookup
from lauda.operators.ranking import top_n_per_group
from lauda.session import create_literal_df
from lauda.sources.store import COMMIT_MARKER, TableStore

_PART_NAME_PATTERN = re.compile(r"batches=(-?\d+)_(-?\d+)_[0-9a-f]+")


class Part(NamedTuple):
    first: int
    last: int
    path: str


class AppendTable:
    """An append-only table written one micro-batch at a time."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark, self.files = store.spark, store.files
        self.folder = f"{store.root}/{name}"
        self.schema = schema
        self.partition_by = list(partition_by)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        matching_parts = (
            part for part in self._attempts() if part.first <= batch_id <= part.last
        )
        return any(map(self._is_complete, matching_parts))

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. The caller must check :meth:`has_batch` first."""
        self._write_part(df, batch_id, batch_id)

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self._scan(self.parts()).drop("batches")

    def parts(self) -> list[Part]:
        """Return committed parts, oldest first, excluding those superseded by compaction."""
        active_parts: list[Part] = []
        for part in sorted(self._attempts(), key=lambda part: (part.first, -part.last)):
            if (
                not active_parts or part.first > active_parts[-1].last
            ) and self._is_complete(part):
                active_parts.append(part)
        return active_parts

    def _attempts(self) -> list[Part]:
        matches = filter(
            None, map(_PART_NAME_PATTERN.fullmatch, self.files.names(self.folder))
        )
        return [
            Part(int(match[1]), int(match[2]), f"{self.folder}/{match[0]}")
            for match in matches
        ]

    def _is_complete(self, part: Part) -> bool:
        return self.files.exists(f"{part.path}/{COMMIT_MARKER}")

    def _write_part(
        self, df: DataFrame, first_batch_id: int, last_batch_id: int
    ) -> None:
        path = f"{self.folder}/batches={first_batch_id}_{last_batch_id}_{uuid.uuid4().hex[:12]}"
        df.write.parquet(path, partitionBy=self.partition_by)
        self.files.touch(f"{path}/{COMMIT_MARKER}")

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read the parts in a single scan. The ``batches`` column identifies each row's part."""
        schema = f"{self.schema}, batches string"
        if not parts:
            return create_literal_df(self.spark, [], schema)
        paths = (part.path for part in parts)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )


class UpsertTable(AppendTable):
    """A merge-on-read table in which new rows replace earlier rows with the same key.

    Each batch writes only its own rows, and reads return the latest row per key. Parts are
    compacted when their count exceeds ``max_parts``, but the oldest and largest part is rewritten
    only once the others together reach a comparable size.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = 16,
    ):
        super().__init__(store, name, schema)
        self.keys = list(keys)
        self.max_parts = max_parts

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must contain at most one row per key."""
        super().write_batch(df, batch_id)
        parts = self.parts()
        if len(parts) > self.max_parts:
            self._compact(parts)

    def read(self) -> DataFrame:
        return self._merge(self.parts())

    def read_unmerged(self) -> DataFrame:
        """Read without the merge join. The result may include superseded rows."""
        return super().read()

    def _merge(self, parts: Sequence[Part]) -> DataFrame:
        base_df = self._scan(parts[:1]).drop("batches")
        if len(parts) < 2:
            return base_df
        changes_df = self._scan(parts[1:])
        first_batch_id = F.substring_index("batches", "_", 1).cast("long")
        latest_df = top_n_per_group(
            changes_df, 1, [first_batch_id.desc()], "age", self.keys
        )
        unchanged_df = lookup(
            base_df, changes_df.select(self.keys), self.keys, "left_anti"
        )
        return latest_df.select(base_df.columns).unionByName(unchanged_df)

    def _compact(self, parts: Sequence[Part]) -> None:
        """Merge the newest parts, adding older ones while each is at most twice the merged size."""
        start = len(parts) - 1
        merged_bytes = self.files.size(parts[-1].path)
        while start > 0:
            part_bytes = self.files.size(parts[start - 1].path)
            if start < len(parts) - 1 and part_bytes > 2 * merged_bytes:
                break
            start = start - 1
            merged_bytes = merged_bytes + part_bytes
        self._write_part(self._merge(parts[start:]), parts[start].first, parts[-1].last)
