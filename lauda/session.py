"""Helpers for Spark session setup, shared scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. Any other session also works."""
    conf = {**_DEFAULT_CONF, **(settings or {})}
    return SparkSession.builder.appName("lauda").config(map=conf).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, from ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine gets a temporary folder and a cluster is refused.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="lauda-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/lauda-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, but at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_across_cores(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition across all cores ahead of a fan-out step, however small the input is."""
    return rows.repartition(task_count(rows.sparkSession), *keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the passes of an iterative fit and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(min(at_once, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
