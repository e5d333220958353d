"""Read the page delivery feed as a stream and write streams to tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lauda.session import default_settings
from lauda.sources.corpus import Corpus
from lauda.sources.schemas import TABLE_SCHEMAS, to_ddl
from lauda.sources.store import TableStore
from lauda.streaming.tables import AppendTable

FEED_SCHEMA = to_ddl(TABLE_SCHEMAS["page_feed"])
BATCH_BYTES = 2**30

_SPLITS_PER_FILE = 3

# State grows with the feed, so store it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_deliveries(
    spark: SparkSession, directory: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream deliveries from a directory of Parquet files, deduplicated by ``delivery_id``.

    Each micro-batch reads up to ``batch_bytes``, and at least one file. There is no watermark
    because late deliveries are always accepted and duplicates can arrive at any time. This costs
    one 8-byte state key per delivery.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return (
        reader.parquet(directory)
        .select(*TABLE_SCHEMAS["page_feed"])
        .dropDuplicates(["delivery_id"])
    )


def replay_feed(
    corpus: Corpus, store: TableStore, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream new data from a corpus's ``page_feed`` in micro-batches of up to ``batch_bytes``.

    A micro-batch cannot read part of a file, so each feed file is first split into smaller files
    in the store's ``inbox``. Each file name is processed once, so feed files must be immutable.
    New data is spread over several batches even if it fits in one, so a failure loses only one.
    """
    spark, inbox = corpus.spark, f"{store.root}/inbox"
    parent, name = corpus.path("page_feed").rsplit("/", 1)
    initial_bytes = store.files.size(inbox) if store.files.exists(inbox) else 0
    # A streaming source needs a glob pattern to accept either a single file or a directory.
    feed_df = spark.readStream.schema(FEED_SCHEMA).parquet(f"{parent}/{{{name}}}")
    split_df = feed_df.withColumn(
        "piece", F.pmod(F.xxhash64("delivery_id"), _SPLITS_PER_FILE)
    )
    run_available_now(
        split_df.writeStream.partitionBy("piece").option("path", inbox), spark, inbox
    )
    bytes_per_split = (store.files.size(inbox) - initial_bytes) // _SPLITS_PER_FILE
    return read_deliveries(
        spark, inbox, min(bytes_per_split or batch_bytes, batch_bytes)
    )


def run_available_now(
    writer: DataStreamWriter, spark: SparkSession, table_path: str
) -> None:
    """Process all new data and stop, checkpointing to ``<table_path>_checkpoint``."""
    # The number of state partitions is fixed by the first run, and Spark does not adapt it.
    partition_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    writer = writer.option("checkpointLocation", f"{table_path}_checkpoint")
    with default_settings(spark, {**_STATE_SETTINGS, **partition_conf}):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def update_from_stream(
    table: AppendTable,
    changes_df: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Apply a stream of new or changed rows to a table and return the updated table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still be computed, or its state would not be saved.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write_batch(transform_batch(batch_df), batch_id)

    writer = changes_df.writeStream.outputMode("update").foreachBatch(process_batch)
    run_available_now(writer, table.spark, table.folder)
    return table.read()
