"""Tests for streaming jobs across micro-batches, restarts and failures."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lauda.models.naive_bayes import NaiveBayes
from lauda.operators.terms import top_terms
from lauda.plans.training import prepare_full_training_text
from lauda.queries import streams
from lauda.sources.corpus import Corpus
from lauda.streaming import jobs
from lauda.streaming.feed import read_deliveries
from lauda.streaming.tables import AppendTable, UpsertTable
from tests.support import STOP_WORDS, assert_matches_sql, assert_same_rows, write_table


def triage(feed, pages, store):
    model = NaiveBayes.fit(prepare_full_training_text(pages, STOP_WORDS))
    return jobs.triage(feed, model, STOP_WORDS, store)


JOBS = {
    "clean_pages": lambda feed, _, store: jobs.clean_pages(feed, STOP_WORDS, store),
    "distinct_texts": lambda feed, _, store: jobs.distinct_texts(feed, store),
    "daily_profile": lambda feed, _, store: jobs.daily_profile(feed, store),
    "top_words_by_class": lambda feed, _, store: top_terms(
        jobs.word_counts(feed, STOP_WORDS, store), 10, ["category"]
    ),
    "triage": triage,
    "upsert_stages": lambda feed, pages, store: jobs.upsert_stages(
        feed, pages, STOP_WORDS, store
    ),
}


@pytest.fixture
def arrivals(odd_corpus, tmp_path):
    """Write a third of the shuffled feed per iteration so that duplicates span batches."""
    rows = [
        row.values()
        for row in pq.read_table(f"{odd_corpus}/page_feed.parquet").to_pylist()
    ]
    random.Random(0).shuffle(rows)

    def write_batches():
        for batch_id in range(3):
            write_table(
                tmp_path / "feed" / f"{batch_id}.parquet",
                "page_feed",
                rows[batch_id::3],
            )
            yield str(tmp_path / "feed")

    return write_batches()


def get_expected_sql(name):
    return getattr(streams, f"STREAM_{name.upper()}_SQL")


@pytest.mark.parametrize("name", JOBS)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, odd_corpus, arrivals, store, name
):
    pages = Corpus(spark, odd_corpus).table("train_pages")
    for batch_id, feed_dir in enumerate(arrivals):
        result = JOBS[name](read_deliveries(spark, feed_dir, 1), pages, store)
        # Delete the commit log entry so that Spark treats the batch as incomplete and replays it.
        commit_files = list(Path(store.root).glob(f"*_checkpoint/commits/*{batch_id}*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
    assert_matches_sql(result, get_expected_sql(name), odd_corpus)


@pytest.mark.parametrize("name", ["daily_profile", "upsert_stages"])
def test_partially_written_batch_is_ignored_and_retried(
    spark, odd_corpus, arrivals, store, monkeypatch, name
):
    pages = Corpus(spark, odd_corpus).table("train_pages")
    JOBS[name](read_deliveries(spark, next(arrivals), 1), pages, store)
    *_, feed_dir = arrivals

    def fail_before_commit_marker(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store.files, "touch", fail_before_commit_marker)
        JOBS[name](read_deliveries(spark, feed_dir, 1), pages, store)
    result = JOBS[name](read_deliveries(spark, feed_dir, 1), pages, store)
    assert_matches_sql(result, get_expected_sql(name), odd_corpus)


def test_rerun_on_unchanged_feed_writes_nothing(spark, odd_corpus, store):
    initial_rows = streams.stream_upsert_stages(spark, odd_corpus, store.root).collect()
    assert (
        len(list(Path(store.root).glob("delivered_stages_checkpoint/commits/[0-9]")))
        == 3
    )
    existing_paths = set(Path(store.root).rglob("*"))
    assert_same_rows(
        streams.stream_upsert_stages(spark, odd_corpus, store.root), initial_rows
    )
    assert set(Path(store.root).rglob("*.parquet")) <= existing_paths
    assert set(Path(store.root).glob("*_checkpoint/commits/*")) <= existing_paths


def test_redelivered_feed_is_deduplicated_and_respects_batch_size_limit(
    spark, odd_corpus, tmp_path, store
):
    feed = tmp_path / "corpus" / "page_feed.parquet"
    feed.mkdir(parents=True)
    for names, batch_bytes in ((["a"], 10**9), (["b", "c"], 1)):
        for name in names:
            shutil.copy(f"{odd_corpus}/page_feed.parquet", feed / f"{name}.parquet")
        result = streams.stream_daily_profile(
            spark, str(feed.parent), store.root, batch_bytes
        )
    assert_matches_sql(result, get_expected_sql("daily_profile"), odd_corpus)
    commit_files = list(
        Path(store.root).glob("daily_profile_checkpoint/commits/[0-9]*")
    )
    assert (
        len(commit_files) == len(list(Path(store.root).glob("inbox/*/*.parquet"))) == 9
    )


def test_upsert_batch_does_not_scan_initial_snapshot(
    spark, odd_corpus, store, monkeypatch
):
    scanned_files = []
    write_batch = UpsertTable.write_batch

    def spy_write_batch(table, batch_df, batch_id):
        scanned_files.extend(batch_df.inputFiles())
        write_batch(table, batch_df, batch_id)

    monkeypatch.setattr(UpsertTable, "write_batch", spy_write_batch)
    streams.stream_upsert_stages(spark, odd_corpus, store.root)
    assert scanned_files and all("/delivered_stages/" in path for path in scanned_files)


def test_append_table_partitions_by_category(table, store):
    append_table = AppendTable(
        store, "t", "id long, body string, category long", ["category"]
    )
    append_table.write_batch(table([(1, "a", 0), (2, "b", 3)]), 0)
    partition_dirs = Path(append_table.folder).glob("*/category=*")
    assert sorted(path.name for path in partition_dirs) == ["category=0", "category=3"]


def test_compaction_keeps_latest_rows_and_skips_large_part(table, store):
    upsert_table = UpsertTable(store, "t", "id long, state string", ["id"], max_parts=3)
    expected = {
        row_id: random.Random(row_id).randbytes(30).hex() for row_id in range(3_000)
    }
    upsert_table.write_batch(table(expected.items(), upsert_table.schema), -1)
    initial_part = upsert_table.parts()[0]
    for batch_id in range(7):
        changes = {0: f"v{batch_id}", batch_id + 1: "changed", 5_000 + batch_id: "new"}
        upsert_table.write_batch(table(changes.items(), upsert_table.schema), batch_id)
        expected |= changes
        assert len(upsert_table.parts()) <= 3
    assert_same_rows(upsert_table.read(), expected.items())
    assert upsert_table.parts()[0] == initial_part
    assert upsert_table.has_batch(2) and not upsert_table.has_batch(7)
