import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lauda.llm import queries, sharding
from lauda.llm.columns import seeded_uniform
from lauda.llm.rows import row_key
from tests.support import assert_same_rows


def assert_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.fixture(scope="module")
def skewed(table):
    sources = ["hot"] * 2_801 + ["warm"] * 700 + [None] * 70 + ["rare"] * 14
    return table(enumerate(sources), "doc_id long, source string")


def test_each_shard_and_its_first_half_preserve_source_proportions(skewed):
    rows = sharding.assign_shards(skewed, 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    shard_counts = Counter((row.shard, row.source) for row in rows)
    first_half_counts = Counter(
        (row.shard, row.source) for row in rows if row.slot < 256
    )
    for source, size in Counter(row.source for row in rows).items():
        for shard in range(7):
            assert abs(shard_counts[shard, source] - size / 7) <= 2
            assert abs(first_half_counts[shard, source] - size / 14) <= 2


def test_order_depends_on_seed_not_partitioning(skewed):
    baseline = sharding.assign_shards(skewed, 7).collect()
    assert_same_rows(sharding.assign_shards(skewed.repartition(3), 7), baseline)
    reseeded = sharding.assign_shards(skewed, 7, seed=1).collect()
    assert len(set(baseline) & set(reseeded)) < 20


def test_single_row_sources_are_spread_across_shards(table):
    rows = [
        (doc_id, f"s{doc_id}" if doc_id < 200 else "hot") for doc_id in range(2_000)
    ]
    sharded = sharding.assign_shards(table(rows, "doc_id long, source string"), 10)
    assert sharded.filter("source != 'hot'").select("shard").distinct().count() == 10


def test_shard_layout_reports_metadata_for_every_document(spark, small_corpus):
    rows = queries.shard_layout(spark, small_corpus).collect()
    assert_balanced_and_contiguous(rows, 40)
    docs = spark.read.parquet(f"{small_corpus}/documents.parquet").collect()
    encoded = {doc.doc_id: doc.text.encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in encoded.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)


def test_shard_layout_treats_null_text_as_empty(spark, table, tmp_path):
    docs = table(
        [(1, None, None), (2, "", "web")], "doc_id long, text string, source string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    layout = queries.shard_layout(spark, str(tmp_path))
    assert_same_rows(layout["doc_id", "size", "text_crc32"], [(1, 16, 0), (2, 16, 0)])


def test_edge_case_rows_round_trip_in_slot_order(spark, awkward, tmp_path):
    output_dir = tmp_path / "shards"
    sharding.write_shards(sharding.shard_documents(awkward, 3), str(output_dir))
    written = spark.read.parquet(str(output_dir))
    assert_balanced_and_contiguous(written.collect(), 3)
    assert_same_rows(written.drop("shard", "slot"), awkward.drop("shard"))
    part_files = sorted(Path(output_dir, "shard=1").glob("*.parquet"))
    slots = [
        slot
        for part_file in part_files
        for slot in pq.read_table(part_file)["slot"].to_pylist()
    ]
    assert slots == list(range(len(slots)))


def test_small_or_empty_input_leaves_shards_empty(awkward, no_documents):
    assert_balanced_and_contiguous(
        sharding.assign_shards(awkward.drop("text"), 40).collect(), 40
    )
    assert sharding.shard_documents(no_documents, 40).count() == 0


def test_layout_matches_rank_sort_and_split_reference(table):
    sources = ["web"] * 140 + ["books"] * 50 + ["code"] * 12 + [None]
    df = table(enumerate(sources), "doc_id long, source string")
    random_columns = seeded_uniform(
        0, row_key("doc_id"), F.lit(1).cast("long")
    ), seeded_uniform(0, "source")
    source_counts, fractional_ranks = Counter(), {}
    for _, offset, doc_id, source in sorted(
        map(tuple, df.select(*random_columns, "*").collect())
    ):
        fractional_ranks[doc_id] = (source_counts[source] + offset) / sources.count(
            source
        )
        source_counts[source] += 1
    next_slot, expected = Counter(), []
    for position, doc_id in enumerate(
        sorted(fractional_ranks, key=fractional_ranks.get)
    ):
        shard = position * 7 // len(sources)
        expected.append((doc_id, sources[doc_id], shard, next_slot[shard]))
        next_slot[shard] += 1
    assert_same_rows(sharding.assign_shards(df, 7), expected)
