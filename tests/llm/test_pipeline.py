from collections import Counter

import pytest

import corpus_pipeline
from lauda.llm import queries
from tests.llm.support import generate_text
from tests.support import assert_same_rows


@pytest.fixture
def folder(table, tmp_path):
    benchmark = table([(1, generate_text(3))], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, medium_corpus, store):
    docs = spark.read.parquet(f"{medium_corpus}/documents.parquet")
    shards = corpus_pipeline.run(spark, medium_corpus, store.root)
    *stage_dfs, _ = (store.read(name) for name, _ in corpus_pipeline.STAGES)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    lang_filtered, deduplicated, decontaminated, mixed = (
        Counter(df.collect()) for df in stage_dfs
    )
    assert (
        set(mixed)
        < set(decontaminated)
        < set(deduplicated)
        < set(lang_filtered)
        <= set(docs.collect())
    )
    assert len(lang_filtered) > 0.99 * docs.count()

    canonical_df = queries.near_duplicates(spark, medium_corpus).filter(
        "doc_id = component_id"
    )
    contaminated_df = queries.benchmark_leaks(spark, medium_corpus).filter(
        "contaminated"
    )
    canonical_ids, contaminated_ids = (
        {row.doc_id for row in df.collect()} for df in (canonical_df, contaminated_df)
    )
    assert set(deduplicated) == {
        row for row in lang_filtered if row.doc_id in canonical_ids
    }
    assert set(decontaminated) == {
        row for row in deduplicated if row.doc_id not in contaminated_ids
    }

    tokens_before, tokens_after = (
        sum(len(row.text.split()) for row in row_counts.elements())
        for row_counts in (decontaminated, mixed)
    )
    assert (
        tokens_after == pytest.approx(1.5 * tokens_before, rel=0.001)
        and max(mixed.values()) == 2
    )
    assert_same_rows(shards.drop("shard", "slot"), mixed.elements())
    assert shards.select("shard", "slot").distinct().count() == mixed.total()


def test_preserves_input_columns_of_edge_case_rows(spark, awkward, folder, store):
    awkward.write.parquet(f"{folder}/documents.parquet")
    shards = corpus_pipeline.run(spark, folder, store.root)
    clean_df = awkward.filter(
        "length(text) > 3 AND (doc_id IS NULL OR doc_id NOT IN (3, 13))"
    )
    assert_same_rows(store.read("decontamination"), clean_df.distinct())
    assert_same_rows(shards.drop("shard", "slot"), store.read("mixing").drop("shard"))
    assert shards.count() > 0


@pytest.mark.parametrize(
    ("name", "blank_rows"),
    [("near_dedup", 1), ("decontamination", 4), ("mixing", 7), ("sharding", 4)],
)
def test_downstream_stages_handle_null_and_empty_text(
    spark, awkward, folder, name, blank_rows
):
    rows = dict(corpus_pipeline.STAGES)[name](
        spark, awkward.drop("shard"), folder
    ).collect()
    input_rows = set(map(tuple, awkward.drop("shard").collect()))
    assert {row[: len(awkward.columns) - 1] for row in rows} <= input_rows
    assert sum(not (row.text or "").strip() for row in rows) == blank_rows


def test_empty_input_produces_no_shards(spark, no_documents, folder):
    no_documents.write.parquet(f"{folder}/documents.parquet")
    shards = corpus_pipeline.run(spark, folder)
    assert (
        shards.columns == [*no_documents.columns, "shard", "slot"]
        and shards.count() == 0
    )
