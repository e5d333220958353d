import hashlib
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from lauda.llm import queries
from lauda.llm.exact_dedup import BUCKET_ORDERING_CONF, DigestIndex
from lauda.session import default_settings
from tests.llm.support import TEXT_SCHEMA, collect_by_id
from tests.support import assert_same_rows, physical_plan


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "the team's index"), buckets=4)


def test_job_matches_reference_sql(spark, medium_corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_corpus}/documents.parquet").create_view(
        "documents"
    )
    result = queries.exact_duplicates(spark, medium_corpus)
    assert_same_rows(
        result, connection.execute(queries.EXACT_DUPLICATES_SQL).fetchall()
    )
    assert result.filter("NOT kept").count() > 0


def test_normalises_only_ascii_whitespace_runs(table, index):
    texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a\tb",
        "a  b",
        " a b",
        "\n\na b",
        "a\xa0b",
        "A b",
        "",
        " ",
    ]
    digests = collect_by_id(
        index.add(table(enumerate(texts), TEXT_SCHEMA)), "text_sha256"
    )
    normalised = [re.sub(r"[ \t-\r]+", " ", text).encode() for text in texts]
    assert digests == {
        n: hashlib.sha256(text).hexdigest() for n, text in enumerate(normalised)
    }


def test_reopened_index_retains_entries_and_replay_is_idempotent(
    spark, table, tmp_path
):
    DigestIndex(spark, str(tmp_path), buckets=4).add(
        table([(10, "old"), (11, "old")], TEXT_SCHEMA)
    )
    for catalog_table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")

    reopened = DigestIndex(spark, str(tmp_path), buckets=9)
    batch = table([(1, "old"), (3, "new"), (2, "new")], TEXT_SCHEMA)
    expected = [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    for _ in range(2):
        assert_same_rows(reopened.add(batch).drop("text_sha256"), expected)
    assert reopened.buckets == 4 and reopened.entries().count() == 2


def test_compaction_writes_one_sorted_file_per_bucket(table, index, tmp_path):
    for start in (0, 50):
        index.add(table([(n, str(n)) for n in range(start, start + 100)], TEXT_SCHEMA))
    assert_same_rows(
        index.compact_into(str(tmp_path / "new"), 2).entries(), index.entries()
    )
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("new/*/*.parquet")
    ]
    assert len(digests_per_file) == 2 and all(
        digests == sorted(digests) for digests in digests_per_file
    )


def test_anti_join_uses_sort_merge_without_shuffling_index(table, index):
    index.add(table([(1, "a")], TEXT_SCHEMA))
    plan = physical_plan(index.unseen(table([(b"x",)], "digest binary")))
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_batched_add_matches_reference_and_only_uncompacted_files_need_sorting(
    spark, table, index, tmp_path
):
    rows = [(doc_id, f"text {doc_id * doc_id % 41}") for doc_id in range(60, 0, -1)]
    rows += [(doc_id, f"own {doc_id}") for doc_id in range(61, 90)]
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    texts = [text for _, text in rows]
    expected = [
        (n, min_id_by_text[text], texts.count(text), n == min_id_by_text[text])
        for n, text in rows
    ]
    assert_same_rows(
        index.add(table(rows, TEXT_SCHEMA), instalments=5).drop("text_sha256"), expected
    )

    def count_sorts(digest_index):
        with default_settings(spark, BUCKET_ORDERING_CONF):
            return physical_plan(
                digest_index.unseen(table([(b"x",)], "digest binary"))
            ).count("- Sort [")

    assert (
        count_sorts(index),
        count_sorts(index.compact_into(str(tmp_path / "new"))),
    ) == (2, 1)


def test_handles_edge_case_rows(awkward, index):
    rows = index.add(awkward).drop("text_sha256").collect()
    assert len(rows) == awkward.count()
    duplicate_or_null_id_rows = [
        row for row in rows if row.group_size > 1 or row.doc_id is None
    ]
    duplicate_texts = [(0, 0, 2, True), (13, 0, 2, False)]
    duplicate_rows = [(1, 1, 2, True), (1, 1, 2, False)]
    empty_texts = [(8, 8, 3, True), (9, 8, 3, False), (None, 8, 3, False)]
    assert_same_rows(
        duplicate_or_null_id_rows,
        [*duplicate_texts, *duplicate_rows, *empty_texts, (None, None, 1, True)],
    )


def test_empty_input_returns_no_rows(no_documents, index):
    assert index.add(no_documents).count() == 0
