"""Tests that a stop list too large to broadcast is joined, with the same results as a small one."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.operators.stop_lists import (
    drop_stop_terms,
    exclude_from_stop_words,
    to_stop_words_df,
    with_kept_tokens,
)
from lauda.queries import catalog
from lauda.sources.corpus import Corpus
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_job_sql,
    write_corpus,
)

JOBS = [
    "remove_stopwords",
    "word_tokens",
    "stopwords_keep_negation",
    "export_refined_corpus",
    "term_frequencies",
    "legal_citations",
    "stream_clean_pages",
    "stream_top_words_by_class",
]


@pytest.fixture(params=["set", "table"])
def stop_words(request, spark):
    words = {"de", "não"}
    return words if request.param == "set" else to_stop_words_df(spark, words)


def test_filtering_preserves_token_order_duplicates_and_other_columns(
    table, stop_words
):
    schema = "row long, word string, tokens array<string>"
    duplicate = (1, "de", ["voto", "de", "agravo", "não", "voto"])
    pages_df = table(
        [duplicate, duplicate, (None, "x", ["de"]), (2, None, []), (3, "y", None)],
        schema,
    )
    expected = [(1, "de", ["voto", "agravo", "voto"])] * 2
    expected += [(None, "x", []), (2, None, []), (3, "y", None)]
    assert_same_rows(with_kept_tokens(pages_df, F.col("tokens"), stop_words), expected)
    assert with_kept_tokens(table([], schema), F.col("tokens"), stop_words).isEmpty()


def test_words_excluded_from_stop_list_keep_their_counts(table, stop_words):
    counts_df = table([("de", 9), ("não", 4), ("voto", 2)], "term string, freq long")
    assert_same_rows(
        drop_stop_terms(counts_df, exclude_from_stop_words(stop_words, ())),
        [("voto", 2)],
    )
    filtered_df = drop_stop_terms(
        counts_df, exclude_from_stop_words(stop_words, {"não"})
    )
    assert_same_rows(filtered_df, [("não", 4), ("voto", 2)])


def test_stop_list_above_broadcast_threshold_remains_dataframe(
    spark, tmp_path, limit_broadcasts
):
    words = [(f"w{i}", "general") for i in range(60_000)] * 2
    pages = [(1, "w0 voto w59999 w60000 voto", 3), (2, None, 3), (3, "w7", 3)]
    corpus = write_corpus(tmp_path, train_pages=pages, stop_words=words)
    limit_broadcasts(1_000)
    assert isinstance(Corpus(spark, corpus).stop_words(), DataFrame)
    cleaned_df = catalog()["clean_full"](spark, corpus)
    assert_same_rows(cleaned_df, [(1, "voto w60000 voto"), (2, ""), (3, "")])


@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_sql_with_joined_stop_list(spark, odd_corpus, monkeypatch, name):
    monkeypatch.setattr("lauda.sources.corpus.MAX_LITERAL_WORDS", 0)
    monkeypatch.setattr("lauda.sources.corpus.fits_broadcast", lambda _: False)
    job = catalog()[name]
    assert_matches_sql(job(spark, odd_corpus), get_job_sql(job), odd_corpus)
