"""Tests that every job with reference SQL returns the same columns and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lauda.queries import catalog
from tests.support import assert_matches_sql, get_job_sql

JOBS = {name: job for name, job in catalog().items() if get_job_sql(job)}
JOBS_WITH_LOOKUPS = [
    "analyse_results",
    "bow_tfidf_vectors",
    "calibrated_decisions",
    "export_refined_corpus",
    "lemmatize_pages",
    "naive_bayes_classifier",
    "ocr_spelling_repair",
    "part_of_speech_features",
    "pretrained_page_vectors",
    "strip_repeated_lines",
]


@pytest.fixture(scope="module", params=["small_corpus", "odd_corpus"])
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def compare_with_sql(job):
        assert_matches_sql(job(spark, data_dir), get_job_sql(job), data_dir)

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_with_sql, JOBS[name]) for name in job_names}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_job_matches_reference_sql_when_lookup_table_exceeds_broadcast_limit(
    spark, odd_corpus, limit_broadcasts, name
):
    limit_broadcasts(40)
    assert_matches_sql(
        JOBS[name](spark, odd_corpus), get_job_sql(JOBS[name]), odd_corpus
    )
