"""Tests that compare sketch estimates with exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lauda.functions.measures import LENGTH_METRICS, NOISE_METRICS
from lauda.operators import sketches
from lauda.operators.stages import STAGE_NAMES
from lauda.queries import measures, stages, vocabulary

both_corpora = pytest.mark.parametrize("corpus", ["medium_corpus", "odd_corpus"])


@both_corpora
def test_vocabulary_estimates(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    exact_counts = defaultdict(Counter)
    for page in stages.project_stages(spark, data_dir).collect():
        for column, stage in STAGE_NAMES.items():
            for scope in (str(page.category), "all"):
                exact_counts[stage, scope].update((page[column] or "").split())
    rows = stages.approx_stage_vocabulary(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_counts)
    for stage, scope, token_count, estimate in rows:
        assert token_count == exact_counts[stage, scope].total()
        assert estimate == pytest.approx(
            len(exact_counts[stage, scope]), rel=0.05, abs=2
        )


@both_corpora
def test_quantile_estimates(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    exact_values = defaultdict(list)
    lengths_df = measures.length_metrics(spark, data_dir)
    noise_df = measures.noise_metrics(spark, data_dir)
    for page in lengths_df.join(noise_df, ["id", "category"]).collect():
        for metric in (*LENGTH_METRICS, *NOISE_METRICS):
            if page[metric] is not None:
                exact_values[page.category, metric].append(page[metric])
    rows = measures.approx_metric_quantiles(spark, data_dir).collect()
    assert len(rows) == 4 * len(exact_values)
    for category, metric, pct, page_count, estimate in rows:
        ranks = np.flatnonzero(np.sort(exact_values[category, metric]) == estimate) + 1
        assert page_count == len(exact_values[category, metric])
        assert np.abs(ranks - page_count * pct / 100).min() <= 0.005 * page_count + 1


def assert_frequent_words(rows, exact_counts):
    reported = {(row.category, row.term) for row in rows}
    for category, counts in exact_counts.items():
        threshold = 0.002 * counts.total()
        assert {
            (category, term) for term, n in counts.items() if n >= threshold
        } <= reported
    for category, term, estimate, token_count in rows:
        assert token_count == exact_counts[category].total()
        assert exact_counts[category][term] >= 0.001 * token_count
        assert abs(estimate - exact_counts[category][term]) <= 0.001 * token_count


@both_corpora
def test_frequent_words(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    exact_counts = defaultdict(Counter)
    for page in stages.project_stages(spark, data_dir).collect():
        exact_counts[page.category].update(page.body_completa.split())
    assert_frequent_words(
        vocabulary.approx_frequent_words(spark, data_dir).collect(), exact_counts
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    common = F.format_string("w%d", F.floor(F.sqrt("id")))
    rare = F.format_string("r%d", "id")
    pages_df = spark.range(120_000).withColumns(
        {"category": F.lit(0), "t": F.array(common, rare)}
    )
    exact_counts = {0: Counter(term for row in pages_df.collect() for term in row.t)}
    assert_frequent_words(
        sketches.approx_frequent_words(pages_df, F.col("t")).collect(), exact_counts
    )
