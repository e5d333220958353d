from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lauda.llm import mixing, queries
from tests.support import assert_same_rows

SIZE_SCHEMA = "doc_id long, source string, tokens long"
WEIGHT_SCHEMA = "source string, weight double"
LENGTHS = st.integers(0, 60) | st.integers(5_000, 40_000)


def reference_targets(sizes, weights, budget, epochs):
    """Compute per-source targets by repeatedly capping at the epoch limit and redistributing the excess."""
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            epochs * sizes[source] for source in capped
        )
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in sizes
            if source not in capped
        }
        over_limit = {
            source
            for source, target in targets.items()
            if target > epochs * sizes[source]
        }
        if not over_limit:
            return targets | {source: epochs * sizes[source] for source in capped}
        capped |= over_limit


@settings(deadline=None)
@given(st.dictionaries(LENGTHS, st.integers(1, 7), min_size=1, max_size=4), st.data())
def test_knapsack_matches_brute_force_optimum(histogram, data):
    lengths, counts = map(np.array, zip(*histogram.items()))
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    selected_counts = mixing.fit_budget(lengths, counts, budget, seed=1)
    candidates = product(*(range(count + 1) for count in counts))
    assert abs(lengths @ selected_counts - budget) == min(
        abs(lengths @ candidate - budget) for candidate in candidates
    )
    assert (0 <= selected_counts).all() and (selected_counts <= counts).all()


def test_deselects_long_documents_to_meet_budget_exactly():
    lengths = np.array([6_500, 17_500, 19_000])
    counts = np.array([1, 2, 10])
    assert mixing.fit_budget(lengths, counts, 111_000, seed=0).tolist() == [0, 2, 4]


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(3_000)
    counts = 10**9 // (lengths + 1)
    budget = int(0.37 * (lengths @ counts))
    selected_counts = mixing.fit_budget(lengths, counts, budget, seed=0)
    assert lengths @ selected_counts == budget
    assert selected_counts[1:] / counts[1:] == pytest.approx(0.37, abs=0.001)


def test_job_meets_redistributed_targets(spark, medium_corpus):
    rows = queries.source_mix(spark, medium_corpus).collect()
    docs = spark.read.parquet(f"{medium_corpus}/documents.parquet").collect()
    assert {r.doc_id: r.size for r in rows} == {
        d.doc_id: len(d.text.encode().split()) for d in docs
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        assert row.taken in (0, row.size, 2 * row.size)
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = reference_targets(source_sizes, weights, 1.5, 2)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in rows} == source_sizes
    assert sampled_sizes == pytest.approx(targets, rel=0.001)


def test_sampling_of_equal_length_documents_depends_only_on_seed(table):
    docs = table([(doc_id, "hot", 7) for doc_id in range(3_000)], SIZE_SCHEMA)

    def sample_doc_ids(df, seed):
        plan = mixing.plan_mix(
            df,
            table([("hot", 1.0)], WEIGHT_SCHEMA),
            budget=0.25,
            seed=seed,
            size="tokens",
        )
        return {row.doc_id for row in plan.filter("copies = 1").collect()}

    baseline_ids = sample_doc_ids(docs, 0)
    assert len(baseline_ids) == 750 and 1_300 < np.mean(list(baseline_ids)) < 1_700
    assert (
        sample_doc_ids(docs.repartition(5), 0)
        == baseline_ids
        != sample_doc_ids(docs, 1)
    )


def test_includes_null_source_and_excludes_unweighted_source(table):
    docs = table(
        [(1, "a", 10), (2, None, 10), (3, "unlisted", 10), (4, "a", None)], SIZE_SCHEMA
    )
    plan = mixing.plan_mix(
        docs, table([("a", 1.0), (None, 9.0)], WEIGHT_SCHEMA), size="tokens"
    )
    expected = [(1, 10.0, 1, 10), (2, 20.0, 2, 20), (3, 0.0, 0, 0), (4, 10.0, 1, 0)]
    assert_same_rows(plan.select("doc_id", "target", "copies", "taken"), expected)


def test_upsamples_edge_case_rows_unchanged_when_budget_allows(awkward):
    weights = mixing.assign_cyclic_weights(awkward, (5, 2))
    assert_same_rows(weights, [("s0", 5.0), ("s1", 2.0), (None, 5.0)])
    assert_same_rows(
        mixing.mix_documents(awkward, weights, budget=3), awkward.union(awkward)
    )


def test_empty_input_returns_no_rows(no_documents):
    assert (
        mixing.plan_mix(
            no_documents, mixing.assign_cyclic_weights(no_documents, [1])
        ).count()
        == 0
    )
