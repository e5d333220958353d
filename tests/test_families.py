"""Tests for clustering near-duplicate pages into template families. All pages are synthetic."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from lauda.operators import similar_sets
from lauda.operators.families import find_template_families
from lauda.operators.similar_sets import cluster_similar_sets
from tests.support import STOP_WORDS, assert_same_rows, reference_component_roots

SET_SCHEMA = "node long, elements array<long>"


def group_by_root(roots):
    return {
        frozenset(node for node in roots if roots[node] == root)
        for root in roots.values()
    }


@pytest.mark.parametrize(("share", "limit"), [("0.7", 10**9), ("0.6", 0)])
def test_clustering_matches_brute_force_jaccard(table, limit_broadcasts, share, limit):
    limit_broadcasts(limit)
    rng = random.Random(0)
    sets = [set(rng.sample(range(22), rng.randrange(12))) for _ in range(400)]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(share)
    ]
    result_df = cluster_similar_sets(
        table(enumerate(map(list, sets)), SET_SCHEMA), float(share)
    )
    expected = group_by_root(reference_component_roots(range(len(sets)), edges))
    assert group_by_root(dict(result_df.collect())) == expected
    assert sum(len(group) > 2 for group in expected) > 3


def test_large_families_are_clustered_with_few_comparisons(table, monkeypatch):
    comparison_counts = []
    original_verify = similar_sets._verified

    def verify_spy(candidates_df, *args):
        comparison_counts.append(
            candidates_df["node", "partner_node"].distinct().count()
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(similar_sets, "_verified", verify_spy)
    sets = [
        [*range(10 * (node % 2), 10 * (node % 2) + 40), -1 - node]
        for node in range(3000)
    ]
    roots = dict(
        cluster_similar_sets(table(enumerate(sets), SET_SCHEMA), 0.7).collect()
    )
    assert list(Counter(roots.values()).values()) == [1500, 1500]
    assert sum(comparison_counts) < 2 * len(sets)


def test_assigns_family_representatives_sizes_and_folds(table):
    def make_text(first, last):
        return " ".join(f"w{i}" for i in range(first, last + 1))

    # Sharing 7 of 10 shingles exactly meets the 70% Jaccard threshold; 6 of 10 falls below it.
    train = [
        (9, make_text(1, 12), 1),
        (4, make_text(1, 9), 2),
        (5, make_text(21, 32), 2),
        (6, make_text(21, 28), 2),
    ]
    train += [
        (1, None, 2),
        (2, None, 2),
        (3, "de 12", 2),
        (7, "voto", 0),
        (8, make_text(1, 12), -1),
    ]
    feed = [
        (1, make_text(4, 12), 3),
        (1, make_text(4, 12), 3),
        (2, "O VOTO", 4),
        (3, "voto voto", 0),
    ]
    sources = {"train": table(train), "feed": table(feed)}
    expected = [
        *(
            (*page, "train", 4, 3, 0)
            for page in [("train", 4, 2), ("train", 9, 1), ("feed", 1, 3)]
        ),
        *(
            ("train", page_id, 2, "train", page_id, 1, i % 5)
            for i, page_id in enumerate([1, 2, 3, 5, 6], 1)
        ),
        ("train", 7, 0, "train", 7, 2, 0),
        ("feed", 2, 4, "train", 7, 2, 0),
        ("feed", 3, 0, "feed", 3, 1, 1),
    ]
    assert_same_rows(find_template_families(sources, STOP_WORDS), expected)
