"""Tests for gapped phrase mining against a brute-force reference implementation."""

import random
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from lauda.operators import gapped_phrases
from lauda.operators.gapped_phrases import PhraseMiningConfig, mine_frequent_phrases
from tests.support import assert_same_rows

PAGE_SCHEMA = "category long, tokens array<string>"


def reference_phrases(tokens, config):
    return {
        " ".join(tokens[position] for position in accumulate(steps, initial=start))
        for start in range(len(tokens))
        for num_steps in range(1, config.max_length)
        for steps in product(range(1, config.max_gap + 2), repeat=num_steps)
        if start + sum(steps) < len(tokens)
    }


@pytest.mark.parametrize(
    ("rule", "limit"),
    [
        (PhraseMiningConfig(), 10**9),
        (PhraseMiningConfig(3, 0, 1, 0.07), 10**9),
        (PhraseMiningConfig(3, 1, 2, 0.1), 0),
    ],
)
def test_support_counts_match_brute_force(table, limit_broadcasts, rule, limit):
    limit_broadcasts(limit)
    rng = random.Random(0)
    class_sizes = {0: 7, 1: 30, 3: 100}
    pages = [
        (
            label,
            rng.choices(
                ["a", "a", "b", "ab", "ç", "d", f"e{label}"], k=rng.randrange(20)
            ),
        )
        for label, size in class_sizes.items()
        for _ in range(size)
    ]
    support = Counter(
        (label, phrase)
        for label, tokens in pages
        for phrase in reference_phrases(tokens, rule)
    )
    expected = [
        (
            label,
            phrase,
            len(phrase.split()),
            count,
            count / class_sizes[label],
            total_count - count,
        )
        for (label, phrase), count in support.items()
        for total_count in [sum(support[other, phrase] for other in class_sizes)]
        if count >= rule.min_pages
        and 100 * count >= round(100 * rule.min_share) * class_sizes[label]
    ]
    assert_same_rows(
        mine_frequent_phrases(table(pages, PAGE_SCHEMA), F.col("tokens"), rule),
        expected,
    )
    assert {row[2] for row in expected} == set(range(2, rule.max_length + 1))


def test_broadcastable_phrases_are_counted_without_joining_pages(table, monkeypatch):
    monkeypatch.setattr(
        gapped_phrases, "lookup", lambda *_, **__: pytest.fail("Pages are joined.")
    )
    rows = [(0, ["a", None, "b"]), (0, None), (1, ["b"]), (1, [])] * 1_500
    result_df = mine_frequent_phrases(
        table(rows, PAGE_SCHEMA).coalesce(1), F.col("tokens"), PhraseMiningConfig()
    )
    assert_same_rows(result_df, [(0, "a b", 2, 1_500, 0.5, 0)])
