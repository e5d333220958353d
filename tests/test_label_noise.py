"""Tests for label noise detection. The pages and their incorrect labels are synthetic."""

import random

import numpy as np
import pytest

from lauda.operators.label_noise import flag_suspect_labels
from lauda.queries.results import suspect_labels
from tests.support import assert_same_rows, write_corpus

PROBABILITY_SCHEMA = "id long, category long, class_code long, probability double"


def test_suspect_flags_match_reference_with_many_ties(table):
    rng = np.random.default_rng(0)
    # No page is labelled 4, so that class has no confidence threshold.
    labels = rng.integers(4, size=300)
    eighths = rng.integers(9, size=(300, 5))
    thresholds = [eighths[labels == code, code].mean() / 8 for code in range(4)]
    rows = [(900, None, 0, 1.0), (901, -1, 0, 1.0)]
    expected = []
    for page_id, (label, probs) in enumerate(
        zip(labels.tolist(), (eighths / 8).tolist())
    ):
        rows += [(page_id, label, code, prob) for code, prob in enumerate(probs)]
        candidates = (
            code for code in (label, *range(4)) if probs[code] >= thresholds[code]
        )
        likely_label = max(candidates, key=probs.__getitem__, default=None)
        prob = None if likely_label is None else probs[likely_label]
        label_prob = probs[label]
        expected.append(
            (page_id, label, label_prob, likely_label, prob, (prob or 0) > label_prob)
        )
    assert_same_rows(flag_suspect_labels(table(rows, PROBABILITY_SCHEMA)), expected)
    assert {row[3] for row in expected} == {None, 0, 1, 2, 3}


def test_detects_injected_label_noise_and_recovers_true_class(spark, tmp_path, store):
    rng = random.Random(0)
    true_labels = rng.choices(range(5), [2, 3, 2, 10, 3], k=600)
    noisy_labels = {
        i: (true_labels[i] + rng.randint(1, 4)) % 5 for i in rng.sample(range(600), 30)
    }

    def generate_text(label):
        topics = rng.choices([label, *range(5)], [4, 1, 1, 1, 1, 1], k=40)
        return " ".join(f"tema{topic}_{rng.randrange(12)}" for topic in topics)

    train = [
        (i, generate_text(label), noisy_labels.get(i, label))
        for i, label in enumerate(true_labels)
    ]
    rows = suspect_labels(
        spark, write_corpus(tmp_path, train_pages=train), store.root
    ).collect()
    suspects = {row.id: row.likely_category for row in rows if row.suspect}
    assert len(rows) == 600 and len(suspects) >= 24
    assert suspects.items() <= {i: true_labels[i] for i in noisy_labels}.items()
    off_diagonal = (
        store.read("noise_matrix").filter("category <> likely_category").collect()
    )
    assert sum(row.pages for row in off_diagonal) == len(suspects)


@pytest.mark.parametrize("pages", [0, 6])
def test_flags_no_labels_with_fewer_than_two_classes(spark, tmp_path, pages):
    train = [(page_id, f"caso{page_id} " * 10, 3) for page_id in range(pages)]
    result_df = suspect_labels(spark, write_corpus(tmp_path, train_pages=train))
    assert_same_rows(
        result_df, [(page_id, 3, None, None, None, False) for page_id in range(pages)]
    )
