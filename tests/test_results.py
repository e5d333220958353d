"""Tests for confidence intervals, calibration, label propagation and error analysis."""

import random
from fractions import Fraction

import numpy as np
import pytest

from lauda.models.calibration import Calibration, class_margins
from lauda.models.propagation import propagate_labels
from lauda.operators.confidence import bootstrap_f1_intervals
from lauda.operators.drift import compare_splits
from lauda.plans.results import analyse_results
from lauda.queries import results
from tests.support import STOP_WORDS, assert_same_rows, garble, macro_f1

OUTCOME_SCHEMA = "category long, predicted long"
MARGIN_SCHEMA = "class_code long, category long, margin double"


def reference_f1_scores(pairs):
    y_true, y_pred = (pairs[:, col, None] == np.arange(5) for col in range(2))
    f1 = 2 * (y_true & y_pred).sum(0) / np.maximum(y_true.sum(0) + y_pred.sum(0), 1)
    return [*f1, f1.mean(), f1 @ y_true.mean(0)]


@pytest.mark.parametrize("level", [0.95, 0.5])
def test_intervals_match_row_level_bootstrap(table, level):
    rng = np.random.default_rng(0)
    y_true = rng.choice(5, 700, p=[0.05, 0.2, 0.05, 0.6, 0.1])
    y_pred = np.where(
        (rng.random(700) < 0.7) & (y_true != 4), y_true, rng.choice(4, 700)
    )
    pairs = np.column_stack([y_true, y_pred])
    scores = [reference_f1_scores(rng.choice(pairs, len(pairs))) for _ in range(5000)]
    lows, highs = np.quantile(scores, [(1 - level) / 2, (1 + level) / 2], axis=0)

    rows = sorted(
        bootstrap_f1_intervals(table(pairs.tolist(), OUTCOME_SCHEMA), level).collect()
    )
    assert [row.f1_score for row in rows] == pytest.approx(reference_f1_scores(pairs))
    for row, low, high in zip(rows, lows, highs, strict=True):
        assert (row.f1_low, row.f1_high) == pytest.approx(
            (low, high), abs=0.08 * (high - low)
        )
    reordered_df = table(pairs[::-1].tolist(), OUTCOME_SCHEMA).repartition(3)
    assert sorted(bootstrap_f1_intervals(reordered_df, level).collect()) == rows


def test_intervals_handle_empty_input_and_multiple_models(table):
    zero_rows = [(name, 0, 0.0, 0.0, 0.0) for name in [*"01234", "macro", "weighted"]]
    assert_same_rows(bootstrap_f1_intervals(table([], OUTCOME_SCHEMA)), zero_rows)
    df = table(
        [("right", 1, 1), ("wrong", 1, None), ("wrong", 1, 9)],
        f"name string, {OUTCOME_SCHEMA}",
    )
    result_df = bootstrap_f1_intervals(df, resamples=20, by=["name"]).filter(
        "report_line = '1'"
    )
    assert_same_rows(
        result_df, [("right", "1", 1, 1.0, 1.0, 1.0), ("wrong", "1", 2, 0.0, 0.0, 0.0)]
    )


def reference_calibration(points):
    """Fit isotonic regression by the max-min formula and find the best F1 threshold by brute force."""
    margins = sorted({margin for margin, _ in points})

    def positive_rate(low, high):
        return np.mean(
            [is_positive for margin, is_positive in points if low <= margin <= high]
        )

    def f1(threshold):
        accepted = [
            is_positive for margin, is_positive in points if margin >= threshold
        ]
        return Fraction(
            2 * sum(accepted),
            len(accepted) + sum(is_positive for _, is_positive in points),
        )

    rates = {
        (low, high): positive_rate(low, high)
        for low in margins
        for high in margins
        if low <= high
    }
    curve = [
        max(min(rates[low, high] for high in margins[i:]) for low in margins[: i + 1])
        for i in range(len(margins))
    ]
    return (
        margins,
        curve,
        max(margins, key=lambda threshold: (f1(threshold), threshold)),
    )


def test_calibration_matches_reference_after_save_and_load(table, store, uncoalesced):
    rng = random.Random(0)
    rows = []
    for code, scale in [(0, 1.0), (1, 0.001), (2, 1e6)]:
        for margin in rng.choices(range(-20, 21), k=200):
            rows.append(
                (code, code if rng.gauss(0, 12) < margin else 9, margin * scale)
            )
    rows += [(3, 0, -1.0), (3, 0, 2.0)]
    Calibration.fit(table(rows, MARGIN_SCHEMA)).save(store, "curves")

    test_rows = [(code, 0, margin * 1.3) for code, _, margin in rows] + rows
    fits = {
        code: reference_calibration(
            [(x, label == code) for row_code, label, x in rows if row_code == code]
        )
        for code in range(4)
    }
    expected = [
        (
            code,
            label,
            margin,
            float(np.interp(margin, knots, curve)),
            threshold,
            margin >= threshold,
        )
        for code, label, margin in test_rows
        for knots, curve, threshold in [fits[code]]
    ]
    result_df = Calibration.load(store, "curves").decide(
        table([*test_rows, (4, 4, 1.0)], MARGIN_SCHEMA)
    )
    assert_same_rows(result_df, expected)


def test_margin_requires_scores_for_class_and_another_class(table):
    rows = [(1, [-1.0, None, -3.0000004]), (2, [-1.0, None, None])]
    margins_df = class_margins(table(rows, "id long, scores array<double>"), ["id"])
    assert_same_rows(margins_df, [(1, 0, 2.0), (1, 2, -2.0)])


def test_label_propagation_matches_closed_form_even_far_from_seeds(table):
    rng = np.random.default_rng(0)
    weights = np.zeros((50, 45))
    weights[:40, :30] = rng.random((40, 30)) * (rng.random((40, 30)) < 0.2)
    # Pages 40-46 form a chain of low-weight edges, 47 and 48 are disconnected from the labelled
    # pages, and 49 has no terms.
    for offset in range(7):
        weights[40 + offset, 29 + offset : 31 + offset] = 0.05, 1
    weights[47:49, 44] = 1
    labels = [0] * 12 + [1] * 3 + [4]
    seeds = np.zeros((50, 5))
    seeds[range(len(labels)), labels] = [1 / labels.count(code) for code in labels]

    def normalize(matrix):
        return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1e-99)

    scores = np.linalg.solve(
        np.eye(50) - normalize(weights) @ normalize(weights.T) / 2, seeds / 2
    )
    vectors = [
        (i, w.nonzero()[0].tolist(), w[w > 0].tolist()) for i, w in enumerate(weights)
    ]
    result_df = propagate_labels(
        table(vectors, "id long, indices array<int>, weights array<double>"),
        table(enumerate(labels), "id long, category long"),
    )
    rows = sorted(result_df.collect())
    for row, expected in zip(rows[:47], scores):
        assert row.shares == pytest.approx(expected / expected.sum(), abs=1e-9)
        assert row.predicted == expected.argmax()
    assert rows[47:] == [(47, None, None), (48, None, None), (49, None, None)]


def test_recovers_held_out_labels_and_returns_every_unlabelled_row(
    spark, medium_corpus, store
):
    predictions_df = results.label_unlabelled_pages(
        spark, medium_corpus, store.root, tolerance=1e-3
    )
    rows = predictions_df.collect()
    held_out = [(row.category, row.predicted) for row in rows if row.category >= 0]
    [macro_row] = (
        store.read("held_out_report").filter("report_line = 'macro'").collect()
    )
    assert (
        macro_row.f1_score == pytest.approx(macro_f1(held_out))
        and macro_row.f1_score > 0.5
    )
    unlabelled_df = spark.read.parquet(f"{medium_corpus}/train_pages.parquet").filter(
        "category = -1"
    )
    assert_same_rows(
        [(row.id,) for row in rows if row.category == -1], unlabelled_df.select("id")
    )


def test_errors_are_sliced_by_length_encoding_and_duplication(table, store):
    # The mojibake is synthetic.
    pages = [
        (1, "a " * 100, 0),
        (2, garble("réu"), 1),
        (3, "é", 1),
        (4, None, 2),
        (5, None, 3),
    ]
    pages += [(6, garble("réu"), -1), (7, "é", 4)]
    predictions_df = table(
        [(1, 0, 0), (2, 1, 3), (3, 1, 2), (4, 2, 2)], f"id long, {OUTCOME_SCHEMA}"
    )
    scores_df = analyse_results(table(pages), predictions_df, store)
    no_errors = (None, None, 0)
    assert_same_rows(
        scores_df.drop("weighted_f1"),
        [
            ("all", "all", 4, 2, (1 + 2 / 3) / 5, 1, 2, 1),
            ("length", "100", 1, 1, 0.2, *no_errors),
            ("length", "0", 3, 1, 2 / 15, 1, 2, 1),
            ("encoding", "ascii", 1, 1, 0.2, *no_errors),
            ("encoding", "repaired", 1, 0, 0.0, 1, 3, 1),
            ("encoding", "sound", 1, 0, 0.0, 1, 2, 1),
            ("encoding", "empty", 1, 1, 0.2, *no_errors),
            ("copies", "single", 2, 2, 0.4, *no_errors),
            ("copies", "copied", 1, 0, 0.0, 1, 3, 1),
            ("copies", "conflicting", 1, 0, 0.0, 1, 2, 1),
        ],
    )
    assert_same_rows(store.read("misclassified")["id", "predicted"], [(2, 3), (3, 2)])
    assert (
        store.read("confusion_matrix").count(),
        store.read("f1_report").count(),
    ) == (25, 7)


def test_cleaning_reduces_drift_caused_by_mojibake(table):
    # The mojibake is synthetic.
    train_df = table([(1, garble("o réu"), 0), (2, garble("o réu"), 1), (3, None, 1)])
    test_df = table(
        [(1, "o  réu"), (2, "réu"), (3, "nova"), (4, None)], "id long, body string"
    )
    assert_same_rows(
        compare_splits(train_df, test_df, STOP_WORDS),
        [
            ("Original", 2, 3, 1, 4, 3, 0.75, 0),
            ("Limpeza Basica", 2, 3, 2, 4, 1, 0.25, 1),
            ("Limpeza Completa", 1, 2, 1, 3, 1, 1 / 3, 2),
        ],
    )
    test_only_df = compare_splits(train_df.limit(0), test_df, STOP_WORDS)
    assert_same_rows(
        test_only_df["unseen_tokens", "distance"], [(4, None), (4, None), (3, None)]
    )
