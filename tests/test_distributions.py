import random

import numpy as np
import pytest

from lauda.operators import distributions, duplicates, labels, lengths, stages
from lauda.operators.cleaning import clean_both_levels
from lauda.sources.dictionaries import CLASS_LABELS
from tests.support import STOP_WORDS, assert_same_rows

PAGES = [
    (1, '{"recurso de agravo"}', 3),
    (2, '{"recurso de agravo"}', 3),
    (3, "recurso fls. 10 provido", 3),
    (4, "turma nega", 0),
    (5, None, -1),
]


@pytest.fixture
def counts_of(table):
    def build(groups, value_type="double"):
        rows = [(name, value) for name, values in groups.items() for value in values]
        return distributions.value_counts(
            table(rows, f"name string, value {value_type}"), ["name"]
        )

    return build


@pytest.fixture
def names(table):
    return table(CLASS_LABELS, "category long, class_name string, plain_name string")


def test_percentiles_match_numpy_for_varied_distributions(counts_of):
    rng = random.Random(0)
    groups = {
        "single": [7.0],
        "bunched": [0.25] * 400 + [0.25 + rng.random() * 1e-9 for _ in range(300)],
        "signed": [rng.gauss(0, 10) ** 3 for _ in range(999)] + [0.0],
    }
    percentiles = {"p0": 0, "p25": 25, "p50": 50, "p99": 99, "p999": 99.9, "p100": 100}
    summary_df = distributions.summarize(counts_of(groups), ["name"], percentiles)
    assert_same_rows(
        summary_df.select("name", *percentiles),
        [
            (name, *np.percentile(xs, [*percentiles.values()]).tolist())
            for name, xs in groups.items()
        ],
    )


def test_box_plot_whiskers_are_clamped_to_quartiles(counts_of):
    box_stats_df = distributions.box_stats(
        counts_of({"a": [0.0, 0.0, 0.0, 100.0]}), ["name"]
    )
    assert_same_rows(box_stats_df, [("a", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1)])


def test_histogram_widens_zero_range_and_includes_last_bin_edge(counts_of):
    bins_df = distributions.histogram(
        counts_of({"a": [3, 3], "b": [0, 5, 10]}, "long"), ["name"], 2
    )
    assert_same_rows(
        bins_df.select("name", "bin_no", "bin_low", "bin_high", "pages"),
        [
            ("a", 0, 2.5, 3.0, 0),
            ("a", 1, 3.0, 3.5, 2),
            ("b", 0, 0.0, 5.0, 1),
            ("b", 1, 5.0, 10.0, 2),
        ],
    )


def test_integer_histogram_cap_is_not_rounded_down(counts_of):
    # The exact 99th percentile is 93, but computing its rank in floating point gives 92.99999.
    bins_df = distributions.histogram(
        counts_of({"a": [0] * 7 + [100]}, "long"), ["name"], 4, 99
    )
    assert {row.cap for row in bins_df.collect()} == {93}
    assert sum(row.pages for row in bins_df.collect()) == 8


def test_length_describe_rounds_half_to_even(table):
    summary_df = lengths.length_describe(lengths.with_length_metrics(table(PAGES)))
    word_stats_df = summary_df.filter("metric = 'num_words'")
    assert_same_rows(
        word_stats_df, [("num_words", 4, 3.0, 0.8, 2.0, 2.8, 3.0, 3.2, 4.0)]
    )


def test_deduplicating_with_counts_preserves_length_reports(table):
    pages_df = table(PAGES)
    deduplicated_df = duplicates.deduplicate_with_counts(pages_df, ["category"])
    for report_fn in (lengths.length_describe, lengths.length_box_stats):
        expected_df = report_fn(lengths.with_length_metrics(pages_df))
        assert_same_rows(
            report_fn(lengths.with_length_metrics(deduplicated_df)), expected_df
        )


def test_missing_classes_are_null_and_ties_break_by_lowest_category(table, names):
    distribution_df = labels.class_distribution(table(PAGES), names).select(
        "category", "pct"
    )
    assert dict(distribution_df.collect()) == {
        -1: 20.0,
        0: 20.0,
        1: None,
        2: None,
        3: 60.0,
        4: None,
    }
    assert_same_rows(
        labels.class_imbalance(table(PAGES), names),
        [(5, "RE", 3, "Desconhecido", 1, 3.0)],
    )


def compare(stages_df):
    return stages.stage_comparison(
        stages.stage_length_counts(stages_df),
        stages.stage_term_counts(stages_df),
        stages.stage_columns(stages_df),
    )


def test_first_available_stage_is_the_baseline(table):
    stages_df = clean_both_levels(table(PAGES), STOP_WORDS)
    assert_same_rows(
        compare(stages_df),
        [
            ("Original", 4, 3.0, 3.0, 9, 0.0, 0.0),
            ("Limpeza Basica", 5, 2.0, 2.0, 6, 33.3, 33.3),
            ("Limpeza Completa", 5, 1.6, 2.0, 5, 46.7, 44.4),
        ],
    )
    assert_same_rows(
        compare(stages_df.drop("body")),
        [
            ("Limpeza Basica", 5, 2.0, 2.0, 6, 0.0, 0.0),
            ("Limpeza Completa", 5, 1.6, 2.0, 5, 20.0, 16.7),
        ],
    )


def test_reports_handle_empty_input(table, names):
    metrics_df = lengths.with_length_metrics(table([]))
    assert {
        tuple(row)[1:] for row in lengths.length_describe(metrics_df).collect()
    } == {(0, *[None] * 7)}
    assert lengths.length_histogram(metrics_df).count() == 0
    assert_same_rows(labels.class_imbalance(table([]), names), [(0, *[None] * 5)])
    assert_same_rows(
        compare(clean_both_levels(table([]), STOP_WORDS)),
        [
            (stage, 0, None, None, 0, None, None)
            for stage in stages.STAGE_NAMES.values()
        ],
    )
