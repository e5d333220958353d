import zlib
from collections import Counter

import numpy as np
import pytest

from lauda.llm import language, queries
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    TEXT_SCHEMA,
    collect_by_id,
    generate_text,
)
from tests.support import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def profiles(table):
    rows = [
        (n, generate_text(n, 300, lang), lang, "s")
        for lang in SYLLABLES
        for n in range(10)
    ]
    return language.fit_language_profiles(
        table([*rows, (99, "123", "digits", "s")], DOCUMENT_SCHEMA)
    )


def test_predicts_language_of_held_out_documents(spark, medium_corpus):
    labels = collect_by_id(
        spark.read.parquet(f"{medium_corpus}/documents.parquet"), "lang"
    )
    rows = queries.language_id(spark, medium_corpus).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_estimates_language_proportions_from_full_text(table, profiles):
    segments = {
        "aa": generate_text(1, 30_000),
        "cc": generate_text(2, 9_000, "cc"),
        "bb": generate_text(3, 60_000, "bb"),
    }
    docs = table(
        [(1, " ".join(segments.values())), (2, generate_text(4).upper() + " gen")],
        TEXT_SCHEMA,
    )
    result = language.identify_languages(docs, profiles)
    total_length = sum(map(len, segments.values()))
    expected_proportions = {
        lang: len(text) / total_length for lang, text in segments.items()
    }
    assert collect_by_id(result, "proportions") == {
        1: pytest.approx(expected_proportions, abs=0.001),
        2: {"aa": 1.0},
    }
    assert collect_by_id(result, "lang_pred") == {1: "bb", 2: "aa"}
    assert "Exchange" not in physical_plan(result)


def test_em_finds_max_likelihood_mixture_and_penalty_selects_languages():
    rng = np.random.default_rng(0)
    log_likelihoods = rng.normal(size=(3, 200))
    log_likelihoods[0, :140] += 4
    log_likelihoods[1, 140:] += 4
    grid = np.linspace(0.001, 0.999, 999)
    grid_scores = np.log(
        np.column_stack([grid, 1 - grid]) @ np.exp(log_likelihoods[:2])
    ).sum(axis=1)
    best_proportion = grid[grid_scores.argmax()]
    gain = grid_scores.max() - log_likelihoods[0].sum() - np.log(200) / 2

    def infer_proportions(penalty):
        return language.infer_mixtures(log_likelihoods, np.array([200]), penalty)[0][
            :, 0
        ]

    assert infer_proportions(gain - 0.1) == pytest.approx(
        [best_proportion, 1 - best_proportion, 0], abs=0.002
    )
    assert infer_proportions(gain + 0.1).tolist() == [1, 0, 0]


def test_em_converges_for_similar_languages():
    log_likelihoods = np.zeros((2, 40_000))
    log_likelihoods[0, :20_200] = log_likelihoods[1, 20_200:] = 0.2
    grid = np.linspace(0, 1, 2001)
    grid_scores = np.log(np.outer(grid, [1, -1]) * np.expm1(0.2) + [1, np.exp(0.2)]) @ [
        20_200,
        19_800,
    ]
    proportions, _ = language.infer_mixtures(
        log_likelihoods, np.array([40_000]), 8.0, 1e-7
    )
    assert proportions[0, 0] == pytest.approx(grid[grid_scores.argmax()], abs=0.001)


def test_scores_match_reference_ngram_counts(table):
    def extract_ngrams(text):
        padded_words = [f"{word} " for word in text.split()]
        return [
            (n, w[: i + 1][-n:])
            for w in padded_words
            for i in range(len(w))
            for n in (1, 3, 5)
        ]

    training_texts = {"aa": "tama mata tam", "bb": "mata atam amat ma"}
    ngram_counts = [Counter(extract_ngrams(text)) for text in training_texts.values()]

    def compute_expected_row(text):
        frequencies = np.array(
            [
                [counts[ngram] / counts.total() for ngram in extract_ngrams(text)]
                for counts in ngram_counts
            ]
        )
        smoothed = 0.99 * frequencies + 0.01 * (frequencies.sum(axis=0) + 2**-18) / 3
        likelihoods = np.prod(smoothed ** (1 / 6), axis=1)
        unknown_likelihood = (0.1 * 2**-18) ** (len(extract_ngrams(text)) / 6)
        return (
            text,
            list(training_texts)[likelihoods.argmax()],
            likelihoods.max() / (likelihoods.sum() + unknown_likelihood),
        )

    profiles = language.fit_language_profiles(
        table(training_texts.items(), "lang string, text string")
    )
    texts = sorted(["mata", "tam ma", "amat", "tamo", "ox"])
    docs = table(zip(texts, texts), "doc_id string, text string")
    for row, text in zip(
        sorted(language.identify_languages(docs, profiles).collect()), texts
    ):
        assert row[:3] == pytest.approx(compute_expected_row(text), abs=1e-4)


@pytest.mark.parametrize(("limit", "is_folded"), [(2**27, False), (50_000, True)])
def test_profiles_for_300_languages_fit_broadcast_limit(
    table, limit_broadcasts, limit, is_folded
):
    limit_broadcasts(limit)
    alphabets = [
        "".join(chr(0xAC00 + 8 * lang_index + i) for i in range(8))
        for lang_index in range(300)
    ]
    docs = table(
        [(n, f"{word} " * 9, f"l{n}", "s") for n, word in enumerate(alphabets)],
        DOCUMENT_SCHEMA,
    )
    profiles = language.fit_language_profiles(docs)
    assert sum(array.nbytes for arrays in profiles.seen for array in arrays) <= limit
    assert (len(profiles.unseen) < 2**18) == is_folded
    predictions = collect_by_id(
        language.identify_languages(docs, profiles), "lang_pred"
    )
    assert np.mean([lang == f"l{n}" for n, lang in predictions.items()]) > 0.99


def test_filters_out_texts_without_dominant_known_language(table, profiles):
    evenly_mixed_text = " ".join(generate_text(5, 200, lang) for lang in SYLLABLES)
    texts = [
        generate_text(6, lang="cc"),
        "kamita",
        evenly_mixed_text,
        "ελληνικά γράμματα " * 9,
        "12 + 3",
        "",
        None,
    ]
    filtered_df = language.filter_by_language_score(
        table(enumerate(texts), TEXT_SCHEMA), profiles
    )
    assert_same_rows(filtered_df, enumerate(texts[:2]))


def test_handles_edge_case_rows(awkward):
    profiles = language.fit_language_profiles(awkward)
    rows = language.identify_languages(awkward, profiles).collect()
    assert len(rows) == awkward.count()
    other_predictions = [row[:2] for row in rows if row.lang_pred != "aa"]
    assert_same_rows(
        other_predictions,
        [(8, "und"), (9, "und"), (10, "und"), (None, "und"), (12, "bb")],
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in rows)
    assert_same_rows(
        language.filter_by_language_score(awkward, profiles),
        awkward.filter("length(text) > 3"),
    )


def test_breaks_ties_alphabetically(table):
    docs = table(
        [(1, "same words", "zz", "s"), (2, "same words", "yy", "s")], DOCUMENT_SCHEMA
    )
    result = language.identify_languages(docs, language.fit_language_profiles(docs))
    assert_same_rows(result.drop("proportions"), [(1, "yy", 0.5), (2, "yy", 0.5)])


def test_identifies_no_language_without_training_labels(
    awkward, no_documents, profiles
):
    empty_profiles = language.fit_language_profiles(no_documents)
    assert set(
        collect_by_id(
            language.identify_languages(awkward, empty_profiles), "lang_pred"
        ).values()
    ) == {"und"}
    assert language.identify_languages(no_documents, profiles).count() == 0
    assert profiles.languages == tuple(SYLLABLES)
