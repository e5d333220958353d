"""Tests that run jobs on small synthetic inputs and check hand-computed results."""

from datetime import date, datetime, timedelta
from math import log, sqrt

import pytest

from lauda.operators import evaluation
from lauda.queries import catalog
from tests.support import assert_same_rows, garble, write_corpus


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a job on (body, category) training pages, with IDs from 1."""

    def run_job(name, pages=(), settings=None, **tables):
        train_rows = [(page_id, *page) for page_id, page in enumerate(pages, start=1)]
        corpus = write_corpus(
            tmp_path_factory.mktemp("corpus"), train_pages=train_rows, **tables
        )
        return catalog()[name](spark, corpus, **(settings or {}))

    return run_job


def pad_training_pages(*pages):
    """Pad pages with numbers so they are distinct and long enough; cleaning removes the padding."""
    return [(body + f" {i}" * 10, category) for i, (body, category) in enumerate(pages)]


def test_ngrams_span_stop_words_but_not_pages(run):
    pages = [
        ("voto de réu voto", 0),
        ("réu voto", 0),
        ("voto", 0),
        ("zz aa", 9),
        ("bb aa bb", -1),
    ]
    expected = [
        (0, 2, 1, "réu voto", 2),
        (0, 2, 2, "voto réu", 1),
        (0, 3, 1, "voto réu voto", 1),
    ]
    expected += [
        (-1, 2, 1, "aa bb", 1),
        (-1, 2, 2, "bb aa", 1),
        (-1, 3, 1, "bb aa bb", 1),
    ]
    assert_same_rows(run("ngrams_by_class", pages), expected)


def test_tfidf_counts_null_pages_and_keeps_terms_shared_by_all_classes(run):
    result = run("tfidf_terms_by_class", [("voto voto réu", 0), (None, 0), ("réu", 1)])
    expected = [(0, 1, "voto", 1, log(2)), (0, 2, "réu", 2, log(4 / 3) / 2)]
    assert_same_rows(result, [*expected, (1, 1, "réu", 2, log(4 / 3))])


def test_citations_match_whole_tokens_only(run):
    pages = [
        ("LEI_8, lei_8 lei_08 lei_12i4 xlei_8 lei_", 3),
        ("(Lei_8) artigo_٣", 3),
        (None, 3),
    ]
    assert_same_rows(
        run("legal_citations", pages), [(3, "lei_8", 3, 2), (3, "lei_08", 1, 1)]
    )


def test_similarity_includes_class_pairs_with_no_shared_terms(run):
    result = run(
        "class_term_similarity", [("aa aa bb", 0), ("aa", 1), ("de", 2), ("cc", 4)]
    )
    assert_same_rows(result, [(0, 1, 1, 2 / sqrt(5)), (0, 4, 0, 0.0), (1, 4, 0, 0.0)])


def test_truncation_begins_at_513_tokens(run):
    def make_text(*indices):
        return " ".join(f"w{i}" for i in indices)

    pages = [(make_text(*range(512)), 0), (make_text(*range(513)), 0), (None, 0)]
    head = make_text(*range(500))
    truncated_row = (2, 513, True, make_text(*range(128), *range(129, 513)), head)
    expected = [
        (1, 512, False, pages[0][0], head),
        truncated_row,
        (3, 0, False, "", ""),
    ]
    assert_same_rows(run("truncate_head_tail", pages), expected)


def test_token_limit_is_exceeded_at_342_and_427_words(run):
    pages = [
        *(("w " * word_count, 2) for word_count in (341, 342, 426, 427)),
        (None, 2),
        (None, 3),
    ]
    assert_same_rows(run("token_limit_by_class", pages), [(2, 4, 426.25, 427, 1, 3)])


def test_negations_are_matched_after_cleaning(run):
    result = run("stopwords_keep_negation", [("NÃO se nao, sem a prova", 0), (None, 0)])
    assert_same_rows(result, [(1, "não nao sem prova", 2), (2, "", 0)])


def test_uppercase_word_requires_two_uppercase_letters(run):
    body = garble('{"NÃO (STF) LEI_1234 A 1234 Réu"}')
    result = run("surface_features", [(body, 0), ("FORA", 9)], test_pages=[(1, None)])
    assert_same_rows(result, [("train", 1, 6, 3, 0.5), ("test", 1, 0, 0, 0.0)])


def test_pos_tagging_breaks_ties_by_lowest_lemma(run):
    forms = [
        ("voto", "voto", "NOUN", 5),
        ("voto", "votar", "VERB", 5),
        ("voto", "voto", "NOUN", 5),
    ]
    forms += [("o", "o", "PRON", -1), ("o", "o", "DET", None)]
    result = run(
        "part_of_speech_features",
        [("O voto, voto-zz", 0), ("...", 0)],
        word_forms=forms,
    )
    assert_same_rows(
        result, [(1, "PRON", 1, 0.25), (1, "VERB", 2, 0.5), (1, "X", 1, 0.25)]
    )


def test_oversampling_assigns_remainder_to_lowest_ids(run):
    result = run(
        "oversample_classes", pad_training_pages(*[("aa", 0)] * 2, *[("aa", 3)] * 5)
    )
    minority_rows = [(1, 1, 0), (1, 2, 0), (1, 3, 0), (2, 1, 0), (2, 2, 0)]
    assert_same_rows(
        result, [*minority_rows, *((page_id, 1, 3) for page_id in range(3, 8))]
    )


def test_undersampling_keeps_pages_nearest_centroid_and_breaks_ties_by_lowest_id(run):
    pages = pad_training_pages(
        ("far", 3), ("near", 3), ("near", 3), ("unknown", 0), ("far", 0)
    )
    result = run(
        "targeted_undersample", pages, word_vectors=[("near", [1.0]), ("far", [7.0])]
    )
    assert_same_rows(result, [(2, 3, 2.0), (5, 0, 0.0)])


def test_duplicates_require_exact_match_and_distinguish_null_from_empty(run):
    pages = [
        ("a", 4),
        ("a", 1),
        ("a", -1),
        ("A", 1),
        ("", None),
        ("", 9),
        (None, 0),
        (None, 0),
    ]
    assert_same_rows(
        run("duplicate_count", pages), [("train", 8, 4, 4), ("test", 0, 0, 0)]
    )
    assert_same_rows(
        run("duplicate_groups", pages), [(1, 3, 2, 2, 1), (5, 2, 0, 0, None)]
    )


def test_submission_id_gets_first_matching_status(run):
    submission = [(2, 9), (2, 0), (3, None), (4, -1), (5, 4), (6, 0), (6, 0)]
    test = [(page_id, None) for page_id in range(1, 6)]
    result = run(
        "check_submission_ids", test_pages=test, submission_template=submission
    )
    errors = [
        (1, 0, "missing"),
        (2, 2, "repeated"),
        (3, 1, "bad_category"),
        (4, 1, "bad_category"),
    ]
    assert_same_rows(result, [*errors, (5, 1, "ok"), (6, 2, "unknown")])


def test_encoding_report_counts_each_state(run):
    bodies = [None, '{""}', "reu", garble('{"réu"}'), garble("réu") + " é", "réu"]
    result = run("encoding_damage_report", [(body, None) for body in bodies])
    states = [
        ("empty", 2, 1),
        ("ascii", 1, 0),
        ("repaired", 1, 1),
        ("unrepairable", 1, 0),
        ("sound", 1, 0),
    ]
    assert_same_rows(result, [("train", *state) for state in states])


def test_mojibake_splits_accented_word_into_two_terms(run):
    pages = [(garble("extraordinário rio"), 0)] * 2
    for merge_copies in (True, False):
        result = run("garbled_terms", pages, {"merge_copies": merge_copies})
        assert_same_rows(result, [(1, "extraordinã", 2, 0), (2, "rio", 4, 2)])


def test_page_at_iqr_threshold_is_not_an_outlier(run):
    pages = [
        (("1" * digit_count).ljust(16, "a"), 0)
        for digit_count in (0, 0, 1, 1, 2, 2, 5, 6)
    ]
    result = run("noise_outlier_pages", [*pages, (None, 0), ("1111", 1)])
    assert_same_rows(result, [(8, "prop_digitos", 0, 6 / 16, 5 / 16)])


def test_confusion_matrix_includes_empty_cells(table):
    matrix_df = evaluation.confusion_matrix(
        table([(0, 0), (0, 3), (0, 3)], "category long, predicted long")
    )
    class_0_cells = [
        (0, 0, 1, 1 / 3),
        (0, 1, 0, 0.0),
        (0, 2, 0, 0.0),
        (0, 3, 2, 2 / 3),
        (0, 4, 0, 0.0),
    ]
    assert_same_rows(
        matrix_df,
        [*class_0_cells, *((a, b, 0, None) for a in range(1, 5) for b in range(5))],
    )


def test_misclassification_is_attributed_to_predicted_class_term(run):
    """The first and sixth page of each class are held out, leaving five per class for training."""
    pages = pad_training_pages(("bb bb", 0), *[("aa", 0)] * 6, *[("bb", 1)] * 7)
    idf = log(11 / 6)
    assert_same_rows(
        run("confusion_terms", pages), [(0, 1, 1, "bb", 2, 2 * idf * log(5 * idf + 1))]
    )


def test_refinement_applies_steps_in_order_and_repairs_encoding_once(run):
    pages = [(f"PODER JUDICIÁRIO\nn{i}", 9) for i in range(5)]
    body = garble(
        '{"PODER JUDICIÁRIO\nNão há vo-\nPODER JUDICIÁRIO\ntos em 3 de maio de 2020"}'
    )
    test = [(1, body), (2, "PODER JUDICIÁRIO"), (3, None), (4, garble(garble("réu")))]
    test += [(10 + i, f"RODAPÉ\n{i}") for i in range(5)]
    tables = {"test_pages": test, "word_forms": [("votos", "voto", "NOUN", 1)]}
    text_by_id = dict(
        run("export_refined_corpus", pages, **tables).select("id", "text").collect()
    )
    assert [text_by_id[page_id] for page_id in (1, 2, 3, 4, 10)] == [
        "não há voto em",
        "poder judiciário",
        "",
        "rã",
        "rodapé",
    ]

    baseline_df = run("export_refined_corpus", [(body, 0)], {"options": []})
    assert_same_rows(
        baseline_df.select("text"),
        run("clean_full", [(body, 0)]).select("body_completa"),
    )
    with pytest.raises(ValueError, match="stems"):
        run("export_refined_corpus", settings={"options": ["stems"]})


def test_only_steps_that_modify_text_affect_model(run):
    result = run(
        "cleaning_step_comparison",
        pad_training_pages(*[("procede", 0)] * 7, *[("não cabe", 1)] * 7),
    )
    baseline_rows = [
        (option, 10, 2, 4, 4, 0, 0, 0.4)
        for option in ("none", "boilerplate", "numbers_dates", "lemmas")
    ]
    assert_same_rows(
        result,
        [
            *baseline_rows,
            *((option, 15, 3, 4, 4, 0, 0, 0.4) for option in ("negations", "all")),
        ],
    )


def test_training_filters_do_not_leak_holdout_text(run):
    pages = pad_training_pages(*[("aa", 0)] * 7, *[("bb", 1)] * 7)
    pages += [(pages[0][0], 1), pages[1], pages[1], ("aa", 0), ("aa", 0), (None, 0)]
    row_counts = {
        (True, True): 10,
        (True, False): 11,
        (False, True): 12,
        (False, False): 14,
    }
    expected = [
        (*filters, count, 2, 0.4, 4, 4, 0.4) for filters, count in row_counts.items()
    ]
    assert_same_rows(run("training_filter_comparison", pages), expected)


def test_profile_accepts_any_bigint_label_column(run):
    test = [(4, "bb aa bb cc"), (4, None), (7, "de"), (None, "zz")]
    settings = {"table": "test_pages", "label_column": "id", "top_n": 2}
    result = run("profile_by_label", settings=settings, test_pages=test).drop(
        "split_name"
    )
    known_label_row = (4, "Sentenca", 2, 2 / 3, 2.0, 3, ["bb", "aa"], [2, 1])
    assert_same_rows(
        result, [known_label_row, (7, "Classe 7", 1, 1 / 3, 0.0, 0, [], [])]
    )
    with pytest.raises(ValueError, match="court must be bigint but is missing"):
        run("profile_by_label", settings={"label_column": "court"})


NOON = datetime(2024, 3, 1, 12)
DAY = timedelta(days=1)
INPUT_ROWS = [
    (5, 2, "aa de AA", 0, NOON, NOON + DAY),
    (5, 2, "aa de AA", 0, NOON, NOON + DAY),
    (4, 2, "aa de AA", 1, NOON, NOON + DAY + timedelta(microseconds=1)),
    (6, 1, None, 9, NOON, NOON),
    (7, 1, "bb", 1, None, NOON + DAY),
]
EXPECTED_IDF = log(12 / 6), log(12 / 7)
EXPECTED_STREAMING_OUTPUT = {
    "clean_pages": [
        (4, 2, 1, "aa de aa", "aa aa"),
        (5, 2, 0, "aa de aa", "aa aa"),
        (6, 1, 9, "", ""),
        (7, 1, 1, "bb", "bb"),
    ],
    "distinct_texts": [(4, 2, 1, 2), (7, 1, 1, 1)],
    "daily_profile": [
        (date(2024, 3, 1), 0, 1, 0, 0, 1, 3.0),
        (date(2024, 3, 1), 1, 1, 1, 0, 1, 3.0),
        (date(2024, 3, 1), -1, 1, 0, 1, 0, None),
        (date(2024, 3, 2), 1, 1, 0, 0, 1, 1.0),
    ],
    "top_words_by_class": [(0, 1, "aa", 2), (1, 1, "aa", 2), (1, 2, "bb", 1)],
    "triage": [
        (
            4,
            2,
            0,
            log(5 / 11)
            + 2
            * EXPECTED_IDF[0]
            * log((5 * EXPECTED_IDF[0] + 1) / (5 * EXPECTED_IDF[0] + 2)),
            2,
        ),
        (
            5,
            2,
            0,
            log(5 / 11)
            + 2
            * EXPECTED_IDF[0]
            * log((5 * EXPECTED_IDF[0] + 1) / (5 * EXPECTED_IDF[0] + 2)),
            2,
        ),
        (6, 1, 1, log(6 / 11), 0),
        (
            7,
            1,
            1,
            log(6 / 11)
            + EXPECTED_IDF[1]
            * log((6 * EXPECTED_IDF[1] + 1) / (6 * EXPECTED_IDF[1] + 2)),
            1,
        ),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_STREAMING_OUTPUT)
def test_streams_deduplicate_deliveries(run, name):
    pages = pad_training_pages(*[("aa", 0)] * 5, *[("bb", 1)] * 6)
    assert_same_rows(
        run(f"stream_{name}", pages, page_feed=INPUT_ROWS),
        EXPECTED_STREAMING_OUTPUT[name],
    )


def test_older_delivery_does_not_restore_deleted_page(run):
    result = run(
        "stream_upsert_stages",
        [("um", 3), ("dois", 3), ("O Três", 3)],
        page_feed=INPUT_ROWS,
    )
    assert_same_rows(
        result, [(2, 5, 0, "aa de aa", "aa aa"), (3, None, 3, "o três", "três")]
    )
