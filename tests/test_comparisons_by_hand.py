"""Tests for queries that compare settings, using tiny corpora with hand-computed results."""

from lauda.queries import features, models, repairs, training
from tests.support import assert_same_rows, write_corpus


def make_training_pages(*texts_by_class):
    """Build training rows, appending the page ID nine times so each is unique with 10+ words."""
    labeled_texts = [
        (text, label) for label, texts in enumerate(texts_by_class) for text in texts
    ]
    return [
        (page_id, text + f" {page_id}" * 9, label)
        for page_id, (text, label) in enumerate(labeled_texts)
    ]


def test_lemmatization_reduces_vocabulary_by_a_quarter(spark, tmp_path):
    word_forms = [("recursos", "recurso", "NOUN", 1), ("votos", "votar", "VERB", 1)]
    pages = make_training_pages(
        ["recursos votos"], ["recurso recursos voto", "votos votos"]
    )
    corpus = write_corpus(tmp_path, train_pages=pages, word_forms=word_forms)
    result_df = features.lemma_vocabulary_reduction(spark, corpus)
    expected = [(0, 2, 2, 0.0), (1, 4, 3, 25.0)]
    assert_same_rows(
        result_df["category", "forms", "lemmas", "reduction_pct"], expected
    )


def test_only_lowest_min_doc_freq_keeps_terms_in_four_training_pages(spark, tmp_path):
    corpus = write_corpus(
        tmp_path,
        train_pages=make_training_pages(["alfa comum"] * 5, ["beta comum"] * 5),
    )
    # With an empty vocabulary, both held-out pages are predicted as class 0, giving it an F1 of 2/3.
    empty_vocab_rows = [
        (min_freq, max_pct, 0, 1, 2 / 15, False)
        for min_freq in (5, 20)
        for max_pct in (50, 90)
    ]
    expected = [(2, 50, 2, 2, 0.4, True), (2, 90, 2, 2, 0.4, False), *empty_vocab_rows]
    assert_same_rows(models.frequency_limit_search(spark, corpus), expected)


def test_full_cleaning_is_significantly_worse_when_stop_words_are_predictive(
    spark, tmp_path
):
    corpus = write_corpus(
        tmp_path, train_pages=make_training_pages(["de"] * 10, ["x", *["não"] * 9])
    )
    # In units of 1/75, full cleaning scores 10 in every fold. Basic scores 22 in one fold and 30 in
    # the others, so the differences have a mean of -18.4 and a standard error of 1.6.
    expected = [(5, 10 / 75, 28.4 / 75, -18.4 / 75, -11.5, True)]
    assert_same_rows(models.cleaning_level_significance(spark, corpus), expected)


def test_templates_are_only_recognised_when_families_leak_across_folds(spark, tmp_path):
    templates = ["alfa gama delta"] * 15, ["beta teta zeta"] * 10
    corpus = write_corpus(
        tmp_path, train_pages=make_training_pages(templates[0], [*templates[1], "solo"])
    )
    result_df = training.family_cross_validation(spark, corpus)
    # Each family ranks first in its class, so both go to fold 0, leaving one page to train on.
    expected = [("family", 0, 25, 10, 0, 0), ("family", 1, 1, 0, 0, 0)]
    expected += [("stratified", fold, 5 + (fold == 0), 5, 5, 5) for fold in range(5)]
    columns = ["folding", "fold", "pages", "correct", "leaked_pages", "leaked_correct"]
    assert_same_rows(result_df[columns], expected)


def test_spelling_repair_gains_one_page_and_removing_predictive_passage_loses_two(
    spark, tmp_path
):
    passage = " ".join(f"termo_{i}" for i in range(10))
    # The first page is held out and contains a synthetic OCR error.
    pages = make_training_pages(
        ["n0rma", *["norma"] * 9], [passage] * 10, ["voto"] * 15
    )
    result_df = repairs.repair_comparison(
        spark, write_corpus(tmp_path, train_pages=pages)
    )
    expected = [
        ("none", 6, 0, 0),
        ("spelling", 7, 1, 0),
        ("passages", 4, 0, 2),
        ("both", 5, 1, 2),
    ]
    assert_same_rows(result_df["repair", "correct", "gained", "lost"], expected)
