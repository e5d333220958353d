"""Tests for classifiers and experiments, evaluated on held-out pages."""

import random
from collections import Counter

import numpy as np
import pytest
from lauda.models.naive_bayes import NaiveBayes
from lauda.operators import evaluation
from lauda.operators.cleaning import FULL, clean_full
from lauda.plans import experiments
from lauda.plans.training import prepare_training_text_with_folds
from lauda.queries import models
from lauda.sources.corpus import Corpus
from tests.support import assert_same_rows, macro_f1, write_corpus

CLEANED_SCHEMA = "id long, category long, body_completa string, num_words long"


@pytest.fixture(scope="module")
def folded(spark, medium_corpus):
    corpus = Corpus(spark, medium_corpus)
    return prepare_training_text_with_folds(
        corpus.table("train_pages"), corpus.stop_words(), ["num_words"]
    )


def test_forest_reports_feature_importances(spark, odd_corpus, store):
    models.forest_classifier(spark, odd_corpus, store.root)
    importances = dict(store.read("feature_importances").drop("kind").collect())
    assert "num_words" in importances
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["lead_3"] > importances["num_words"]
    assert importances["evidence_2"] == 0


def test_naive_bayes_falls_back_to_majority_class(table):
    model = NaiveBayes.fit(
        table([(1, 4, "a", 1), (2, 1, "b", 1), (3, 4, "c", 1)], CLEANED_SCHEMA)
    )
    scored = model.classify(table([(9, 0, "b", 1)], CLEANED_SCHEMA), ["id"])
    assert_same_rows(scored.drop("trial"), [(9, 4, float(np.log(2 / 3)), 0)])


def test_baseline_comparison_metrics_match_saved_predictions(
    spark, medium_corpus, folded, store
):
    rows = models.compare_baseline_models(spark, medium_corpus, store.root).collect()
    predictions = store.read("predictions").collect()
    assert len(rows) == 15 and len(predictions) == 3 * folded.count()
    for row in rows:
        fold_predictions = [
            page for page in predictions if (page.model_name, page.fold) == row[:2]
        ]
        pairs = [(page.category, page.predicted) for page in fold_predictions]
        assert (row.pages, row.correct) == (len(pairs), sum(a == b for a, b in pairs))
        assert row.macro_f1 == pytest.approx(macro_f1(pairs))

    model_names = sorted({row.model_name for row in rows})
    mean_f1 = {
        name: np.mean([r.macro_f1 for r in rows if r.model_name == name])
        for name in model_names
    }
    assert min(mean_f1.values()) >= 0.5
    assert {row.model_name for row in rows if row.best} == {
        max(mean_f1, key=mean_f1.get)
    }
    assert store.read("chosen_model").first().model_name == max(
        mean_f1, key=mean_f1.get
    )
    reports = ("significance", "f1_report", "confusion_matrix")
    row_counts = {name: store.read(name).count() for name in reports}
    assert row_counts == {"significance": 3, "f1_report": 21, "confusion_matrix": 75}
    assert_same_rows(
        models.stratified_cv(spark, medium_corpus).select("fold", "macro_f1"),
        [(row.fold, row.macro_f1) for row in rows if row.model_name == "naive_bayes"],
    )


def test_linear_classifiers_scores_each_baseline_on_held_out_fold(spark, odd_corpus):
    rows = {
        row.model_name: row
        for row in models.linear_classifiers(spark, odd_corpus).collect()
    }
    macro = models.f1_report(spark, odd_corpus).filter("report_line = 'macro'").first()
    assert rows["naive_bayes"].macro_f1 == pytest.approx(macro.f1_score)
    assert [row.pages for row in rows.values()] == [macro.support] * 3
    assert min(row.correct / row.pages for row in rows.values()) > 0.6


def test_tfidf_and_word_vectors_outperform_linguistic_features(
    spark, medium_corpus, folded
):
    rows = models.representation_comparison(spark, medium_corpus).collect()
    assert {row.pages for row in rows} == {folded.filter("fold = 0").count()}
    scores = {row.representation: row.macro_f1 for row in rows}
    assert min(scores["tfidf"], scores["word_vectors"]) > max(0.5, scores["linguistic"])


def test_balancing_resamples_only_training_folds(spark, medium_corpus, folded, store):
    rows = models.balancing_comparison(spark, medium_corpus, store.root).collect()
    train_counts = Counter(
        page.category for page in folded.filter("fold > 0").collect()
    )
    held_out_counts = Counter(
        page.category for page in folded.filter("fold = 0").collect()
    )
    resampled_sizes = {
        "undersample": min(train_counts.values()),
        "oversample": max(train_counts.values()),
    }
    assert len(rows) == 20
    for row in rows:
        assert row.fit_rows == resampled_sizes.get(
            row.strategy, train_counts[row.category]
        )
        assert row.support == held_out_counts[row.category]

    scores = {}
    for strategy in {row.strategy for row in rows}:
        predictions = (
            store.child(strategy).read("predictions").select("category", "predicted")
        )
        scores[strategy] = np.mean(
            [row.f1_score for row in rows if row.strategy == strategy]
        )
        assert scores[strategy] == pytest.approx(macro_f1(predictions.collect()))
    assert scores["weights"] > max(0.5, scores["none"])


def test_submission_covers_test_pages_and_agrees_with_naive_bayes(
    spark, medium_corpus, folded, store
):
    corpus = Corpus(spark, medium_corpus)
    submitted = dict(
        models.score_submission(spark, medium_corpus, store.root).collect()
    )
    test_pages = clean_full(corpus.test_pages(), corpus.stop_words())
    nb_predictions = (
        NaiveBayes.fit(folded).classify(test_pages, ["id", "body"]).collect()
    )
    assert sorted(submitted) == sorted(row.id for row in nb_predictions)
    assert (
        macro_f1(
            {
                row.body: (row.predicted, submitted[row.id]) for row in nb_predictions
            }.values()
        )
        >= 0.5
    )
    assert spark.read.csv(store.location("submission"), header=True).columns == [
        "Id",
        "Category",
    ]


@pytest.mark.parametrize("winner", ["logistic", "naive_bayes"])
def test_submission_uses_best_model_and_accepts_any_input_file_name(
    spark, tmp_path, store, monkeypatch, winner
):
    if winner == "naive_bayes":
        for name, learner in experiments.LINEAR_LEARNERS.items():
            monkeypatch.setitem(
                experiments.LINEAR_LEARNERS, name, learner.with_settings({"min_df": 99})
            )
    keywords = {1: "agravo", 4: "autor"}
    records = [
        f"{n},{f'{keywords[category]} ' * 10}n{n},{category}"
        for n, category in enumerate([1, 4] * 15)
    ]
    (tmp_path / "treino.txt").write_text("\n".join(["Id,Body,Category", *records]))
    test_pages = [(1, "autor"), (2, "agravo"), (3, None)]
    template = [(1, 0), (1, None), (3, -1), (9, 0)]
    corpus = write_corpus(
        tmp_path / "corpus", test_pages=test_pages, submission_template=template
    )

    result = models.submit_chosen_model(
        spark, corpus, store.root, f"{tmp_path}/treino.txt"
    )
    first, second, blank = sorted(result.collect())
    assert (first[:4], second[:4]) == ((1, 4, True, winner), (2, 1, False, winner))
    assert blank.category in keywords and blank.listed
    linear_score = 0.4 if winner == "logistic" else 2 / 15
    assert first.cv_scores == pytest.approx([linear_score, 0.4, linear_score])
    assert_same_rows(
        store.read("form_mismatches"),
        [(1, 2, "repeated"), (2, 0, "missing"), (9, 1, "unknown")],
    )
    written = spark.read.csv(
        store.location("submission"), header=True, inferSchema=True
    )
    assert_same_rows(written, result.select("id", "category"))


@pytest.mark.parametrize(
    ("gaps", "t", "significant"),
    [
        ([0.125, 0.25, 0.375, 0.25, 0.25], 6.324555320336758, True),
        ([0.25, -0.25, 0.0, 0.0, 0.0], 0.0, False),
        ([0.25] * 5, None, False),
        ([0.25, 0.375], 5.0, False),
        ([], None, False),
    ],
)
def test_paired_t_test(table, gaps, t, significant):
    scores = [("a", fold, 0.5 + gap) for fold, gap in enumerate(gaps)]
    scores += [("b", fold, 0.5) for fold in range(len(gaps))]
    fold_scores = table(scores, "model string, fold int, macro_f1 double")
    result = evaluation.paired_t_tests(fold_scores, "model", ["a", "b"])
    actual = result.select("folds", "t_statistic", "significant")
    assert_same_rows(actual, [(len(gaps), t, significant)])
