"""Classifier training and evaluation. Fold 0 is held out, and folds 1 to 4 are used for training.

``settings`` overrides a learner's hyperparameters: ``min_df``, ``max_df_pct`` and ``width``, or any
parameter of its MLlib estimator, such as ``regParam`` and ``maxIter``.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lauda.models.classifiers import BOOSTED_TREES, FOREST, LOGISTIC, SVM
from lauda.models.naive_bayes import NaiveBayes
from lauda.models.sequence import Training
from lauda.operators import evaluation
from lauda.operators.cleaning import BASIC, clean_full
from lauda.operators.splits import union_with_source
from lauda.operators.training_set import HELD_OUT_FOLD
from lauda.plans import experiments, profiling, refinement, scoring
from lauda.plans.loading import load_input_tables
from lauda.plans.representations import compare_representations
from lauda.plans.training import (
    prepare_training_text_with_folds,
    prepare_full_training_text,
)
from lauda.queries import sql
from lauda.sources.corpus import Corpus
from lauda.sources.store import TableStore

Settings = Mapping[str, Any] | None

_HOLDOUT_CTES = sql.naive_bayes("(0, 5, 90)")
_FOLD_SCORES_SELECT = """
SELECT held AS fold, fit_pages, vocabulary, pages, correct, macro_f1, weighted_f1
FROM sizes JOIN trial_scores USING (trial) WHERE pages > 0
"""


def naive_bayes_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save multinomial naive Bayes on TF-IDF, and classify the held-out pages."""
    return experiments.predict_held_out_naive_bayes(
        _load_training_folds(spark, data_dir), TableStore(spark, output_dir)
    )


NAIVE_BAYES_CLASSIFIER_SQL = f"""{_HOLDOUT_CTES}
SELECT id, category, predicted, log_score FROM predictions
"""


def logistic_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = None,
) -> DataFrame:
    """Fit and save class-weighted logistic regression, and classify the held-out pages."""
    pages = _load_training_folds(spark, data_dir)
    store = TableStore(spark, output_dir)
    predictions = experiments.predict_held_out_classifier(
        pages, LOGISTIC.with_settings(settings), store
    )
    return predictions.withColumnRenamed("scores", "probabilities")


def svm_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = None,
) -> DataFrame:
    """Fit and save a class-weighted linear SVM, and classify the held-out pages."""
    pages = _load_training_folds(spark, data_dir)
    store = TableStore(spark, output_dir)
    return experiments.predict_held_out_classifier(
        pages, SVM.with_settings(settings), store
    )


def forest_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = None,
) -> DataFrame:
    """Fit and save a random forest on term and length features, and classify the held-out pages."""
    pages = _load_training_folds(spark, data_dir, "num_words")
    store = TableStore(spark, output_dir)
    predictions = experiments.predict_held_out_classifier(
        pages, FOREST.with_settings(settings), store
    )
    return predictions.withColumnRenamed("scores", "probabilities")


def boosted_trees_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = None,
) -> DataFrame:
    """Fit and save boosted trees on term and length features, and classify the held-out pages."""
    pages = _load_training_folds(spark, data_dir, "num_words")
    store = TableStore(spark, output_dir)
    return experiments.predict_held_out_classifier(
        pages, BOOSTED_TREES.with_settings(settings), store
    )


def linear_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three baselines on the held-out fold, as a quick check before cross-validation."""
    predictions = experiments.baseline_predictions(
        _load_training_folds(spark, data_dir), [HELD_OUT_FOLD]
    )
    return evaluation.overall_scores(predictions, ["model_name"])


def neural_sequence_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_tokens: int | None = Training.max_tokens,
    epochs: int = Training.epochs,
    shards: int | None = None,
) -> DataFrame:
    """Train and save a CNN and a BiLSTM on basic-cleaned text; classify held-out and test pages."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    train = corpus.table("train_pages")
    test = corpus.test_pages()
    training_config = Training(max_tokens, epochs, shards=shards)
    return scoring.classify_with_networks(
        train, test, corpus.table("word_vectors"), store, training_config
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out pages by true class and the class predicted by naive Bayes."""
    return evaluation.confusion_matrix(
        experiments.predict_held_out_naive_bayes(_load_training_folds(spark, data_dir))
    )


CONFUSION_MATRIX_SQL = f"""{_HOLDOUT_CTES}
SELECT category, predicted, count(id) AS pages,
    count(id) / nullif(sum(count(id)) OVER (PARTITION BY category), 0) AS row_share
FROM (SELECT range // 5 AS category, range % 5 AS predicted FROM range(25))
LEFT JOIN predictions USING (category, predicted) GROUP BY category, predicted
"""


def confusion_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five terms contributing most to naive Bayes misclassifications per class pair."""
    return experiments.explain_misclassifications(_load_training_folds(spark, data_dir))


CONFUSION_TERMS_SQL = f"""{_HOLDOUT_CTES},
blamed AS (
    SELECT category, predicted, term, sum(n)::BIGINT AS freq
    FROM predictions JOIN counts USING (id, category) WHERE category <> predicted GROUP BY ALL),
pulls AS (
    SELECT blamed.*, blamed.freq * (chosen.weight - missed.weight) AS pull FROM blamed
    JOIN weights chosen ON chosen.term = blamed.term AND chosen.class = predicted
    JOIN weights missed ON missed.term = blamed.term AND missed.class = category)
SELECT category, predicted,
    row_number() OVER (PARTITION BY category, predicted ORDER BY round(pull, 9) DESC, term)::INT
        AS term_rank,
    term, freq, pull
FROM pulls WHERE pull > 0 QUALIFY term_rank <= 5
"""


def f1_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report held-out precision, recall and F1 for naive Bayes, per class and averaged."""
    return evaluation.f1_report(
        experiments.predict_held_out_naive_bayes(_load_training_folds(spark, data_dir))
    )


F1_REPORT_SQL = f"""{_HOLDOUT_CTES}
SELECT class::TEXT AS report_line, support, p AS precision_score, r AS recall_score, f AS f1_score
FROM class_scores
UNION ALL SELECT 'macro', sum(support)::BIGINT, avg(p), avg(r), avg(f) FROM class_scores
UNION ALL SELECT 'weighted', sum(support)::BIGINT, sum(p * part), sum(r * part), sum(f * part)
FROM (SELECT *, support / greatest(sum(support) OVER (), 1) AS part FROM class_scores)
"""


def stratified_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate naive Bayes over the five folds, and write every prediction."""
    return experiments.cross_validate(
        _load_training_folds(spark, data_dir), TableStore(spark, output_dir)
    )


STRATIFIED_CV_SQL = sql.naive_bayes(sql.ALL_FOLD_TRIALS) + _FOLD_SCORES_SELECT


def cleaning_level_significance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare full and basic cleaning with a two-sided paired t-test on per-fold macro F1."""
    pages = _load_training_folds(spark, data_dir, BASIC)
    return experiments.compare_cleaning_levels(pages, TableStore(spark, output_dir))


CLEANING_LEVEL_SIGNIFICANCE_SQL = f"""
SELECT *, coalesce(folds = 5 AND abs(t_statistic) > 2.776, false) AS significant FROM (
    SELECT count(*)::INT AS folds, avg(a) AS mean_f1_full, avg(b) AS mean_f1_basic,
        avg(a - b) AS mean_difference,
        avg(a - b) * sqrt(count(*)) / nullif(stddev_samp(a - b), 0) AS t_statistic
    FROM (SELECT fold, macro_f1 AS a FROM ({STRATIFIED_CV_SQL}))
    JOIN (SELECT fold, macro_f1 AS b
        FROM ({sql.naive_bayes(sql.ALL_FOLD_TRIALS, "body_basica")} {_FOLD_SCORES_SELECT})) USING (fold))
"""


def frequency_limit_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search six pairs of document-frequency limits by naive Bayes held-out macro F1."""
    return experiments.search_frequency_limits(_load_training_folds(spark, data_dir))


FREQUENCY_LIMIT_SEARCH_SQL = f"""
{sql.naive_bayes("(0, 2, 50), (0, 2, 90), (0, 5, 50), (0, 5, 90), (0, 20, 50), (0, 20, 90)")}
SELECT min_df, max_df_pct, vocabulary, correct, macro_f1,
    row_number() OVER (ORDER BY macro_f1 DESC, min_df DESC, max_df_pct) = 1 AS best
FROM trials JOIN trial_scores USING (trial)
"""


def balancing_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = None,
) -> DataFrame:
    """Compare per-class F1 with no balancing, class weights, undersampling and oversampling."""
    pages = _load_training_folds(spark, data_dir)
    store = TableStore(spark, output_dir)
    return experiments.compare_balancing(pages, store, LOGISTIC.with_settings(settings))


def representation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out scores of one learner on TF-IDF, mean word vectors and linguistic features."""
    corpus = Corpus(spark, data_dir)
    lookup_tables = (
        corpus.stop_words(),
        corpus.table("word_forms"),
        corpus.table("word_vectors"),
    )
    return compare_representations(corpus.table("train_pages"), *lookup_tables)


def compare_baseline_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    logistic: Settings = None,
    svm: Settings = None,
) -> DataFrame:
    """Cross-validate logistic regression, naive Bayes and an SVM; select the best by macro F1."""
    learners = {
        "logistic": LOGISTIC.with_settings(logistic),
        "svm": SVM.with_settings(svm),
    }
    return experiments.compare_baselines(
        _load_training_folds(spark, data_dir), TableStore(spark, output_dir), learners
    )


def score_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = None,
) -> DataFrame:
    """Train on all training pages, classify every test page and write the submission."""
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    train = corpus.table("train_pages")
    test = corpus.test_pages()
    learner = LOGISTIC.with_settings(settings)
    return scoring.score_submission(train, test, corpus.stop_words(), store, learner)


def submit_chosen_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_csv: str | None = None,
    test_csv: str | None = None,
    form_csv: str | None = None,
) -> DataFrame:
    """Select the best baseline by cross-validation, refit it, and write its submission.

    An input passed as a CSV file or directory overrides the corresponding corpus table.
    """
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, output_dir)
    paths = {"train": train_csv, "test": test_csv, "submission": form_csv}
    inputs = load_input_tables(corpus, paths, store.child("tables"))
    return scoring.submit_chosen_model(*inputs, corpus.stop_words(), store)


def cleaning_step_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out F1 with each optional cleaning step alone and with all steps combined."""
    corpus = Corpus(spark, data_dir)
    return refinement.compare_refinement_steps(corpus.table("train_pages"), corpus)


def _refined_sql(*options: str) -> str:
    return sql.with_refinements(
        sql.TRAINING_FOLDS,
        f"(SELECT * FROM {sql.TRAINING_FOLDS} WHERE fold > 0)",
        options,
    )


CLEANING_STEP_COMPARISON_SQL = sql.compare_text_variants(
    {"none": _refined_sql(), "all": _refined_sql(*refinement.REFINEMENT_OPTIONS)}
    | {option: _refined_sql(option) for option in refinement.REFINEMENT_OPTIONS},
    "cleaning_option",
)


def training_filter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping duplicates and very short pages affects held-out F1 and overfitting."""
    corpus = Corpus(spark, data_dir)
    return experiments.compare_training_filters(
        corpus.table("train_pages"), corpus.stop_words()
    )


def _fit_and_score_sql(train_sql: str, eval_sql: str) -> str:
    union_sql = f"""(
    SELECT id, body, category, 1 AS fold FROM {train_sql}
    UNION ALL SELECT id, body, category, 0 FROM {eval_sql})"""
    return sql.naive_bayes("(0, 5, 90)", pages=sql.with_cleaning_steps(union_sql))


def _training_filter_sql(drop_duplicates: bool, drop_short: bool) -> str:
    held_out_sql = f"(SELECT * FROM {sql.TRAINING_FOLDS} WHERE fold = 0)"
    train_sql = f"""(
    SELECT * FROM train_pages ANTI JOIN {held_out_sql} USING (body)
    WHERE category BETWEEN 0 AND 4 AND len({sql.tokens("body")}) >= {10 if drop_short else 0}
    QUALIFY row_number() OVER (PARTITION BY body ORDER BY id) = 1 OR NOT {drop_duplicates})"""
    return f"""
SELECT {drop_duplicates} AS drop_copies, {drop_short} AS drop_short, own.pages AS fit_rows,
    own.vocabulary, own.macro_f1 AS fit_macro_f1, held.pages, held.correct, held.macro_f1
FROM ({_fit_and_score_sql(train_sql, train_sql)} FROM trial_scores) own
JOIN ({_fit_and_score_sql(train_sql, held_out_sql)} FROM trial_scores) held USING (trial)
"""


TRAINING_FILTER_COMPARISON_SQL = "UNION ALL".join(
    _training_filter_sql(drop_duplicates, drop_short)
    for drop_duplicates in (False, True)
    for drop_short in (False, True)
)


def profile_by_label(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 10,
    table: str | None = None,
    text_column: str = "body",
    label_column: str = "category",
) -> DataFrame:
    """Profile training pages by label and test pages by prediction, or only ``table`` if given."""
    corpus = Corpus(spark, data_dir)
    class_labels = corpus.table("class_labels")
    stop_words = corpus.stop_words()

    def build_profile(pages: DataFrame, group_column: str) -> DataFrame:
        return profiling.profile_by_label(
            pages, class_labels, stop_words, text_column, group_column, top_n
        )

    if table is not None:
        return union_with_source(
            {table: build_profile(corpus.text_table(table), label_column)}
        )
    train_profile = build_profile(corpus.train_pages(), label_column)
    test = corpus.test_pages()
    model = NaiveBayes.fit(
        prepare_full_training_text(corpus.table("train_pages"), stop_words)
    )
    predictions = test.join(model.classify(clean_full(test, stop_words), ["id"]), "id")
    return union_with_source(
        {"train": train_profile, "test": build_profile(predictions, "predicted")}
    )


PROFILE_BY_LABEL_SQL = f"""
{_fit_and_score_sql(sql.TRAINING_SET, "(SELECT *, NULL AS category FROM test_pages)")},
labelled AS (
    SELECT 'train' AS split_name, category AS label, terms AS words FROM {sql.CLEANED_PAGES}
    WHERE category IS NOT NULL
    UNION ALL SELECT 'test', predicted, words FROM predictions JOIN folded USING (id)
    WHERE fold = 0),
ranked AS (
    SELECT split_name, label, count(*) AS terms, list(term ORDER BY freq DESC, term) AS words,
        list(freq ORDER BY freq DESC) AS freqs
    FROM (
        SELECT *, count(*) AS freq
        FROM (SELECT split_name, label, unnest(words) AS term FROM labelled) GROUP BY ALL)
    GROUP BY ALL)
SELECT split_name, label, coalesce(plain_name, 'Classe ' || label) AS label_name, pages,
    pages / sum(pages) OVER (PARTITION BY split_name) AS page_share, mean_tokens,
    coalesce(terms, 0) AS vocabulary, coalesce(words[:10], []) AS top_words,
    coalesce(freqs[:10], []) AS top_freqs
FROM (
    SELECT split_name, label, count(*) AS pages, avg(len(words)) AS mean_tokens FROM labelled
    GROUP BY ALL)
LEFT JOIN ranked USING (split_name, label) LEFT JOIN class_labels ON label = category
"""


def _load_training_folds(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    corpus = Corpus(spark, data_dir)
    return prepare_training_text_with_folds(
        corpus.table("train_pages"), corpus.stop_words(), extra_columns
    )
