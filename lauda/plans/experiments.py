"""Experiments that compare models and settings.

``pages`` is the stored output of :func:`lauda.plans.training.prepare_training_text_with_folds`.
Evaluation pages are never used to fit the vocabulary or the model that scores them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lauda.functions.measures import has_words
from lauda.functions.numbers import total
from lauda.functions.text import digest
from lauda.functions.tokens import clean_tokens
from lauda.models import classifiers
from lauda.models.classifiers import FOREST, LOGISTIC, SVM, Learner
from lauda.models.naive_bayes import NaiveBayes, Trial
from lauda.operators import balancing, evaluation, families
from lauda.operators.cleaning import BASIC, FULL, RAW, clean_full
from lauda.operators.joins import fits_broadcast
from lauda.operators.labels import CLASSES, balanced_weight, filter_labelled
from lauda.operators.lengths import MIN_WORDS
from lauda.operators.quality import drop_null_text
from lauda.operators.splits import merge_single_rows, union_with_source
from lauda.operators.stop_lists import StopWords
from lauda.operators.training_set import (
    NUM_FOLDS,
    HELD_OUT_FOLD,
    get_train_split,
    get_held_out_split,
    with_stratified_folds,
)
from lauda.session import materialize, run_concurrently, create_literal_df
from lauda.sources.store import TableStore

LINEAR_LEARNERS = {"logistic": LOGISTIC, "svm": SVM}
BASELINES = ("logistic", "naive_bayes", "svm")

_PREDICTION_COLUMNS = ["id", "category", "fold", "predicted"]
_CV_TRIALS = tuple(Trial(fold) for fold in range(NUM_FOLDS))


def predict_held_out_naive_bayes(
    pages: DataFrame, store: TableStore | None = None
) -> DataFrame:
    """Classify the held-out fold with naive Bayes, saving the ``model`` if a store is given."""
    model = NaiveBayes.fit(get_train_split(pages), [Trial(HELD_OUT_FOLD)])
    if store is not None:
        model.save(store, "model")
    return model.classify_held_out(pages).select(
        "id", "category", "predicted", "log_score"
    )


def explain_misclassifications(pages: DataFrame) -> DataFrame:
    """Return the terms driving each type of naive Bayes misclassification on the held-out fold."""
    model = NaiveBayes.fit(get_train_split(pages), [Trial(HELD_OUT_FOLD)])
    errors = model.classify_held_out(pages).filter(
        F.col("category") != F.col("predicted")
    )
    misclassified_pages = get_held_out_split(pages).join(
        errors.select("id", "predicted"), "id"
    )
    return model.misleading_terms(misclassified_pages)


def predict_held_out_classifier(
    pages: DataFrame, learner: Learner, store: TableStore
) -> DataFrame:
    """Fit a classifier and return its predictions for the held-out fold.

    Saves the ``model`` and, for a random forest, its ``feature_importances``.
    """
    model = classifiers.fit_classifier(get_train_split(pages), learner)
    model.save(store, "model")
    if learner.estimator is FOREST.estimator:
        schema = "kind string, feature string, importance double"
        importances = create_literal_df(
            store.spark, model.feature_importances(), schema
        )
        store.write("feature_importances", importances.coalesce(1))
    return model.classify(get_held_out_split(pages)).drop("fold")


def cross_validate(
    pages: DataFrame, store: TableStore, column: str = FULL
) -> DataFrame:
    """Score naive Bayes on every fold, and write its out-of-fold ``predictions``."""
    model = NaiveBayes.fit(pages, _CV_TRIALS, column)
    predictions = store.write(
        "predictions", model.classify_held_out(pages, column).drop("trial")
    )
    fold_stats = model.trials.select("fold", "fit_pages", "vocabulary")
    return fold_stats.join(evaluation.overall_scores(predictions, ["fold"]), "fold")


def compare_cleaning_levels(pages: DataFrame, store: TableStore) -> DataFrame:
    """Return a single-row paired t-test of full versus basic cleaning.

    ``pages`` must contain both cleaned text columns.
    """
    levels = {"full": FULL, "basic": BASIC}
    jobs = (
        partial(cross_validate, pages, store.child(name), levels[name])
        for name in levels
    )
    scores = union_with_source(
        dict(zip(levels, run_concurrently(store.spark, jobs))), "level"
    )
    column_renames = {
        "mean_f1_first": "mean_f1_full",
        "mean_f1_second": "mean_f1_basic",
    }
    t_test = evaluation.paired_t_tests(scores, "level", list(levels))
    return t_test.drop("first", "second").withColumnsRenamed(column_renames)


def compare_fold_strategies(
    pages: DataFrame, store: TableStore, min_jaccard: float = families.MIN_JACCARD
) -> DataFrame:
    """Cross-validate on ``stratified`` folds and on folds grouped by near-duplicate ``family``.

    ``leaked_pages`` counts a fold's pages whose family also appears in the training split, and
    ``leaked_correct`` counts those classified correctly. With little leakage, the score difference
    is mostly noise. Writes the ``families`` and the ``predictions`` for each ``folding`` strategy.
    """
    page_families = store.write(
        "families", families.assign_family_folds(pages, min_jaccard)
    )
    folds = page_families.select("id", "fold")
    if fits_broadcast(folds):
        pages_with_family_folds = pages.drop("fold").join(F.broadcast(folds), "id")
    else:
        pages_with_family_folds = materialize(
            pages.drop("fold").join(folds.hint("merge"), "id")
        )
    strategies = {"stratified": pages, "family": pages_with_family_folds}
    near_duplicates = page_families.filter(F.col("family_size") > 1).select(
        "id", "head_id"
    )

    def evaluate_strategy(strategy: str) -> DataFrame:
        strategy_store = store.child(strategy)
        scores = cross_validate(strategies[strategy], strategy_store)
        leakage = families.count_leaked_pages(
            strategy_store.read("predictions").join(near_duplicates, "id")
        )
        return scores.join(leakage, "fold", "left").fillna(0)

    results = run_concurrently(
        store.spark, (partial(evaluate_strategy, strategy) for strategy in strategies)
    )
    return union_with_source(dict(zip(strategies, results)), "folding")


def compare_text_variants(
    spark: SparkSession,
    variants: Mapping[str, Callable[[], DataFrame]],
    variant_column: str,
) -> DataFrame:
    """Return held-out naive Bayes scores for each preprocessing variant of the same pages.

    ``variant_column`` holds the variant name. The first variant is the baseline: ``gained`` and
    ``lost`` count the pages that become correctly or incorrectly classified relative to it.
    """

    def fit_and_predict(
        build_variant: Callable[[], DataFrame],
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        texts = materialize(build_variant())
        model = NaiveBayes.fit(get_train_split(texts), [Trial(HELD_OUT_FOLD)])
        return texts, model.trials, materialize(model.classify_held_out(texts))

    results = run_concurrently(
        spark,
        (
            partial(fit_and_predict, build_variant)
            for build_variant in variants.values()
        ),
    )
    is_correct = F.col("category") == F.col("predicted")
    baseline_correct = F.col("was_right")
    *_, baseline_predicted = results[0]
    baseline = baseline_predicted.select("id", is_correct.alias("was_right"))

    def summarize_variant(
        texts: DataFrame, trials: DataFrame, predictions: DataFrame
    ) -> DataFrame:
        return merge_single_rows(
            get_train_split(texts).agg(
                total(F.size(clean_tokens(F.col(FULL)))).alias("fit_tokens")
            ),
            trials.select("vocabulary"),
            get_held_out_split(texts).agg(F.count("*").alias("pages")),
            predictions.join(baseline, "id").agg(
                F.count_if(is_correct).alias("correct"),
                F.count_if(is_correct & ~baseline_correct).alias("gained"),
                F.count_if(~is_correct & baseline_correct).alias("lost"),
            ),
            evaluation.overall_scores(predictions).select("macro_f1"),
        )

    return union_with_source(
        {name: summarize_variant(*tables) for name, tables in zip(variants, results)},
        variant_column,
    ).fillna(0)


def search_frequency_limits(
    pages: DataFrame,
    min_dfs: Sequence[int] = (2, 5, 20),
    max_df_pcts: Sequence[int] = (50, 90),
) -> DataFrame:
    """Grid-search document frequency limits by held-out naive Bayes macro F1.

    Ties for ``best`` go to the strictest limits.
    """
    trials = [
        Trial(HELD_OUT_FOLD, min_df, max_df_pct)
        for min_df in min_dfs
        for max_df_pct in max_df_pcts
    ]
    model = NaiveBayes.fit(get_train_split(pages), trials)
    scores = evaluation.overall_scores(model.classify_held_out(pages), ["trial"])

    param_grid = [
        (trial_id, trial.min_df, trial.max_df_pct)
        for trial_id, trial in enumerate(trials)
    ]
    rank_window = Window.orderBy(F.desc("macro_f1"), F.desc("min_df"), "max_df_pct")
    return (
        create_literal_df(
            pages.sparkSession, param_grid, "trial int, min_df int, max_df_pct int"
        )
        .join(model.trials.select("trial", "vocabulary"), "trial", "left")
        .join(scores.select("trial", "correct", "macro_f1"), "trial", "left")
        .fillna(0)
        .withColumn("best", F.row_number().over(rank_window) == 1)
        .drop("trial")
    )


def baseline_predictions(
    pages: DataFrame,
    folds: Sequence[int],
    learners: Mapping[str, Learner] = LINEAR_LEARNERS,
) -> DataFrame:
    """Return out-of-fold predictions from the three baselines for the given folds.

    ``converged`` indicates whether the model's fit converged. The learners share one vocabulary.
    """
    [feature_config] = {learner.features for learner in learners.values()}
    spark = pages.sparkSession
    fold_sizes = dict(pages.groupBy("fold").count().collect())

    def predict_naive_bayes() -> DataFrame:
        predictions = NaiveBayes.fit(
            pages, [Trial(fold) for fold in folds]
        ).classify_held_out(pages)
        return union_with_source(
            {"naive_bayes": _select_predictions(predictions, True)}, "model_name"
        )

    def predict_linear_models(fold: int) -> DataFrame:
        with classifiers.prepare_examples(
            get_train_split(pages, fold), feature_config
        ) as examples:
            models = {name: examples.fit(learner) for name, learner in learners.items()}
        held_out_vectors = examples.space.vectors(get_held_out_split(pages, fold))
        predictions = {
            name: _select_predictions(
                model.classify_vectors(held_out_vectors), model.converged
            )
            for name, model in models.items()
        }
        return materialize(union_with_source(predictions, "model_name"))

    fold_jobs = [
        partial(predict_linear_models, fold)
        for fold in folds
        if {fold} < set(fold_sizes)
    ]
    # A binary learner fits one model per class (one-vs-rest) within each fold.
    parallelism = classifiers.fits_at_once(
        spark, len(CLASSES) * sum(fold_sizes.values())
    )
    run_fold_jobs = partial(run_concurrently, spark, fold_jobs, parallelism)
    nb_predictions, linear_predictions = run_concurrently(
        spark, [predict_naive_bayes, run_fold_jobs]
    )
    return reduce(DataFrame.unionByName, linear_predictions, nb_predictions)


def compare_baselines(
    pages: DataFrame,
    store: TableStore,
    learners: Mapping[str, Learner] = LINEAR_LEARNERS,
) -> DataFrame:
    """Cross-validate the three baselines and flag the one with the highest mean macro F1.

    Writes the ``predictions``, each model's ``f1_report`` and ``confusion_matrix``, the
    ``fold_scores``, the ``significance`` of each pairwise difference and the ``chosen_model``.
    """
    predictions = store.write(
        "predictions", baseline_predictions(pages, range(NUM_FOLDS), learners)
    )
    mean_f1 = F.avg("macro_f1").over(Window.partitionBy("model_name"))
    best_model_name = F.first("model_name").over(
        Window.orderBy(F.desc("mean_f1"), "model_name")
    )
    scores = store.write(
        "fold_scores",
        evaluation.overall_scores(predictions, ["model_name", "fold"])
        # Round so that floating-point summation order cannot break a tie.
        .withColumn("mean_f1", F.round(mean_f1, 12)).withColumn(
            "best", F.col("model_name") == best_model_name
        ),
    )

    settings = {name: learner.settings for name, learner in learners.items()}
    nb_settings = {
        key: value for key, value in asdict(Trial()).items() if key != "fold"
    }
    settings_rows = [
        (name, json.dumps(settings.get(name, nb_settings))) for name in BASELINES
    ]
    best_model = scores.filter("best").select("model_name", "mean_f1").distinct()
    reports = {
        "f1_report": evaluation.f1_report(predictions, ["model_name"]),
        "confusion_matrix": evaluation.confusion_matrix(predictions, ["model_name"]),
        "significance": evaluation.paired_t_tests(scores, "model_name", BASELINES),
        "chosen_model": best_model.join(
            create_literal_df(
                store.spark, settings_rows, "model_name string, settings string"
            ),
            "model_name",
        ),
    }
    store.write_all(reports)
    return scores.drop("weighted_f1", "mean_f1")


def compare_balancing(
    pages: DataFrame, store: TableStore, learner: Learner = LOGISTIC
) -> DataFrame:
    """Return held-out F1 per class for four balancing strategies, and write the ``predictions``.

    Oversampling uses sample weights instead of duplicated rows. The loss is the same, and
    training reads each page only once.
    """
    train = get_train_split(pages)
    labelled_ids = materialize(train.select("id", "category"))
    unit_count = F.lit(1).cast("long")
    samples = {
        "none": labelled_ids.withColumn("appearances", unit_count),
        "weights": labelled_ids.withColumn("appearances", unit_count),
        "undersample": balancing.undersample(labelled_ids).withColumn(
            "appearances", unit_count
        ),
        "oversample": balancing.with_oversampling_counts(labelled_ids),
    }
    counts_by_strategy = {
        name: df.select("id", "category", "appearances") for name, df in samples.items()
    }
    sample_counts = materialize(union_with_source(counts_by_strategy, "strategy"))
    # Join all four weights to the text at once to avoid shuffling the larger feature vectors.
    counts_by_page = (
        sample_counts.groupBy("id").pivot("strategy", list(samples)).sum("appearances")
    )
    weights = counts_by_page.select("id", F.struct(*samples).alias("page_weights"))
    weighted_train = materialize(train.join(weights.hint("merge"), "id"))

    def evaluate_strategy(strategy: str) -> DataFrame:
        class_weight = balanced_weight(examples.space.sizes)
        weight = (
            class_weight if strategy == "weights" else F.col("page_weights")[strategy]
        )
        model = examples.fit(learner, weight.cast("double"))
        predictions = _select_predictions(
            model.classify_vectors(held_out_vectors), model.converged
        )
        scores = evaluation.class_scores(
            store.child(strategy).write("predictions", predictions)
        )
        sample = sample_counts.filter(F.col("strategy") == strategy)
        class_counts = sample.groupBy("category").agg(
            F.sum("appearances").alias("fit_rows")
        )
        return scores.join(class_counts, "category", "left").fillna(0)

    with classifiers.prepare_examples(weighted_train, learner.features) as examples:
        held_out_vectors = examples.space.vectors(get_held_out_split(pages))
        parallelism = classifiers.fits_at_once(
            store.spark, sum(examples.space.sizes.values())
        )
        results = run_concurrently(
            store.spark,
            (partial(evaluate_strategy, name) for name in samples),
            parallelism,
        )
    return union_with_source(dict(zip(samples, results)), "strategy").select(
        "strategy",
        "category",
        "fit_rows",
        "support",
        "predictions",
        "correct",
        "f1_score",
    )


def compare_training_filters(train: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return held-out scores of naive Bayes trained with and without duplicates and short pages.

    ``fit_macro_f1`` is the training score; its gap over ``macro_f1`` indicates overfitting.
    Duplicates of held-out texts are excluded from training. Duplicates are collapsed into sample
    weights, so they are cleaned only once.
    """
    deduplicated = (
        drop_null_text(filter_labelled(train))
        .groupBy(RAW, "category")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumns(
            {
                "text_digest": digest(F.col(RAW)),
                "long_enough": has_words(F.col(RAW), MIN_WORDS),
            }
        )
    )
    texts = materialize(clean_full(deduplicated, stop_words).drop(RAW))
    digest_window = Window.partitionBy("text_digest")
    metadata = texts.drop(FULL).withColumn(
        "is_first", F.col("id") == F.min("id").over(digest_window)
    )
    folds = with_stratified_folds(
        metadata.filter("is_first AND long_enough").select("id", "category")
    )
    is_held_out = (
        F.max(F.col("fold").eqNullSafe(HELD_OUT_FOLD))
        .over(digest_window)
        .alias("held_out")
    )
    flags = metadata.join(folds.drop("category"), "id", "left").select(
        "id", "is_first", is_held_out
    )
    flagged_texts = materialize(texts.join(flags, "id"))
    held_out = flagged_texts.filter("held_out AND is_first")

    def evaluate_filters(drop_duplicates: bool, drop_short: bool) -> DataFrame:
        train_split = flagged_texts.filter(
            "NOT held_out AND long_enough" if drop_short else "NOT held_out"
        )
        if drop_duplicates:
            train_split = train_split.filter("is_first").withColumn(
                "copies", F.lit(1).cast("long")
            )
        model = NaiveBayes.fit(train_split)
        train_scores = evaluation.overall_scores(
            model.classify(train_split, ["id", "category", "copies"])
        )
        held_out_scores = evaluation.overall_scores(
            model.classify(held_out, ["id", "category"])
        )
        metrics = merge_single_rows(
            train_split.agg(F.sum("copies").alias("fit_rows")),
            model.trials.select("vocabulary"),
            train_scores.select(F.col("macro_f1").alias("fit_macro_f1")),
            held_out.agg(F.count("*").alias("pages")),
            held_out_scores.select("correct", "macro_f1"),
        )
        filter_columns = F.lit(drop_duplicates).alias("drop_copies"), F.lit(
            drop_short
        ).alias("drop_short")
        return metrics.fillna(0).select(*filter_columns, "*")

    jobs = (
        partial(evaluate_filters, *filters)
        for filters in product((False, True), repeat=2)
    )
    return reduce(DataFrame.unionByName, run_concurrently(train.sparkSession, jobs))


def _select_predictions(predictions: DataFrame, converged: bool) -> DataFrame:
    return predictions.select(*_PREDICTION_COLUMNS, F.lit(converged).alias("converged"))
