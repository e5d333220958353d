"""Text repairs learned from the corpus: repeated passages, OCR misspellings and word boundaries.

All repairs are fitted on the labelled corpus only and applied to both splits. Texts are
deduplicated first, so each distinct text is cleaned and repaired once.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions.measures import has_words
from lauda.functions.numbers import total
from lauda.functions.tokens import extract_words
from lauda.functions.vectors import argmax
from lauda.operators import spelling, word_boundaries
from lauda.operators.cleaning import (
    BASIC,
    FULL,
    RAW,
    clean_basic,
    clean_full_from_basic,
)
from lauda.operators.duplicates import (
    BODY_KEY,
    distinct_bodies,
    join_results_to_duplicates,
)
from lauda.operators.labels import CLASSES, is_labelled
from lauda.operators.lengths import MIN_WORDS
from lauda.operators.passages import MIN_TEXTS, SHINGLE_SIZE, SharedPassages
from lauda.operators.splits import union_with_source
from lauda.operators.stop_lists import StopWords
from lauda.operators.terms import explode_terms
from lauda.operators.training_set import (
    get_train_split,
    select_training_pages_with_folds,
)
from lauda.plans.experiments import compare_text_variants
from lauda.plans.training import prepare_basic_training_text
from lauda.session import materialize, create_literal_df
from lauda.sources.store import TableStore

_SETTINGS_SCHEMA = "run_tokens int, min_length int, min_freq int, min_ratio int"


@dataclass(frozen=True)
class TextRepairModel:
    """Spelling correction and repeated-passage removal, fitted once and reusable on new pages.

    Spelling is corrected first, because a single OCR error would stop a passage from matching.
    """

    speller: spelling.SpellingCorrector
    passages: SharedPassages

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        word_forms: DataFrame,
        config: spelling.SpellingConfig | None = None,
        shingle_size: int = SHINGLE_SIZE,
        min_texts: int = MIN_TEXTS,
    ) -> TextRepairModel:
        """Fit the model on the deduplicated training set of a labelled corpus."""
        pages = materialize(prepare_basic_training_text(train))
        speller = spelling.SpellingCorrector.fit(
            pages, word_forms, config or spelling.SpellingConfig()
        )
        corrected = materialize(speller.repair(pages, ["id"]))
        return cls(
            speller, SharedPassages.find(corrected, shingle_size, min_texts, "text")
        )

    def repair(self, pages: DataFrame) -> DataFrame:
        """Replace ``body`` with the repaired basic ``text``, which is empty for a null body.

        Also adds the counts ``changed`` (words corrected), ``tokens_removed`` and
        ``passages_removed``. A page's result is independent of the other pages in the batch, and
        duplicates are repaired once.
        """
        keys = [BODY_KEY, "copies"]
        texts = materialize(clean_basic(distinct_bodies(pages)).select(*keys, BASIC))
        corrected = materialize(self.speller.repair(texts, keys))
        return join_results_to_duplicates(
            pages, materialize(self.passages.strip(corrected, [BODY_KEY], "text"))
        )

    def save(self, store: TableStore, name: str) -> None:
        """Save the model under ``name``, atomically replacing all tables of the previous version."""
        settings = (self.passages.run_tokens, *astuple(self.speller.rule))
        tables = {
            "settings": create_literal_df(store.spark, [settings], _SETTINGS_SCHEMA),
            "words": self.speller.words,
            "slips": self.speller.slips,
            "dictionary": self.speller.dictionary,
            "runs": self.passages.runs,
        }
        with store.new_version(name) as path:
            TableStore(store.spark, path).write_all(tables)

    @classmethod
    def load(cls, store: TableStore, name: str) -> TextRepairModel:
        """Load the latest model saved under ``name``."""
        model_store = TableStore(store.spark, store.location(name))
        shingle_size, *config_values = model_store.read("settings").first()
        tables = map(model_store.read, ("words", "slips", "dictionary"))
        speller = spelling.SpellingCorrector(
            *tables, spelling.SpellingConfig(*config_values)
        )
        return cls(speller, SharedPassages(model_store.read("runs"), shingle_size))


def strip_repeated_passages(
    train: DataFrame, test: DataFrame, shingle_size: int, min_texts: int
) -> DataFrame:
    """Return each page's basic text without the passages shared by many texts in ``train``."""
    pages, texts = _prepare_pages_and_texts(train, test)
    passages = SharedPassages.find(texts.filter("in_train"), shingle_size, min_texts)
    stripped = passages.strip(texts.select(BODY_KEY, "copies", BASIC), [BODY_KEY])
    return join_results_to_duplicates(pages, stripped.drop(BASIC))


def catalogue_passages(
    train: DataFrame, test: DataFrame, shingle_size: int, min_texts: int
) -> DataFrame:
    """Return one row per distinct ``passage`` that :func:`strip_repeated_passages` removes.

    ``bodies``, ``train_pages`` and ``test_pages`` count the distinct bodies and the pages it is
    removed from; ``opening_pages`` and ``closing_pages`` count the pages that start or end with it.
    Each body casts one vote for every class it is labelled with. ``top_category`` is the class
    with the most votes and ``top_share`` is its share; a value near 1 warns that the passage is
    predictive of that class. Ties go to the lowest class code, and both are null with no votes.
    """
    train_copies = F.count_if(F.col("split_name") == "train").alias("train_copies")
    class_flags = [
        F.bool_or(F.col("category") == code).alias(f"is_{code}") for code in CLASSES
    ]
    _, texts = _prepare_pages_and_texts(train, test, train_copies, *class_flags)
    passages = SharedPassages.find(texts.filter("in_train"), shingle_size, min_texts)
    per_body = (
        passages.locate(texts, [BODY_KEY])
        .groupBy(*texts.drop(BASIC).columns, "passage", "tokens")
        .agg(
            F.sum("tokens").alias("lost"),
            (F.min("tokens_before") == 0).alias("opens"),
            (F.min("tokens_after") == 0).alias("closes"),
        )
    )
    copies = F.col("copies")
    votes = [F.count_if(f"is_{code}") for code in CLASSES]
    return per_body.groupBy("passage", "tokens").agg(
        F.count("*").alias("bodies"),
        F.sum("train_copies").alias("train_pages"),
        F.sum(copies - F.col("train_copies")).alias("test_pages"),
        total(F.when(F.col("opens"), copies)).alias("opening_pages"),
        total(F.when(F.col("closes"), copies)).alias("closing_pages"),
        F.sum(copies * F.col("lost")).alias("tokens_removed"),
        F.when(sum(votes) > 0, argmax(F.array(*votes))).alias("top_category"),
        F.try_divide(F.greatest(*votes), sum(votes)).alias("top_share"),
    )


def repair_spelling(
    train: DataFrame,
    test: DataFrame,
    word_forms: DataFrame,
    store: TableStore,
    config: spelling.SpellingConfig,
) -> DataFrame:
    """Return each page's basic text with OCR misspellings corrected.

    Word frequencies come from the deduplicated training set, so an error on a heavily duplicated
    page is not mistaken for a real word. Writes ``corrections`` and the edit weights (``slips``).
    """
    pages, texts = _prepare_pages_and_texts(train, test)
    word_freqs = materialize(
        explode_terms(texts, extract_words(F.col(BASIC)), ["in_training_set"])
        .groupBy(F.col("term").alias("word"))
        .agg(F.count_if("in_training_set").alias("freq"))
    )
    candidates = materialize(spelling.find_candidates(word_freqs, word_forms, config))
    edit_weights = store.write("slips", spelling.compute_edit_weights(candidates))
    corrections = store.write(
        "corrections", spelling.choose_corrections(candidates, edit_weights)
    )
    repaired = spelling.apply_corrections(texts, corrections, [BODY_KEY, "copies"])
    return join_results_to_duplicates(pages, materialize(repaired))


def repair_word_boundaries(
    train: DataFrame,
    test: DataFrame,
    word_forms: DataFrame,
    store: TableStore,
    config: word_boundaries.WordBoundaryConfig,
) -> DataFrame:
    """Return each page's basic text with word boundary errors fixed.

    Broken words are merged (``joined``) and concatenated words are split (``parted``).
    Frequencies come from the training set. Writes the fixes to the ``mends`` table.
    """
    pages, texts = _prepare_pages_and_texts(train, test)
    span_counts = materialize(
        word_boundaries.count_spans(texts, F.col("in_training_set"))
    )
    fixes = store.write(
        "mends", word_boundaries.find_boundary_fixes(span_counts, word_forms, config)
    )
    repaired = word_boundaries.apply_boundary_fixes(texts, fixes, [BODY_KEY, "copies"])
    return join_results_to_duplicates(pages, materialize(repaired))


def compare_repairs(
    train: DataFrame, word_forms: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Return held-out naive Bayes scores with no repairs, each repair alone, and both.

    Held-out pages are repaired too, but are not used to fit either repair.
    """
    pages = materialize(clean_basic(select_training_pages_with_folds(train)).drop(RAW))
    keys = pages.drop(BASIC).columns
    speller = spelling.SpellingCorrector.fit(
        get_train_split(pages), word_forms, spelling.SpellingConfig()
    )
    uncorrected = pages.withColumnRenamed(BASIC, "text")
    corrected = materialize(speller.repair(pages, keys))

    def clean_texts(texts: DataFrame) -> DataFrame:
        return clean_full_from_basic(texts, stop_words, "text").select(*keys, FULL)

    def strip_passages(texts: DataFrame) -> DataFrame:
        return SharedPassages.find(get_train_split(texts), column="text").strip(
            texts, ["id"], "text"
        )

    variants = {
        "none": lambda: clean_texts(uncorrected),
        "spelling": lambda: clean_texts(corrected),
        "passages": lambda: clean_texts(strip_passages(uncorrected)),
        "both": lambda: clean_texts(strip_passages(corrected)),
    }
    return compare_text_variants(train.sparkSession, variants, "repair")


def _prepare_pages_and_texts(
    train: DataFrame, test: DataFrame, *extra_aggs: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the pages of both splits and their materialized distinct texts after basic cleaning."""
    unlabelled = test.select("id", RAW, F.lit(None).alias("category"))
    pages = union_with_source(
        {"train": train.select(*unlabelled.columns), "test": unlabelled}
    )
    in_train = F.bool_or(F.col("split_name") == "train").alias("in_train")
    has_label = F.bool_or(is_labelled()).alias("is_labelled")
    bodies = distinct_bodies(pages, in_train, has_label, *extra_aggs)
    in_training_set = F.col("is_labelled") & has_words(F.col(RAW), MIN_WORDS)
    texts = clean_basic(bodies).withColumn("in_training_set", in_training_set)
    return pages.drop("category"), materialize(texts.drop(RAW, "is_labelled"))
