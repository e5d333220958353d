"""Tests for checkpoint and shuffle footprint, and parity of small- and large-table code paths."""

import random
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from lauda.functions import run_hashes, word_parts
from lauda.functions.tokens import clean_tokens, extract_words
from lauda.models import propagation, subwords
from lauda.models.naive_bayes import NaiveBayes, Trial
from lauda.models.name_tagger import NameTagger
from lauda.operators import duplicates, families, hash_counts, stages
from lauda.operators.cleaning import FULL
from lauda.operators.labels import class_sizes
from lauda.operators.passages import SharedPassages
from lauda.operators.similar_sets import cluster_similar_sets
from lauda.operators.terms import count_terms, term_statistics, top_ngrams_by_class
from lauda.operators.words import count_words, replace_words
from lauda.plans import experiments, preprocessing, repairs
from lauda.queries import catalog
from lauda.sources.corpus import Corpus
from tests.support import assert_same_rows, physical_plan, write_corpus

STAGE_SCHEMA = f"category long, copies long, body string, {FULL} string"


@pytest.fixture(scope="module")
def pages(table):
    """Return synthetic cleaned pages with Zipf-distributed word frequencies."""
    rng = random.Random(0)
    words = [f"w{i}" for i in range(60)]
    weights = [1 / rank for rank in range(1, 61)]
    texts = [
        "",
        *(
            " ".join(rng.choices(words, weights, k=rng.randrange(40)))
            for _ in range(89)
        ),
    ]
    rows = [(i, i % 3 % 2, i % 2, text) for i, text in enumerate(texts)]
    return table(rows, f"id long, category long, fold int, {FULL} string")


@pytest.fixture(scope="module")
def letters(table):
    """Return raw pages that all start with the same synthetic ten-word letterhead."""
    header = "poder da comarca de lume vara dois secretaria geral folha"
    return table(
        (n, " ".join([header, *(f"p{n}x{i}" for i in range(30))]), 0) for n in range(6)
    )


@pytest.fixture
def stored(spark, monkeypatch):
    """Record every DataFrame checkpointed during a test."""
    df_class, recorded_dfs = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: recorded_dfs.append(df) or checkpoint(df)
    )
    return recorded_dfs


def test_individually_broadcastable_trials_avoid_term_shuffle(
    pages, limit_broadcasts, stored
):
    model = NaiveBayes.fit(pages, [Trial(0, 1), Trial(1, 1)])
    expected = model.classify_held_out(pages).collect()
    limit_broadcasts(9_000)
    per_trial_df = model.classify_held_out(pages)
    assert not any("_salt" in physical_plan(df) for df in [per_trial_df, *stored])
    assert_same_rows(per_trial_df, expected)


def test_passage_stripping_avoids_shuffle_and_matches_join_fallback(
    pages, limit_broadcasts
):
    texts = [text.split() for text in {row[FULL] for row in pages.collect()}]
    doc_freq = Counter(
        ngram for words in texts for ngram in set(zip(words, words[1:], words[2:]))
    )
    passages = SharedPassages.find(pages.union(pages.filter("id < 20")), 3, 2, FULL)
    assert_same_rows(
        passages.runs.select("texts"), [(n,) for n in doc_freq.values() if n >= 2]
    )

    def strip_shared_ngrams(words):
        ngrams = enumerate(zip(words, words[1:], words[2:]))
        removed = {
            start + i
            for start, ngram in ngrams
            if doc_freq[ngram] >= 2
            for i in range(3)
        }
        return " ".join(
            word for position, word in enumerate(words) if position not in removed
        )

    map_side_df = passages.strip(pages, ["id"], FULL)
    expected = [
        (row.id, strip_shared_ngrams(row[FULL].split())) for row in pages.collect()
    ]
    assert_same_rows(map_side_df.select("id", "text"), expected)
    assert "Exchange" not in physical_plan(map_side_df)
    limit_broadcasts(0)
    assert_same_rows(
        SharedPassages.find(pages, 3, 2, FULL).strip(pages, ["id"], FULL), map_side_df
    )


def test_ngrams_with_partial_hash_collision_are_counted_separately():
    high, low, row_ids = np.array([[7, 7, 7, 7, -1], [1, 2, 1, 1, 2], [0, 0, 0, 1, 1]])
    counts = run_hashes.count_rows_by_hash(high, low, row_ids)
    assert np.column_stack(counts).tolist() == [[-1, 2, 1], [7, 1, 2], [7, 2, 1]]


def test_tagger_checkpoints_one_row_per_page_not_per_word(
    table, stored, limit_broadcasts
):
    # The names are fictitious.
    text = "o Rui Paz mora em Lume" + " e só" * 50
    spans = [("person", 2, 9), ("place", 18, 22)]
    schema = "id long, text string, marks array<struct<kind: string, start_at: int, end_at: int>>"
    labelled_df = table(
        [*((n, text, spans) for n in range(5)), (5, None, []), (6, "", spans)], schema
    )
    tagger = NameTagger.fit(labelled_df)
    assert max(df.count() for df in stored) < 50
    assert tagger.transitions[[1, 2, 5]].argmax(axis=1).tolist() == [2, 0, 0]

    page_mentions = [(1, "rui paz", "person"), (5, "lume", "place")]
    expected = [(n, *mention) for n in range(5) for mention in page_mentions]
    assert_same_rows(tagger.mentions(labelled_df, ["id"]), expected)
    limit_broadcasts(1_500)
    assert_same_rows(tagger.mentions(labelled_df, ["id"]), expected)


def test_frequent_subwords_are_broadcast_when_model_exceeds_limit(
    table, limit_broadcasts
):
    rows = [(f"recurso{n}", [float(n), 1.0]) for n in range(30)]
    embeddings_df = table(rows, "term string, embedding array<double>")
    model = subwords.fit_subword_vectors(embeddings_df)
    terms_df = embeddings_df.select("term").union(
        table([("zzz",), ("",)], "term string")
    )
    expected = subwords.embed_terms(terms_df, model).collect()
    limit_broadcasts(2_000)
    tiered_df = subwords.embed_terms(terms_df, model)
    assert "BroadcastHashJoin [piece" in physical_plan(tiered_df)
    assert_same_rows(tiered_df, expected)


def test_passage_stripping_avoids_collecting_ngrams_per_page(letters, stored):
    stripped_df = repairs.strip_repeated_passages(
        letters, letters.drop("category"), 10, 5
    )
    assert not any("collect_list" in physical_plan(df) for df in stored)
    assert_same_rows(
        stripped_df.select("tokens_removed", "passages_removed"), [(10, 1)] * 12
    )


def test_passage_catalogue_avoids_joins(letters):
    catalogue_df = repairs.catalogue_passages(letters, letters.drop("category"), 10, 5)
    assert "Join" not in physical_plan(catalogue_df)
    assert_same_rows(
        catalogue_df.select("tokens", "bodies", "opening_pages"), [(10, 6, 12)]
    )


def test_saved_repair_model_strips_passages_map_side(table, letters, store, stored):
    repairs.TextRepairModel.fit(letters, table([], "form string")).save(
        store, "repairer"
    )
    repaired_df = repairs.TextRepairModel.load(store, "repairer").repair(letters)
    assert not any(
        re.search(r"collect_list\(start", physical_plan(df)) for df in stored
    )
    assert_same_rows(repaired_df.select("tokens_removed"), [(10,)] * 6)


def test_term_statistics_do_not_explode_tokens(table):
    rows = [
        (0, 2, ["a", "b", "a"]),
        (0, 1, ["a"]),
        (None, 1, ["a"]),
        (1, 1, []),
        (1, 1, None),
    ]
    tokenized_df = table(rows, "category long, copies long, words array<string>")
    stats_df = term_statistics(tokenized_df, F.col("words"), ["category"])
    assert "Generate" not in physical_plan(stats_df)
    assert_same_rows(stats_df, [(0, "a", 5, 3), (0, "b", 2, 2), (None, "a", 1, 1)])


def test_batched_stage_counts_match_per_token_counts(table, stored):
    all_chars = "x".join(map(chr, [*range(0xD800), *range(0xE000, 0x10100)]))
    texts = [
        (all_chars, "a a"),
        (" a\xa0\x1cb\n", ""),
        (None, None),
        ("", "b"),
        (" ", "a"),
    ]
    stages_df = table([(0, 2, *pair) for pair in texts], STAGE_SCHEMA)
    terms_df, lengths_df = stages.stage_counts(stages_df, ["category"])
    assert not any("Generate" in physical_plan(df) for df in stored)
    assert_same_rows(terms_df, stages.stage_term_counts(stages_df, ["category"]))
    assert_same_rows(lengths_df, stages.stage_length_counts(stages_df))


def test_mostly_unique_sets_are_pruned_before_similarity_join(table, stored):
    dissimilar_rows = [
        (node, [0, *range(10 * node, 10 * node + 9)]) for node in range(3, 40)
    ]
    rows = [(1, list(range(10))), (2, list(range(7))), *dissimilar_rows]
    roots = dict(
        cluster_similar_sets(
            table(rows, "node long, elements array<long>"), 0.7
        ).collect()
    )
    assert roots[1] == roots[2] and len(set(roots.values())) == len(rows) - 1
    assert {df.count() for df in stored if "shared" in df.columns} <= {0, 2}


def test_batched_label_propagation_matches_join_fallback(table, stored, monkeypatch):
    rows = [
        (1, [0, 1], [0.6, 0.8]),
        (2, [1, 2], [0.8, 0.6]),
        (3, [2, 3], [1.0, 0.0]),
        (4, [], []),
    ]
    vectors_df = table(rows, "id long, indices array<int>, weights array<double>")
    labels_df = table([(1, 0), (3, 4)], "id long, category long")
    batched_df = propagation.propagate_labels(vectors_df, labels_df, tolerance=0.05)
    assert not any(
        "Generate" in physical_plan(df) for df in stored if "moved" in df.columns
    )
    monkeypatch.setattr(propagation, "fits_broadcast", lambda _: False)
    assert_same_rows(
        batched_df, propagation.propagate_labels(vectors_df, labels_df, tolerance=0.05)
    )


@pytest.mark.parametrize("count", [3, 400])
def test_ngram_ranks_are_exact_when_only_candidates_are_materialized(pages, count):
    expected = []
    for label, n in [(0, 2), (0, 3), (1, 2), (1, 3)]:
        texts = [row[FULL].split() for row in pages.collect() if row.category == label]
        ngrams = (
            words[i : i + n] for words in texts for i in range(len(words) - n + 1)
        )
        ranked = sorted(
            Counter(map(" ".join, ngrams)).items(), key=lambda kv: (-kv[1], kv[0])
        )
        expected += [
            (label, n, rank, *kv) for rank, kv in enumerate(ranked[:count], start=1)
        ]
    result_df = top_ngrams_by_class(pages, clean_tokens(F.col(FULL)), count=count)
    assert "contenders" in physical_plan(result_df)
    assert_same_rows(result_df, expected)


def test_family_folds_sort_shingles_only_for_candidate_pages(pages, stored):
    long_pages_df = pages.filter(F.length(FULL) > 90)
    duplicate_df = (
        long_pages_df.orderBy("id").limit(1).withColumn("id", F.lit(1_000).cast("long"))
    )
    folds_df = families.assign_family_folds(long_pages_df.union(duplicate_df))
    assert folds_df.filter("family_size > 1").count() == 2
    assert {df.count() for df in stored if "shared" in df.columns} <= {0, 2}


def test_stage_reports_do_not_explode_tokens(spark, table, store, stored):
    stages_df = table(
        [(0, 3, "A lei de lei", "lei lei"), (1, 1, None, "")], STAGE_SCHEMA
    )
    class_labels_df = Corpus(spark, store.root).table("class_labels")
    comparison_df = preprocessing.compare_stages(stages_df, class_labels_df, store)
    assert "Generate" not in physical_plan(stored[0])
    expected = [("Original", 3, 4.0, 3), ("Limpeza Completa", 4, 1.5, 1)]
    assert_same_rows(
        comparison_df.select("stage", "pages", "mean_tokens", "vocabulary"), expected
    )


def test_cleaning_summary_does_not_explode_tokens(table, stored):
    summary_df = stages.cleaning_summary(
        table([(0, 3, "A lei de lei", "lei lei")], STAGE_SCHEMA)
    )
    assert "Generate" not in physical_plan(stored[0])
    assert_same_rows(summary_df, [("completa", 3, 4, 2, 50.0, 1)])


def test_trial_exceeding_broadcast_limit_shuffles_only_rare_terms(
    pages, limit_broadcasts
):
    model = NaiveBayes.fit(pages, [Trial(0, 1)])
    expected = model.classify_held_out(pages).collect()
    limit_broadcasts(3_000)
    tiered_df = model.classify_held_out(pages)
    assert re.search(
        r"BroadcastHashJoin \[[^]]*term.*LeftAnti", physical_plan(tiered_df)
    )
    assert_same_rows(tiered_df, expected)


def test_term_statistics_match_for_cleaned_text_and_token_array(pages):
    expected_df = term_statistics(pages, clean_tokens(F.col(FULL)), ["category"])
    assert_same_rows(term_statistics(pages, F.col(FULL), ["category"]), expected_df)


@pytest.fixture
def fully_hashed(monkeypatch):
    """Record how many distinct n-grams each passage search shuffles with their full hash."""
    shuffled_counts = []

    def count_hashes_spy(df, count_batch, volume, min_count):
        shuffled_counts.append(
            hash_counts.count_hashes(df, count_batch, volume, 1).count()
        )
        return hash_counts.count_hashes(df, count_batch, volume, min_count)

    monkeypatch.setattr("lauda.operators.passages.count_hashes", count_hashes_spy)
    return shuffled_counts


def test_stripping_shuffles_few_full_hashes_and_stores_text_once(
    letters, fully_hashed, stored
):
    stripped_df = repairs.strip_repeated_passages(
        letters, letters.drop("category"), 10, 5
    )
    assert 1 <= fully_hashed[0] < 20
    assert not any("text" in df.columns for df in stored)
    assert "collect_list" not in physical_plan(stripped_df)
    assert_same_rows(stripped_df.select("tokens_removed"), [(10,)] * 12)


def test_hash_filter_includes_hashes_frequent_only_across_partitions(spark):
    value = F.when(F.col("id") % 1_000 < 50, F.col("id") % 1_000).otherwise(F.col("id"))
    df = spark.range(3_000, numPartitions=3).select(F.xxhash64(value))
    bitmap = hash_counts.build_frequent_hash_filter(
        df, lambda batch: batch[0].to_numpy(), 3_000, 3
    )
    hashes, counts = np.unique(df.toArrow()[0].to_numpy(), return_counts=True)
    in_filter = run_hashes.might_contain(bitmap.value, hashes)
    assert in_filter[counts == 3].sum() == 50 and in_filter[counts == 1].mean() < 0.05


def test_passage_catalogue_shuffles_few_full_hashes(table, letters, fully_hashed):
    test_df = table([(1, None), (2, "sem timbre")], "id long, body string")
    catalogue_df = repairs.catalogue_passages(letters, test_df, 10, 5)
    assert 1 <= fully_hashed[0] < 20
    assert_same_rows(
        catalogue_df.select("tokens", "train_pages", "test_pages"), [(10, 6, 0)]
    )


def test_repair_model_avoids_per_row_regex_tokenization(table, letters, stored):
    repaired_df = repairs.TextRepairModel.fit(letters, table([], "form string")).repair(
        letters
    )
    assert not any("regexp_extract_all" in physical_plan(df) for df in stored)
    assert_same_rows(repaired_df.select("changed", "tokens_removed"), [(0, 10)] * 6)


def test_batched_tokenization_matches_regex_tokenization(table, limit_broadcasts):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x32400)]))
    texts = [all_chars, "ré, ré_1 ré", "ré", None, "", " - ", "\U0001d41a²ré\xa0ré"]
    df = table(enumerate(texts), "id long, text string").coalesce(2)
    expected_df = count_terms(df, extract_words(F.col("text")))
    assert_same_rows(count_words(df, "text").select("word", "freq"), expected_df)

    replacements_df = table([("ré", "réu")], "word string, correction string")
    map_side_rows = replace_words(df, replacements_df, ["id"], "text").collect()
    limit_broadcasts(0)
    assert_same_rows(map_side_rows, replace_words(df, replacements_df, ["id"], "text"))


def test_word_splitter_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['lauda'] = None; pickle.load(sys.stdin.buffer).split"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(word_parts), check=True
    )


def test_stages_use_zstd_and_scale_join_partitions_with_size(table, store, monkeypatch):
    monkeypatch.setattr(preprocessing, "task_count", lambda _: 1)
    monkeypatch.setattr(preprocessing, "_BASIC_BYTES_PER_TASK", 100)
    raw_df = table(
        [(0, None, 1), *((n, f"A Lei n{n}", 1) for n in range(1, 200))]
    ).coalesce(1)
    consolidated_df = preprocessing.consolidate_stages(raw_df, {"lei"}, store)
    expected = [(n, 1, f"A Lei n{n}", f"a lei n{n}", f"n{n}") for n in range(1, 200)]
    assert_same_rows(consolidated_df, [(0, 1, None, "", ""), *expected])
    assert len(consolidated_df.inputFiles()) > 8
    assert {path.suffixes[-2] for path in Path(store.root).rglob("*.parquet")} == {
        ".zstd"
    }


def test_family_folds_are_assigned_without_checkpointing_page_text(
    pages, store, stored
):
    scores_df = experiments.compare_fold_strategies(pages, store)
    assert not any(FULL in df.columns for df in stored)
    assert_same_rows(
        scores_df.groupBy("folding").sum("pages"), [("stratified", 90), ("family", 90)]
    )


@pytest.mark.parametrize("stretch", [1, 2**20])
def test_deduplicates_within_partitions_without_shuffle(table, monkeypatch, stretch):
    monkeypatch.setattr(duplicates, "_NEARBY_BYTES", stretch)
    rows = [
        (1, "a", 0),
        (2, "a", 0),
        (3, "a", None),
        (4, None, 1),
        (5, None, 1),
        (6, "", 1),
    ]
    deduped_df = duplicates.deduplicate_within_partitions(
        table(rows).coalesce(1), ["category"]
    )
    assert "Exchange" not in physical_plan(deduped_df)
    assert_same_rows(
        deduped_df, [(0, "a", 2), (None, "a", 1), (1, None, 2), (1, "", 1)]
    )


@pytest.fixture
def mass_filed(tmp_path):
    """Write a corpus with thirty duplicates of one page and one page with a null body."""
    train = [(0, None, 1), *((n, "A lei de lei", n % 2) for n in range(1, 31))]
    return write_corpus(tmp_path / "corpus", train_pages=train)


def test_stage_reports_deduplicate_within_partitions_before_cleaning(
    spark, mass_filed, stored
):
    comparison_df = catalog()["compare_cleaning_stages"](spark, mass_filed)
    assert "MapInArrow" in physical_plan(stored[0]).rpartition("Normalizer")[2]
    expected = [
        ("Original", 30, 3),
        ("Limpeza Basica", 31, 3),
        ("Limpeza Completa", 31, 1),
    ]
    assert_same_rows(comparison_df.select("stage", "pages", "vocabulary"), expected)


def test_cleaning_summary_deduplicates_within_partitions_before_cleaning(
    spark, mass_filed, stored
):
    summary_df = catalog()["preprocess_summary"](spark, mass_filed)
    assert "MapInArrow" in physical_plan(stored[0]).rpartition("Normalizer")[2]
    assert_same_rows(
        summary_df, [("basica", 31, 4, 4, 3.2, 3), ("completa", 31, 4, 2, 51.6, 1)]
    )
