"""Test byte-pair encoding against a reference trainer that recounts all pairs for every merge."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lauda.models import byte_pairs
from lauda.models.byte_pairs import BytePairEncoding, words_after_truncation
from lauda.models.merges import Merge, apply_merges, split_characters, choose_merges
from lauda.queries import measures, sql
from tests.support import assert_same_rows, physical_plan, run_sql, write_table

TEXT_SCHEMA = "id long, body_basica string"


def joined(subwords, left, right):
    result = []
    for subword in subwords:
        if result and (result[-1], subword) == (left, right):
            result[-1] += subword
        else:
            result.append(subword)
    return result


def reference_merges(texts, max_merges):
    words = [
        (list(word), freq) for word, freq in Counter(" ".join(texts).split()).items()
    ]
    merges = []
    while len(merges) < max_merges:
        pair_counts = Counter()
        for subwords, freq in words:
            for pair in pairwise(subwords):
                pair_counts[pair] += freq
        best_pair = min(
            pair_counts, key=lambda pair: (-pair_counts[pair], pair), default=None
        )
        if pair_counts[best_pair] < 2:
            break
        merges.append((*best_pair, pair_counts[best_pair]))
        words = [(joined(subwords, *best_pair), freq) for subwords, freq in words]
    return merges


def reference_subwords(text, merges):
    subwords = list(text)
    for left, right, _ in merges:
        subwords = joined(subwords, left, right)
    return [subword for subword in subwords if subword != " "]


def reference_truncated_words(text, merges, head, tail):
    """Truncate the subword sequence and return only the words that remain complete."""
    words = text.split()
    word_indices = [
        index
        for index, word in enumerate(words)
        for _ in reference_subwords(word, merges)
    ]
    truncated_indices = set(word_indices[head : max(len(word_indices) - tail, 0)])
    return " ".join(
        word for index, word in enumerate(words) if index not in truncated_indices
    )


def generate_random_texts(seed, letters="aaabbcã\U0001d400ｚ"):
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(120)]
    return [" ".join(rng.choices(words, k=rng.randrange(15))) for _ in range(40)]


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_reference_with_overlaps_and_ties(seed):
    texts = generate_random_texts(seed, "aab")
    word_counts = list(Counter(" ".join(texts).split()).items())
    assert list(choose_merges(word_counts, floor=2)) == reference_merges(texts, 10_000)


@pytest.mark.parametrize(
    ("merges", "fragment_pieces", "listed_pairs"),
    [(10_000, 10**6, 8192), (14, 120, 8192), (12, 10**6, 8), (2, 0, 8192)],
)
def test_merges_are_independent_of_driver_collect_limits(
    table, monkeypatch, merges, fragment_pieces, listed_pairs
):
    monkeypatch.setattr(byte_pairs, "_LISTED_PAIRS", listed_pairs)
    texts = generate_random_texts(0)
    pages = table(enumerate(texts), TEXT_SCHEMA)
    encoding = BytePairEncoding.fit(pages, merges, fragment_pieces=fragment_pieces)
    assert list(encoding.merges) == reference_merges(texts, merges)


def test_saved_merges_tokenise_new_text_without_shuffle(table, store):
    merges = reference_merges(generate_random_texts(1), 60)
    BytePairEncoding(tuple(map(Merge._make, merges))).save(store, "merges")
    texts = [*generate_random_texts(2, "aabcxyz"), "", "a" * 20_001]
    truncated = BytePairEncoding.load(store, "merges").truncate(
        table(enumerate(texts), TEXT_SCHEMA), 5, 15
    )

    def expected_row(text):
        subwords = reference_subwords(text, merges)
        retained = subwords[:5] + subwords[-15:] if len(subwords) > 20 else subwords
        return text, len(text.split()), len(subwords), len(subwords) > 20, retained

    assert_same_rows(
        truncated,
        [(page_id, *expected_row(text)) for page_id, text in enumerate(texts)],
    )
    assert "Exchange" not in physical_plan(truncated)


def test_no_merges_are_learned_without_repeated_pairs(table):
    assert BytePairEncoding.fit(table([], TEXT_SCHEMA)).merges == ()
    assert (
        BytePairEncoding.fit(table([(1, "a a a bc"), (2, "")], TEXT_SCHEMA)).merges
        == ()
    )


def test_job_fits_on_training_set_and_truncates_both_splits(spark, odd_corpus, store):
    training = run_sql(
        f"SELECT body_basica FROM {sql.with_cleaning_steps(sql.TRAINING_SET)}",
        odd_corpus,
    )
    merges = reference_merges([text for (text,) in training.fetchall()], 150)
    statement = f"SELECT split_name, id, body_basica FROM {sql.with_cleaning_steps(sql.VALID_SPLITS)}"
    expected = []
    for *key, text in run_sql(statement, odd_corpus).fetchall():
        subwords = reference_subwords(text, merges)
        retained = subwords[:128] + subwords[128:][-384:]
        expected.append(
            (*key, len(text.split()), len(subwords), len(subwords) > 512, retained)
        )

    assert_same_rows(
        measures.subword_token_counts(spark, odd_corpus, store.root, 150), expected
    )
    assert list(BytePairEncoding.load(store, "merges").merges) == merges
    lengths = [row[3] for row in expected if row[0] == "test"]
    report = store.read("length_report").filter("split_name = 'test'")[
        "mean_pieces", "max_pieces"
    ]
    assert_same_rows(report, [(sum(lengths) / len(lengths), max(lengths))])


def test_truncation_keeps_exactly_the_complete_words(table):
    merges = reference_merges(generate_random_texts(1), 30)
    texts = [*generate_random_texts(3), "", None, "ab" * 50]
    encoding = BytePairEncoding(tuple(map(Merge._make, merges)))
    text_col = F.col("body_basica")
    pages = table(enumerate(texts), TEXT_SCHEMA).withColumn(
        "ends", encoding.word_ends(text_col)
    )
    truncations = [(12, 0), (0, 12), (5, 15), (1, 1)]
    actual = pages.select(
        "id",
        *(
            words_after_truncation(text_col, F.col("ends"), *limits)
            for limits in truncations
        ),
    )
    expected = [
        (
            page_id,
            *(
                reference_truncated_words(text or "", merges, *limits)
                for limits in truncations
            ),
        )
        for page_id, text in enumerate(texts)
    ]
    assert_same_rows(actual, expected)


def test_truncation_scores_match_per_page_reference(spark, odd_corpus, tmp_path):
    statement = f"SELECT id, fold, body_basica FROM {sql.with_cleaning_steps(sql.TRAINING_FOLDS)}"
    pages = run_sql(statement, odd_corpus).fetchall()
    merges = reference_merges([text for _, fold, text in pages if fold], 20)
    truncated_counts = {
        n: sum(len(reference_subwords(text, merges)) > n for *_, text in pages)
        for n in (12, 60)
    }
    truncations = {
        "whole": (10**9, 0),
        "head_60": (60, 0),
        "tail_60": (0, 60),
        "ends_60": (15, 45),
    }
    truncations |= {"head_12": (12, 0), "tail_12": (0, 12), "ends_12": (3, 9)}

    def build_truncated_pages_sql(name):
        rows = [
            (page_id, reference_truncated_words(text, merges, *truncations[name]))
            for page_id, _, text in pages
        ]
        write_table(tmp_path / name, "test_pages", rows)
        texts_sql = (
            f"(SELECT id, body AS body_basica FROM read_parquet('{tmp_path / name}'))"
        )
        return sql.clean_basic_text(
            f"(FROM {texts_sql} JOIN {sql.TRAINING_FOLDS} USING (id))"
        )

    scores = run_sql(
        sql.compare_text_variants(
            {name: build_truncated_pages_sql(name) for name in truncations}, "cut"
        ),
        odd_corpus,
    )
    metadata = {
        name: (*limits, truncated_counts.get(sum(limits)))
        for name, limits in truncations.items()
    }
    metadata["whole"] = (None, None, 0)
    expected = [
        (name, *metadata[name], *metrics) for name, *metrics in scores.fetchall()
    ]
    assert_same_rows(
        measures.truncation_comparison(spark, odd_corpus, 20, [12, 60]), expected
    )
    assert (
        0 < truncated_counts[60] < len(pages) and len({row[-1] for row in expected}) > 1
    )


def test_truncation_plan_does_not_split_text_into_words(table):
    rows = [
        ("a bb ccc dd e", [1, 3, 6, 8, 9]),
        ("a b c d e f g", [1, 2, 3, 4, 5, 6, 7]),
    ]
    pages = table(rows, "text string, ends array<long>").repartition(1)
    truncated = pages.select(words_after_truncation(F.col("text"), F.col("ends"), 2, 3))
    assert "split(" not in physical_plan(truncated)
    assert_same_rows(truncated, [("a dd e",), ("a b e f g",)])


@pytest.mark.parametrize("count", [0, 1, 7, 200])
@pytest.mark.parametrize("letters", ["aab", "aaabbcã\U0001d400"])
def test_batched_merges_match_per_word_reference(letters, count):
    merges = reference_merges(generate_random_texts(4, letters), count)
    words = [
        *" ".join(generate_random_texts(5, letters + "x")).split(),
        "",
        "a" * 1_001,
    ]
    merged = apply_merges(split_characters(pa.array(words)), merges)
    assert merged.to_pylist() == [reference_subwords(word, merges) for word in words]
