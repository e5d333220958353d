import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from lauda.llm import collocations, queries
from lauda.llm.collocations import PhraseCounts, count_phrases, rank_collocations
from tests.support import assert_same_rows

TEXT_SCHEMA = "lang string, text string"
PHRASE_SCHEMA = "lang string, phrase string, words int, count long"


def reference_counts(rows, max_words=4):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split("[.,;:!?\n-\r]", lowercased):
            words = re.findall("[^ \t]+", segment)
            for n in range(1, max_words + 1):
                ngrams = zip(*(words[start:] for start in range(n)))
                counts["und" if lang is None else lang].update(ngrams)
    return counts


def reference_ranking(rows, min_count, top_n):
    for lang, freq in reference_counts(rows).items():
        candidates = [
            phrase for phrase in freq if len(phrase) > 1 and freq[phrase] >= min_count
        ]
        nested_phrases = {
            candidate[start:end]
            for candidate in candidates
            for start in range(len(candidate))
            for end in range(start + 2, len(candidate) + 1)
            if end - start < len(candidate)
            and 100 * freq[candidate] >= 80 * freq[candidate[start:end]]
        }
        total_words, scored = (
            sum(count for phrase, count in freq.items() if len(phrase) == 1),
            [],
        )
        for phrase in set(candidates) - nested_phrases:
            splits = [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [2_000_000 * freq[phrase] // sum(split) for split in splits]
            weakest_split = splits[scores.index(min(scores))]
            scored.append(
                (
                    " ".join(phrase),
                    freq[phrase],
                    *weakest_split,
                    total_words,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[:top_n], start=1)
        )


def generate_skewed_texts(seed, num_texts=150):
    """Generate texts from a small vocabulary skewed toward one word, using every separator type."""
    rng = random.Random(seed)
    words = ["of"] * 6 + "The the cat É é \U0001d400 ｚ a\xa0b x\x00 sat on mat".split(
        " "
    )
    separators = [" "] * 40 + ["\t", "  ", " \t", *".,;:!?\n\v\f\r", " . "]
    for _ in range(num_texts):
        text = "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        yield rng.choice(["aa", "aa", "bb", "und", None]), text + rng.choice(
            ["", "new york city"]
        )


@pytest.mark.parametrize(
    ("max_words", "group_suffixes"), [(4, 10**6), (4, 40), (2, 40), (6, 400)]
)
def test_counts_are_exact_under_any_memory_budget(
    table, uncoalesced, max_words, group_suffixes
):
    rows = list(generate_skewed_texts(0))
    actual = count_phrases(
        table(rows, TEXT_SCHEMA),
        max_words=max_words,
        min_count=3,
        group_suffixes=group_suffixes,
    )
    expected = [
        (lang, " ".join(phrase), len(phrase), count)
        for lang, counts in reference_counts(rows, max_words).items()
        for phrase, count in counts.items()
        if count >= 3
    ]
    assert_same_rows(actual.phrases, expected)


def test_groups_stay_within_budget_under_heavy_skew(table, monkeypatch):
    plans, original_pack = [], collocations._pack
    monkeypatch.setattr(
        collocations,
        "_pack",
        lambda *args: plans.append(original_pack(*args)) or plans[0],
    )
    rows = [*generate_skewed_texts(1), *[("aa", "ha " * 500)] * 10]
    phrases_df = count_phrases(table(rows, TEXT_SCHEMA), group_suffixes=200).phrases
    assert phrases_df.filter("phrase = 'ha ha ha ha'").first()["count"] == 4970
    group_sizes = [
        size for _, size in plans[0][1].groupBy("group").sum("suffixes").collect()
    ]
    assert len(group_sizes) > 20 and max(group_sizes) <= 200


@pytest.mark.parametrize(("min_count", "top"), [(2, 10_000), (5, 7)])
def test_ranking_matches_brute_force(table, limit_broadcasts, min_count, top):
    limit_broadcasts(top)
    rows = list(generate_skewed_texts(2))
    counts = count_phrases(table(rows, TEXT_SCHEMA), min_count=min_count)
    assert_same_rows(
        rank_collocations(counts, top), reference_ranking(rows, min_count, top)
    )


def test_scores_avoid_int64_overflow_and_ties_use_first_split(table):
    base_count = 2**62
    offsets = {"x": 9, "y": 7, "z": 8, "x y": 0, "y z": 5, "x y z": -1}
    rows = [
        ("aa", phrase, len(phrase.split()), base_count + offset)
        for phrase, offset in offsets.items()
    ]
    totals_df = table([("aa", 2**63 - 1)], "lang string, n long")
    [row] = rank_collocations(
        PhraseCounts(table(rows, PHRASE_SCHEMA), totals_df)
    ).collect()
    assert tuple(row) == (
        "aa",
        1,
        "x y z",
        base_count - 1,
        base_count + 9,
        base_count + 5,
        2**63 - 1,
        999_999,
    )


def test_drops_nested_phrase_at_exactly_80_percent_threshold(table):
    rows = [("aa", "a b c. " * 40 + "a b. " * 10 + "b c. " * 11)]
    ranked_df = rank_collocations(count_phrases(table(rows, TEXT_SCHEMA)))
    assert {row.phrase for row in ranked_df.collect()} == {"a b c", "b c"}


def test_handles_edge_case_rows(awkward):
    expected = reference_ranking(awkward.select("lang", "text").collect(), 2, 50)
    assert_same_rows(
        rank_collocations(count_phrases(awkward, min_count=2), 50), expected
    )


def test_input_without_phrases_returns_no_rows(table, no_documents):
    no_phrases_df = table(
        [("aa", None), (None, ""), ("aa", " .\t"), ("bb", "one. " * 40)], TEXT_SCHEMA
    )
    for docs_df in (no_documents, no_phrases_df):
        assert rank_collocations(count_phrases(docs_df)).isEmpty()


def test_invalid_utf8_bytes_are_treated_as_words(spark):
    docs_df = spark.range(30).select(
        F.lit("aa").alias("lang"), F.expr("string(X'41FF20FE') AS text")
    )
    ranked_df = rank_collocations(count_phrases(docs_df))
    assert_same_rows(ranked_df.select(F.hex("phrase"), "a"), [("61FF20FE", 30)])


def test_job_matches_reference_sql(spark, medium_corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_corpus}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.execute(queries.SET_PHRASES_SQL).fetchall()
    result_df = queries.set_phrases(spark, medium_corpus)
    assert_same_rows(result_df, expected)
    assert len(expected) > 100 and {dtype for _, dtype in result_df.dtypes} == {
        "string",
        "bigint",
    }
