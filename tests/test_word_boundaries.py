"""Tests for repairing split and concatenated words, using synthetic pages and errors."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lauda.operators.word_boundaries import (
    WordBoundaryConfig,
    apply_boundary_fixes,
    count_spans,
    find_boundary_fixes,
)
from lauda.queries import repairs
from lauda.session import materialize
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    write_corpus,
)

TEXT_SCHEMA = "id long, body_basica string"


def split_into_spans(text):
    """Yield each word or separator together with the word pair starting there, or None."""
    tokens = re.findall(r"\w+|\W+", text or "")
    for i, token in enumerate(tokens):
        pair = "".join(tokens[i : i + 3])
        yield token, pair if re.fullmatch(r"[^\W\d_]+-? [^\W\d_]+", pair) else None


def reference_repair_boundaries(text, freqs, forms, config):
    def should_replace(candidate, original, halves):
        is_common = freqs[candidate] >= max(
            config.min_freq, config.min_ratio * freqs[original]
        )
        return (
            is_common
            and original not in forms
            and min(map(len, halves)) >= config.min_half
        )

    def try_merge(pair):
        halves = re.split("-? ", pair)
        word = "".join(halves)
        if "-" in pair:
            return word if freqs[word] >= config.min_freq else None
        return (
            word if any(should_replace(word, half, halves) for half in halves) else None
        )

    def try_split(word):
        pairs = (f"{word[:offset]} {word[offset:]}" for offset in range(1, len(word)))
        valid_pairs = (
            pair for pair in pairs if should_replace(pair, word, pair.split())
        )
        return max(valid_pairs, key=freqs.get, default=None)

    spans = list(split_into_spans(text))
    merge_count = 0
    split_count = 0
    result = [token for token, _ in spans]
    merged_words = [pair and try_merge(pair) for _, pair in spans]
    for i, (token, _) in enumerate(spans):
        if i >= 2 and merged_words[i - 2]:
            continue
        if merged_words[i]:
            result[i : i + 3], merge_count = [merged_words[i], "", ""], merge_count + 1
        elif split_pair := try_split(token):
            result[i], split_count = split_pair, split_count + 1
    return "".join(result), merge_count, split_count


@pytest.mark.parametrize(("min_half", "limit"), [(1, 10**9), (2, 0)])
def test_boundary_fixes_match_brute_force_reference(
    table, limit_broadcasts, min_half, limit
):
    limit_broadcasts(limit)
    rng = random.Random(min_half)
    config = WordBoundaryConfig(min_half, min_freq=2, min_ratio=2)
    words = [
        "".join(rng.choices("aaaaççç\U0001d41a1", k=rng.randint(1, 5)))
        for _ in range(400)
    ]
    weights = [1 / len(word) ** 3 for word in words]
    separators = [" "] * 8 + ["- ", "-", ", "]

    def generate_page():
        sampled_words = rng.choices(words, weights, k=rng.randrange(120))
        return "".join(rng.choice(separators) + word for word in sampled_words).strip()

    texts = [None, *(generate_page() for _ in range(300))]
    forms = set(rng.sample(words, 12))
    freqs = Counter(
        span
        for text in texts[:200]
        for spans in split_into_spans(text)
        for span in spans
    )
    pages_df = table(enumerate(texts), TEXT_SCHEMA)
    spans_df = materialize(count_spans(pages_df, F.col("id") < 200))
    fixes_df = materialize(
        find_boundary_fixes(
            spans_df, table(zip([*forms, *forms]), "form string"), config
        )
    )
    expected = [
        (i, *reference_repair_boundaries(text, freqs, forms, config))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(apply_boundary_fixes(pages_df, fixes_df, ["id"]), expected)
    assert all(sum(row[count_index] for row in expected) > 0 for count_index in (2, 3))


def test_repairs_injected_errors_and_preserves_valid_words(spark, tmp_path, store):
    common_text = (
        "tribunal federal porque recurso de mais intime-se agravo informa informado do"
    )
    train = [(i, f"{common_text} {i} n_{i}", 1) for i in range(10)]
    # Duplicate pages must not inflate the frequency of a split word.
    train += [(20 + i, "tribu nal", 1) for i in range(30)]
    unchanged_text = (
        "por que demais intime- se a gravo tribu, nal tribunalfederal_1 informa do"
    )
    test = [
        (1, "Re-\ncurso ao (tribu nal), TribunalFederal!"),
        (2, None),
        (3, unchanged_text),
    ]
    forms = [(form, form, "ADV", 1) for form in ("por", "que", "demais")]
    corpus = write_corpus(
        tmp_path, train_pages=train, test_pages=test, word_forms=forms
    )
    repaired_df = repairs.repair_word_boundaries(spark, corpus, store.root)
    expected = [("train", page_id, text, 0, 0) for page_id, text, _ in train[:10]]
    expected += [("train", page_id, "tribunal", 1, 0) for page_id, *_ in train[10:]]
    expected += [("test", 1, "recurso ao (tribunal), tribunal federal!", 2, 1)]
    assert_same_rows(
        repaired_df,
        [*expected, ("test", 2, "", 0, 0), ("test", 3, unchanged_text, 0, 0)],
    )
    assert_matches_sql(repaired_df, repairs.REPAIR_WORD_BOUNDARIES_SQL, corpus)
    assert store.read("mends").count() == 3


def test_prunes_pairs_without_merged_form_and_repairs_without_shuffle(table):
    words = [first + second + "z" for first in "abcde" for second in "fghiç"]
    texts = [f"{left} {right}" for left in words for right in words]
    pages_df = table(
        enumerate(["tribu- nal", None, "tribunal " * 5, *texts]), TEXT_SCHEMA
    )
    spans_df = materialize(count_spans(pages_df))
    assert spans_df.filter(F.col("written").contains(" ")).count() < len(texts) / 10

    fixes_df = materialize(
        find_boundary_fixes(spans_df, table([], "form string"), WordBoundaryConfig())
    )
    repaired_df = apply_boundary_fixes(pages_df, fixes_df, ["id"])
    assert "Exchange" not in physical_plan(repaired_df)
    assert_same_rows(
        repaired_df.filter("id < 2"), [(0, "tribunal", 1, 0), (1, "", 0, 0)]
    )
