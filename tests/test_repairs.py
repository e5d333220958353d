"""Tests for boilerplate removal and OCR correction. The pages and their errors are synthetic."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import groupby, product
from os.path import commonprefix

import pytest

from lauda.operators.passages import SharedPassages
from lauda.operators.spelling import SpellingConfig, find_candidates
from lauda.queries import repairs
from tests.support import assert_same_rows, write_corpus


def reference_strip_passages(words, train_texts, ngram_size, min_texts):
    """Strip shared passages by brute force, checking all n-grams of at least `ngram_size` tokens."""
    removed = set()
    for start in range(len(words)):
        for end in range(start + ngram_size, len(words) + 1):
            ngram = f" {' '.join(words[start:end])} "
            if sum(ngram in f" {text} " for text in set(train_texts)) >= min_texts:
                removed.update(range(start, end))
    num_spans = sum(
        is_removed for is_removed, _ in groupby(range(len(words)), removed.__contains__)
    )
    return (
        " ".join(word for i, word in enumerate(words) if i not in removed),
        len(removed),
        num_spans,
    )


@pytest.mark.parametrize(
    ("run_tokens", "min_texts", "limit"), [(4, 5, 10**9), (5, 3, 0)]
)
def test_passage_stripping_matches_brute_force(
    table, limit_broadcasts, run_tokens, min_texts, limit
):
    limit_broadcasts(limit)
    rng = random.Random(run_tokens)
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "é,"], k=rng.randrange(40)))
        for _ in range(80)
    ]
    texts += [texts[0]] * 40
    pages_df = table(enumerate(texts), "id long, body_basica string")
    passages = SharedPassages.find(pages_df.filter("id >= 20"), run_tokens, min_texts)
    expected = [
        (
            page_id,
            text,
            *reference_strip_passages(text.split(), texts[20:], run_tokens, min_texts),
        )
        for page_id, text in enumerate(texts)
    ]
    assert_same_rows(passages.strip(pages_df, ["id"]), expected)
    assert {0, 1, 2, 3} <= {row[-1] for row in expected}


def test_passage_detection_counts_only_distinct_training_texts(spark, tmp_path):
    header = " ".join(f"h{i}" for i in range(10))
    seal = " ".join(f"s{i}" for i in range(10))
    train = [(i, f"{header} caso{i}", None) for i in range(5)]
    train += [(10 + i, seal.upper() + " " * i, 1) for i in range(9)]
    test = [(i, f"{seal} caso{i}") for i in range(5)]
    test += [(5, header.replace("h5", f"{header} h5")), (6, None)]
    corpus = write_corpus(tmp_path, train_pages=train, test_pages=test)
    actual = {
        row[:2]: row[2:]
        for row in repairs.strip_repeated_passages(spark, corpus).collect()
    }
    assert actual["train", 0] == ("caso0", 10, 1)
    assert actual["train", 10] == (seal, 0, 0)
    assert actual["test", 0] == (f"{seal} caso0", 0, 0)
    assert actual["test", 5] == (header, 10, 1)
    assert actual["test", 6] == ("", 0, 0)


def test_catalogue_distinguishes_letterheads_from_class_specific_phrases(
    spark, tmp_path
):
    header = "poder judiciário federal"
    phrase = "nego seguimento ao agravo"
    train = [(i, f"{header} caso{i}", i) for i in range(3)] + [
        (3, f"{header} caso0", 0)
    ]
    train += [
        (10, f"a {phrase} b {phrase}", 1),
        (11, f"c {phrase} d", 1),
        (12, None, 1),
    ]
    test = [(0, f"x {phrase}"), (1, f"{phrase} {header}")]
    corpus = write_corpus(tmp_path, train_pages=train, test_pages=test)
    expected = [
        (header, 3, 3, 4, 0, 4, 0, 12, 0, 1 / 3),
        (phrase, 4, 3, 2, 1, 0, 2, 16, 1, 1.0),
        (f"{phrase} {header}", 7, 1, 0, 1, 1, 1, 7, None, None),
    ]
    assert_same_rows(repairs.passage_catalogue(spark, corpus, 3, 2), expected)


def test_reinserting_located_passages_restores_original_text(table):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(40))) for _ in range(60)]
    pages_df = table(enumerate(texts), "id long, body_basica string")
    restored = [
        reference_strip_passages(text.split(), texts, 4, 6)[0].split() for text in texts
    ]
    spans = SharedPassages.find(pages_df, 4, 6).locate(pages_df, ["id"]).collect()
    for page_id, passage, length, before, after in sorted(
        spans, key=lambda row: row.tokens_before
    ):
        restored[page_id][before:before] = passage.split()
        assert before + length + after == len(texts[page_id].split())
    assert list(map(" ".join, restored)) == texts
    assert (
        len(spans)
        == sum(reference_strip_passages(text.split(), texts, 4, 6)[2] for text in texts)
        > 60
    )


def extract_edit(word, candidate):
    prefix_len = len(commonprefix([word, candidate]))
    suffix_len = len(
        commonprefix([word[prefix_len:][::-1], candidate[prefix_len:][::-1]])
    )
    return (
        word[prefix_len : len(word) - suffix_len],
        candidate[prefix_len : len(candidate) - suffix_len],
    )


def test_spelling_candidates_match_all_pairs_search(table):
    rng = random.Random(0)
    alphabet = "aaaaabbbbçç\U0001d400\U0001d4005_"
    spellings = (
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(1500)
    )
    freqs = {word: rng.choice([0, 1, 4, 5, 10, 49, 50]) for word in spellings} | {
        "x" * 10**6: 1
    }
    forms = rng.sample(sorted(freqs), 50)
    expected = [
        (word, freqs[word], candidate, freqs[candidate], *extract_edit(word, candidate))
        for word, candidate in product(freqs, repeat=2)
        if 4 <= len(word) < 100 and any(map(str.isalpha, word)) and "_" not in word
        if word not in forms
        and freqs[candidate] >= max(5, 10 * freqs[word])
        and candidate.isalpha()
        if len(extract_edit(word, candidate)[0]) <= 2
        and len(extract_edit(word, candidate)[1]) <= 1
    ]
    words_df = table(freqs.items(), "word string, freq long")
    dictionary_df = table(zip(forms), "form string")
    assert_same_rows(
        find_candidates(words_df, dictionary_df, SpellingConfig()), expected
    )
    assert len(expected) > 500


def test_corrects_injected_ocr_errors_preferring_frequent_edits(spark, tmp_path, store):
    common_words = "mesmo nome tema norma pode cama cama cada cada cada"
    train = [(i, f"{common_words} n_{i}", 1) for i in range(10)]
    train += [(20, "rnesmo norne terna carna podo 1 2 3 4 5", 2)]
    train += [(30 + i, "n0rma " * 10, -1) for i in range(20)]
    test = [(1, "Carna, (norne)-n0rma terna_1 noe podo!"), (2, None)]
    forms = [("podo", "podar", "VERB", 1)]
    corpus = write_corpus(
        tmp_path, train_pages=train, test_pages=test, word_forms=forms
    )
    actual = defaultdict(dict)
    for split, page_id, *values in repairs.ocr_spelling_repair(
        spark, corpus, store.root
    ).collect():
        actual[split][page_id] = values
    # "cada" is more frequent than "cama", but three other words support the "rn" -> "m" edit.
    assert actual["train"][20] == ["mesmo nome tema cama podo 1 2 3 4 5", 4]
    assert actual["train"][30] == [" ".join(["norma"] * 10), 10]
    assert actual["test"] == {
        1: ["cama, (nome)-norma terna_1 noe podo!", 3],
        2: ["", 0],
    }
    fixes = {
        row.word: (row.correction, row.weight)
        for row in store.read("corrections").collect()
    }
    assert (
        len(fixes) == 5
        and fixes["carna"] == ("cama", 4)
        and fixes["n0rma"] == ("norma", 1)
    )


def test_saved_model_repairs_new_feed_pages_without_training_corpus(
    spark, tmp_path, store
):
    def make_feed_row(delivery_id, body):
        return delivery_id, 100 + delivery_id, body, None, None, datetime(2024, 3, 1)

    letterhead = (
        "poder judiciário tribunal regional da primeira região seção de protocolo"
    )
    train = [(i, f"{letterhead} n_{i} mesmo", 1) for i in range(5)]
    repairs.repair_delivered_pages(
        spark, write_corpus(tmp_path, train_pages=train), store.root
    )

    noisy_letterhead = letterhead.replace("primeira", "prirneira")
    feed = [make_feed_row(1, f"{noisy_letterhead} voto me5mo")] * 2 + [
        make_feed_row(2, None)
    ]
    # The model is not refitted on feed pages, no matter how many of them share a passage.
    boilerplate = " ".join("abcdefghij")
    feed += [make_feed_row(i, f"{boilerplate} {i}") for i in range(3, 9)]
    feed_dir = write_corpus(tmp_path / "later", page_feed=feed)
    expected = [(1, 101, "voto mesmo", 2, 10, 1), (2, 102, "", 0, 0, 0)]
    expected += [(i, 100 + i, f"{boilerplate} {i}", 0, 0, 0) for i in range(3, 9)]
    assert_same_rows(
        repairs.repair_delivered_pages(spark, feed_dir, model_dir=store.root), expected
    )
