"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random
import re

import pytest

from lauda.llm import decontamination, queries
from tests.llm.support import TEXT_SCHEMA, collect_by_id, generate_text
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to the market and meets {1} on the way. If {1} then carries {4} baskets "
    "for {0}, how far has {0} walked when {1} gets home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ana", "Bruno", "3.5", "km", "4")
SHORT_QUESTION = "Which planet has the longest day?"


@pytest.fixture(scope="module")
def benchmark(table):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, SHORT_QUESTION),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    return table(rows, ITEM_SCHEMA)


@pytest.fixture(scope="module")
def cases(table):
    texts = {
        "verbatim": f"😀 {generate_text(1)} {ORIGINAL_QUESTION} {generate_text(2)}",
        "shouted": f"SO!! {ORIGINAL_QUESTION.upper()}!!",
        "lowered": ORIGINAL_QUESTION.lower().replace(" ", "\n "),
        "new_values": QUESTION_TEMPLATE.format(
            "John Smith", "Mei", "1,250", "miles", "twenty-two"
        ),
        "twice": ORIGINAL_QUESTION
        + " "
        + QUESTION_TEMPLATE.format("Bruno", "Ana", "9", "feet", "2"),
        "half": " ".join(ORIGINAL_QUESTION.split()[:15]),
        "short": f"{generate_text(3, 200_000)} {SHORT_QUESTION}",
        "inconsistent": (
            "Al walks 2 km to the market and meets Bo on the way. If Cy then carries 6 baskets "
            "for Di, how far has Ed walked when Flo gets home?"
        ),
        "one_phrase": "She went to the market and meets Zoe on the way to school.",
        "other_verbs": re.sub("walks|meets|carries|walked", "sees", ORIGINAL_QUESTION),
        "clean": generate_text(4),
    }
    return table(texts.items(), "doc_id string, text string")


def test_finds_items_with_consistent_slot_substitutions(cases, benchmark):
    leaks = decontamination.find_leaks(cases, benchmark).collect()
    assert {
        row.doc_id: (row.item_id, row.coverage, row.changed_slots) for row in leaks
    } == {
        "verbatim": (1, 1.0, 0),
        "shouted": (1, 1.0, 0),
        "lowered": (1, 1.0, 0),
        "new_values": (1, 1.0, 8),
        "twice": (1, 1.0, 8),
        "half": (1, 16 / 31, 0),
        "short": (None, 1.0, 0),
    }
    [(start, end)] = next(row.spans for row in leaks if row.doc_id == "verbatim")
    assert collect_by_id(cases, "text")["verbatim"][
        start:end
    ] == ORIGINAL_QUESTION.rstrip("?")


def test_slot_heavy_items_match_only_with_original_values(table):
    math_item = "What is 127 + 48 * 3 - 19?"
    names_item = "Sort Ines, Rui, Davi, Lia and Otto."
    texts = {
        1: f"{generate_text(1)} {math_item} {generate_text(2)}",
        2: f"{generate_text(3)} {names_item.upper()}",
        3: "What is 5 + 6 * 7 - 8?",
        4: "Sort Al, Bo, Cy, Di and Ed.",
    }
    docs = table(texts.items(), TEXT_SCHEMA)
    items = table([(10, math_item), (20, names_item)], ITEM_SCHEMA)
    leaks = decontamination.find_leaks(docs, items).select(
        "doc_id", "item_id", "coverage"
    )
    assert_same_rows(leaks, [(1, 10, 1.0), (2, 20, 1.0)])


def test_finds_verbatim_items_regardless_of_case_numbers_and_context(table):
    sentence = (
        "name the river that flows through the old capital of that northern kingdom"
    )
    items = [
        "Continue: 1 1 2 3 5 8 13 21 34 55 89 144 233 377",
        sentence.upper(),
        "Zugzwang",
    ]
    items += [generate_text(1, 13).title(), "What is 127 + 48 * 3 - 19", "42 17"]
    texts = [f"See 9 {item} 252 Done".swapcase() for item in items] + [
        f"A {item} B" for item in items
    ]
    docs = table(enumerate([*texts, "Continue: 2 4 6 8", "42 18"]), TEXT_SCHEMA)
    leaks = decontamination.find_leaks(docs, table(enumerate(items), ITEM_SCHEMA))
    expected = [(doc_id, doc_id % len(items), 1.0) for doc_id in range(len(texts))]
    assert_same_rows(leaks["doc_id", "item_id", "coverage"], expected)


def test_shared_instruction_prefix_is_not_flagged_or_joined(table, monkeypatch):
    joined_dfs = []
    original_fn = decontamination._consistent_matches
    monkeypatch.setattr(
        decontamination,
        "_consistent_matches",
        lambda *args: joined_dfs.append(args[0]) or original_fn(*args),
    )
    instruction = generate_text(0, 17, "bb")
    questions = [generate_text(n, 2 + n % 12) for n in range(1, 200)] + [
        f"{n} + 7" for n in range(200)
    ]
    items = [f"{instruction} {question}" for question in questions]
    texts = {
        1000 + n: f"{instruction} {generate_text(n, 20, 'cc')}" for n in range(200)
    }
    texts |= {11: items[11], 8: questions[8], 250: items[250]}
    leaks = decontamination.find_leaks(
        table(texts.items(), TEXT_SCHEMA), table(enumerate(items), ITEM_SCHEMA)
    )
    # Document 250 also matches item 199, the first item with that template, with different slot values.
    assert_same_rows(
        leaks["doc_id", "item_id"], [(11, 11), (8, 8), (250, 250), (250, 199)]
    )
    assert_same_rows(
        joined_dfs[0].select("id.doc_id").distinct(), [(8,), (11,), (250,)]
    )


def reference_contamination(item, doc):
    """Yield the matched token and changed slot counts if the document contains the item.

    Brute-force reference that tries every offset. Both inputs must be lists of simple words.
    """

    def to_template(words):
        return [
            "NUMBER" if w.isdigit() else "NAME" if w.istitle() else w for w in words
        ]

    covered, changed = set(), set()
    for offset in range(-len(item), len(doc)):
        aligned = set()
        for start in range(max(-offset, 0), len(item) - 7):
            item_ngram = item[start : start + 8]
            doc_ngram = doc[start + offset : start + offset + 8]
            if item_ngram == doc_ngram:
                covered.update(range(start, start + 8))
            if (
                to_template(item_ngram) == to_template(doc_ngram)
                and sum(map(str.islower, item_ngram)) >= 4
            ):
                aligned.update(range(start, start + 8))
        slots = [i for i in aligned if not item[i].islower() and 0 < i < len(item) - 1]
        pairs = {(item[i], doc[i + offset]) for i in slots}
        one_to_one = min(len({pair[side] for pair in pairs}) for side in range(2))
        if len(pairs) - one_to_one <= 0.2 * len(slots):
            covered |= aligned
            changed |= {i for i in slots if item[i] != doc[i + offset]}
    if len(covered) >= 13 or len(covered) / len(item) >= 0.8:
        yield len(covered), len(changed)


def test_matches_reference_on_random_items_with_substituted_values(table):
    rng = random.Random(0)
    value_pools = [["Ana", "Bo", "Cy", "Di"], ["2", "30", "400", "7"]]

    def perturb_item(item):
        substitutions = {
            a: b
            for pool in value_pools
            for a, b in zip(pool, rng.sample(pool, len(pool)))
        }
        for word in item[rng.randrange(4) :]:
            if word in substitutions and rng.random() < 0.25:
                word = rng.choice(value_pools[word.isdigit()])
            yield "other" if rng.random() < 0.03 else substitutions.get(word, word)

    items = [
        [
            rng.choice(rng.choice(value_pools)) if rng.random() < 0.35 else word
            for word in text.split()
        ]
        for text in (generate_text(seed, rng.randint(9, 30)) for seed in range(20))
    ]
    docs = [["so", *perturb_item(rng.choice(items)), "on"] for _ in range(100)]
    expected = [
        (doc_id, item_id, *match_counts)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if len({word for word in item if word.islower()} & set(doc)) > 1
        for match_counts in reference_contamination(item, doc)
    ]
    benchmark = table(enumerate(map(", ".join, items)), ITEM_SCHEMA)
    leaks = decontamination.find_leaks(
        table(enumerate(map(", ".join, docs)), TEXT_SCHEMA), benchmark
    )
    assert_same_rows(
        leaks["doc_id", "item_id", "matched_tokens", "changed_slots"], expected
    )
    assert 20 < len(expected) < 80


def test_drops_same_documents_when_benchmark_exceeds_broadcast_limit(
    cases, benchmark, limit_broadcasts
):
    limit_broadcasts(1)
    clean_texts = collect_by_id(
        decontamination.drop_contaminated(cases, benchmark), "text"
    )
    assert set(clean_texts) == {"inconsistent", "one_phrase", "other_verbs", "clean"}


def test_item_does_not_match_across_document_boundary(table, benchmark):
    split_docs = table(
        [(1, "Which planet has"), (2, "the longest day?")], TEXT_SCHEMA
    ).coalesce(1)
    assert decontamination.find_leaks(split_docs, benchmark).count() == 0


def test_job_flags_only_documents_containing_an_item(spark, medium_corpus):
    def read_normalised_texts(table):
        rows = spark.read.parquet(f"{medium_corpus}/{table}.parquet").collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = read_normalised_texts("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalised_texts("documents").items()
    }
    assert (
        collect_by_id(queries.benchmark_leaks(spark, medium_corpus), "contaminated")
        == expected
    )
    assert any(expected.values())


def test_handles_edge_case_rows(table, awkward):
    leaked_items = table(enumerate([generate_text(1), generate_text(14)]), ITEM_SCHEMA)
    flagged_rows = decontamination.flag_contaminated(awkward, leaked_items).collect()
    assert len(flagged_rows) == awkward.count()
    assert_same_rows(
        [row[:1] for row in flagged_rows if row.contaminated], [(1,), (1,), (None,)]
    )
    clean_rows = [
        row
        for row in awkward.collect()
        if row.text not in (generate_text(1), generate_text(14))
    ]
    assert_same_rows(
        decontamination.drop_contaminated(awkward, leaked_items), clean_rows
    )


def test_empty_inputs_return_no_leaks(table, cases, no_documents, benchmark):
    assert decontamination.find_leaks(cases, table([], ITEM_SCHEMA)).count() == 0
    assert decontamination.flag_contaminated(no_documents, benchmark).count() == 0
