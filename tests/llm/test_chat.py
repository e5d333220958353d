"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from lauda.llm import queries
from lauda.llm.chat import (
    ALTERNATING_TRANSITIONS,
    ChatTemplate,
    format_conversations,
    parse_conversations,
)
from tests.support import physical_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_loss_mask_includes_only_assistant_text(table):
    turns_df = table(
        [(1, 1, "assistant", "a </turn> \\"), (1, 0, "user", "hi")], TURN_SCHEMA
    )
    [row] = format_conversations(turns_df).collect()
    assert (
        row.text == "<turn>user<text>hi</turn>\n<turn>assistant<text>a \\3 \\0</turn>\n"
    )
    assert "".join(segment.text for segment in row.segments) == row.text
    assert [segment.text for segment in row.segments if segment.loss] == ["a \\3 \\0"]
    assert (row.state, row.valid, row.complete) == ("answered", True, True)


def test_custom_template_sets_markers_loss_mask_and_turn_order(table):
    transitions = {"start": {"ask": "open"}, "open": {"tool": "open", "say": "done"}}
    template = ChatTemplate(
        "[", "|", "]", "%", (), ("say",), True, transitions, ("done",)
    )
    roles = ["ask", "tool", "tool", "say"]
    turns_df = table(
        [(1, turn_idx, role, "x|") for turn_idx, role in enumerate(roles)], TURN_SCHEMA
    )
    [row] = format_conversations(turns_df, template).collect()
    assert row.text == "[ask|x%2]\n[tool|x%2]\n[tool|x%2]\n[say|x%2]\n" and row.complete
    assert [segment.text for segment in row.segments if segment.loss] == ["x%2", "]"]


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_role_order_validation_matches_reference_state_machine(table, part_turns):
    roles = ("system", "user", "assistant")
    role_sequences = [
        sequence for length in range(1, 6) for sequence in product(roles, repeat=length)
    ]
    rows = [
        (conv_id, turn_idx, role, "x")
        for conv_id, sequence in enumerate(role_sequences)
        for turn_idx, role in enumerate(sequence)
    ]
    formatted_rows = format_conversations(
        table(rows, TURN_SCHEMA), part_turns=part_turns
    ).collect()
    assert {row.conv_id for row in formatted_rows} == set(range(len(role_sequences)))
    for row in formatted_rows:
        state = "start"
        for role in role_sequences[row.conv_id]:
            state = ALTERNATING_TRANSITIONS.get(state, {}).get(role, "rejected")
        assert row[-3:] == (state, state != "rejected", state == "answered")


def test_escaping_prevents_turn_injection_via_text_or_role(table):
    rng, template = random.Random(0), ChatTemplate(reserved=("###",))
    fragments = [
        "\\",
        "0",
        "1",
        "3",
        "<turn>",
        "</turn>",
        "<text>",
        "<",
        "turn>",
        "</",
        "#",
        "\n",
        "😀",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(7)]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn_idx, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_idx, turn in enumerate(chat)
    ]
    formatted_df = format_conversations(
        table(rows, TURN_SCHEMA), template, part_turns=3
    )
    assert formatted_df.filter(F.col("text").contains("###")).isEmpty()
    parsed_rows = sorted(parse_conversations(formatted_df, template).collect())
    assert [row.turns for row in parsed_rows] == chats
    assistant_texts = [
        "".join(text for role, text in chat if role == "assistant") for chat in chats
    ]
    assert [row.trained_text for row in parsed_rows] == assistant_texts


def test_edge_case_turns_are_preserved_and_flagged(table):
    long_text = "word " * 400_000
    rows = [(1, None, "assistant", None), (1, 0, "user", long_text)]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (None, 5, None, ""),
    ]
    turns_df = table(rows, TURN_SCHEMA).withColumns(
        {"key": F.lit(0), "segments": F.lit(0)}
    )
    parsed_rows = parse_conversations(format_conversations(turns_df)).collect()
    assert {row.conv_id: (row.turns, row.valid) for row in parsed_rows} == {
        1: ([("user", long_text), ("assistant", "")], True),
        2: ([("user", "a"), ("user", "a"), ("user", "b")], False),
        None: ([("", "")], False),
    }
    assert format_conversations(table([], TURN_SCHEMA)).count() == 0


@pytest.mark.parametrize(
    "settings",
    [{"closing": "<turn>"}, {"divider": "##"}, {"opening": "<1>"}, {"escape": "<"}],
)
def test_rejects_ambiguous_template(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)


def test_job_formats_all_conversations_without_python_udfs(spark, small_corpus):
    formatted_df = queries.formatted_chats(spark, small_corpus)
    expected = defaultdict(list)
    for row in sorted(
        spark.read.parquet(f"{small_corpus}/conversations.parquet").collect()
    ):
        expected[row.conv_id].append((row.role, row.text))
    assert {
        row.conv_id: row.turns for row in parse_conversations(formatted_df).collect()
    } == expected
    assert "Python" not in physical_plan(formatted_df) and "Arrow" not in physical_plan(
        formatted_df
    )
