import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lauda.llm.prefix_trie import build_trie, summarise_trie
from tests.support import assert_same_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_summary(chats):
    """Yield the expected ``summarise_trie`` rows from each conversation's (role, text) list."""
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node, ids in conv_ids_by_prefix.items():
        subtree = [
            prefix for prefix in conv_ids_by_prefix if prefix[: len(node)] == node
        ]
        parents = {prefix[:-1] for prefix in subtree if prefix}
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(chats[conv_id]) == len(node)
        )
        yield (
            ids[0],
            len(node),
            conv_ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            sum(len(prefix) == len(node) + 1 for prefix in subtree),
            sum(prefix not in parents for prefix in subtree),
            sum(
                (len(conv_ids_by_prefix[prefix]) - 1) * len(prefix[-1][1].encode())
                for prefix in subtree
                if prefix
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def generate_branching_chats(seed):
    """Generate conversations that branch off earlier ones, plus many duplicates of one of them."""
    rng = random.Random(seed)
    messages = [
        (role, text) for role in ("user", "assistant") for text in ("", "sí", "go on")
    ]
    chats = [rng.choices(messages, k=30)]
    for _ in range(60):
        parent = rng.choice(chats)
        chats.append(
            parent[: rng.randint(0, len(parent))]
            + rng.choices(messages, k=rng.randrange(9))
        )
    chats += [chats[3]] * 30 + [[]]
    return dict(zip(rng.sample([*range(-9000, 9000, 7), 2**40], len(chats)), chats))


@pytest.mark.parametrize("band_height", [3, 16, 100])
def test_trie_matches_brute_force_for_any_band_height(table, uncoalesced, band_height):
    chats = generate_branching_chats(band_height)
    rows = [
        (conv_id, 1500 * index - 7000, *message)
        for conv_id, turns in chats.items()
        for index, message in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids = table([(conv_id,) for conv_id in chats], "conv_id long")
    summary = summarise_trie(
        build_trie(table(rows, TURN_SCHEMA), ids, band_height=band_height)
    )
    assert_same_rows(summary, reference_summary(chats))
    assert [dtype for _, dtype in summary.dtypes] == ["bigint"] * 7 + ["string"]


def test_trie_scales_to_very_long_conversations(spark):
    turns = spark.range(30_000).selectExpr(
        "id div 20000 AS conv_id", "id % 20000 AS turn"
    )
    nodes = build_trie(
        turns, role=F.lit("user"), text=F.lit("again"), tokens=F.lit(2)
    ).nodes
    expected = [
        (depth, 1, 2 * max(10_001 - max(depth, 1), 0)) for depth in range(20_001)
    ]
    assert (
        sorted(map(tuple, nodes["depth", "n_leaves", "saved_tokens"].collect()))
        == expected
    )


def test_handles_edge_case_rows(table):
    # These turns are synthetic test data.
    long_text = "né " * 400_000
    rows = [(1, 5, "user", long_text), (1, None, None, None)]
    rows += [(2, 0, "", ""), (2, 1, "user", long_text)]
    rows += [
        (3, 0, "a", "b"),
        (3, 0, "a", "b"),
        (4, 0, "ab", ""),
        (None, 0, "user", "whose?"),
    ]
    conflicting_columns = dict.fromkeys(
        ["node", "depth", "digest", "tokens", "slice", "high"], F.lit("mine")
    )
    chats = dict.fromkeys((1, 2), [("", ""), ("user", long_text)])
    chats |= {3: [("a", "b")] * 2, 4: [("ab", "")]}
    trie = build_trie(table(rows, TURN_SCHEMA).withColumns(conflicting_columns))
    assert_same_rows(summarise_trie(trie), reference_summary(chats))


def test_tied_turns_are_ordered_consistently_across_conversations(table):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 7, "user", "y"),
        (2, 7, "user", "x"),
    ]
    trie = build_trie(table(rows, TURN_SCHEMA))
    terminal_nodes = trie.endings.drop("conv_id").join(trie.nodes, "node")
    assert_same_rows(terminal_nodes["depth", "n_convs"], [(2, 2), (2, 2)])


def test_empty_input_produces_no_root_node(table):
    assert summarise_trie(build_trie(table([], TURN_SCHEMA))).isEmpty()
