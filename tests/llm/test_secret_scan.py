"""All passwords, keys and tokens in this module are fake test data."""

import base64
import hashlib
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lauda.llm import guess_cost

PASSWORD_RANKS = {"password": 1, "dragon": 40, "drag": 900}
HEX = "9f86d081884c7d659a2feaa0c55ad015"


def find_rule_matches(text):
    key_names = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""(?ai)({key_names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = [
        (match.start(), rule_index, f"{rule_name}:{match.start()}:{match.end()}")
        for rule_index, (rule_name, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [formatted for *_, formatted in sorted(matches)]


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon1987-05-23", ["word", "date"]),
        ("xqxqxqxqxqxq", ["repeat"]),
        ("zxcvbnmjhg", ["keyboard_walk"]),
        ("r8Kp2vX", ["brute_force"]),
        ("asdfghr8KpDragon", ["keyboard_walk", "brute_force", "word"]),
        ("", []),
    ],
)
def test_value_is_segmented_into_lowest_cost_patterns(value, patterns):
    assert [
        segment.pattern
        for segment in guess_cost.estimate_guess_cost(value, PASSWORD_RANKS)[1]
    ] == patterns


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["drag", "on", "1999", "0", "qwe", "r", "aa", "X"]), max_size=6
    )
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)
    candidates = list(guess_cost.find_pattern_segments(value, PASSWORD_RANKS))

    @cache
    def min_cost_from(start):
        ends = range(start + 1, len(value) + 1)
        steps = [(end, (end - start) * guess_cost.BRUTE_FORCE_COST) for end in ends]
        steps += [
            (segment.end, segment.cost)
            for segment in candidates
            if segment.start == start
        ]
        return min(
            (
                cost + guess_cost.SEGMENT_COST + min_cost_from(end)
                for end, cost in steps
            ),
            default=0,
        )

    cost, segments = guess_cost.estimate_guess_cost(value, PASSWORD_RANKS)
    assert cost == pytest.approx(min_cost_from(0))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
