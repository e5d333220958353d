"""Estimate the number of guesses an informed attacker needs for a string (after Wheeler, 2016).

Each substring that matches a dictionary word, date, repeat or keyboard walk is assigned a cost,
and the rest is scored as brute force. Dynamic programming finds the minimum-cost segmentation of
the whole string. Costs are base-10 logarithms, and run time is linear in the string length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain
from math import inf, log10
from typing import NamedTuple

BRUTE_FORCE_COST = 1.0
SEGMENT_COST = log10(5)
MAX_WORD_LENGTH = 24

# US keyboard rows, unshifted and shifted. Each row is offset half a key right of the one above.
_KEYBOARD_LAYOUT = (
    ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"),
    ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, col)
    for layer in _KEYBOARD_LAYOUT
    for row, keys in enumerate(layer)
    for col, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Common leetspeak substitutions of digits and symbols for letters.
_LEET_TRANSLATION = str.maketrans("013457@$!", "oieastasi")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), 200)] + [
    (re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"), 365 * num_years)
    for year, num_years in ((_YEAR, 200), ("[0-9]{2}", 100))
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
]
_REPEAT_PATTERN = re.compile(rf"(.{{1,{MAX_WORD_LENGTH}}}?)\1+", re.DOTALL)


class Segment(NamedTuple):
    start: int
    end: int
    pattern: str
    cost: float


def estimate_guess_cost(
    value: str, word_ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return the minimum guess cost of ``value`` and the segmentation that achieves it.

    ``word_ranks`` maps lowercase words to their rank, starting at 1 for the most likely. Each
    segment adds ``SEGMENT_COST`` for the choice of pattern. Words and repeated units are limited to
    ``MAX_WORD_LENGTH`` characters, since anything longer is hard to guess under any pattern.
    """
    segments_by_end = defaultdict(list)
    for segment in find_pattern_segments(value, word_ranks):
        segments_by_end[segment.end].append(segment)

    costs, backpointers = [0.0], [None]
    brute_force_start, brute_force_cost = 0, inf
    for end in range(1, len(value) + 1):
        if costs[-1] < brute_force_cost:
            brute_force_start = end - 1
            brute_force_cost = costs[-1]
        brute_force_cost += BRUTE_FORCE_COST
        brute_force = Segment(
            brute_force_start,
            end,
            "brute_force",
            (end - brute_force_start) * BRUTE_FORCE_COST,
        )
        best = min(
            [*segments_by_end[end], brute_force],
            key=lambda segment: costs[segment.start] + segment.cost,
        )
        costs.append(costs[best.start] + best.cost + SEGMENT_COST)
        backpointers.append(best)

    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end])
        end = segments[-1].start
    return costs[-1], segments[::-1]


def find_pattern_segments(
    value: str, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Return all segments that match a known pattern. Segments may overlap."""
    return chain(
        _match_dictionary_words(value, word_ranks),
        _match_dates(value),
        _match_repeats(value, word_ranks),
        _match_keyboard_walks(value),
    )


def _match_dictionary_words(
    value: str, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    lowercased = "".join(char.lower()[0] for char in value)
    leet_decoded = lowercased.translate(_LEET_TRANSLATION)
    for start in range(len(value)):
        for end in range(start + 3, min(start + MAX_WORD_LENGTH, len(value)) + 1):
            if (
                lowercased[start:end] in word_ranks
                or leet_decoded[start:end] in word_ranks
            ):
                token = value[start:end]
                lower_token = lowercased[start:end]
                guesses = (
                    word_ranks.get(lower_token)
                    or 4 * word_ranks[leet_decoded[start:end]]
                )
                has_common_casing = token in (
                    lower_token.capitalize(),
                    lower_token.upper(),
                )
                casing_bits = (
                    0
                    if token == lower_token
                    else 1 if has_common_casing else len(token)
                )
                yield Segment(
                    start, end, "word", log10(guesses) + casing_bits * log10(2)
                )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, guesses in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            separator_choices = 1 if match[1].isdigit() else 4
            yield Segment(*match.span(1), "date", log10(guesses * separator_choices))


def _match_repeats(value: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in _REPEAT_PATTERN.finditer(value):
        unit_cost = estimate_guess_cost(match[1], word_ranks)[0] - SEGMENT_COST
        yield Segment(
            *match.span(), "repeat", unit_cost + log10(len(match[0]) // len(match[1]))
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield maximal runs of adjacent keys, scored by starting key, length and number of turns."""
    positions = [_KEY_POSITIONS.get(key) for key in value] + [None]
    start, turns, direction = 0, 0, None
    for end in range(1, len(positions)):
        previous = positions[end - 1]
        current = positions[end]
        offset = (
            previous
            and current
            and (current[0] - previous[0], current[1] - previous[1])
        )
        if offset in _ADJACENT_KEY_OFFSETS:
            turns = turns + (offset != direction)
            direction = offset
            continue
        if end - start >= 3:
            cost = log10(len(_KEY_POSITIONS) * (end - start)) + turns * log10(
                len(_ADJACENT_KEY_OFFSETS)
            )
            yield Segment(start, end, "keyboard_walk", cost)
        start, turns, direction = end, 0, None
