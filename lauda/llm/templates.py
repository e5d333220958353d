"""Normalise texts to templates by replacing numbers, names and units with typed placeholders.

"Ana walks 3.5 km" and "John Smith walks twelve miles" both become ``NAME walks NUMBER UNIT``. Case,
punctuation and spacing are ignored. A capitalised word is treated as a name unless it also appears
in lowercase in the benchmark, and names from the benchmark match case-insensitively. A passage
therefore has the same template when it starts a sentence or is written in uppercase.

Adjacent numbers or names are merged into one slot, which can make a template too short to be
distinctive, so each text is also tokenized literally.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lauda.llm import arrays
from lauda.llm.hash_filters import might_contain

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen "
    "fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty "
    "ninety hundred thousand million billion dozen"
)
# Units of length, speed, mass, volume, time, money, angle and data. Only matched after a number.
UNITS = (
    "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter "
    "centimeters inch inches ft foot feet yard yards mile miles mph kph "
    "mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons "
    "ml l liter liters litre litres cup cups gallon gallons "
    "ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months "
    "year years cent cents dollar dollars euro euros usd eur percent degree degrees kb mb gb tb"
)
# Common sentence-initial words, which are never classified as names.
OPENERS = (
    "a an the if in on at for what which who when where why how there this that each every he "
    "she it they we you i is are find calculate compute solve given let suppose after then"
)


class Lexicon(NamedTuple):
    """Hash filters of the benchmark's lowercase (``ordinary``) and ``capitalised`` words."""

    ordinary: np.ndarray
    capitalised: np.ndarray


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts, in either literal or ``templated`` form.

    ``bounds`` holds the token offsets of each text. ``values`` holds the hash of each slot's
    content, or 0 for a literal. Code point and word positions are relative to each text's start.
    """

    templated: bool
    bounds: np.ndarray
    rows: np.ndarray
    symbols: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_words: np.ndarray
    last_words: np.ndarray

    def fitting(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the start indices whose window of ``width`` tokens stays within one text."""
        return starts[starts + width <= self.bounds[1:][self.rows[starts]]]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each token span. The literal and templated forms produce different hashes."""
        hashes = arrays.hash_spans(self.symbols, starts, ends)
        return ~hashes if self.templated else hashes


def hash_tokens_with_case(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each token and whether it starts with an uppercase letter."""
    chars = arrays.classify_characters(texts)
    words = arrays.tokens(chars, arrays.DIGIT)
    return words.hashes, chars.upper[words.starts]


_NUMBER_WORDS, _UNITS, _OPENERS = (
    hash_tokens_with_case(pa.array([words]))[0]
    for words in (NUMBER_WORDS, UNITS, OPENERS)
)


def tokenize_literal_and_templated(
    texts: pa.Array, lexicon: Lexicon
) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the literal and templated tokenizations of the texts."""
    chars = arrays.classify_characters(texts)
    words = arrays.tokens(chars, arrays.DIGIT)
    slot_types = _classify_slots(chars, words, lexicon)

    # Merge multi-token names and numbers, such as "Mary Ann" and "1,250.50", into one slot.
    separators = chars.folded[words.ends[:-1]]
    is_joinable = (separators == ord(" ")) | (separators == ord("-"))
    is_joinable |= (slot_types[1:] == NUMBER) & (
        (separators == ord(".")) | (separators == ord(","))
    )
    is_continuation = np.zeros(len(slot_types), bool)
    is_continuation[1:] = (
        is_joinable
        & (words.starts[1:] == words.ends[:-1] + 1)
        & (slot_types[1:] == slot_types[:-1])
    )
    is_continuation &= slot_types != LITERAL
    first = np.flatnonzero(~is_continuation)
    last = np.flatnonzero(~np.roll(is_continuation, -1))

    slot_types = slot_types[first]
    symbols = words.hashes[first]
    slots = np.flatnonzero(slot_types)
    values = np.zeros_like(symbols)
    values[slots] = arrays.hash_spans(words.hashes, first[slots], last[slots] + 1) | 1
    symbols[slots] = slot_types[slots]

    offsets = np.searchsorted(words.rows, np.arange(len(texts) + 1))
    text_starts = chars.bounds[words.rows]
    positions = arrays.offsets(np.diff(offsets))
    starts = words.starts - text_starts
    ends = words.ends - text_starts
    zero_values = np.zeros_like(words.hashes)
    spans = starts[first], ends[last], positions[first], positions[last]
    return (
        TokenizedTexts(
            False,
            offsets,
            words.rows,
            words.hashes,
            zero_values,
            starts,
            ends,
            positions,
            positions,
        ),
        TokenizedTexts(
            True,
            np.searchsorted(first, offsets),
            words.rows[first],
            symbols,
            values,
            *spans,
        ),
    )


def _classify_slots(
    chars: arrays.CharacterBatch, words: arrays.TokenBatch, lexicon: Lexicon
) -> np.ndarray:
    slot_types = np.full(len(words.hashes), LITERAL, np.uint8)
    name_candidates = np.flatnonzero(
        chars.upper[words.starts] | might_contain(lexicon.capitalised, words.hashes)
    )
    candidate_hashes = words.hashes[name_candidates]
    is_common_word = might_contain(lexicon.ordinary, candidate_hashes) | np.isin(
        candidate_hashes, _OPENERS
    )
    slot_types[name_candidates[~is_common_word]] = NAME
    starts_with_digit = chars.kinds[words.starts] == arrays.DIGIT
    slot_types[starts_with_digit | np.isin(words.hashes, _NUMBER_WORDS)] = NUMBER
    unit_candidates = 1 + np.flatnonzero(
        (slot_types[:-1] == NUMBER) & (words.rows[:-1] == words.rows[1:])
    )
    slot_types[unit_candidates[np.isin(words.hashes[unit_candidates], _UNITS)]] = UNIT
    return slot_types
