"""Synthetic text and shared helpers for testing the training-data operators."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
TEXT_SCHEMA = "doc_id long, text string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ma mi mu ta ti tu".split(),
    "bb": "ber gen lich schö ung zwe pf eit".split(),
    "cc": "да ро ли ще мы вя жу ко".split(),
}


def generate_text(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def collect_by_id(df, column: str) -> dict:
    return {row.doc_id: row[column] for row in df.collect()}
