"""Default class labels and stop words for corpora that do not provide their own."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover

# Code, name and unaccented name of each class.
CLASS_LABELS = (
    (-1, "Desconhecido", None),
    (0, "Acórdão", "Acordao"),
    (1, "ARE", "ARE"),
    (2, "Despacho", "Despacho"),
    (3, "RE", "RE"),
    (4, "Sentença", "Sentenca"),
)

# Court acronyms, page markers and contact terms, which appear in every document type.
LEGAL_STOP_WORDS = "stf stj trf tst tse tj tre fl fls pg email cep fone fax".split()

# Auxiliary verbs missing from Spark's Portuguese stop word list.
_AUXILIARIES = ("é", "estar", "haver", "ser")


def get_default_rows(table_name: str) -> list[tuple] | None:
    """Return the default rows for a table, or None if it has no defaults."""
    if table_name == "class_labels":
        return list(CLASS_LABELS)
    if table_name == "stop_words":
        general_words = [
            *StopWordsRemover.loadDefaultStopWords("portuguese"),
            *_AUXILIARIES,
        ]
        word_lists = {"general": general_words, "legal": LEGAL_STOP_WORDS}
        return [(word, name) for name, words in word_lists.items() for word in words]
    return None
