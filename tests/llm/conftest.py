from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENT_SCHEMA, generate_text

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "size count rank score shard row key copies digest fingerprint found hash kind".split()


@pytest.fixture(scope="session")
def awkward(table):
    """Edge-case documents: nulls, empty, blank and long texts, duplicates and column conflicts."""
    rows = [
        (doc_id, generate_text(doc_id), "aa", f"s{doc_id % 2}") for doc_id in range(8)
    ]
    rows += [
        (8, None, "aa", "s0"),
        (9, "", None, "s1"),
        (10, " \t\n", "aa", None),
        (11, generate_text(11, 150_000), "aa", "s0"),
        (12, generate_text(12, lang="bb"), "bb", None),
        (13, generate_text(0), None, "s1"),
        (None, generate_text(14), "aa", "s0"),
        (None, None, None, None),
        rows[1],
    ]
    return table(rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="session")
def no_documents(table):
    return table([], DOCUMENT_SCHEMA)
