"""Helpers for building small corpora and comparing results."""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lauda.sources.dictionaries import CLASS_LABELS
from lauda.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
    "DOUBLE[]": "array<double>",
}
GENERAL_STOP_WORDS = frozenset({"a", "o", "da", "de", "não", "se"})
STOP_WORDS = GENERAL_STOP_WORDS | {"stf", "fl", "fls", "pg"}


def garble(text: str) -> str:
    """Return the mojibake produced by decoding the text's UTF-8 bytes as Latin-1."""
    return "".join(map(chr, text.encode()))


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the schema of the named corpus table."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a corpus. Omitted tables are empty, except for class labels and stop words."""
    stop_word_rows = [
        (word, "general" if word in GENERAL_STOP_WORDS else "legal")
        for word in sorted(STOP_WORDS)
    ]
    tables = {"class_labels": CLASS_LABELS, "stop_words": stop_word_rows, **tables}
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def get_job_sql(job: Callable) -> str | None:
    """Return the reference SQL defined in the job's module, or None if there is none."""
    return getattr(sys.modules[job.__module__], f"{job.__name__.upper()}_SQL", None)


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB against a corpus directory."""
    connection = duckdb.connect(config={"memory_limit": "8GB", "temp_directory": ""})
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(statement)


def to_sorted_rows(data: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first to tolerate rounding differences."""
    rows = map(tuple, data.collect() if isinstance(data, DataFrame) else data)
    return sorted(
        rows, key=lambda row: ([repr(v) for v in row if not _is_inexact(v)], repr(row))
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"{actual_row!r:.600} differs from {expected_row!r:.600}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the DuckDB query result."""
    cursor = run_sql(statement, data_dir)
    expected_dtypes = [
        (name, DUCKDB_TYPES[str(dtype)]) for name, dtype, *_ in cursor.description
    ]
    assert result.dtypes == expected_dtypes
    assert_same_rows(result, cursor.fetchall())


def macro_f1(pairs: Iterable[Sequence[int]]) -> float:
    """Compute the mean F1 over the five classes from (true, predicted) label pairs."""
    pairs = list(map(tuple, pairs))
    label_counts = Counter(label for pair in pairs for label in pair)
    return (
        sum(
            2 * pairs.count((label, label)) / count
            for label, count in label_counts.items()
        )
        / 5
    )


def reference_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[right], components[left])
    return {node: min(component) for node, component in components.items()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _is_inexact(value) -> bool:
    return (
        isinstance(value, float)
        or isinstance(value, list)
        and any(map(_is_inexact, value))
    )


def _close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
