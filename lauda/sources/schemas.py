"""Required schemas for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "train_pages": {"id": "bigint", "body": "string", "category": "bigint"},
    "test_pages": {"id": "bigint", "body": "string"},
    "submission_template": {"id": "bigint", "category": "bigint"},
    "corpus_files": {"file_id": "bigint", "file_kind": "string", "csv_text": "string"},
    "page_feed": {
        "delivery_id": "bigint",
        "id": "bigint",
        "body": "string",
        "category": "bigint",
        "extracted_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "class_labels": {
        "category": "bigint",
        "class_name": "string",
        "plain_name": "string",
    },
    "stop_words": {"word": "string", "word_list": "string"},
    "word_forms": {
        "form": "string",
        "lemma": "string",
        "pos_tag": "string",
        "usage_count": "bigint",
    },
    "word_vectors": {"word": "string", "embedding": "array<float>"},
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(df: DataFrame, columns: Columns, table_name: str) -> None:
    """Raise ``ValueError`` listing every required column that is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in columns.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise ValueError(f"{table_name}: {'; '.join(errors)}.")
