"""CSV exports for other tools: UTF-8, comma-delimited, capitalised header, doubled quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lauda.sources.schemas import Columns, to_ddl
from lauda.sources.store import TableStore

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite an export with one part file per task, then read it back and return it."""
    with store.new_version(name) as path:
        rows.toDF(*map(str.capitalize, rows.columns)).write.csv(path, **_CSV_OPTIONS)
    return read_csv(store, name, dict(rows.dtypes))


def read_csv(store: TableStore, name: str, columns: Columns) -> DataFrame:
    """Read an export, failing on a header mismatch or malformed record. Empty text is read as ''.

    Cleaned text has no line breaks, so large part files can be split across tasks.
    """
    schema = to_ddl(
        {column.capitalize(): data_type for column, data_type in columns.items()}
    )
    reader = store.spark.read.schema(schema).options(
        enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(store.location(name), **_CSV_OPTIONS).toDF(*columns).fillna("")
