"""Parse CSV text into typed records and report why a record or file is invalid.

Spark's CSV reader tolerates stray and unclosed quotes and cannot report a bad header as data,
so records are parsed with regular expressions instead. The input is a DataFrame of *chunks*:
whole files, or sequences of complete records from a large file. No step requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import lookup_value
from lauda.functions.text import unescape_quotes, strip_ends

# Expected header for each file kind.
HEADERS = {
    "train": ["Id", "Body", "Category"],
    "test": ["Id", "Body"],
    "submission": ["Id", "Category"],
}

# A quote only opens a field at the field's start, so a stray quote invalidates just one record.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_ANY_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+{_UNQUOTED_CONTENT}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_VALID_FIELD = rf'\G("{_QUOTED_CONTENT}"|[^",]*+),'
RECORD = rf"{_ANY_FIELD}(?:,{_ANY_FIELD})*+"
TERMINATED_RECORD = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\r?\n"

NOT_UTF8, COMPRESSED = "not_utf8", "compressed"

_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_HEADER = r"\A\x{feff}?+(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"
_INTEGER = r"\A-?[0-9]+\z"


def extract_header(text: Column) -> Column:
    """Return the first non-empty line of a file, without the byte-order mark."""
    return F.regexp_extract(text, _HEADER, 1)


def strip_header(text: Column) -> Column:
    """Return the file contents after the header (see :func:`extract_header`)."""
    return F.regexp_replace(text, _HEADER, "")


def split_header_and_records(files_df: DataFrame) -> DataFrame:
    """Split ``csv_text`` into ``header`` and ``records`` columns."""
    text = F.coalesce("csv_text", F.lit(""))
    columns = {
        "is_first": F.lit(True),
        "unreadable": F.when(~F.is_valid_utf8(text), NOT_UTF8),
        "header": extract_header(text),
        "records": strip_header(text),
    }
    return files_df.withColumns(columns).drop("csv_text")


def parse_records(chunks_df: DataFrame, null_markers: Sequence[str] = ()) -> DataFrame:
    """Return one row per record, with ``id``, ``body``, ``category`` and passthrough columns.

    ``problem`` is null for valid records. Otherwise it holds the rejection reason, and
    ``rejected`` holds the raw record, or the header line if the whole file is rejected. An
    unclosed quote invalidates the rest of the file; only that record's first line is retained.

    Empty fields and fields matching any of ``null_markers``, quoted or not, are parsed as null.
    """
    if isinstance(null_markers, str):
        null_markers = [null_markers]
    passthrough_cols = chunks_df.drop(
        "is_first", "unreadable", "header", "records"
    ).columns
    expected_header = lookup_value(F.col("file_kind"), HEADERS, "array<string>")
    header = F.col("header")
    record = F.col("record")
    fields = F.col("fields")
    is_valid_header = _is_fully_parsed(_split_fields(header), header) & (
        _unquote_fields(_split_fields(header)) == expected_header
    )
    file_error = (
        F.when(F.isnotnull("unreadable"), F.col("unreadable"))
        .when(header == "", "empty_file")
        .when(expected_header.isNull(), "unknown_kind")
        .when(~F.coalesce(is_valid_header, F.lit(False)), "wrong_header")
    )
    records = F.array_remove(F.regexp_extract_all("records", F.lit(RECORD), 0), "")

    def get_field(column: str) -> Column:
        index_by_kind = {
            kind: names.index(column)
            for kind, names in HEADERS.items()
            if column in names
        }
        field = F.get("values", lookup_value(F.col("file_kind"), index_by_kind, "int"))
        return F.when(~field.isin(*null_markers), field) if null_markers else field

    record_error = (
        F.when(~_is_fully_parsed(fields, record), "bad_quoting")
        .when(F.size(fields) != F.size(expected_header), "wrong_field_count")
        .when(_parse_integer(get_field("Id")).isNull(), "bad_id")
        .when(
            get_field("Category").isNotNull()
            & _parse_integer(get_field("Category")).isNull(),
            "bad_category",
        )
    )
    is_rejected = F.col("problem").isNotNull()
    first_line = F.substring_index(record, "\n", 1)
    rejected_text = F.when(record.rlike(_CLOSED_RECORD), record).otherwise(first_line)
    records_to_emit = F.when(~is_rejected, records).when(
        F.col("is_first"), F.array(header)
    )
    return (
        chunks_df.withColumn("problem", file_error)
        .withColumn("record", F.explode(records_to_emit))
        .withColumn("fields", _split_fields(record))
        .withColumn("values", _unquote_fields(fields))
        .withColumn("problem", F.coalesce("problem", record_error))
        .select(
            *passthrough_cols,
            F.when(~is_rejected, _parse_integer(get_field("Id"))).alias("id"),
            F.when(~is_rejected, get_field("Body")).alias("body"),
            F.when(~is_rejected, _parse_integer(get_field("Category"))).alias(
                "category"
            ),
            "problem",
            F.when(is_rejected, rejected_text).alias("rejected"),
        )
    )


def accepted(records_df: DataFrame) -> DataFrame:
    """Return the valid records of all file kinds. Columns missing from a kind are null."""
    valid_df = records_df.filter(F.col("problem").isNull())
    return valid_df.select("file_id", "file_kind", "id", "body", "category")


def _split_fields(record: Column) -> Column:
    """Split a record into raw fields, stopping at the first incorrectly quoted field."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_VALID_FIELD), 1)


def _is_fully_parsed(fields: Column, record: Column) -> Column:
    return F.array_join(fields, ",") == record


def _unquote_fields(fields: Column) -> Column:
    """Unquote each field and convert empty fields to null."""

    def unquote(field: Column) -> Column:
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescape_quotes(strip_ends(field, 1)))
            .otherwise(field)
        )

    return F.transform(fields, unquote)


def _parse_integer(value: Column) -> Column:
    return F.when(value.rlike(_INTEGER), value.try_cast("long"))
