"""Reader for a directory of input CSV files of any number and size.

A file's kind comes from its top-level directory or its name: ``train/17.csv``,
``file_kind=train/...``, ``train.csv`` or ``sample_submission.csv``. Its ``file_id`` is the number
in its name or in a ``file_id=17`` directory, falling back to a hash of its path.

A file name may also end in ``.gz``, ``.bz2`` or ``.zst``. Such a file is decompressed as a stream
of lines, which are then parsed in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lauda.functions.numbers import integer_divide
from lauda.session import default_settings, materialize
from lauda.sources import csv_records
from lauda.sources.filesystem import FileSystem, count_input_files, input_files

# Files up to this size are read whole. Larger ones are split across tasks in chunks of lines.
WHOLE_FILE_BYTES = 16 * 1024 * 1024
CHUNK_LINES = 1_000

_COMPRESSED_SUFFIX = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_SUPPORTED_CODEC_SUFFIX = r"\.(?:gz|bz2|zst)"
_EXTENSION = rf"\.csv(?:{_SUPPORTED_CODEC_SUFFIX})?\z"
_URI_SCHEME = r"\A[^/]*/+"
_KIND = rf"\A(?:file_kind=|sample_)?({'|'.join(csv_records.HEADERS)})(?:/|{_EXTENSION})"
_FILE_ID = rf"(?:\A|/)(?:file_id=(?=[^/]+/)|(?=[^/]+\z))(-?\d+)(?:/|{_EXTENSION})"


def read_csv_folder(
    spark: SparkSession,
    input_path: str,
    kind: str | None = None,
    null_markers: Sequence[str] = (),
    **size_options: int,
) -> DataFrame:
    """Read a CSV file or directory and parse it with :func:`csv_records.parse_records`.

    If ``kind`` is given, the files may have any names. ``size_options`` are passed to
    :func:`read_record_blocks`.
    """
    parsed_file_id = F.regexp_extract("file_name", _FILE_ID, 1).try_cast("long")
    source_cols = {
        "file_id": F.coalesce(parsed_file_id, F.xxhash64("file_name")),
        "file_kind": F.lit(kind) if kind else F.regexp_extract("file_name", _KIND, 1),
    }
    blocks = read_record_blocks(spark, input_path, **size_options).withColumns(
        source_cols
    )
    return csv_records.parse_records(blocks, null_markers)


def read_record_blocks(
    spark: SparkSession,
    input_path: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    chunk_lines: int = CHUNK_LINES,
    added_line_feed: bool = False,
) -> DataFrame:
    """Read the files as blocks of complete records. Split boundaries never alter a record.

    ``added_line_feed`` indicates that the writer appended a trailing line feed to every file.

    The last line of a decompressed file is treated as terminated, and a corrupt compressed file
    fails the job with an error that names it. Files with an unsupported codec are rejected.
    """
    files = scan_files(spark, input_path)
    file_name = _relative_file_path(
        spark, input_path, F.col("_metadata.file_path")
    ).alias("file_name")
    is_uncompressed = ~F.col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX)
    is_small = is_uncompressed & (F.col("_metadata.file_size") <= whole_file_bytes)
    needs_chunking = _has_supported_codec() | is_uncompressed & (
        F.col("_metadata.file_size") > whole_file_bytes
    )

    content = F.substring("content", 1, F.length("content") - int(added_line_feed))
    small_files = files.filter(is_small).select(
        file_name, content.cast("string").alias("csv_text")
    )
    blocks = csv_records.split_header_and_records(small_files)
    read_files = small_files.select("file_name")
    [(num_small, num_chunked)] = files.agg(
        F.count_if(is_small), F.count_if(needs_chunking)
    ).collect()
    if num_chunked:
        lines = spark.read.text(
            input_path, lineSep="\n", recursiveFileLookup=True
        ).filter(needs_chunking)
        chunks = _group_lines_into_chunks(
            lines, file_name, chunk_lines, added_line_feed
        )
        blocks = blocks.unionByName(_align_chunks_to_records(chunks))
        read_files = read_files.union(chunks.select("file_name").distinct())
    if num_small < count_input_files(files):
        # Empty files appear in Spark's file listing but produce no rows in a scan.
        listed_files = input_files(files).select(
            _relative_file_path(spark, input_path, F.col("uri")).alias("file_name"),
            F.lit("").alias("csv_text"),
        )
        path = F.col("file_name")
        is_unsupported = path.rlike(_COMPRESSED_SUFFIX) & ~path.rlike(
            rf"{_SUPPORTED_CODEC_SUFFIX}\z"
        )
        unread_blocks = csv_records.split_header_and_records(
            listed_files.join(read_files, "file_name", "left_anti")
        )
        rejected_blocks = unread_blocks.withColumn(
            "unreadable", F.when(is_unsupported, csv_records.COMPRESSED)
        )
        blocks = blocks.unionByName(rejected_blocks)
    return blocks


def scan_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Return one row per non-empty file under the path. Content is only read if selected."""
    # By default, Spark starts a separate listing task for every subdirectory.
    listing_parallelism = str(4 * spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
    }
    with default_settings(spark, settings):
        return spark.read.load(
            input_path, format="binaryFile", recursiveFileLookup=True
        )


def _has_supported_codec() -> Column:
    return F.col("_metadata.file_name").rlike(rf"{_SUPPORTED_CODEC_SUFFIX}\z")


def _relative_file_path(spark: SparkSession, input_path: str, uri: Column) -> Column:
    """Return the path relative to ``input_path``, or the base name if ``input_path`` is a file."""
    root = re.sub(_URI_SCHEME, "", FileSystem(spark, input_path).absolute(input_path))
    encoded_path = F.regexp_replace(uri, _URI_SCHEME, "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(path, F.lit(len(root.rstrip("/")) + 2))
    return F.coalesce(
        F.nullif(relative_path, F.lit("")), F.substring_index(path, "/", -1)
    )


def _group_lines_into_chunks(
    lines: DataFrame, file_name: Column, chunk_lines: int, added_line_feed: bool
) -> DataFrame:
    """Group lines into chunks of newline-terminated ``text``. ``chunk`` is the per-file sort key."""
    file_bytes = F.when(
        ~_has_supported_codec(), F.col("_metadata.file_size") - int(added_line_feed)
    )
    numbered_lines = lines.select(
        file_name,
        file_bytes.alias("file_bytes"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.concat("value", F.lit("\n")).alias("line"),
    )
    chunk_key = F.struct(
        "block", integer_divide(F.col("serial"), chunk_lines).alias("run")
    ).alias("chunk")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("serial", "line")))["line"], ""
    )
    return materialize(
        numbered_lines.groupBy("file_name", "file_bytes", chunk_key).agg(
            text.alias("text")
        )
    )


def _align_chunks_to_records(chunks: DataFrame) -> DataFrame:
    """Align chunk boundaries with record boundaries.

    Whether a chunk starts inside a quoted field depends on the preceding chunks. Each chunk is
    therefore evaluated for both cases, and a window over the resulting flags, without the text,
    resolves the actual quote state. A leading partial record is then moved to the chunk in which
    that record started.
    """
    text = F.col("text")
    quote_prefixed = F.concat(F.lit('"'), text)
    first_record = F.regexp_extract(
        quote_prefixed, rf"\A{csv_records.TERMINATED_RECORD}", 0
    )
    complete_records_pattern = rf"\A(?:{csv_records.TERMINATED_RECORD})*+\z"
    chunk_flags = chunks.select(
        "file_name",
        "chunk",
        F.is_valid_utf8(text).alias("is_utf8"),
        csv_records.extract_header(text).alias("header"),
        "file_bytes",
        F.octet_length(text).alias("chunk_bytes"),
        (~text.rlike(complete_records_pattern)).alias("opens"),
        (~quote_prefixed.rlike(complete_records_pattern)).alias("stays_open"),
        (F.length(first_record) - 1).alias("rest_of_record"),
    )

    chunk_window = Window.partitionBy("file_name").orderBy("chunk")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opens_quote = F.col("opens")
    stays_open = F.col("stays_open")
    starts_in_quote = F.col("starts_inside")
    # Each chunk preserves the quote state, toggles it, or resets it to a fixed value. The state
    # after a chunk is the value of the last reset with all later toggles applied.
    last_reset = F.last(
        F.when(opens_quote == stays_open, opens_quote.cast("int") + F.col("flips")),
        True,
    )
    ends_in_quote = (
        F.coalesce(last_reset.over(chunk_window), F.lit(0)) + F.col("flips")
    ) % 2 == 1
    record_start_chunk = F.when(
        ~starts_in_quote | (F.col("rest_of_record") > 0), F.col("chunk")
    )
    # The total chunk size exceeds the file size by one byte if the file had no trailing line feed,
    # minus three bytes if Spark skipped a byte-order mark. Modulo 3 cancels out the latter.
    is_last = F.lead("chunk").over(chunk_window).isNull()
    extra_bytes = F.pmod(
        F.sum("chunk_bytes").over(file_window) - F.col("file_bytes"), 3
    )
    is_utf8 = F.bool_and("is_utf8").over(file_window)
    boundaries = (
        chunk_flags.withColumn(
            "surplus", F.zeroifnull(F.when(is_last, extra_bytes)).cast("int")
        )
        .withColumn(
            "begun", is_last | F.bool_or(F.col("header") != "").over(chunk_window)
        )
        .filter("begun")
        .withColumn("flips", F.count_if(opens_quote & ~stays_open).over(chunk_window))
        .withColumn("ends_inside", ends_in_quote)
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(chunk_window))
        .select(
            "file_name",
            "chunk",
            "surplus",
            F.when(~is_utf8, csv_records.NOT_UTF8).alias("unreadable"),
            F.first("header").over(file_window).alias("header"),
            (F.row_number().over(chunk_window) == 1).alias("is_first"),
            F.when(starts_in_quote, F.col("rest_of_record"))
            .otherwise(0)
            .alias("handed_back"),
            F.max(record_start_chunk).over(preceding_window).alias("previous_owner"),
            (F.col("chunk") > F.max(record_start_chunk).over(file_window)).alias(
                "never_closed"
            ),
        )
    )

    def build_part(owner_col: str, content: Column) -> Column:
        return F.struct(F.col(owner_col).alias("owner"), content.alias("part"))

    split_pos = F.col("handed_back")
    parts = (
        F.when(
            F.col("is_first"),
            F.array(build_part("chunk", csv_records.strip_header(text))),
        )
        .when(split_pos == 0, F.array(build_part("chunk", text)))
        .when(split_pos < 0, F.array(build_part("previous_owner", text)))
        .otherwise(
            F.array(
                build_part("previous_owner", F.left(text, split_pos)),
                build_part("chunk", F.substr(text, split_pos + 1)),
            )
        )
    )
    block_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("chunk", "part")))["part"], ""
    )
    return (
        chunks.join(boundaries, ["file_name", "chunk"])
        # Text after an unterminated quote is rejected along with the record that opened the quote.
        .filter(~F.col("never_closed"))
        .withColumn("text", F.left(text, F.length(text) - F.col("surplus")))
        .select(
            "file_name", "is_first", "unreadable", "header", "chunk", F.inline(parts)
        )
        .groupBy("file_name", "unreadable", "header", "owner")
        .agg(F.bool_or("is_first").alias("is_first"), block_text.alias("records"))
        .drop("owner")
    )
