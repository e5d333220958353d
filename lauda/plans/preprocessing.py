"""Clean and export a corpus, and report on the effect of each cleaning stage."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import total
from lauda.functions.tokens import clean_tokens
from lauda.operators import cleaning, stages, terms
from lauda.operators.cleaning import BASIC, FULL, RAW
from lauda.operators.labels import valid_pages
from lauda.operators.splits import union_with_source
from lauda.operators.stop_lists import StopWords
from lauda.session import materialize, run_concurrently, create_literal_df, task_count
from lauda.sources.csv_exports import read_csv, write_csv
from lauda.sources.store import TableStore

# Maps each export name to its split and text column.
EXPORTS = {
    "train_basico": ("train", BASIC),
    "train_completo": ("train", FULL),
    "test_basico": ("test", BASIC),
    "test_completo": ("test", FULL),
}
_EXPORT_KEYS = {"train": ("id", "category"), "test": ("id",)}

_TEXT_COMPRESSION = "zstd"
# This much compressed basic text corresponds to about 100 MB in memory across all three stages.
_BASIC_BYTES_PER_TASK = 8 * 1024 * 1024


def preprocess_corpus(
    pages: DataFrame,
    stop_words: StopWords,
    store: TableStore,
    level: str = "basica",
    column: str = RAW,
) -> DataFrame:
    """Append the cleaned column, and write token reduction stats to ``<new column>_report``."""
    output_column = cleaning.get_level_column(level)
    cleaned = materialize(cleaning.preprocess(pages, stop_words, level, column))
    length_counts = stages.stage_length_counts(
        cleaned.select(F.col(column).alias(RAW), output_column)
    )
    store.write(
        f"{output_column}_report",
        stages.token_reduction(length_counts, [output_column]),
    )
    return cleaned


def consolidate_stages(
    pages: DataFrame, stop_words: StopWords, store: TableStore
) -> DataFrame:
    """Write each cleaning level of the valid pages, then join them into the ``stages`` table.

    The join's partition count scales with the text size, so that each task can sort in memory.
    """
    valid = valid_pages(pages)
    write = partial(store.write, compression=_TEXT_COMPRESSION)
    basic = write(BASIC, cleaning.clean_basic(valid).select("id", BASIC))
    full = write(
        FULL, cleaning.clean_full_from_basic(basic, stop_words).select("id", FULL)
    )
    min_partitions = store.files.size(store.location(BASIC)) // _BASIC_BYTES_PER_TASK
    num_partitions = max(task_count(store.spark), min_partitions)
    repartitioned = (
        table.repartition(num_partitions, "id") for table in (valid, basic, full)
    )
    return write(
        "stages", stages.align_stages(*(table.hint("merge") for table in repartitioned))
    )


def compare_stages(
    table: DataFrame,
    names: DataFrame,
    store: TableStore,
    top_n: int = 20,
    clip_percent: float = 99,
) -> DataFrame:
    """Write the reports from a single scan of a stage table, and return the ``stage_comparison``.

    The word rankings use the last cleaning stage present in the table.
    """
    columns = stages.stage_columns(table)
    term_counts, length_counts = stages.stage_counts(table, ["category"])
    last_stage_terms = term_counts.filter(
        F.col("stage") == stages.STAGE_NAMES[columns[-1]]
    )
    reports = {
        "stage_comparison": lambda: stages.stage_comparison(
            length_counts, term_counts, columns
        ),
        "stage_token_histogram": lambda: stages.stage_token_histogram(
            length_counts, clip_percent=clip_percent
        ),
        "top_clean_words": lambda: terms.top_terms(
            terms.sum_across_classes(last_stage_terms), top_n
        ),
        "top_clean_words_by_class": lambda: terms.top_clean_words_by_class(
            last_stage_terms, names
        ),
    }
    return store.write_all(reports)["stage_comparison"]


def clean_splits(
    train: DataFrame, test: DataFrame, stop_words: StopWords
) -> dict[str, DataFrame]:
    """Return the stage tables for the valid training pages and for all test pages."""
    splits = {"train": valid_pages(train), "test": test}
    return {
        name: cleaning.clean_both_levels(pages, stop_words)
        for name, pages in splits.items()
    }


def clean_and_export(
    train: DataFrame, test: DataFrame, stop_words: StopWords, store: TableStore
) -> DataFrame:
    """Clean each page once, write the four CSV exports, and return their contents."""
    cleaned_splits = clean_splits(train, test, stop_words)
    materialize_jobs = (
        partial(materialize, table.drop(RAW)) for table in cleaned_splits.values()
    )
    write_exports(
        dict(zip(cleaned_splits, run_concurrently(store.spark, materialize_jobs))),
        store,
    )
    return read_exports(store)


def write_exports(cleaned_splits: Mapping[str, DataFrame], store: TableStore) -> None:
    """Write the four CSV exports from the materialized output of :func:`clean_splits`."""
    write_jobs = (
        partial(
            write_csv,
            store,
            name,
            cleaned_splits[split].select(*_EXPORT_KEYS[split], column),
        )
        for name, (split, column) in EXPORTS.items()
    )
    run_concurrently(store.spark, write_jobs)


def read_exports(store: TableStore) -> DataFrame:
    """Read and union the four exports as ``export_name``, ``id``, ``category`` and ``text``."""

    def read_export(name: str, split: str, column: str) -> DataFrame:
        keys = _EXPORT_KEYS[split]
        category = F.col("category") if "category" in keys else F.lit(None).cast("long")
        df = read_csv(store, name, {**dict.fromkeys(keys, "bigint"), column: "string"})
        return df.select("id", category.alias("category"), F.col(column).alias("text"))

    return union_with_source(
        {name: read_export(name, *spec) for name, spec in EXPORTS.items()},
        "export_name",
    )


def describe_exports(exports: DataFrame) -> DataFrame:
    """Count the records, distinct ids, empty texts, tokens and distinct terms of each export.

    Empty exports are reported with zero counts.
    """
    record_stats = exports.groupBy("export_name").agg(
        F.count("*").alias("pages"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("text") == "").alias("empty_texts"),
    )
    token_stats = (
        terms.count_terms(exports, clean_tokens(F.col("text")), ["export_name"])
        .groupBy("export_name")
        .agg(total("freq").alias("tokens"), F.count("*").alias("vocabulary"))
    )
    export_names = create_literal_df(
        exports.sparkSession, list(zip(EXPORTS)), "export_name string"
    )
    return (
        export_names.join(record_stats, "export_name", "left")
        .join(token_stats, "export_name", "left")
        .fillna(0)
    )
