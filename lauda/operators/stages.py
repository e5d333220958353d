"""Cleaning reports built on the stage table, which has raw, basic and fully cleaned text columns.

Each report uses whichever stages the table contains. The first available stage is the baseline.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauda.functions import batches, tokens
from lauda.functions.measures import word_count
from lauda.functions.numbers import round_to_long, percentage, total
from lauda.operators import distributions
from lauda.operators.cleaning import BASIC, FULL, CLEANING_LEVELS, RAW
from lauda.operators.duplicates import copies
from lauda.operators.terms import count_terms
from lauda.session import materialize, create_literal_df

STAGE_NAMES = {RAW: "Original", BASIC: "Limpeza Basica", FULL: "Limpeza Completa"}


def stage_columns(table: DataFrame) -> list[str]:
    """Return the stage columns present in the table, ordered from raw to fully cleaned."""
    present = [column for column in STAGE_NAMES if column in table.columns]
    if not present:
        raise ValueError(
            f"A stage table needs one of the columns {', '.join(STAGE_NAMES)}."
        )
    return present


def project_stages(table: DataFrame) -> DataFrame:
    """Select ``id``, ``category`` and the stage columns in stage order."""
    return table.select("id", "category", *stage_columns(table))


def align_stages(pages: DataFrame, *cleaned_tables: DataFrame) -> DataFrame:
    """Join separately cleaned tables to the raw pages by ``id``. Missing cleaned text is ''."""
    for table in cleaned_tables:
        new_columns = [
            column for column in stage_columns(table) if column not in pages.columns
        ]
        pages = pages.join(table.select("id", *new_columns), "id", "left").fillna(
            "", new_columns
        )
    return project_stages(pages)


def preview_stages(table: DataFrame, max_chars: int = 300) -> DataFrame:
    """Return the full token count and a leading excerpt for each page and stage."""
    text = F.col("text")
    return table.select("id", _unpivot_stages(table, F.col, "text")).select(
        "id",
        "stage",
        word_count(text).alias("tokens"),
        F.substring(text, 1, max_chars).alias("excerpt"),
    )


def stage_tokens(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per input row and ``stage``, with that stage's ``tokens``."""
    return table.select(
        *by, copies(table).alias("copies"), _unpivot_stages(table, _tokens, "tokens")
    )


def stage_term_counts(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each token per group and ``stage``."""
    return count_terms(stage_tokens(table, by), F.col("tokens"), [*by, "stage"])


def stage_length_counts(table: DataFrame) -> DataFrame:
    """Return value counts of tokens per page for each ``stage``. Null texts are skipped."""
    lengths = _unpivot_stages(table, _token_count, "value")
    rows = table.select(copies(table).alias("copies"), lengths)
    return distributions.value_counts(rows, ["stage"])


def stage_counts(
    table: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`stage_term_counts` and :func:`stage_length_counts` in a single scan."""
    term_counts, lengths = _count_in_batches(table, stage_columns(table), by)
    return term_counts, distributions.value_counts(lengths, ["stage"])


def stage_vocabulary(term_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct tokens per stage from the output of :func:`stage_term_counts`."""
    sizes = term_counts.groupBy("stage").agg(
        F.count_distinct("term").alias("vocabulary")
    )
    names = [(STAGE_NAMES[column],) for column in columns]
    stages = create_literal_df(term_counts.sparkSession, names, "stage string")
    return stages.join(sizes, "stage", "left").fillna(0)


def stage_comparison(
    length_counts: DataFrame, term_counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each stage's tokens per page, vocabulary size and reductions from the first stage."""

    def baseline(name: str) -> Column:
        is_first_stage = F.col("stage") == STAGE_NAMES[columns[0]]
        return F.max(F.when(is_first_stage, F.col(name))).over(Window.partitionBy())

    length_stats = distributions.summarize(length_counts, ["stage"], {"median": 50})
    metrics = stage_vocabulary(term_counts, columns).join(length_stats, "stage", "left")
    token_reduction_pct = _mean_reduction_pct(
        baseline("sum_value"), baseline("pages"), F.col("sum_value"), F.col("pages")
    )
    baseline_vocab = baseline("vocabulary")
    vocab_reduction_pct = percentage(
        baseline_vocab - F.col("vocabulary"), baseline_vocab, 1
    )
    return metrics.select(
        "stage",
        F.coalesce("pages", F.lit(0)).alias("pages"),
        F.bround("mean_value", 1).alias("mean_tokens"),
        F.bround("median", 1).alias("median_tokens"),
        "vocabulary",
        token_reduction_pct.alias("token_reduction_pct"),
        vocab_reduction_pct.alias("vocabulary_reduction_pct"),
    )


def stage_token_histogram(
    length_counts: DataFrame, bins: int = 40, clip_percent: float = 99
) -> DataFrame:
    """Build a histogram of tokens per page for each stage, clipping outliers into the last bin."""
    histogram = distributions.histogram(length_counts, ["stage"], bins, clip_percent)
    return histogram.withColumnsRenamed(
        {"mean": "mean_tokens", "median": "median_tokens"}
    )


def token_reduction(length_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the page count and mean tokens before and after each cleaning level in ``columns``.

    A null text is excluded from the mean before cleaning and counts as empty in the mean after.
    """

    def sum_tokens_and_pages(column: str) -> tuple[Column, Column]:
        pages = F.when(F.col("stage") == STAGE_NAMES[column], F.col("pages"))
        return F.sum(pages * F.col("value")), total(pages)

    def level_metrics(level: str, output_col: str) -> Column:
        before = sum_tokens_and_pages(RAW)
        after = sum_tokens_and_pages(output_col)
        return F.struct(
            F.lit(level).alias("clean_level"),
            after[1].alias("pages"),
            round_to_long(F.try_divide(*before)).alias("mean_before"),
            round_to_long(F.try_divide(*after)).alias("mean_after"),
            _mean_reduction_pct(*before, *after).alias("reduction_pct"),
        )

    levels = [
        level_metrics(level, output_col)
        for level, output_col in CLEANING_LEVELS.items()
        if output_col in columns
    ]
    return length_counts.agg(F.array(*levels).alias("levels")).select(
        F.inline("levels")
    )


def cleaning_summary(table: DataFrame) -> DataFrame:
    """Compute :func:`token_reduction` and the vocabulary size per cleaning level in one pass."""
    term_counts, lengths = _count_in_batches(table, list(CLEANING_LEVELS.values()))
    level_by_stage = {
        STAGE_NAMES[column]: level for level, column in CLEANING_LEVELS.items()
    }
    columns = stage_columns(table)
    vocabulary = (
        stage_vocabulary(term_counts, columns)
        .replace(level_by_stage, subset="stage")
        .withColumnRenamed("stage", "clean_level")
    )
    reduction = token_reduction(
        lengths.dropna().withColumnRenamed("copies", "pages"), columns
    )
    return reduction.join(vocabulary, "clean_level")


def _count_in_batches(
    table: DataFrame, term_columns: Sequence[str], by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return term counts for ``term_columns`` and the ``copies`` per text length for all stages.

    Text is tokenized and counted per Arrow batch to avoid exploding it into one row per token.
    """
    columns = stage_columns(table)
    counts_schema = StructType.fromDDL(
        "stage string, term string, value long, freq long"
    )

    def count_stage(batch: pa.RecordBatch, column: str) -> Iterator[pa.Table]:
        texts, weights = batch[column], batch["copies"]
        token_lists = (batches.split_at_whitespace if column == RAW else batches.split)(
            texts
        )
        lengths = token_lists.value_lengths().fill_null(0).to_numpy()
        lengths = pa.array(lengths, pa.int64(), mask=texts.is_null().to_numpy(False))
        group_keys = {name: batch[name] for name in by}
        sums = batches.sum_by(group_keys | {"value": lengths}, {"freq": weights})
        yield sums.add_column(len(by), "term", pa.nulls(len(sums), texts.type))
        if column in term_columns:
            sums = batches.count_tokens(token_lists, weights, group_keys)
            yield sums.add_column(len(by) + 1, "value", pa.nulls(len(sums), pa.int64()))

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for column in columns:
                for sums in count_stage(batch, column):
                    stage = pa.repeat(STAGE_NAMES[column], len(sums))
                    yield from sums.add_column(len(by), "stage", stage).to_batches()

    texts = [
        F.make_valid_utf8(name).alias(name) if name == RAW else name for name in columns
    ]
    rows = table.select(*by, copies(table).cast("long").alias("copies"), *texts)
    partial_counts = rows.mapInArrow(
        count_partition, StructType([*table.select(*by).schema, *counts_schema])
    )
    counts = materialize(
        partial_counts.groupBy(*by, "stage", "term", "value").agg(
            F.sum("freq").alias("freq")
        )
    )
    is_term = F.isnotnull("term")
    return (
        counts.filter(is_term).drop("value"),
        counts.filter(~is_term).drop("term").withColumnRenamed("freq", "copies"),
    )


def _tokens(column: str) -> Column:
    tokenize = tokens.whitespace_tokens if column == RAW else tokens.clean_tokens
    return tokenize(F.col(column))


def _token_count(column: str) -> Column:
    return F.array_size(_tokens(column)).cast("long")


def _unpivot_stages(
    table: DataFrame, value_fn: Callable[[str], Column], value_name: str
) -> Column:
    """Build a generator expression with one row per ``stage`` and ``value_fn`` of its column."""
    rows = [
        F.struct(
            F.lit(STAGE_NAMES[column]).alias("stage"),
            value_fn(column).alias(value_name),
        )
        for column in stage_columns(table)
    ]
    return F.inline(F.array(*rows))


def _mean_reduction_pct(
    sum_before: Column, n_before: Column, sum_after: Column, n_after: Column
) -> Column:
    """Return the percentage decrease from the first mean to the second."""
    before = sum_before.cast("double") * n_after
    after = sum_after.cast("double") * n_before
    return percentage(before - after, before, 1)
