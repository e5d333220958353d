"""End-to-end exploratory data analysis of a raw corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions.measures import word_count
from lauda.functions.numbers import round_to_long, percentage, total
from lauda.functions.tokens import extract_profiling_words
from lauda.operators import (
    cleaning,
    distributions,
    duplicates,
    labels,
    lengths,
    noise,
    quality,
    terms,
)
from lauda.operators.metrics import metric_counts
from lauda.operators.ranking import top_n_per_group
from lauda.operators.splits import merge_single_rows
from lauda.operators.stop_lists import StopWords, drop_stop_terms, with_kept_tokens
from lauda.session import materialize, run_concurrently
from lauda.sources.corpus import Corpus
from lauda.sources.schemas import require_columns
from lauda.sources.store import TableStore


def get_valid_texts(corpus: Corpus, deduplicate: bool) -> DataFrame:
    """Return the valid training pages for a word report, optionally deduplicated with counts.

    The report is the same either way. Deduplication shuffles the text so that each distinct text
    is cleaned once, which pays off when roughly half or more of the pages are duplicates.
    """
    if not deduplicate:
        return labels.valid_pages(corpus.train_pages())
    return duplicates.deduplicate_with_counts(
        labels.valid_pages(corpus.table("train_pages")), ["category"]
    )


def raw_term_counts(texts: DataFrame, stop_words: StopWords) -> DataFrame:
    """Count the profiling words in the raw text per class, excluding stop words."""
    tokenized = with_kept_tokens(
        texts, extract_profiling_words(F.col("body")), stop_words
    )
    return terms.count_terms(tokenized, F.col("tokens"), ["category"])


def garbled_terms(
    texts: DataFrame, stop_words: StopWords, top_n: int = 20
) -> DataFrame:
    """Return the raw terms whose frequency drops the most after encoding repair.

    Mojibake in an accented character splits its word, and a fragment such as ``rio`` can be
    mistaken for a real word.
    """

    def build_token_struct(column: str, is_raw: bool) -> Column:
        tokens = extract_profiling_words(F.col(column))
        return F.struct(F.lit(is_raw).alias("is_raw"), tokens.alias("tokens"))

    repaired = cleaning.apply_steps(
        texts.withColumn("copies", duplicates.copies(texts)), cleaning.UNICODE_STEPS
    )
    token_variants = repaired.select(
        "copies",
        F.inline(
            F.array(build_token_struct("body", True), build_token_struct("text", False))
        ),
    )
    counts = (
        terms.explode_terms(token_variants, F.col("tokens"), ["is_raw"])
        .groupBy("term")
        .agg(
            total(F.when(F.col("is_raw"), F.col("copies"))).alias("raw_freq"),
            total(F.when(~F.col("is_raw"), F.col("copies"))).alias("repaired_freq"),
        )
    )
    freq_drop = F.col("raw_freq") - F.col("repaired_freq")
    affected_terms = drop_stop_terms(counts.filter(freq_drop > 0), stop_words)
    ranked = top_n_per_group(
        affected_terms, top_n, [freq_drop.desc(), "term"], "term_rank"
    )
    return ranked.select("term_rank", *counts.columns)


def profile_corpus(
    train: DataFrame,
    test: DataFrame,
    class_names: DataFrame,
    stop_words: StopWords,
    store: TableStore,
    top_n: int = 20,
    n_chars: int = 400,
) -> DataFrame:
    """Write all profiling reports and return the corpus summary.

    The text is scanned once for term counts, and once for a narrow table of ids, digests and
    metrics. The reports are built from those two tables, and fetch their few sample pages by id.
    """
    with_metrics = noise.with_noise_metrics(lengths.with_length_metrics(train))
    train_digests, test_digests, class_terms = run_concurrently(
        store.spark,
        [
            lambda: materialize(with_metrics.withColumn("body", F.sha2("body", 256))),
            lambda: materialize(test.withColumn("body", F.sha2("body", 256))),
            lambda: materialize(raw_term_counts(labels.valid_pages(train), stop_words)),
        ],
    )
    page_metrics = labels.valid_pages(train_digests)
    all_terms = terms.sum_across_classes(class_terms)
    splits = {"train": train_digests.select(train.columns), "test": test_digests}
    first_id_per_class = page_metrics.groupBy("category").agg(F.min("id").alias("id"))
    reports = {
        "corpus_summary": lambda: corpus_summary(
            page_metrics, test_digests, class_names, page_metrics, all_terms
        ),
        "noise_box_stats": lambda: noise.noise_box_stats(page_metrics),
        "noise_by_class": lambda: noise.noise_by_class(page_metrics, class_names),
        "length_box_stats": lambda: lengths.length_box_stats(page_metrics),
        "length_histogram": lambda: lengths.length_histogram(page_metrics),
        "length_describe": lambda: lengths.length_describe(page_metrics),
        "length_by_class": lambda: lengths.length_by_class(page_metrics, class_names),
        "term_frequencies": lambda: all_terms,
        "top_terms": lambda: terms.top_terms(all_terms, top_n),
        "top_terms_by_class": lambda: terms.top_terms_by_class(
            class_terms, page_metrics, class_names
        ),
        "class_distribution": lambda: labels.class_distribution(
            page_metrics, class_names
        ),
        "class_imbalance": lambda: labels.class_imbalance(page_metrics, class_names),
        "class_examples": lambda: labels.class_examples(
            _fetch_pages_by_id(train, first_id_per_class), class_names, n_chars
        ),
        "label_counts": lambda: labels.label_counts(train_digests),
        "table_profile": lambda: quality.table_profile(splits),
        "duplicate_count": lambda: duplicates.duplicate_count(splits),
        "train_head": lambda: quality.first_rows_by_id(
            _fetch_pages_by_id(train, quality.first_rows_by_id(splits["train"]))
        ),
        "test_head": lambda: quality.first_rows_by_id(
            _fetch_pages_by_id(test, quality.first_rows_by_id(splits["test"]))
        ),
    }
    return store.write_all(reports)["corpus_summary"]


def summarize_corpus(
    train: DataFrame, test: DataFrame, class_names: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Compute only the :func:`corpus_summary` report, in a single pass over the text."""
    words = extract_profiling_words(F.col("body"))
    metric_exprs = {"num_words": word_count(F.col("body"))}
    all_terms, page_metrics = terms.count_terms_and_measures(
        labels.valid_pages(train), words, metric_exprs, []
    )
    return corpus_summary(
        train, test, class_names, page_metrics, drop_stop_terms(all_terms, stop_words)
    )


def profile_by_label(
    pages: DataFrame,
    class_names: DataFrame,
    stop_words: StopWords,
    text_column: str = "body",
    label_column: str = "category",
    top_n: int = 10,
) -> DataFrame:
    """Return each label's page count, mean length, vocabulary size and top words.

    Statistics are computed on the fully cleaned text. The label can be any integer column, and
    rows with a null label are excluded.
    """
    label_type = dict(pages.dtypes).get(label_column)
    expected_type = (
        label_type if label_type in ("tinyint", "smallint", "int") else "bigint"
    )
    require_columns(
        pages, {text_column: "string", label_column: expected_type}, "corpus"
    )

    label = F.col(label_column).cast("long").alias("category")
    labelled = pages.select(F.col(text_column).alias("body"), label).dropna(
        subset="category"
    )
    cleaned = cleaning.with_full_tokens(labelled, stop_words)
    metric_exprs = {"length": F.size("tokens")}
    term_counts, page_metrics = terms.count_terms_and_measures(
        cleaned, F.col("tokens"), metric_exprs, ["category"]
    )

    label_stats = page_metrics.groupBy("category").agg(
        F.sum("copies").alias("pages"),
        (F.sum(F.col("length") * F.col("copies")) / F.sum("copies")).alias(
            "mean_tokens"
        ),
    )
    vocabulary_sizes = term_counts.groupBy("category").agg(
        F.count("*").alias("vocabulary")
    )
    sorted_terms = F.sort_array(
        F.collect_list(F.struct("term_rank", "term", "freq"))
    ).alias("top")
    top_terms = (
        terms.top_terms(term_counts, top_n, ["category"])
        .groupBy("category")
        .agg(sorted_terms)
    )
    profile = label_stats.join(vocabulary_sizes, "category", "left").join(
        top_terms, "category", "left"
    )
    return labels.with_plain_name(profile, class_names).select(
        F.col("category").alias("label"),
        F.col("plain_name").alias("label_name"),
        "pages",
        (F.col("pages") / page_metrics.agg(F.sum("copies")).scalar()).alias(
            "page_share"
        ),
        "mean_tokens",
        F.coalesce("vocabulary", F.lit(0)).alias("vocabulary"),
        F.coalesce("top.term", F.array()).alias("top_words"),
        F.coalesce("top.freq", F.array()).alias("top_freqs"),
    )


def corpus_summary(
    train: DataFrame,
    test: DataFrame,
    class_names: DataFrame,
    page_metrics: DataFrame,
    all_terms: DataFrame,
) -> DataFrame:
    """Return a single-row summary of split and vocabulary sizes, page length and class balance."""
    length_stats = distributions.summarize(
        metric_counts(page_metrics, ["num_words"]), ["metric"], {"q2": 50}
    )
    summary = merge_single_rows(
        labels.class_imbalance(train, class_names),
        test.agg(F.count("*").alias("test_rows")),
        class_names.agg(F.count("*").alias("n_classes")),
        terms.vocabulary_totals(all_terms),
        length_stats.select("mean_value", "q2"),
    )
    class_balance_columns = [
        column
        for prefix in ("largest", "smallest")
        for column in (
            f"{prefix}_class",
            f"{prefix}_pages",
            percentage(F.col(f"{prefix}_pages"), F.col("valid_pages"), 1).alias(
                f"{prefix}_pct"
            ),
        )
    ]
    return summary.select(
        F.col("valid_pages").alias("train_rows"),
        "test_rows",
        "n_classes",
        "vocabulary",
        "total_terms",
        round_to_long("mean_value").alias("mean_words"),
        round_to_long("q2").alias("median_words"),
        *class_balance_columns,
    )


def _fetch_pages_by_id(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter pages to a small set of ids, collected to the driver to allow predicate pushdown."""
    return pages.filter(F.col("id").isin([row.id for row in ids.collect()]))
