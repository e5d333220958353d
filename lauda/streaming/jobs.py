"""Streaming jobs that maintain tables derived from the page feed.

Each job takes the stream from :func:`lauda.streaming.feed.read_deliveries`, processes the data
that has arrived since its last run on the same store, and returns the updated table. Results
do not depend on delivery order or micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.functions.measures import word_count
from lauda.functions.text import digest
from lauda.models.naive_bayes import NaiveBayes
from lauda.operators import cleaning, labels, terms
from lauda.operators.cleaning import BASIC, FULL, RAW
from lauda.operators.joins import lookup
from lauda.operators.lengths import MIN_WORDS
from lauda.operators.ranking import top_n_per_group
from lauda.operators.stop_lists import StopWords, drop_stop_terms
from lauda.session import materialize
from lauda.sources.store import TableStore
from lauda.streaming.feed import update_from_stream
from lauda.streaming.tables import AppendTable, UpsertTable


def clean_pages(
    deliveries_df: DataFrame, stop_words: StopWords, store: TableStore
) -> DataFrame:
    """Apply basic and full cleaning to each delivery and append it to ``cleaned_deliveries``."""
    schema = f"delivery_id long, id long, category long, {BASIC} string, {FULL} string"

    def clean_batch(batch_df: DataFrame) -> DataFrame:
        cleaned_df = cleaning.clean_both_levels(batch_df, stop_words)
        return cleaned_df.select("delivery_id", "id", "category", BASIC, FULL)

    return update_from_stream(
        AppendTable(store, "cleaned_deliveries", schema), deliveries_df, clean_batch
    )


def distinct_texts(deliveries_df: DataFrame, store: TableStore) -> DataFrame:
    """Update ``distinct_texts`` with each labelled text's lowest page ID and delivery count."""
    texts_df = (
        labels.filter_labelled(deliveries_df)
        .filter(F.col(RAW).isNotNull())
        .groupBy(digest(F.col(RAW)).alias("text_digest"))
        .agg(
            F.min(F.struct("id", "delivery_id", "category")).alias("first"),
            F.count("*").alias("deliveries"),
        )
        .select(
            "text_digest",
            "first.delivery_id",
            "first.id",
            "first.category",
            "deliveries",
        )
    )
    return _upsert_aggregate(store, "distinct_texts", texts_df, ["text_digest"]).drop(
        "text_digest"
    )


def daily_profile(deliveries_df: DataFrame, store: TableStore) -> DataFrame:
    """Update ``daily_profile`` with volume, lateness and text length by extraction date and class.

    A late delivery updates the row for its extraction date.
    """
    day = F.to_date(F.coalesce("extracted_at", "received_at")).alias("page_day")
    category = F.when(labels.is_labelled(), F.col("category")).otherwise(
        labels.UNLABELLED
    )
    is_late = F.col("received_at") > F.col("extracted_at") + F.expr("INTERVAL 24 HOURS")
    daily_stats_df = (
        deliveries_df.withColumn("words", word_count(F.col(RAW)))
        .groupBy(day, category.alias("category"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(is_late).alias("late_deliveries"),
            F.count_if(F.col("words").isNull()).alias("null_bodies"),
            F.count_if(F.col("words") < MIN_WORDS).alias("short_bodies"),
            F.avg("words").alias("mean_words"),
        )
    )
    return _upsert_aggregate(
        store, "daily_profile", daily_stats_df, ["page_day", "category"]
    )


def word_counts(
    deliveries_df: DataFrame, stop_words: StopWords, store: TableStore
) -> DataFrame:
    """Update ``word_counts`` with the frequency of each fully cleaned token per class.

    All tokens are counted, then stop words are filtered out of each batch's updated counts.
    """
    cleaned_df = cleaning.with_full_tokens(
        labels.valid_pages(deliveries_df), stop_words=()
    )
    counts_df = terms.count_terms(cleaned_df, F.col("tokens"), ["category"])
    table = UpsertTable(
        store, "word_counts", counts_df.schema.toDDL(), ["category", "term"]
    )
    return update_from_stream(
        table, counts_df, lambda batch_df: drop_stop_terms(batch_df, stop_words)
    )


def triage(
    deliveries_df: DataFrame,
    model: NaiveBayes,
    stop_words: StopWords,
    store: TableStore,
) -> DataFrame:
    """Classify each delivery and append it to ``triage``, partitioned by predicted class."""
    schema = (
        "delivery_id long, id long, predicted long, log_score double, known_tokens long"
    )

    def classify_batch(batch_df: DataFrame) -> DataFrame:
        cleaned_df = cleaning.clean_full(batch_df, stop_words)
        return model.classify(cleaned_df, ["delivery_id", "id"]).drop("trial")

    predictions_df = update_from_stream(
        AppendTable(store, "triage", schema, ["predicted"]),
        deliveries_df,
        classify_batch,
    )
    return predictions_df.select(
        "delivery_id", "id", "predicted", "log_score", "known_tokens"
    )


def upsert_stages(
    deliveries_df: DataFrame,
    pages_df: DataFrame,
    stop_words: StopWords,
    store: TableStore,
) -> DataFrame:
    """Upsert the latest version of each page into the stage table, seeded from ``pages_df``.

    ``starting_stages`` is the initial snapshot. It is written once and never read by a batch,
    because any delivery supersedes its rows. ``delivered_stages`` holds the updates, and only
    deliveries newer than the stored version are cleaned and written. A page whose latest version
    has no valid class is kept as a tombstone without text, so older deliveries cannot restore it.
    """
    metadata_schema = (
        "id long, delivery_id long, extracted_at timestamp_ntz, category long"
    )
    schema = f"{metadata_schema}, {RAW} string, {BASIC} string, {FULL} string"
    table = UpsertTable(store, "delivered_stages", schema, ["id"])
    if store.find("starting_stages") is None:
        store.write(
            "starting_stages",
            cleaning.clean_both_levels(labels.valid_pages(pages_df), stop_words),
        )

    def prepare_upserts(batch_df: DataFrame) -> DataFrame:
        # Nulls sort first, so any non-null timestamp counts as newer than a null one.
        version = F.struct("extracted_at", "delivery_id")
        latest_df = materialize(
            top_n_per_group(batch_df, 1, [version.desc()], "rank", ["id"])
        )
        existing_df = lookup(
            table.read_unmerged(), latest_df.select("id"), ["id"], "inner"
        )
        stored_versions_df = existing_df.groupBy("id").agg(
            F.max(version).alias("stored")
        )
        newer_df = latest_df.join(stored_versions_df, "id", "left").filter(
            F.col("stored").isNull() | (version > F.col("stored"))
        )
        upserts_df = newer_df.withColumn(RAW, F.when(labels.is_valid(), F.col(RAW)))
        return cleaning.clean_both_levels(upserts_df, stop_words).drop(
            "rank", "stored", "received_at"
        )

    delivered_df = update_from_stream(table, deliveries_df, prepare_upserts)
    delivered_ids_df = table.read_unmerged().select("id")
    unchanged_df = lookup(
        store.read("starting_stages"), delivered_ids_df, ["id"], "left_anti"
    )
    current_df = labels.valid_pages(delivered_df).unionByName(
        unchanged_df, allowMissingColumns=True
    )
    return current_df.select("id", "delivery_id", "category", BASIC, FULL)


def _upsert_aggregate(
    store: TableStore, name: str, aggregate_df: DataFrame, keys: list[str]
) -> DataFrame:
    return update_from_stream(
        UpsertTable(store, name, aggregate_df.schema.toDDL(), keys), aggregate_df
    )
