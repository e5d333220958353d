"""Term frequency statistics for a corpus and comparisons between its classes.

Tokens are pre-aggregated in each task before the shuffle, so even a word that occurs on every page
shuffles only one row per task. Ranking then runs on the counts rather than on the pages.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauda.functions import batches, run_hashes
from lauda.functions.numbers import total, lookup_value
from lauda.functions.tokens import sliding_windows
from lauda.operators.duplicates import copies
from lauda.operators.hash_counts import (
    HASH_COLUMNS,
    count_hashes,
    broadcast_hash_filter,
)
from lauda.operators.labels import (
    CLASSES,
    label_counts,
    valid_pages,
    with_class_name,
    with_plain_name,
)
from lauda.operators.ranking import top_n_per_group
from lauda.session import materialize


def explode_terms(
    pages: DataFrame, tokens: Column, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode to one row per token, with its ``term`` and the page's ``copies``."""
    # For a plain explode, Catalyst adds a filter that would compute the tokens a second time.
    term = F.explode_outer(tokens).alias("term")
    return pages.select(*keep_cols, copies(pages).alias("copies"), term).filter(
        F.isnotnull("term")
    )


def count_terms(pages: DataFrame, tokens: Column, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences (``freq``) of each ``term`` in the token arrays, per group."""
    return (
        explode_terms(pages, tokens, by)
        .groupBy(*by, "term")
        .agg(F.sum("copies").alias("freq"))
    )


def count_terms_and_measures(
    pages: DataFrame, tokens: Column, measures: Mapping[str, Column], by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute term counts and the ``copies`` per combination of measures in one pass over the text.

    Each page emits an extra sentinel row with a null term. Only the counts are materialized.
    """
    with_measures = pages.withColumns({"copies": copies(pages), **measures})
    with_sentinel = F.array_append(
        F.coalesce(tokens, F.array()), F.lit(None).cast("string")
    )
    rows = with_measures.select(
        *by, "copies", *measures, F.explode_outer(with_sentinel).alias("term")
    )
    sentinel_measures = [
        F.when(F.isnull("term"), F.col(name)).alias(name) for name in measures
    ]
    counts = materialize(
        rows.groupBy(*by, "term", *sentinel_measures).agg(F.sum("copies").alias("freq"))
    )
    return (
        counts.filter(F.isnotnull("term")).select(*by, "term", "freq"),
        counts.filter(F.isnull("term")).select(
            *by, *measures, F.col("freq").alias("copies")
        ),
    )


def page_term_counts(
    pages: DataFrame, tokens: Column, keys: Sequence[str]
) -> DataFrame:
    """Return one row per page and ``term`` with its ``term_count``, computed without a shuffle.

    A page without tokens yields a single row with a null term.
    """
    sorted_tokens = F.col("ordered")

    def is_run_boundary(index: Column) -> Column:
        return ~F.get(sorted_tokens, index - 1).eqNullSafe(F.get(sorted_tokens, index))

    boundaries = F.filter(F.sequence(F.lit(0), F.size(sorted_tokens)), is_run_boundary)
    runs = F.inline_outer(sliding_windows(F.col("edges"), 2)).alias("start", "end")
    return (
        pages.select(*keys, F.sort_array(tokens).alias("ordered"))
        .withColumn("edges", boundaries)
        .select(*keys, sorted_tokens, runs)
        .filter(F.isnotnull("end") | F.isnull("start"))
        .select(
            *keys,
            F.get(sorted_tokens, "start").alias("term"),
            (F.col("end") - F.col("start")).cast("long").alias("term_count"),
        )
    )


def term_statistics(
    pages: DataFrame, tokens: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`count_terms`, but also return each term's document frequency as ``doc_freq``.

    Both counts are pre-aggregated per Arrow batch, which avoids shuffling every (page, term) pair
    and sorting each page's tokens as strings. ``tokens`` may also be a cleaned text column, which
    is cheaper to tokenize per batch.
    """
    input_df = pages.select(
        *by, copies(pages).cast("long").alias("copies"), tokens.alias("tokens")
    )
    is_text = dict(input_df.dtypes)["tokens"] == "string"

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            token_lists = batches.split(batch["tokens"]) if is_text else batch["tokens"]
            terms = token_lists.flatten().dictionary_encode("encode")
            vocab_size = len(terms.dictionary) or 1
            pair_ids = (
                batches.get_parent_indices(token_lists) * vocab_size
                + terms.indices.to_numpy()
            )
            pair_ids, counts = np.unique(pair_ids, return_counts=True)
            rows, term_ids = np.divmod(pair_ids, vocab_size)
            keys = {name: batch[name].take(rows) for name in by} | {"term": term_ids}
            weights = batch["copies"].to_numpy()[rows]
            sums = batches.sum_by(keys, {"freq": weights * counts, "doc_freq": weights})
            decoded = sums.set_column(
                len(by), "term", terms.dictionary.take(sums["term"])
            )
            yield from decoded.to_batches()

    schema = StructType(list(input_df.select(*by).schema)).add("term", "string")
    partial_counts = input_df.mapInArrow(
        count_partition, schema.add("freq", "long").add("doc_freq", "long")
    )
    return partial_counts.groupBy(*by, "term").agg(
        F.sum("freq").alias("freq"), F.sum("doc_freq").alias("doc_freq")
    )


def inverse_document_frequency(page_count: Column, doc_freq: Column) -> Column:
    """Return the smoothed IDF, ``ln((page_count + 1) / (doc_freq + 1))``."""
    return F.log((page_count + 1) / (doc_freq + 1))


def freq_by_class(count: str = "freq") -> Column:
    """Build an aggregate expression that sums ``count`` into an array indexed by class."""
    return F.array(
        *[total(F.when(F.col("category") == code, F.col(count))) for code in CLASSES]
    )


def sum_across_classes(class_counts: DataFrame) -> DataFrame:
    """Roll up per-class term counts into corpus-wide counts."""
    return class_counts.groupBy("term").agg(F.sum("freq").alias("freq"))


def vocabulary_totals(counts: DataFrame) -> DataFrame:
    """Return a single row with the vocabulary size and the total number of term occurrences."""
    return counts.agg(
        F.count("*").alias("vocabulary"), total("freq").alias("total_terms")
    )


def top_terms(counts: DataFrame, count: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Return the most frequent terms per group, breaking ties by term in ascending order."""
    ranked = top_n_per_group(counts, count, [F.desc("freq"), "term"], "term_rank", by)
    return ranked.select(*by, "term_rank", "term", "freq")


def top_terms_by_class(
    class_counts: DataFrame, pages: DataFrame, labels: DataFrame, count: int = 10
) -> DataFrame:
    """Return the most frequent terms per class, with the class name and page count."""
    class_sizes = label_counts(valid_pages(pages)).withColumnRenamed(
        "pages", "class_pages"
    )
    ranked = top_terms(class_counts, count, ["category"]).join(class_sizes, "category")
    return with_class_name(ranked, labels).select(
        "category", "class_name", "class_pages", "term_rank", "term", "freq"
    )


def top_clean_words_by_class(
    class_counts: DataFrame, labels: DataFrame, count: int = 10
) -> DataFrame:
    """Return the most frequent cleaned words per class, with the unaccented class name."""
    ranked = with_plain_name(top_terms(class_counts, count, ["category"]), labels)
    class_name = F.col("plain_name").alias("class_name")
    return ranked.select("category", class_name, "term_rank", "term", "freq")


def top_ngrams_by_class(
    pages: DataFrame, tokens: Column, sizes: Sequence[int] = (2, 3), count: int = 10
) -> DataFrame:
    """Return the most frequent n-grams per class and size ``n``.

    All n-grams are first counted by hash. Only top-ranking candidates are then built as strings.
    """
    weight = copies(pages).cast("long").alias("copies")
    tokenized = materialize(pages.select("category", weight, tokens.alias("tokens")))
    ngram = F.concat_ws(" ", F.slice("tokens", F.col("start") + 1, F.col("n")))
    counts = (
        tokenized.select("*", F.inline(_top_ngram_candidates(tokenized, sizes, count)))
        .withColumn("ngram", ngram)
        .groupBy("category", "n", "ngram")
        .agg(F.sum("copies").alias("freq"))
    )
    ranked = top_n_per_group(
        counts, count, [F.desc("freq"), "ngram"], "ngram_rank", ["category", "n"]
    )
    return ranked.select("category", "n", "ngram_rank", "ngram", "freq")


def top_tfidf_by_class(
    class_statistics: DataFrame, class_sizes: Mapping[int, int], count: int = 10
) -> DataFrame:
    """Return the terms with the highest mean TF-IDF per class, given each class's page count."""
    doc_freq = F.sum("doc_freq").over(Window.partitionBy("term"))
    idf = inverse_document_frequency(
        F.lit(sum(class_sizes.values())).cast("long"), F.col("doc_freq")
    )
    scored = class_statistics.withColumn("doc_freq", doc_freq).withColumn(
        "mean_tfidf",
        F.col("freq") * idf / lookup_value(F.col("category"), class_sizes, "long"),
    )
    ranked = top_n_per_group(
        scored, count, [F.desc("mean_tfidf"), "term"], "term_rank", ["category"]
    )
    return ranked.select("category", "term_rank", "term", "doc_freq", "mean_tfidf")


def class_similarity(class_counts: DataFrame) -> DataFrame:
    """Compute the shared term count and cosine similarity for each pair of non-empty classes.

    Each term's five class counts are pivoted into one row, so one aggregation yields all ten pairs.
    """
    by_term = class_counts.groupBy("term").agg(
        freq_by_class().cast("array<double>").alias("freqs")
    )

    def pair_similarity(a: int, b: int) -> Column:
        left, right = F.col("freqs")[a], F.col("freqs")[b]
        norm_product = F.sqrt(F.sum(left * left) * F.sum(right * right))
        return F.struct(
            F.lit(a).cast("long").alias("category_a"),
            F.lit(b).cast("long").alias("category_b"),
            F.count_if(left * right > 0).alias("shared_terms"),
            F.when(
                norm_product > 0,
                F.least(F.sum(left * right) / norm_product, F.lit(1.0)),
            ).alias("cosine"),
        )

    pairs = by_term.agg(
        F.array(*[pair_similarity(a, b) for a, b in combinations(CLASSES, 2)]).alias(
            "pairs"
        )
    )
    return pairs.select(F.inline("pairs")).filter(F.col("cosine").isNotNull())


def _top_ngram_candidates(
    tokenized: DataFrame, sizes: Sequence[int], count: int
) -> Column:
    """Return ``n`` and ``start`` for a page's n-grams that may rank in their class's top ``count``.

    Ties with the last rank are kept. If too few n-grams repeat to fill the ranks for a class and
    size, all of its n-grams are kept.
    """
    token_hashes = F.transform(
        "tokens", lambda token: F.xxhash64("category", token)
    ).alias("hashes")
    class_hash = F.xxhash64("category").alias("ranking")

    def extract_ngrams(
        tokens: pa.Array, class_hashes: pa.Array
    ) -> tuple[np.ndarray, ...]:
        """Return each n-gram's row index, size, start, hash and (class, size) group key."""
        by_size = [run_hashes.hash_ngrams([tokens], n) for n in sizes]
        rows, starts, hashes = map(np.concatenate, zip(*by_size))
        lengths = np.repeat(
            np.array(sizes, np.int32), [len(ngrams[0]) for ngrams in by_size]
        )
        return rows, lengths, starts, hashes, class_hashes.to_numpy()[rows] + lengths

    def count_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        rows, _, _, hashes, group_keys = extract_ngrams(
            batch["hashes"], batch["ranking"]
        )
        return run_hashes.sum_counts_by_hash(
            hashes, group_keys, batch["copies"].to_numpy()[rows]
        )

    [(estimated_ngrams,)] = tokenized.agg(
        total(F.size("tokens")) * len(sizes)
    ).collect()
    repeated = count_hashes(
        tokenized.select(token_hashes, class_hash, "copies"),
        count_batch,
        estimated_ngrams,
        2,
    )
    cutoff_rows = top_n_per_group(
        repeated, count, [F.desc("count")], "rank", [HASH_COLUMNS[1]]
    ).filter(f"rank = {count}")
    thresholds = dict(cutoff_rows.select(HASH_COLUMNS[1], "count").collect())
    hash_filter = broadcast_hash_filter(
        repeated.filter(
            F.col("count") >= lookup_value(F.col(HASH_COLUMNS[1]), thresholds, "long")
        )
    )

    @F.arrow_udf("array<struct<n: int, start: int>>")
    def find_candidates(tokens: pa.Array, class_hashes: pa.Array) -> pa.Array:
        rows, lengths, starts, hashes, group_keys = extract_ngrams(tokens, class_hashes)
        indices = np.flatnonzero(
            run_hashes.might_contain(hash_filter.value, hashes)
            | ~np.isin(group_keys, list(thresholds))
        )
        indices = indices[np.argsort(rows[indices])]
        candidates = pa.StructArray.from_arrays(
            [lengths[indices], starts[indices]], ["n", "start"]
        )
        return batches.build_list_array(candidates, rows[indices], len(tokens))

    return find_candidates(token_hashes, class_hash)
