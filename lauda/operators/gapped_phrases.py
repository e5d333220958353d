"""Mine the frequent phrases of each class, allowing gaps for names and other inserted words.

Phrases grow one token at a time, and only frequent prefixes are extended (Pei et al., 2001).
While the frequent phrases fit in a broadcast, they are integer-encoded and matched against whole
batches of pages, so only counts are shuffled. Otherwise they are joined to the pages, with one row
per page and matching phrase that carries the few tokens following each occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions import batches
from lauda.functions.numbers import as_fraction, total, lookup_value
from lauda.operators.joins import fits_broadcast, lookup
from lauda.operators.labels import CLASSES, class_sizes, filter_labelled
from lauda.operators.terms import freq_by_class
from lauda.session import materialize, create_literal_df

_EMPTY_PHRASE = -1
_LINKS = ("parent", "token", "number", "tail")
_PAGES_AT_ONCE = 2_048


@dataclass(frozen=True)
class PhraseMiningConfig:
    """Length, gap and support thresholds for phrase mining.

    A phrase has up to ``max_length`` tokens, with at most ``max_gap`` tokens skipped between
    consecutive ones. It is frequent in a class if it occurs in at least ``min_pages`` pages and at
    least ``min_share`` of that class's pages.
    """

    max_length: int = 5
    max_gap: int = 2
    min_pages: int = 5
    min_share: float = 0.02

    def __post_init__(self):
        if self.max_length < 2 or self.max_gap < 0 or self.min_pages < 1:
            raise ValueError(
                "max_length must be at least 2, max_gap 0 and min_pages 1."
            )

    def reach(self, length: int) -> int:
        """Return the lookahead, in tokens, needed to fully extend a phrase of this length."""
        return (self.max_length - length) * (self.max_gap + 1)


def mine_frequent_phrases(
    pages: DataFrame, tokens: Column, rule: PhraseMiningConfig
) -> DataFrame:
    """Find the frequent phrases of two or more tokens in each class of the materialized pages.

    Returns ``category``, ``phrase``, its length ``n``, the number of ``pages`` containing it, their
    ``page_share`` of the class, and ``other_pages``, its page count across all other classes.
    """
    sizes = class_sizes(pages)
    min_share = as_fraction(rule.min_share)
    min_support = [
        max(rule.min_pages, math.ceil(min_share * sizes.get(code, 0)))
        for code in CLASSES
    ]
    tokenized = filter_labelled(pages).select("category", tokens.alias("tokens"))
    words = tokenized.select(
        "category", F.explode(F.array_distinct("tokens")).alias("token")
    ).dropna()
    root = create_literal_df(
        pages.sparkSession, [(_EMPTY_PHRASE, None)], "number long, phrase string"
    )

    levels = [
        _store_frequent_extensions(
            _with_empty_prefix(words).withColumn("pages", F.lit(1)), root, min_support
        )
    ]
    for _ in range(1, rule.max_length):
        frequent = reduce(DataFrame.unionByName, levels).select(*_LINKS)
        extend = _extend_by_broadcast if fits_broadcast(frequent) else _extend_by_join
        levels.append(
            _store_frequent_extensions(
                extend(tokenized, levels, rule), levels[-1], min_support
            )
        )

    support = F.col("pages")
    category = F.col("category")
    return (
        reduce(DataFrame.unionByName, levels[1:])
        .select(
            "phrase", "holders", F.posexplode("class_pages").alias("category", "pages")
        )
        .filter(support >= F.lit(min_support)[category])
        .select(
            category.cast("long"),
            "phrase",
            F.size(F.split("phrase", " ")).alias("n"),
            "pages",
            (support / lookup_value(category, sizes, "long")).alias("page_share"),
            (F.col("holders") - support).alias("other_pages"),
        )
    )


def _extend_by_broadcast(
    pages: DataFrame, levels: list[DataFrame], rule: PhraseMiningConfig
) -> DataFrame:
    """Generate candidate extensions of the last level, with partial ``pages`` counts per class.

    An occurrence is a phrase's index in its level plus the position of its last token. An extension
    is encoded as a single integer from its parent index and token index.
    """
    tables = [level.select(*_LINKS).toArrow() for level in levels]
    vocab = tables[0]["token"]
    last_level = tables[-1]
    max_gap = rule.max_gap
    vocab_size = len(vocab) or 1
    num_classes = len(CLASSES)
    phrase_ids = [pa.array([_EMPTY_PHRASE]), *(table["number"] for table in tables)]
    level_codes = [
        batches.places(table["parent"], parent_ids) * vocab_size
        + batches.places(table["token"], vocab)
        for table, parent_ids in zip(tables, phrase_ids)
    ]
    suffixes = batches.places(last_level["tail"], phrase_ids[-2])
    broadcast_index = pages.sparkSession.sparkContext.broadcast(
        (
            vocab.combine_chunks(),
            list(map(pa.array, level_codes)),
            suffixes,
            last_level["number"].to_numpy(),
        )
    )

    def count_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocab, level_codes, suffixes, phrase_ids = broadcast_index.value
        # Append a sentinel that belongs to no page; out-of-range positions are clamped to it.
        tokens = np.append(batches.places(batch["tokens"].flatten(), vocab), -1)
        row_indices = np.append(batches.get_parent_indices(batch["tokens"]), -1)

        def extend_occurrences(
            phrases: np.ndarray, ends: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            lookahead = np.minimum(
                ends[:, None] + np.arange(1, max_gap + 2), len(tokens) - 1
            )
            is_valid = (row_indices[lookahead] == row_indices[ends, None]) & (
                tokens[lookahead] >= 0
            )
            ends = lookahead[is_valid]
            return (
                np.repeat(phrases, is_valid.sum(axis=1)) * vocab_size + tokens[ends],
                ends,
            )

        extensions, ends = extend_occurrences(
            tokens[tokens >= 0], np.flatnonzero(tokens >= 0)
        )
        for frequent_codes in level_codes[1:]:
            phrases = batches.places(extensions, frequent_codes)
            occurrences = batches.distinct((phrases * len(tokens) + ends)[phrases >= 0])
            extensions, ends = extend_occurrences(*np.divmod(occurrences, len(tokens)))

        extensions, page_indices = np.divmod(
            batches.distinct(extensions * len(batch) + row_indices[ends]), len(batch)
        )
        group_keys = (
            extensions * num_classes + batch["category"].to_numpy()[page_indices]
        )
        group_keys, counts = np.unique(group_keys, return_counts=True)
        parents, next_tokens = np.divmod(group_keys // num_classes, vocab_size)
        # Prune: a phrase can only be frequent if its suffix (all but the first token) is frequent.
        extended_suffixes = batches.places(
            suffixes[parents] * vocab_size + next_tokens, level_codes[-1]
        )
        is_candidate = extended_suffixes >= 0
        return pa.record_batch(
            {
                "category": group_keys[is_candidate] % num_classes,
                "parent": phrase_ids[parents[is_candidate]],
                "token": vocab.take(next_tokens[is_candidate]),
                "tail": phrase_ids[extended_suffixes[is_candidate]],
                "pages": counts[is_candidate],
            }
        )

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for offset in range(0, len(batch), _PAGES_AT_ONCE):
                yield count_candidates(batch.slice(offset, _PAGES_AT_ONCE))

    schema = "category long, parent long, token string, tail long, pages long"
    return pages.mapInArrow(count_partition, schema)


def _extend_by_join(
    pages: DataFrame, levels: list[DataFrame], rule: PhraseMiningConfig
) -> DataFrame:
    """Like :func:`_extend_by_broadcast`, for levels of any size; one row per page and candidate."""
    extensions = _with_empty_prefix(
        _explode_token_contexts(pages, F.col("tokens"), rule.reach(1))
    )
    for length, level in enumerate(levels, start=1):
        frequent = level.select(*_LINKS, "holders")
        matched = lookup(
            extensions.drop("tail"),
            frequent,
            ["parent", "token"],
            "inner",
            frequency="holders",
        )
        contexts = F.col("contexts") if length == 1 else _advance_contexts(rule, length)
        lookahead = F.transform(
            "contexts", lambda context: F.slice(context, 1, rule.max_gap + 1)
        )
        extensions = matched.select(
            "category",
            F.col("number").alias("parent"),
            "tail",
            contexts.alias("contexts"),
        ).withColumn("token", F.explode(F.array_distinct(F.flatten(lookahead))))

    suffixes = frequent.drop("tail").toDF("tail", "token", "longer_tail", "holders")
    candidates = lookup(
        extensions.drop("contexts"), suffixes, ["tail", "token"], "inner", "holders"
    )
    return candidates.withColumns({"tail": F.col("longer_tail"), "pages": F.lit(1)})


def _with_empty_prefix(extensions: DataFrame) -> DataFrame:
    empty_id = F.lit(_EMPTY_PHRASE).cast("long")
    return extensions.withColumns({"parent": empty_id, "tail": empty_id})


def _explode_token_contexts(
    pages: DataFrame, tokens: Column, context_size: int
) -> DataFrame:
    """Return one row per page and distinct ``token``, with the ``contexts`` that follow it."""
    indexed_tokens = F.transform(
        "tokens", lambda token, i: F.struct(token.alias("token"), i.alias("at"))
    )

    def is_run_boundary(index: Column) -> Column:
        return ~F.get("sorted", index - 1)["token"].eqNullSafe(
            F.get("sorted", index)["token"]
        )

    def collect_contexts(start: Column, end: Column) -> Column:
        run = F.slice("sorted", start + 1, end - start)
        contexts = F.transform(
            run, lambda entry: F.slice("tokens", entry["at"] + 2, context_size)
        )
        return F.struct(
            F.get("sorted", start)["token"].alias("token"), contexts.alias("contexts")
        )

    runs = F.zip_with("edges", F.slice("edges", 2, F.size("edges")), collect_contexts)
    return (
        pages.select("category", tokens.alias("tokens"))
        .withColumn("sorted", F.sort_array(indexed_tokens))
        .withColumn(
            "edges", F.filter(F.sequence(F.lit(0), F.size("sorted")), is_run_boundary)
        )
        .select("category", F.inline(runs))
        .dropna(subset="token")
    )


def _advance_contexts(rule: PhraseMiningConfig, length: int) -> Column:
    """Derive a phrase's contexts by advancing its parent's contexts past its last ``token``."""

    def contexts_at_gap(gap: int) -> Column:
        matching = F.filter(
            "contexts", lambda context: F.get(context, gap) == F.col("token")
        )
        return F.transform(
            matching, lambda context: F.slice(context, gap + 2, rule.reach(length))
        )

    return F.concat(*map(contexts_at_gap, range(rule.max_gap + 1)))


def _store_frequent_extensions(
    candidates: DataFrame, parents: DataFrame, min_support: list[int]
) -> DataFrame:
    """Count the candidates, then assign ids to and materialize those frequent in any class."""
    meets_support = [
        F.col("class_pages")[code] >= min_support[code] for code in CLASSES
    ]
    return materialize(
        candidates.groupBy("parent", "token", "tail")
        .agg(
            freq_by_class("pages").alias("class_pages"), total("pages").alias("holders")
        )
        .filter(F.greatest(*meets_support))
        .join(parents.select(F.col("number").alias("parent"), "phrase"), "parent")
        .withColumn("phrase", F.concat_ws(" ", "phrase", "token"))
        .withColumn("number", F.monotonically_increasing_id())
    )
