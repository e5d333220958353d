"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Items and documents are tokenized twice, literally and as ``templates``, and their token windows are
joined on hash. Matching windows at the same offset from an item form an alignment. An alignment
counts only if it fills the item's slots consistently: if "Ana" is replaced, it gets the same
replacement throughout, and no other name does. Boilerplate shared by many items, such as an
instruction, is not evidence for any of them and is excluded from the join, so each document window
matches only a few items.

The scan emits only windows that pass a filter built from the benchmark's hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauda.llm import arrays, templates
from lauda.llm.columns import ColumnOrName, column, null_to_empty, select_as
from lauda.llm.hash_filters import build_filter, might_contain
from lauda.llm.rows import row_hash
from lauda.llm.templates import TokenizedTexts
from lauda.operators.joins import lookup
from lauda.session import materialize

_WINDOW = "hash long, position long, values array<long>"
_IN_DOCUMENT = "start long, end long"
_IN_ITEM = "templated boolean, form long, width long, first long, last long, words long"


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that decide whether a document contains a benchmark item.

    A full copy of any item with at least ``min_item_words`` words is a match. Otherwise, matching
    uses windows of ``window`` tokens, which can match with different slot values if at least
    ``min_literals`` tokens are not placeholders. An alignment is consistent if the fraction of its
    slots that violate a one-to-one substitution is at most ``max_conflicts``. Consistent alignments
    must cover ``min_tokens`` of the item's non-boilerplate words, or ``min_share`` of them. A word
    is boilerplate if it is in a window shared by more than ``max_sharing`` distinct items.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_share: float = 0.8
    max_conflicts: float = 0.2
    max_sharing: int = 3
    min_item_words: int = 1

    def __post_init__(self):
        if not 1 <= self.min_literals <= self.window or self.max_sharing < 1:
            raise ValueError(
                "min_literals must be 1 to the window, and max_sharing at least 1."
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule | None = None,
    *,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Return one row per document and matched item. ``benchmark`` needs ``item_id`` and ``text``.

    Returns ``doc_id``, ``item_id``, ``matched_tokens`` (the number of item words matched),
    ``coverage`` (their fraction of the item), ``changed_slots`` (the number of slots whose values
    differ from the item's) and ``spans`` (the matching document ranges, in code points).

    Texts are not truncated, and a text with no words matches nothing. Items with the same words or
    the same template are reported under their smallest id. Rows with the same id and text are
    deduplicated, and null ids are preserved. Other columns are ignored, and empty input returns no
    rows.
    """
    leaks_df = _match_benchmark_items(
        select_as(docs, id=_document_key(doc_id, text), text=text), benchmark, rule
    )
    return leaks_df.select("id.doc_id", *leaks_df.drop("id").columns)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule | None = None,
    *,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Aggregate the matches reported by ``find_leaks`` into one row per input row.

    Returns ``doc_id``, a ``contaminated`` flag, and the ``leaks`` sorted by item id.
    """
    texts = select_as(docs, id=_document_key(doc_id, text), text=text)
    leaks_df = _match_benchmark_items(texts, benchmark, rule)
    leak_details = F.sort_array(F.collect_list(F.struct(*leaks_df.drop("id").columns)))
    joined_df = texts.join(
        leaks_df.groupBy("id").agg(leak_details.alias("leaks")), "id", "left"
    )
    return joined_df.select(
        "id.doc_id",
        F.isnotnull("leaks").alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule | None = None,
    *,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Return the rows whose text contains no benchmark item, unchanged. Ids are not used."""
    digest = F.unhex(F.sha2(null_to_empty(text), 256))
    leaks_df = _match_benchmark_items(
        select_as(docs, id=digest, text=text), benchmark, rule
    )
    contaminated_df = materialize(select_as(leaks_df, digest="id").distinct())
    keyed_df = select_as(docs, digest=digest, spreader=row_hash(), row=F.struct("*"))
    return lookup(keyed_df, contaminated_df, ["digest"], "left_anti").select("row.*")


def _document_key(doc_id: ColumnOrName, text: ColumnOrName) -> Column:
    return F.struct(column(doc_id).alias("doc_id"), F.xxhash64(text).alias("content"))


def _match_benchmark_items(
    texts: DataFrame, benchmark: DataFrame, rule: MatchRule | None
) -> DataFrame:
    rule, sc = rule or MatchRule(), texts.sparkSession.sparkContext
    lexicon = sc.broadcast(_build_lexicon(benchmark.select("text")))
    item_windows_df = materialize(_extract_item_windows(benchmark, lexicon, rule))
    index_df = materialize(_select_evidence_windows(item_windows_df, rule))
    widths = sorted(
        map(tuple, index_df.select("templated", "width").distinct().collect())
    )
    hash_filter = sc.broadcast(build_filter(item_windows_df))

    def select_ranges(
        tokenized: TokenizedTexts,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, dict]]:
        def filter_starts(starts: np.ndarray, width: int) -> np.ndarray:
            starts = tokenized.fitting(starts, width)
            return starts[
                might_contain(
                    hash_filter.value, tokenized.hashes(starts, starts + width)
                )
            ]

        all_starts = np.arange(len(tokenized.rows))
        window_starts = filter_starts(all_starts, rule.window)
        for width in (
            width for templated, width in widths if templated == tokenized.templated
        ):
            # A full match of a long item can only start where its first window matches.
            candidates = all_starts if width < rule.window else window_starts
            starts = (
                candidates
                if width == rule.window or not len(candidates)
                else filter_starts(candidates, width)
            )
            span = {
                "start": tokenized.starts[starts],
                "end": tokenized.ends[starts + width - 1],
            }
            yield starts, starts + width, span

    doc_windows_df = materialize(
        _extract_windows(texts, lexicon, select_ranges, _IN_DOCUMENT)
    )
    return _consistent_matches(
        lookup(doc_windows_df, index_df, ["hash"], "inner"), rule
    )


def _build_lexicon(items_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_row_slices(batch["text"]):
                hashes, is_capitalized = templates.hash_tokens_with_case(
                    batch["text"][row_slice]
                )
                yield pa.record_batch(
                    {"hash": hashes.view(np.int64), "capital": is_capitalized}
                )

    words_df = items_df.mapInArrow(hash_words, "hash long, capital boolean")
    return build_filter(words_df.filter(~F.col("capital"))), build_filter(
        words_df.filter("capital")
    )


def _extract_windows(
    texts: DataFrame, lexicon: Broadcast, select_ranges: Callable, extra_schema: str
) -> DataFrame:
    """Return one row per token range from ``select_ranges``, with its ``extra_schema`` columns."""

    def process_slice(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for tokenized in templates.tokenize_literal_and_templated(
            batch["text"], templates.Lexicon(*lexicon.value)
        ):
            for starts, ends, extra_columns in select_ranges(tokenized):
                if len(starts):
                    sizes = (ends - starts) * tokenized.templated
                    values = tokenized.values[
                        np.repeat(starts, sizes) + arrays.offsets(sizes)
                    ]
                    list_offsets = np.concatenate([[0], np.cumsum(sizes)])
                    window_columns = {
                        "id": batch["id"].take(tokenized.rows[starts]),
                        "hash": tokenized.hashes(starts, ends).view(np.int64),
                        "position": starts - tokenized.bounds[tokenized.rows[starts]],
                        "values": pa.ListArray.from_arrays(
                            list_offsets, values.view(np.int64)
                        ),
                    }
                    yield pa.record_batch(window_columns | extra_columns)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_row_slices(batch["text"]):
                yield from process_slice(batch[row_slice])

    schema = StructType(
        [texts.schema["id"], *StructType.fromDDL(f"{_WINDOW}, {extra_schema}")]
    )
    return texts.mapInArrow(process_batches, schema)


def _extract_item_windows(
    benchmark: DataFrame, lexicon: Broadcast, rule: MatchRule
) -> DataFrame:
    """Extract literal and templated windows, plus a full-length window for each longer item.

    ``first`` and ``last`` are the word positions a window covers, and ``words`` is the item's word
    count. ``form`` is a hash of the item's entire token sequence.
    """

    def select_ranges(
        tokenized: TokenizedTexts,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, dict]]:
        starts = np.arange(len(tokenized.rows))
        item_starts = tokenized.bounds[tokenized.rows]
        item_ends = tokenized.bounds[tokenized.rows + 1]
        word_counts = tokenized.last_words[item_ends - 1] + 1
        item_hashes = tokenized.hashes(item_starts, item_ends)
        ends = starts + np.minimum(item_ends - item_starts, rule.window)
        is_sliding = ends <= item_ends
        is_full_item = (starts == item_starts) & (ends < item_ends)
        if tokenized.templated:
            # A window with too few literals would match any table of numbers or list of names.
            literal_cumsum = np.concatenate([[0], np.cumsum(tokenized.values == 0)])
            is_sliding &= (
                literal_cumsum[np.minimum(ends, item_ends)] - literal_cumsum[starts]
                >= rule.min_literals
            )
            is_full_item &= (
                literal_cumsum[item_ends] - literal_cumsum[item_starts]
                >= rule.min_literals
            )
        for selected, range_ends in ((is_sliding, ends), (is_full_item, item_ends)):
            selected = np.flatnonzero(selected & (word_counts >= rule.min_item_words))
            item_columns = {
                "templated": np.full(len(selected), tokenized.templated),
                "form": item_hashes[selected].view(np.int64),
                "width": range_ends[selected] - selected,
                "first": tokenized.first_words[selected],
                "last": tokenized.last_words[range_ends[selected] - 1],
                "words": word_counts[selected],
            }
            yield selected, range_ends[selected], item_columns

    item_key = F.struct(
        F.isnull("item_id").alias("no_id"), "item_id", F.xxhash64("text").alias("key")
    )
    return _extract_windows(
        select_as(benchmark, id=item_key, text="text").distinct(),
        lexicon,
        select_ranges,
        _IN_ITEM,
    )


def _select_evidence_windows(windows_df: DataFrame, rule: MatchRule) -> DataFrame:
    """Select windows that identify an item, with their ``covered`` and non-boilerplate ``own`` words."""
    canonical_ids_df = windows_df.groupBy("form").agg(F.min("id").alias("id"))
    covered_words = F.sequence("first", "last")
    windows_df = windows_df.join(canonical_ids_df, ["form", "id"]).withColumn(
        "covered", covered_words
    )
    form_counts_df = windows_df.groupBy("hash").agg(
        F.count_distinct("form").alias("forms")
    )
    boilerplate_df = form_counts_df.filter(F.col("forms") > rule.max_sharing)
    shared_words_df = (
        windows_df.join(boilerplate_df, "hash", "left_semi")
        .groupBy("id")
        .agg(F.array_distinct(F.flatten(F.collect_list("covered"))).alias("shared"))
    )
    shared_words = F.coalesce("shared", F.array())
    own_word_count = F.col("words") - F.size(shared_words)
    return (
        windows_df.join(boilerplate_df, "hash", "left_anti")
        .join(shared_words_df, "id", "left")
        .filter((F.col("width") <= rule.window) | (own_word_count < rule.window))
        .select(
            "hash",
            "id.item_id",
            F.col("id.key").alias("item"),
            "templated",
            "width",
            "words",
            own_word_count.alias("own_words"),
            F.col("position").alias("item_position"),
            F.col("values").alias("originals"),
            "covered",
            F.array_except("covered", shared_words).alias("own"),
        )
    )


def _consistent_matches(hits: DataFrame, rule: MatchRule) -> DataFrame:
    """Merge window hits into alignments and return the matches that satisfy ``rule``.

    Every collected array is bounded by the length of an item or a text.
    """

    def build_slot(original: Column, index: Column) -> Column:
        # Skip slots at either end of an item, which may have merged with the surrounding words.
        at_start = (index == 0) & (F.array_min("covered") == 0)
        at_end = (index == F.col("width") - 1) & (
            F.array_max("covered") == F.col("words") - 1
        )
        substitution = F.struct(
            original.alias("original"), F.get("values", index).alias("value")
        )
        slot = F.struct(
            (F.col("item_position") + index).alias("place"),
            substitution.alias("filling"),
        )
        return F.when((original != 0) & ~at_start & ~at_end, slot)

    def union_arrays(name: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(name))).alias(name)

    def count_distinct_in_slots(field: str) -> Column:
        return F.size(F.array_distinct(f"slots.{field}"))

    match_keys = ["id", "item_id", "item", "words", "own_words"]
    offset = (F.col("position") - F.col("item_position")).alias("offset")
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "span"
    )
    conflict_count = count_distinct_in_slots("filling") - F.least(
        *map(count_distinct_in_slots, ["filling.original", "filling.value"])
    )
    changed_slots = F.filter(
        "slots", lambda slot: slot.filling.original != slot.filling.value
    )
    matches_df = (
        hits.withColumn("slots", F.array_compact(F.transform("originals", build_slot)))
        .groupBy(*match_keys, "templated", offset)
        .agg(*map(union_arrays, ["covered", "own", "slots"]), span)
        .filter(conflict_count <= rule.max_conflicts * F.size("slots"))
        .withColumn("changed", changed_slots["place"])
        .groupBy(*match_keys)
        .agg(
            *map(union_arrays, ["covered", "own", "changed"]),
            F.bool_or(F.size("covered") == F.col("words")).alias("whole"),
            F.sort_array(F.collect_set("span")).alias("spans"),
        )
    )

    def meets_threshold(matched_col: str, total_col: str) -> Column:
        coverage = F.try_divide(F.size(matched_col), total_col)
        return (F.size(matched_col) >= rule.min_tokens) | (coverage >= rule.min_share)

    # A few non-boilerplate words are weak evidence, so a mostly boilerplate item must match in full.
    has_enough_evidence = (F.size("own") >= rule.window) | meets_threshold(
        "covered", "words"
    )
    return matches_df.filter(
        F.col("whole") | meets_threshold("own", "own_words") & has_enough_evidence
    ).select(
        "id",
        "item_id",
        F.size("covered").cast("long").alias("matched_tokens"),
        (F.size("covered") / F.col("words")).alias("coverage"),
        F.size("changed").cast("long").alias("changed_slots"),
        "spans",
    )
