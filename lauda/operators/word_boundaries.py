"""Word boundary correction: rejoin words split by line breaks or OCR, and split merged words.

Neither error is a misspelling of a single word, so single-word edits cannot find them. A *span* is
an alphabetic word, or two such words separated by a space or a line-end hyphen. Spans with the same
letters are spelling variants, and corpus frequency decides between them. Variants are matched in a
single join with those letters as the key, where a word has at most two variants per split point.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauda.functions import batches, patterns, run_hashes, word_parts
from lauda.functions.tokens import sliding_windows, extract_words_and_separators
from lauda.operators.cleaning import BASIC
from lauda.operators.hash_counts import HASH_COLUMNS, broadcast_hash_filter
from lauda.operators.joins import fits_broadcast, lookup
from lauda.operators.ranking import top_n_per_group
from lauda.operators.words import (
    WORD_COUNTS_SCHEMA,
    merge_word_counts,
    character_kinds,
    count_words,
    select_text_with_training_flag,
)
from lauda.session import materialize

JOINED, PARTED = "joined", "parted"

# Basic cleaning normalizes a line-end hyphen to _LINE_END.
_SPACE, _LINE_END = " ", "- "


@dataclass(frozen=True)
class WordBoundaryConfig:
    """Thresholds for replacing a span with a variant, which must occur at least ``min_freq`` times.

    That alone is enough to join across a line-end hyphen. A space is removed or inserted only if
    both halves have at least ``min_half`` letters, and only to eliminate a likely error: an
    out-of-dictionary word that the variant outnumbers by a factor of at least ``min_ratio``.
    """

    min_half: int = 2
    min_freq: int = 5
    min_ratio: int = 10

    def __post_init__(self):
        if self.min_freq < 1 or self.min_ratio < 2:
            raise ValueError("min_freq must be at least 1, and min_ratio at least 2.")


def count_spans(
    pages: DataFrame, is_training: Column | bool = True, column: str = BASIC
) -> DataFrame:
    """Count each span (``written``) across all pages (``seen``) and training pages (``freq``).

    A word pair that never occurs as a single word has no variant. A hash filter of the words drops
    nearly all such pairs before the shuffle, with no false negatives. Scans the pages twice.
    """
    char_kinds = character_kinds(pages.sparkSession)
    word_counts = materialize(
        count_words(pages, column, is_training, word_parts.LETTERS)
    )

    @F.arrow_udf("long")
    def hash_words(words: pa.Array) -> pa.Array:
        return pa.array(word_parts.hash_concatenated_words(words))

    hash_filter = broadcast_hash_filter(
        word_counts.select(hash_words("word").alias(HASH_COLUMNS[0]))
    )

    def count_pairs(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            segments = word_parts.split(batch["text"], char_kinds.value)
            pair_starts = segments.pairs([_SPACE, _LINE_END])
            hashes = word_parts.hash_concatenated_words(
                segments.texts.take(pair_starts), segments.texts.take(pair_starts + 2)
            )
            pair_starts = pair_starts[
                run_hashes.might_contain(hash_filter.value, hashes)
            ]
            freq = np.asarray(batch["teaches"])[segments.rows[pair_starts]].astype(
                np.int64
            )
            counts = {"seen": np.ones_like(freq), "freq": freq}
            yield from batches.sum_by(
                {"word": segments.spell(pair_starts)}, counts
            ).to_batches()

    pair_counts = select_text_with_training_flag(pages, column, is_training).mapInArrow(
        count_pairs, WORD_COUNTS_SCHEMA
    )
    return word_counts.union(merge_word_counts(pair_counts)).withColumnRenamed(
        "word", "written"
    )


def find_boundary_fixes(
    spans: DataFrame, dictionary: DataFrame, config: WordBoundaryConfig
) -> DataFrame:
    """Return the spans to correct, with the ``kind`` of fix and the corrected text (``mended``).

    ``spans`` should be materialized, and ``dictionary`` must have a ``form`` column. If a word can
    be split in several ways, the most frequent is chosen, with ties broken by earliest split point.
    """
    span_text = F.col("written")
    halves = F.split(span_text, f"{_LINE_END}|{_SPACE}")
    pairs = spans.filter(span_text.contains(_SPACE)).select(
        F.struct("*").alias("pair"), halves[0].alias("left"), halves[1].alias("right")
    )
    forms = dictionary.select("form").distinct()
    words = materialize(
        spans.filter(~span_text.contains(_SPACE))
        .join(forms, span_text == F.col("form"), "left")
        .select(
            span_text.alias("letters"), F.struct(*spans.columns, "form").alias("word")
        )
    )
    keyed_pairs = pairs.withColumn("letters", F.concat("left", "right"))
    variants = keyed_pairs.join(words.hint("merge"), "letters")
    variants = materialize(
        variants.filter(F.greatest("pair.freq", "word.freq") >= config.min_freq)
    )
    for side in ("left", "right"):
        variants = lookup(variants, words.toDF(side, f"{side}_word"), [side], "inner")

    def is_likely_error(word_col: str, variant_col: str) -> Column:
        meets_min_ratio = (
            F.col(variant_col)["freq"] >= config.min_ratio * F.col(word_col)["freq"]
        )
        return F.col(word_col)["form"].isNull() & meets_min_ratio

    def select_fixes(
        kind: str, source_col: str, target_col: str, condition: Column
    ) -> DataFrame:
        return variants.filter(
            condition & (F.col(target_col)["freq"] >= config.min_freq)
        ).select(
            *(f"{source_col}.{name}" for name in spans.columns),
            F.lit(kind).alias("kind"),
            F.col(target_col)["written"].alias("mended"),
            F.col(target_col)["freq"].alias("mended_freq"),
        )

    is_hyphenated = F.col("pair.written").contains(_LINE_END)
    meets_min_length = F.least(F.length("left"), F.length("right")) >= config.min_half
    should_join = meets_min_length & (
        is_likely_error("left_word", "word") | is_likely_error("right_word", "word")
    )
    should_split = meets_min_length & ~is_hyphenated & is_likely_error("word", "pair")
    split_candidates = select_fixes(PARTED, "word", "pair", should_split)
    best_splits = top_n_per_group(
        split_candidates, 1, [F.desc("mended_freq"), "mended"], "choice", ["written"]
    )
    return select_fixes(JOINED, "pair", "word", is_hyphenated | should_join).union(
        best_splits.drop("choice")
    )


def apply_boundary_fixes(
    pages: DataFrame, mends: DataFrame, keys: Sequence[str], column: str = BASIC
) -> DataFrame:
    """Return each page's corrected ``text`` and its counts of ``joined`` and ``parted`` spans.

    Both inputs should be materialized. The fixes in ``mends`` may come from other pages and are
    applied in a single pass: a word that can be joined to the previous one gets no other fix, and
    joining takes precedence over splitting. Null text is treated as empty. Fixes small enough to
    broadcast are applied without a shuffle; otherwise they are joined to the exploded spans.
    """
    apply_fn = (
        _apply_fixes_by_broadcast
        if fits_broadcast(mends.select("written", "mended"))
        else _apply_fixes_by_join
    )
    return apply_fn(pages, mends, keys, column)


def _apply_fixes_by_broadcast(
    pages: DataFrame, mends: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    char_kinds = character_kinds(pages.sparkSession)
    broadcast_fixes = pages.sparkSession.sparkContext.broadcast(
        mends.select("written", "mended").toArrow()
    )
    result_fields = StructType.fromDDL(f"text string, {JOINED} long, {PARTED} long")
    schema = StructType([*pages.select(*keys).schema, *result_fields])

    def fix_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        originals, corrections = (
            spans.combine_chunks() for spans in broadcast_fixes.value.columns
        )
        segments = word_parts.split(texts, char_kinds.value)
        num_rows = len(texts)
        pair_starts = segments.pairs([_SPACE, _LINE_END])
        fix_indices = batches.places(segments.texts, originals)
        pair_fix_indices = batches.places(segments.spell(pair_starts), originals)
        join_starts = pair_starts[pair_fix_indices >= 0]
        fix_indices[join_starts] = pair_fix_indices[pair_fix_indices >= 0]
        fix_indices[join_starts + 2] = -1
        join_starts = join_starts[fix_indices[join_starts] >= 0]

        keep_mask = np.ones(len(fix_indices), bool)
        keep_mask[join_starts + 1] = keep_mask[join_starts + 2] = False
        edits = corrections.take(pa.array(fix_indices, mask=fix_indices < 0)).cast(
            pa.string()
        )
        fixed_segments = pc.coalesce(edits, segments.texts).filter(keep_mask)
        text = pc.binary_join(
            batches.build_list_array(
                fixed_segments, segments.rows[keep_mask], num_rows
            ),
            "",
        )
        join_counts = np.bincount(segments.rows[join_starts], minlength=num_rows)
        return [
            text,
            join_counts,
            np.bincount(segments.rows[fix_indices >= 0], minlength=num_rows)
            - join_counts,
        ]

    def fix_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for *key_arrays, texts in (batch.columns for batch in record_batches):
            yield pa.record_batch([*key_arrays, *fix_batch(texts)], schema.names)

    return pages.select(*keys, F.make_valid_utf8(column).alias("text")).mapInArrow(
        fix_partition, schema
    )


def _apply_fixes_by_join(
    pages: DataFrame, mends: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    span_length = F.when(F.col("kind") == JOINED, 3).otherwise(1)
    edit = F.struct(
        "place", "kind", (F.col("place") + span_length).alias("end"), "mended"
    )
    page_edits = (
        lookup(
            _explode_spans(pages, keys, column),
            mends,
            ["written"],
            "inner",
            frequency="seen",
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
        .withColumn("edits", _filter_edits_after_previous("place"))
        .withColumn("edits", _filter_edits_after_previous("end"))
    )

    def splice_edit(start: Column, edit: Column) -> Column:
        length = F.coalesce(edit["place"], F.size("parts")) - start
        return F.concat_ws("", F.slice("parts", start + 1, length), edit["mended"])

    edits = F.coalesce("edits", F.array())
    text = F.concat_ws(
        "", F.zip_with(F.array_prepend(edits["end"], 0), edits, splice_edit)
    )
    split_count = F.size(F.array_remove(edits["kind"], JOINED)).cast("long")
    return (
        pages.select(*keys, column)
        .join(page_edits, list(keys), "left")
        .withColumn("parts", extract_words_and_separators(F.col(column)))
        .select(*keys, text, F.size(edits) - split_count, split_count)
        .toDF(*keys, "text", JOINED, PARTED)
    )


def _explode_spans(
    pages: DataFrame, keep_cols: Sequence[str], column: str
) -> DataFrame:
    """Return one row per span (``written``) with its index (``place``) in words and separators."""
    first, separator, second = (
        F.col("window")[f"word_{offset}"] for offset in range(3)
    )
    is_pair = separator.isin(_SPACE, _LINE_END) & second.rlike(patterns.ONLY_LETTERS)
    spans = F.array(first, F.when(is_pair, F.concat(first, separator, second)))
    return (
        pages.select(
            *keep_cols, extract_words_and_separators(F.col(column)).alias("parts")
        )
        .select(
            *keep_cols,
            F.posexplode(sliding_windows(F.col("parts"), 3)).alias("place", "window"),
        )
        .filter(first.rlike(patterns.ONLY_LETTERS))
        .select(*keep_cols, "place", F.explode(spans).alias("written"))
        .dropna(subset="written")
    )


def _filter_edits_after_previous(field: str) -> Column:
    """Filter the sorted ``edits`` to those that start after the previous edit's ``field``."""
    return F.filter(
        "edits",
        lambda edit, i: (i == 0) | (edit["place"] > F.get("edits", i - 1)[field]),
    )
