"""Exact, distributed byte-pair encoding (BPE; Sennrich, Haddow and Birch, 2016).

The vocabulary of a scanned corpus is too large for one machine, and one pass per merge would be
too slow. However, a merge across the boundary between two subword pieces can never be more
frequent than their pair is now. Each round therefore picks a frequency threshold, splits all words
at pairs below it, and aggregates identical fragments. This small set of fragments yields the same
merges as the full vocabulary, down to the threshold. Its size is checked before it is collected to
the driver, and the threshold is raised if it is too large.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import total
from lauda.functions.tokens import clean_tokens, sliding_windows
from lauda.models.merges import Merge, apply_merges, split_characters, choose_merges
from lauda.operators.cleaning import BASIC
from lauda.operators.terms import count_terms
from lauda.session import materialize, create_literal_df, repartition_across_cores
from lauda.sources.store import TableStore

MERGES = 2000
FRAGMENT_PIECES = 1_000_000

_MIN_FREQ = 2
_LISTED_PAIRS, _FIRST_ROUND_PAIRS = 8192, 64
_MERGE_SCHEMA = "rank int, left string, right string, freq bigint"


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE tokenizer, defined by its merges in the order they were learned."""

    merges: tuple[Merge, ...]

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        merges: int = MERGES,
        column: str = BASIC,
        fragment_pieces: int = FRAGMENT_PIECES,
    ) -> BytePairEncoding:
        """Learn up to ``merges`` merges from all words of the cleaned pages.

        Training stops early if no pair occurs twice. Words start as single characters, overlapping
        pairs are all counted, and ties are broken lexicographically. ``fragment_pieces`` limits how
        many pieces each round collects to the driver and does not affect the result.
        """
        term_counts = repartition_across_cores(
            count_terms(pages, clean_tokens(F.col(column))), "term"
        )
        words = term_counts.select(F.split("term", "").alias("pieces"), "freq")
        learned_merges = []
        while (num_remaining := merges - len(learned_merges)) > 0:
            words = materialize(words).filter(F.size("pieces") > 1)
            # Start with few pairs: with few distinct pieces, they already form long fragments.
            num_pairs = min(num_remaining, _FIRST_ROUND_PAIRS + 3 * len(learned_merges))
            new_merges = list(
                islice(
                    _learn_next_merges(words, num_pairs, fragment_pieces), num_remaining
                )
            )
            if not new_merges:
                break
            learned_merges += new_merges
            words = words.withColumn("pieces", _merged(F.col("pieces"), new_merges))
        return cls(tuple(learned_merges))

    def pieces(self, text: Column) -> Column:
        """Tokenize a cleaned text into subword pieces. Each unseen character is its own piece."""
        merges = self.merges

        @F.arrow_udf("array<string>")
        def tokenize_udf(texts: pa.Array) -> pa.Array:
            words = pc.split_pattern(texts, " ")
            encoded = words.flatten().dictionary_encode()
            word_pieces = apply_merges(
                split_characters(encoded.dictionary), merges
            ).take(encoded.indices)
            return pa.ListArray.from_arrays(
                word_pieces.offsets.take(words.offsets), word_pieces.values
            )

        return tokenize_udf(F.coalesce(text, F.lit("")))

    def word_ends(self, text: Column) -> Column:
        """Return the cumulative piece count at the end of each word of a cleaned text."""
        merges = self.merges

        @F.arrow_udf("array<long>")
        def word_ends_udf(texts: pa.Array) -> pa.Array:
            words = pc.split_pattern(texts, " ")
            encoded = words.flatten().dictionary_encode()
            offsets = words.offsets.to_numpy()
            piece_counts = (
                apply_merges(split_characters(encoded.dictionary), merges)
                .value_lengths()
                .to_numpy()
            )
            cumulative_counts = np.concatenate(
                [[0], np.cumsum(piece_counts[encoded.indices.to_numpy()])]
            )
            text_starts = np.repeat(cumulative_counts[offsets[:-1]], np.diff(offsets))
            return pa.ListArray.from_arrays(
                offsets, cumulative_counts[1:] - text_starts
            )

        return word_ends_udf(F.coalesce(text, F.lit("")))

    def truncate(
        self, pages: DataFrame, head: int = 128, tail: int = 384, column: str = BASIC
    ) -> DataFrame:
        """Add each page's ``words`` and ``pieces`` counts and its ``head_tail`` model input.

        ``head_tail`` holds all pieces or, if the page is ``truncated``, only the first ``head`` and
        last ``tail`` pieces.
        """
        pieces = F.col("head_tail")
        num_pieces = F.size("head_tail")
        head_and_tail = F.concat(
            F.slice(pieces, 1, head), F.slice(pieces, num_pieces - tail + 1, tail)
        )
        new_columns = {
            "words": F.size(clean_tokens(F.col(column))).cast("long"),
            "pieces": num_pieces.cast("long"),
            "truncated": num_pieces > head + tail,
            "head_tail": F.when(num_pieces > head + tail, head_and_tail).otherwise(
                pieces
            ),
        }
        tokenized = pages.withColumn("head_tail", self.pieces(F.col(column)))
        return tokenized.withColumns(new_columns).select(
            *pages.drop(*new_columns).columns, *new_columns
        )

    def save(self, store: TableStore, name: str) -> None:
        """Write the merges to the store as a table."""
        rows = [(rank, *merge) for rank, merge in enumerate(self.merges, start=1)]
        store.write(
            name, create_literal_df(store.spark, rows, _MERGE_SCHEMA).coalesce(1)
        )

    @classmethod
    def load(cls, store: TableStore, name: str) -> BytePairEncoding:
        return cls(
            tuple(Merge(*merge) for _, *merge in sorted(store.read(name).collect()))
        )


def words_after_truncation(text: Column, ends: Column, head: int, tail: int) -> Column:
    """Return the complete words within a cleaned text's first ``head`` and last ``tail`` pieces.

    ``ends`` is a materialized column of the text's :meth:`BytePairEncoding.word_ends`.
    """
    num_pieces = F.element_at(ends, -1)
    num_words = F.size(ends)
    # Every word has at least one piece, so the piece limits also bound how many words to scan.
    tail_ends = F.slice(ends, F.greatest(num_words - tail, F.lit(1)), tail + 1)
    num_head_words = F.size(F.filter(F.slice(ends, 1, head), lambda end: end <= head))
    num_tail_words = (
        F.size(F.filter(tail_ends, lambda end: end >= num_pieces - tail)) - 1
    )

    def take_words(count: Column) -> Column:
        return F.call_function("substring_index", text, F.lit(" "), count)

    head_and_tail = F.trim(
        F.concat_ws(" ", take_words(num_head_words), take_words(-num_tail_words))
    )
    return F.when(num_pieces > head + tail, head_and_tail).otherwise(
        F.coalesce(text, F.lit(""))
    )


def _learn_next_merges(
    words: DataFrame, width: int, fragment_pieces: int
) -> Iterator[Merge]:
    """Learn merges down to the frequency of the ``width``-th most frequent pair.

    Shrinks ``width`` until the fragments fit in ``fragment_pieces``, falling back to a single merge.
    """
    adjacent_pairs = F.inline(sliding_windows(F.col("pieces"), 2)).alias(
        "left", "right"
    )
    grouped_pairs = (
        words.select(adjacent_pairs, "freq").dropna().groupBy("left", "right")
    )
    pair_counts = grouped_pairs.agg(F.sum("freq").alias("freq")).filter(
        F.col("freq") >= _MIN_FREQ
    )
    top_rows = pair_counts.orderBy(F.desc("freq"), "left", "right").take(_LISTED_PAIRS)
    pairs = [Merge(*row) for row in top_rows]
    # Every pair that meets the threshold must be among the collected top pairs.
    min_threshold = pairs[-1].freq + 1 if len(pairs) == _LISTED_PAIRS else _MIN_FREQ

    width = min(width, len(pairs))
    while width > 1:
        threshold = max(pairs[width - 1].freq, min_threshold)
        fragments = materialize(
            _extract_fragments(
                words, [pair for pair in pairs if pair.freq >= threshold]
            )
        )
        [(num_pieces,)] = fragments.agg(total(F.size("pieces"))).collect()
        if 0 < num_pieces <= fragment_pieces:
            return choose_merges(
                list(zip(*fragments.toArrow().to_pydict().values())), threshold
            )
        width //= 4
    return iter(pairs[:1])


def _extract_fragments(words: DataFrame, pairs: Sequence[Merge]) -> DataFrame:
    """Return the maximal piece runs whose adjacent pairs are all in ``pairs``, with frequencies."""
    pair_keys = pa.array([f"{pair.left} {pair.right}" for pair in pairs], pa.string())

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch["pieces"].flatten().cast(pa.string())
            word_indices = pc.list_parent_indices(batch["pieces"]).to_numpy()
            adjacent_pairs = pc.binary_join_element_wise(pieces[:-1], pieces[1:], " ")
            is_mergeable = np.asarray(pc.is_in(adjacent_pairs, pair_keys)) & (
                word_indices[:-1] == word_indices[1:]
            )
            offsets = np.flatnonzero(np.concatenate([[True], ~is_mergeable, [True]]))
            runs = pa.ListArray.from_arrays(offsets, pieces)
            freq = batch["freq"].take(word_indices[offsets[:-1]])
            yield pa.record_batch({"pieces": runs, "freq": freq}).filter(
                np.diff(offsets) > 1
            )

    runs = words.mapInArrow(split_into_runs, "pieces array<string>, freq long")
    return runs.groupBy("pieces").agg(F.sum("freq").alias("freq"))


def _merged(pieces: Column, merges: Sequence[Merge]) -> Column:
    @F.arrow_udf("array<string>")
    def apply_merges_udf(words: pa.Array) -> pa.Array:
        return apply_merges(words, merges)

    return apply_merges_udf(pieces)
