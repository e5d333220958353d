"""Mine collocations with a vertically partitioned, word-level suffix tree.

The suffix tree of a corpus is too large for one machine, but its subtrees are independent (Mansour,
Allam, Skiadopoulos and Kalnis, 2011). Prefixes are counted, and any with too many suffixes are
split by their next word until none is oversized. The prefixes are then packed into groups that fit
a memory budget. Each group builds its subtrees to the maximum phrase length, and a phrase's count
is the sum of the leaves under its node. A heavily skewed phrase is split to full length, so it is
only ever shuffled as partial counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauda.functions.numbers import integer_divide, total
from lauda.llm import arrays, suffix_trees
from lauda.llm.columns import ColumnOrName, column, null_to_empty, select_as
from lauda.llm.hash_filters import build_filter
from lauda.llm.language import UNDETERMINED
from lauda.operators.joins import lookup, salted_join
from lauda.operators.ranking import top_n_per_group
from lauda.session import materialize, task_count

SCORE_SCALE = 1_000_000

_BLOCK_BYTES = 4 * 2**20
_BINS_PER_GROUP, _BINS_PER_SHELF = 16, 4096
_SLICES_MERGED_AT_ONCE = 256


class PhraseCounts(NamedTuple):
    """Materialized tables of frequent ``phrases`` and of the total word count ``n`` per language.

    ``phrases`` has the columns ``lang``, ``phrase``, ``words`` (length in words) and ``count``.
    """

    phrases: DataFrame
    languages: DataFrame


def count_phrases(
    docs: DataFrame,
    *,
    max_words: int = 4,
    min_count: int = 30,
    group_suffixes: int = 1_000_000,
    text: ColumnOrName = "text",
    lang: ColumnOrName = "lang",
) -> PhraseCounts:
    """Count exactly, per language, all phrases of 1 to ``max_words`` words that reach ``min_count``.

    Text is ASCII-lowercased, split into segments at line breaks and ``.,;:!?``, and tokenized on
    spaces and tabs. Phrases do not cross segment boundaries, and occurrences may overlap.
    ``group_suffixes`` is the per-task memory budget in suffixes (about 200 bytes each) and does
    not affect the result.

    Texts are not truncated, and a null or empty text has no words. A null language becomes ``und``.
    Duplicate rows are all counted, other columns are ignored, and empty input returns no rows.
    """
    if max_words < 2 or min_count < 1 or group_suffixes < 4:
        raise ValueError(
            "max_words must be at least 2, min_count 1 and group_suffixes 4."
        )
    language = F.coalesce(column(lang).cast("string"), F.lit(UNDETERMINED))
    texts = select_as(docs, lang=language, text=null_to_empty(text))
    has_subtree = F.col("words") < max_words
    is_oversized = F.col("count") > group_suffixes // 4

    level_dfs, split_filters = [], []
    while len(level_dfs) == len(split_filters):
        partial_counts_df = _scan(
            texts, suffix_trees.count_prefixes, split_filters, suffix_trees.NODE_SCHEMA
        )
        counts_df = partial_counts_df.groupBy("lang", "phrase", "words").agg(
            F.sum("count").alias("count")
        )
        level_dfs.append(materialize(counts_df))
        if not (
            oversized_df := level_dfs[-1].filter(has_subtree & is_oversized)
        ).isEmpty():
            split_filter = build_filter(oversized_df, F.xxhash64("phrase"))
            split_filters.append(docs.sparkSession.sparkContext.broadcast(split_filter))
    prefixes = reduce(DataFrame.union, level_dfs)

    def build_subtrees(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(suffix_trees.find_frequent_nodes(group, min_count))

    bin_id, groups_df = _pack(
        prefixes.filter(has_subtree & ~is_oversized), group_suffixes
    )
    extract_branches = partial(suffix_trees.cut_branches, depth=max_words)
    branches_df = _scan(
        texts, extract_branches, split_filters, suffix_trees.BRANCH_SCHEMA
    ).withColumn("bin", bin_id)
    grouped_branches = lookup(
        branches_df, groups_df, ["bin"], "inner", frequency="suffixes"
    ).groupBy("group")
    nodes_df = grouped_branches.applyInArrow(build_subtrees, suffix_trees.NODE_SCHEMA)
    phrases_df = nodes_df.union(prefixes.filter(F.col("count") >= min_count))
    return PhraseCounts(
        materialize(phrases_df.withColumn("phrase", F.col("phrase").cast("string"))),
        materialize(level_dfs[0].groupBy("lang").agg(F.sum("count").alias("n"))),
    )


def rank_collocations(
    counts: PhraseCounts, top_k: int = 2000, nested_pct: int = 80
) -> DataFrame:
    """Return the ``top_k`` multi-word phrases per language, ranked by association strength.

    A phrase with count ``a`` can be split into left and right parts with counts ``l`` and ``r``.
    Its ``score`` is the minimum Dice coefficient over all splits, in integer millionths, and ties
    use the first split. A phrase is excluded if a longer phrase containing it has at least
    ``nested_pct`` percent of its count. Ties in ``rank`` are broken by higher count, then by phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    phrase, split_pos = F.col("phrase"), F.col("cut")
    splits_df = (
        counts.phrases.filter(F.col("words") > 1)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("l_part", _take_words(phrase, split_pos))
        .withColumn("r_part", _take_words(phrase, split_pos - F.col("words")))
        .withColumnRenamed("count", "a")
    )
    parts_df = splits_df.select(
        "lang", F.explode(F.array("l_part", "r_part")).alias("phrase"), "a"
    )
    part_stats_df = materialize(
        parts_df.groupBy("lang", "phrase")
        .agg(F.count("*").alias("uses"), F.max("a").alias("longer"))
        .join(counts.phrases, ["lang", "phrase"])
    )
    # Prefixes and suffixes suffice: an infix also starts or ends a phrase that is at least as common.
    nested_df = part_stats_df.filter(
        _to_wide_count("longer") * 100 >= _to_wide_count("count") * nested_pct
    )
    splits_df = splits_df.join(nested_df, ["lang", "phrase"], "left_anti")
    for side in ("l", "r"):
        part_counts_df = select_as(
            part_stats_df,
            lang="lang",
            uses="uses",
            **{f"{side}_part": "phrase", side: "count"},
        )
        splits_df = salted_join(
            splits_df, part_counts_df, ["lang", f"{side}_part"], frequency="uses"
        ).drop("uses")

    dice_score = integer_divide(
        _to_wide_count("a") * (2 * SCORE_SCALE),
        _to_wide_count("l") + _to_wide_count("r"),
    ).alias("score")
    weakest_split = F.min(F.struct(dice_score, "cut", "l", "r")).alias("weakest")
    scored_df = (
        splits_df.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("*", "weakest.*")
    )
    ranked_df = _top_k_per_language(scored_df.drop("weakest"), top_k).join(
        counts.languages, "lang"
    )
    return ranked_df.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _scan(
    texts: DataFrame,
    process_block: Callable[..., Iterator[pa.RecordBatch]],
    split_filters: Sequence[Broadcast],
    schema: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [broadcast.value for broadcast in split_filters]
        for batch in batches:
            for row_slice in arrays.iter_row_slices(batch["text"], _BLOCK_BYTES):
                yield from filter(len, process_block(batch[row_slice], filters))

    return texts.mapInArrow(process_batches, schema)


def _pack(prefixes: DataFrame, budget: int) -> tuple[Column, DataFrame]:
    """Return the bin expression and a materialized table of ``group`` and ``suffixes`` per ``bin``.

    Prefixes are hashed into small bins, which are packed into groups by cumulative suffix count
    within each shelf (a contiguous range of bins). A group is closed at half the budget, which
    leaves room for its last bin. A small corpus uses smaller groups so that every task gets work.
    """
    [(total_suffixes,)] = prefixes.agg(total("count")).collect()
    target_size = min(
        budget // 2, total_suffixes // (4 * task_count(prefixes.sparkSession)) + 1
    )
    bin_id = F.pmod(
        F.xxhash64("lang", "phrase"),
        F.lit(_BINS_PER_GROUP * (total_suffixes // target_size + 1)),
    )
    shelf_window = Window.partitionBy(integer_divide(F.col("bin"), _BINS_PER_SHELF))
    preceding_suffixes = F.sum("suffixes").over(shelf_window.orderBy("bin")) - F.col(
        "suffixes"
    )
    groups_df = (
        prefixes.groupBy(bin_id.alias("bin"))
        .agg(F.sum("count").alias("suffixes"))
        .withColumn("place", integer_divide(preceding_suffixes, target_size))
        .withColumn(
            "group", F.min("bin").over(shelf_window.orderBy("place").rangeBetween(0, 0))
        )
    )
    return bin_id, materialize(groups_df.drop("place"))


def _top_k_per_language(scored_df: DataFrame, top_k: int) -> DataFrame:
    """Select the top k in stages over hash slices, to avoid sorting a whole language in one task."""
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    num_slices = task_count(scored_df.sparkSession)
    while num_slices > 1:
        sliced_df = scored_df.withColumn(
            "slice", F.pmod(F.xxhash64("phrase"), F.lit(num_slices))
        )
        scored_df = top_n_per_group(
            sliced_df, top_k, order_by, "rank", ["lang", "slice"]
        )
        num_slices = math.ceil(num_slices / _SLICES_MERGED_AT_ONCE)
    return top_n_per_group(scored_df, top_k, order_by, "rank", ["lang"])


def _take_words(phrase: Column, count: Column) -> Column:
    """Return the first ``count`` words of a phrase, or the last ``-count`` if it is negative."""
    return F.call_function("substring_index", phrase, F.lit(" "), count)


def _to_wide_count(count: str) -> Column:
    """Cast a count column to decimal so that products can exceed 64 bits without overflow."""
    return F.col(count).cast("decimal(20, 0)")
