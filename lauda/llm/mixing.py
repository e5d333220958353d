"""Mix sources to target weights by selecting whole documents to fit each source's token budget.

Each source is repeated for as many full epochs as its target allows. Filling the remaining budget
is a subset-sum problem. It is solved on the histogram of document lengths rather than on
individual documents, because a source of n tokens has fewer than sqrt(2n) + 1 distinct lengths.
Seeded sampling then selects the required number of documents of each length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lauda.functions.numbers import integer_divide
from lauda.llm.columns import (
    ColumnOrName,
    column,
    select_as,
    seeded_uniform,
    word_count,
)
from lauda.llm.ranks import with_rank
from lauda.llm.rows import row_key, join_decisions
from lauda.operators.joins import salted_join
from lauda.session import materialize

EXCHANGE_LIMIT = 256


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: ColumnOrName = "source"
) -> DataFrame:
    """Assign weights round-robin to the distinct sources, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(value) for value in cycle])[source_index % len(cycle)]
    return select_as(docs, source=source).distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    exchange: int = EXCHANGE_LIMIT,
    doc_id: ColumnOrName = "doc_id",
    source: ColumnOrName = "source",
    size: ColumnOrName | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The total budget, ``budget`` times the corpus size, is split across sources according to
    ``weights``, a table of ``source`` and ``weight``. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed to the other sources. ``size`` is a document's
    length in tokens and defaults to the word count of ``text``. ``exchange`` is passed to
    ``fit_budget``.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
    ``target``, ``copies`` and the number of tokens ``taken``. The result is deterministic.

    A null source is treated as a regular source, and sources without a positive weight are
    excluded from the mix. Null or empty texts have size 0 and are only included in full epochs.
    Documents are never truncated, so a source with few documents may miss its target; if two totals
    are equally close, the lower is chosen. The seed determines which documents of a given length
    are selected. Duplicate rows and null ids count as separate documents. Other columns are
    ignored, and empty input returns no rows.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1."
        )
    length = word_count("text") if size is None else F.greatest(column(size), F.lit(0))
    doc_sizes = materialize(
        select_as(docs, doc_id=doc_id, source=source, size=length.cast("long"))
    )
    quotas = materialize(
        _compute_quotas(doc_sizes, weights, budget, max_epochs, seed, exchange)
    )

    stratified = doc_sizes.select(
        "doc_id",
        F.struct("source", "size").alias("stratum"),
        seeded_uniform(seed, "doc_id").alias("draw"),
    )
    with_quotas = materialize(
        salted_join(stratified, quotas, ["stratum"], frequency="count")
    )
    # Rank the n documents of each stratum in sqrt(n) buckets of about sqrt(n) rows each.
    ranked = with_rank(
        with_quotas, ["stratum"], "draw", ["doc_id"], F.ceil(F.sqrt("count"))
    )
    copies = F.col("epochs") + (F.col("rank") < F.col("quota")).cast("long")
    return ranked.select(
        "doc_id",
        "stratum.*",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("stratum.size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, *, doc_id: ColumnOrName = "doc_id", **options
) -> DataFrame:
    """Return each input row, with all its columns, repeated as many times as ``plan_mix`` specifies."""
    key = row_key(doc_id)
    plan = plan_mix(docs, weights, doc_id=key, **options)
    repeated_ids = F.explode(F.array_repeat("doc_id", F.col("copies").cast("int")))
    return join_decisions(docs, key, plan.select(repeated_ids.alias("doc_id")))


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int,
    exchange: int = EXCHANGE_LIMIT,
) -> np.ndarray:
    """Return how many documents of each length to select so their token total is closest to the budget.

    The initial allocation is proportional, which preserves the length distribution and misses the
    budget by less than one document. A bounded knapsack then refines it by adding and removing
    documents. The search window widens until the budget is met, up to ``exchange`` times the
    longest document, so the result is optimal for budgets up to that size.
    """
    selected, remainder = np.zeros_like(counts), 0.0
    if not (total_tokens := int(lengths @ counts)):
        return selected
    for index in np.argsort(-lengths)[: np.count_nonzero(lengths)]:
        remainder += budget / total_tokens * counts[index] * lengths[index]
        selected[index] = min(counts[index], int(remainder / lengths[index]))
        remainder -= selected[index] * lengths[index]

    length_gcd = int(np.gcd.reduce(lengths))
    scaled_lengths = lengths // length_gcd
    gap = (budget - int(lengths @ selected)) / length_gcd
    window = 2 * int(scaled_lengths.max())
    max_window = (
        min(exchange * int(scaled_lengths.max()), budget // length_gcd) + window
    )
    while True:
        deltas = _solve_bounded_knapsack(
            scaled_lengths, counts - selected, selected, gap, window, seed
        )
        if scaled_lengths @ deltas == math.ceil(gap - 0.5) or window == max_window:
            return selected + deltas
        window = min(4 * window, max_window)


def _solve_bounded_knapsack(
    lengths: np.ndarray,
    unselected: np.ndarray,
    selected: np.ndarray,
    gap: float,
    window: int,
    seed: int,
) -> np.ndarray:
    """Return the count deltas whose token total is closest to ``gap``, preferring the lower on ties."""
    items = []
    for sign, available in ((1, unselected), (-1, selected)):
        for index in np.flatnonzero(lengths):
            # Binary splitting: items of 1, 2, 4, ... documents can sum to any available count.
            remaining = min(available[index], window // lengths[index])
            step = 1
            while remaining > 0:
                items.append((index, sign * min(step, remaining)))
                remaining, step = remaining - step, 2 * step

    # Index i of the DP tables represents a change of i - window tokens.
    reachable = np.zeros(2 * window + 1, bool)
    last_item = np.zeros(2 * window + 1, np.int32)
    reachable[window] = True
    for item_id in np.random.default_rng(seed).permutation(len(items)):
        if reachable.take(window + math.ceil(gap - 0.5), mode="clip"):
            break
        index, count = items[item_id]
        weight = lengths[index] * count
        low = max(weight, 0)
        high = len(reachable) + min(weight, 0)
        newly_reachable = reachable[low - weight : high - weight] & ~reachable[low:high]
        new_indices = low + np.flatnonzero(newly_reachable)
        reachable[new_indices], last_item[new_indices] = True, item_id

    totals = np.flatnonzero(reachable) - window
    total = totals[np.abs(totals - gap).argmin()]
    deltas = np.zeros_like(selected)
    while total:
        index, count = items[last_item[window + total]]
        deltas[index] += count
        total -= lengths[index] * count
    return deltas


def _compute_quotas(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    seed: int,
    exchange: int,
) -> DataFrame:
    """Compute the document ``count``, full ``epochs`` and extra ``quota`` per source and length."""

    def fit_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        histogram = group["size"].to_numpy(), group["count"].to_numpy()
        quota = fit_budget(*histogram, group["rest"][0].as_py(), seed, exchange)
        return group.append_column("quota", pa.array(quota))

    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    histogram = doc_sizes.groupBy(source_key, "size").count()
    sources = doc_sizes.groupBy(source_key).agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(source_key).agg(F.max("weight").alias("weight"))
    weighted_sources = sources.join(source_weights, "origin", "left")
    target_tokens = F.round("target").cast("long")
    epoch_tokens = F.greatest("source_size", F.lit(1))
    targets = _allocate_source_budgets(
        weighted_sources, budget, max_epochs
    ).withColumns(
        {
            "epochs": integer_divide(target_tokens, epoch_tokens),
            "rest": target_tokens % epoch_tokens,
        }
    )
    solver_input = histogram.join(targets, "origin")
    schema = solver_input.withColumn("quota", F.lit(None).cast("long")).schema
    quotas = solver_input.groupBy("origin").applyInArrow(fit_source_quotas, schema)
    stratum = F.struct("origin.source", "size").alias("stratum")
    return quotas.select(stratum, "count", "source_size", "target", "epochs", "quota")


def _allocate_source_budgets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget across sources (one row each) by water-filling, respecting their caps.

    Sources saturate in ascending order of cap / weight. Each row computes a candidate rate, the
    remaining budget per unit of weight if all preceding sources are saturated. The actual rate is
    the maximum of these candidates.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    running_window = Window.orderBy(F.try_divide(cap, weight), "origin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = budget * F.sum("source_size").over(full_window) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = F.sum(weight).over(full_window) - (
        F.sum(weight).over(running_window) - weight
    )
    with_rates = sources.withColumn(
        "rate", F.coalesce(F.try_divide(remaining_budget, remaining_weight), F.lit(0.0))
    )
    target = F.least(cap, weight * F.max("rate").over(full_window))
    return with_rates.select("origin", "source_size", target.alias("target"))
