"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant for the words that follow
it. These share a parent restaurant, which has one customer for each of their tables. Seating
arrangements are drawn by Gibbs sampling, and a token's probability is its mean predictive
probability over the post-burn-in samples.

The model retains every word and bigram and is fully distributed:

- A *block* is a few megabytes of documents. It requests each of its distinct bigrams once.
- A *cell* of a square grid holds the bigrams whose two words hash to its row and column, so even
  the most frequent word is spread across a whole row and column.
- *Relays* route requests from blocks to cells when the number of cells exceeds the fan-out limit.
  They merge duplicate bigrams, which keeps messages large and limits fan-in.
- A *vocabulary shard* (ledger) holds a range of the vocabulary: the totals of each word's
  restaurant, and the word's seating in the parent.

This module orchestrates the shuffles between them, and ``restaurants`` implements their message
handlers. To score new texts later, ``fit_model`` exports the samples as tables that can be saved.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauda.functions.numbers import total
from lauda.llm import parcels, restaurants
from lauda.llm.bigram_model import PAIR_SCHEMA, WORD_SCHEMA, BigramModel
from lauda.llm.columns import ColumnOrName, null_to_empty, select_as
from lauda.llm.parcels import dispatch_messages, filter_by_kind, collect_counters
from lauda.llm.restaurants import MASS_UNIT, ModelParams, Sweep
from lauda.llm.seating import Prior, sample_dish_masses
from lauda.session import default_settings, materialize

_SCORE_COLUMNS = "n_tokens long, n_known long, log_counts double, score double"
_MIN_GRID_SIDE = 3
# A sweep's shuffle files are no longer needed once its result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampling and partitioning settings.

    The first ``burn_in`` sweeps are discarded and the next ``samples`` are averaged. If
    ``discount`` is unset, it is estimated per level from the number of dishes with one and two
    customers. ``block_bytes`` and ``cell_bytes`` set the amount of input text per block and per
    cell, which bounds task memory. ``fan_out`` limits the number of destinations each block or
    relay sends requests to and does not affect scores.
    """

    burn_in: int = 2
    samples: int = 3
    discount: float | None = None
    strength: float = 1.0
    seed: int = 0
    block_bytes: int = 8 * 2**20
    cell_bytes: int = 16 * 2**20
    fan_out: int = 4096

    def __post_init__(self):
        if self.burn_in < 0 or self.samples < 1 or self.strength <= 0:
            raise ValueError(
                "There must be a sample, no negative burn-in and a positive strength."
            )
        if self.discount is not None and not 0 < self.discount < 1:
            raise ValueError("The discount must lie between 0 and 1.")
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2.")


def score_documents(
    docs: DataFrame,
    learn: Column | bool = True,
    sampling: SamplingConfig | None = None,
    *,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Train on the rows where ``learn`` is true, then score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Words are
    identified by 64-bit hashes. Returns one row per input row: ``doc_id``, ``learned``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (training set size),
    ``score`` (log10 probability under the model) and ``perplexity``. ``base_score`` is the log10
    probability under a unigram baseline with add-one smoothing. Results are deterministic and
    independent of input partitioning.

    Texts are not truncated, and a null or empty text consists of just the end token. A null
    ``learn`` is treated as false. With no training rows, every token maps to the unknown word and
    both scores are 0. Null ids are passed through, and duplicate rows are counted separately.
    Identical texts get identical scores. Other columns are ignored, and empty input returns no rows.
    """
    sampling = sampling or SamplingConfig()
    rows = select_as(
        docs,
        doc_id=doc_id,
        learned=F.lit(learn).eqNullSafe(True),
        text=null_to_empty(text),
    )
    relays, cells, vocab_shards = _open(rows, sampling)
    model_params = _build_model_params(
        collect_counters(cells.union(vocab_shards)), sampling
    )
    responses = _compute_pair_probabilities(cells, vocab_shards, model_params, sampling)
    for relay_state in reversed(relays):
        relay_inputs = filter_by_kind(relay_state, "askers", "places").union(responses)
        responses = dispatch_messages(relay_inputs, restaurants.relay_answers)

    schema = StructType(
        [*rows.drop("text").schema, *StructType.fromDDL(_SCORE_COLUMNS)]
    )
    block_inputs = filter_by_kind(
        relays[0] if relays else cells, "rows", "layout"
    ).union(responses)
    scored = block_inputs.groupBy("to").applyInArrow(restaurants.score_block, schema)
    log_total = math.log10(model_params.tokens + model_params.types + 1)
    return scored.select(
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        F.lit(model_params.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def fit_model(
    docs: DataFrame,
    sampling: SamplingConfig | None = None,
    *,
    text: ColumnOrName = "text",
) -> BigramModel:
    """Fit the :func:`score_documents` model on all rows and return it as materialized tables.

    Texts are not truncated, a null or empty text consists of just the end token, and duplicate rows
    are counted separately. Other columns are ignored, and empty input gives an empty vocabulary.
    """
    sampling = sampling or SamplingConfig()
    _, cells, vocab_shards = _open(
        select_as(docs, learned=F.lit(True), text=null_to_empty(text)), sampling
    )
    model_params = _build_model_params(
        collect_counters(cells.union(vocab_shards)), sampling
    )
    sweeps, seatings = _run_gibbs_sampler(cells, vocab_shards, model_params, sampling)

    def build_pairs(messages: pa.Table) -> pa.Table:
        return restaurants.build_pair_table(messages, sampling.samples)

    def build_words(messages: pa.Table) -> pa.Table:
        return restaurants.build_word_table(messages, sampling.samples)

    # A cell's word hashes exist only in the messages it sent to the shards, so route those back to it.
    word_messages = filter_by_kind(cells, "words")
    returned_messages = word_messages.withColumns(
        {"to": F.col("sender"), "sender": F.col("to")}
    )
    cell_inputs = filter_by_kind(cells.union(seatings), "cell", "seating").union(
        returned_messages
    )
    shard_inputs = filter_by_kind(
        vocab_shards.union(seatings), "vocabulary", "parent_seating"
    ).union(word_messages)
    return BigramModel(
        _store(cell_inputs.groupBy("to").applyInArrow(build_pairs, PAIR_SCHEMA)),
        _store(shard_inputs.groupBy("to").applyInArrow(build_words, WORD_SCHEMA)),
        model_params,
        tuple(sweeps),
    )


def _open(
    rows: DataFrame, sampling: SamplingConfig
) -> tuple[list[DataFrame], DataFrame, DataFrame]:
    """Count bigrams and return the materialized messages of each relay level, the cells and the shards."""
    [(text_bytes,)] = rows.agg(total(F.octet_length("text"))).collect()
    grid_side = max(
        math.ceil(math.sqrt(text_bytes / sampling.cell_bytes)), _MIN_GRID_SIDE
    )

    # Sort within partitions so that a retried task produces the same blocks.
    sorted_rows = rows.sortWithinPartitions(*rows.columns).withColumn(
        "task", F.spark_partition_id()
    )
    first_span, *relay_spans = _compute_routing_spans(
        grid_side * grid_side, sampling.fan_out
    )
    split_blocks = partial(
        restaurants.cut_blocks,
        side=grid_side,
        span=first_span,
        block_bytes=sampling.block_bytes,
    )
    requests = sorted_rows.mapInArrow(split_blocks, parcels.MESSAGE_SCHEMA)
    relays = []
    for span in relay_spans:
        relay_handler = partial(restaurants.relay_pairs, side=grid_side, span=span)
        relays.append(_store(dispatch_messages(requests, relay_handler)))
        requests = filter_by_kind(relays[-1], "pairs")
    cells = _store(
        dispatch_messages(requests, partial(restaurants.open_cell, side=grid_side))
    )
    vocab_shards = _store(
        dispatch_messages(filter_by_kind(cells, "words"), restaurants.open_ledger)
    )
    return relays, cells, vocab_shards


def _compute_routing_spans(num_cells: int, fan_out: int) -> list[int]:
    """Return the span of each hop, using the fewest hops that reach every cell. The last span is 1."""
    num_hops = math.ceil(math.log(num_cells, fan_out))
    branching_factor = math.ceil(num_cells ** (1 / num_hops))
    return [branching_factor**power for power in reversed(range(num_hops))]


def _build_model_params(
    counters: dict[str, int], sampling: SamplingConfig
) -> ModelParams:
    def build_prior(level: str) -> Prior:
        singletons = counters.get(f"{level}_once", 0)
        doubletons = counters.get(f"{level}_twice", 0)
        return Prior(
            sampling.discount or (singletons + 1) / (singletons + 2 * doubletons + 2),
            sampling.strength,
        )

    corpus_counts = (counters.get(name, 0) for name in ("tokens", "types"))
    return ModelParams(
        build_prior("pairs"), build_prior("words"), *corpus_counts, sampling.seed
    )


def _compute_pair_probabilities(
    cells: DataFrame,
    vocab_shards: DataFrame,
    franchise: ModelParams,
    sampling: SamplingConfig,
) -> DataFrame:
    """Run the sampler and send each block the mean probability of every bigram it requested."""
    sweeps, seatings = _run_gibbs_sampler(cells, vocab_shards, franchise, sampling)
    shard_inputs = filter_by_kind(
        vocab_shards.union(seatings), "vocabulary", "readers", "parent_seating"
    )
    word_stats = dispatch_messages(
        shard_inputs, partial(restaurants.publish_figures, samples=len(sweeps))
    )
    cell_inputs = filter_by_kind(
        cells.union(seatings), "cell", "askers", "seating"
    ).union(word_stats)
    return dispatch_messages(
        cell_inputs,
        partial(restaurants.answer_blocks, franchise=franchise, sweeps=sweeps),
    )


def _run_gibbs_sampler(
    cells: DataFrame,
    vocab_shards: DataFrame,
    franchise: ModelParams,
    sampling: SamplingConfig,
) -> tuple[list[Sweep], DataFrame]:
    """Return the post-burn-in sweeps and their seatings. The chain starts with one table per dish.

    A bigram seen only once always has exactly one table, so only repeated bigrams are resampled.
    """
    repeated_pairs = _store(filter_by_kind(cells, "repeated"))
    vocab_state = filter_by_kind(vocab_shards, "vocabulary", "readers")
    rng = np.random.default_rng(sampling.seed)
    parent_tables = franchise.types
    cell_updates = vocab_state.limit(0)
    sweeps = []
    seatings = []
    for iteration in range(sampling.burn_in + sampling.samples + 1):
        sweep_kwargs = {"franchise": franchise, "number": iteration}
        weight = float(franchise.parent.draw_rate(parent_tables, rng)) / (
            franchise.types + 1
        )
        resample = partial(restaurants.reseat_parent, **sweep_kwargs, weight=weight)
        state = _store(dispatch_messages(vocab_state.union(cell_updates), resample))
        counters = collect_counters(state)
        parent_tables = counters.get("parent_tables", 0)
        sweep = Sweep(iteration, counters.get("parent_customers", 0), parent_tables)
        if iteration > sampling.burn_in:
            sweeps.append(sweep)
            seatings.append(state.withColumn("sender", F.lit(iteration).cast("long")))
        # The unknown word is not in any shard, but still contributes to the parent's mass.
        [unknown_mass] = sample_dish_masses(
            np.zeros(1), np.zeros(1), weight, franchise.parent.discount, rng
        )
        parent_mass = counters.get("parent_mass", 0) * MASS_UNIT + unknown_mass
        resample = partial(
            restaurants.reseat_cell, **sweep_kwargs, parent_mass=parent_mass
        )
        cell_updates = dispatch_messages(
            repeated_pairs.union(filter_by_kind(state, "weights")), resample
        )
    return sweeps, reduce(DataFrame.union, seatings)


def _store(df: DataFrame) -> DataFrame:
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df.select("*"))
