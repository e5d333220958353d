"""Message handlers for the distributed bigram model in ``pitman_yor``.

Each handler runs in one of four roles: a block holds a chunk of input rows, a relay pre-aggregates
requests, a cell holds a partition of the bigram counts, and a ledger holds a partition of the
vocabulary.

Requests are sent in sorted order and answered in the same order, so responses need no key. Relays,
cells and ledgers share an address range starting at 0; block addresses lie above it. A hop with a
given ``span`` routes a request to within that many addresses of its target cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lauda.llm import arrays
from lauda.llm.parcels import Mailbox
from lauda.llm.seating import Prior, sample_dish_masses, sample_table_counts

# Ledgers report their share of the parent's mass as integer multiples of this unit.
MASS_UNIT = 2.0**-16

_ADDRESSES_PER_TASK = 2**32
# Log probabilities are sent as integer multiples of this unit, so they are compact and sum exactly.
_LOG_UNIT = 2.0**-18
_PARENT, _CONTEXTS = range(2)


class ModelParams(NamedTuple):
    """Priors for the context and parent restaurants, and the size of the training corpus."""

    contexts: Prior
    parent: Prior
    tokens: int
    types: int
    seed: int


class Sweep(NamedTuple):
    """A Gibbs sweep's number and the parent restaurant's totals after it."""

    number: int
    customers: int
    tables: int


def cut_blocks(
    batches: Iterator[pa.RecordBatch], side: int, span: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a task's rows into blocks and yield each block's outgoing messages."""
    blocks = (
        batch[rows]
        for batch in batches
        for rows in arrays.iter_row_slices(batch["text"], block_bytes)
    )
    for block_index, block in enumerate(blocks):
        mailbox = Mailbox(
            (block["task"][0].as_py() + 1) * _ADDRESSES_PER_TASK + block_index
        )
        process_text_block(mailbox, block, side, span)
        yield from mailbox.outgoing().to_batches()


def process_text_block(
    mailbox: Mailbox, block: pa.RecordBatch, side: int, span: int
) -> None:
    """Block: send bigram counts to the cells and record which row each token belongs to."""
    hashes, tokens, row_indices = tokenise(block["text"])
    # Arrow would otherwise retain the memory of the split text, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    # The previous text's end-of-text token is the context of each text's first word.
    pairs, pair_idx = np.unique(
        np.roll(tokens, 1) * len(hashes) + tokens, return_inverse=True
    )
    contexts, words = (hashes[indices] for indices in np.divmod(pairs, len(hashes)))
    counts = np.bincount(
        pair_idx[np.asarray(block["learned"])[row_indices]], minlength=len(pairs)
    )

    salt = xxhash.xxh32_intdigest(b"%d" % mailbox.address) % span
    positions = _send_pair_requests(
        mailbox, (contexts, words, counts), side, span, salt
    )
    request_idx, row_idx = np.divmod(
        np.sort(positions[pair_idx] * len(block) + row_indices), len(block)
    )
    mailbox.keep("layout", question=request_idx, row=row_idx)
    mailbox.keep_bytes("rows", _serialise_batch(block.drop_columns(["text", "task"])))


def relay_pairs(mailbox: Mailbox, side: int, span: int) -> None:
    """Relay: merge duplicate bigram requests, record their senders and forward them."""
    if mailbox.address >= _ADDRESSES_PER_TASK:
        _retain_messages(mailbox, "rows", "layout")
        return
    hashes, context, word, count = _merge_pair_requests(mailbox)
    pairs = (hashes[context], hashes[word], count)
    salt = mailbox.address % span
    mailbox.keep("places", place=_send_pair_requests(mailbox, pairs, side, span, salt))


def relay_answers(mailbox: Mailbox) -> None:
    """Relay: fan each response out to all of its requesters."""
    requesters, positions, responses = map(
        mailbox.read, ("askers", "places", "answers")
    )
    response_idx = positions.place[requesters.pair]
    mailbox.send(
        "answers",
        requesters.block,
        cost=responses.cost[response_idx],
        count=responses.count[response_idx],
    )


def open_cell(mailbox: Mailbox, side: int) -> None:
    """Cell: aggregate bigram counts, record the requesters and send word totals to the ledgers."""
    if mailbox.address >= _ADDRESSES_PER_TASK:
        _retain_messages(mailbox, "rows", "layout")
        return
    hashes, context, word, count = _merge_pair_requests(mailbox)
    num_words = len(hashes)
    mailbox.keep("cell", context=context, word=word, count=count)
    mailbox.report(pairs_once=(count == 1).sum(), pairs_twice=(count == 2).sum())

    is_repeated = count > 1
    is_resampled = np.zeros(num_words, bool)
    is_resampled[context[is_repeated]] = is_resampled[word[is_repeated]] = True
    if is_repeated.any():
        resampled_idx = np.cumsum(is_resampled) - 1
        pair_cols = {
            "context": resampled_idx[context[is_repeated]],
            "word": resampled_idx[word[is_repeated]],
        }
        mailbox.keep("repeated", **pair_cols, count=count[is_repeated])
    mailbox.send(
        "words",
        _hash_range_index(hashes, side * side),
        hash=hashes,
        count=_sum_by_index(word, count, num_words),
        served=_sum_by_index(word, count > 0, num_words),
        dishes=_sum_by_index(context, count > 0, num_words),
        swept=is_resampled,
    )


def open_ledger(mailbox: Mailbox) -> None:
    """Ledger: aggregate each word's frequency and its distinct context and successor counts."""
    word_stats = mailbox.read("words")
    hashes, word_idx = _unique_with_inverse(word_stats.hash)
    count, num_contexts, num_successors = (
        _sum_by_index(word_idx, values, len(hashes))
        for values in (word_stats.count, word_stats.served, word_stats.dishes)
    )
    mailbox.keep("vocabulary", count=count, served=num_contexts, dishes=num_successors)
    mailbox.keep(
        "readers", cell=word_stats.sender, word=word_idx, swept=word_stats.swept
    )
    mailbox.report(tokens=count.sum(), types=np.count_nonzero(count))
    mailbox.report(
        words_once=(num_contexts == 1).sum(), words_twice=(num_contexts == 2).sum()
    )


def reseat_parent(
    mailbox: Mailbox, franchise: ModelParams, number: int, weight: float
) -> None:
    """Ledger: resample the parent's table counts and draw the weights for the next sweep.

    Each table in a context restaurant is a customer of the parent restaurant.
    """
    _retain_messages(mailbox, "seating")
    vocabulary = mailbox.read("vocabulary")
    readers = mailbox.read("readers")
    if vocabulary is None:
        return
    customers, own_tables, resampled_words = (
        vocabulary.served,
        vocabulary.dishes,
        readers.word[readers.swept],
    )
    if extra_tables := mailbox.read("further_tables"):
        customers = customers + _sum_by_index(
            resampled_words, extra_tables.serving, len(customers)
        )
        own_tables = own_tables + _sum_by_index(
            resampled_words, extra_tables.own, len(customers)
        )

    rng = np.random.default_rng([franchise.seed, _PARENT, number, mailbox.address])
    discount = franchise.parent.discount
    tables = sample_table_counts(
        customers, np.full(len(customers), weight), discount, rng
    )
    mailbox.keep(
        "parent_seating", customers=customers, tables=tables, own_tables=own_tables
    )
    mailbox.report(parent_customers=customers.sum(), parent_tables=tables.sum())

    masses = np.zeros(len(customers), np.float32)
    is_requested = np.zeros(len(customers), bool)
    is_requested[resampled_words] = True
    masses[is_requested] = sample_dish_masses(
        customers[is_requested], tables[is_requested], weight, discount, rng
    )
    # Only the total mass matters for in-vocabulary words that no cell requests, so pool them.
    is_pooled = (customers > 0) & ~is_requested
    pooled_counts = (
        counts[is_pooled].sum(keepdims=True) for counts in (customers, tables)
    )
    [pooled_mass] = sample_dish_masses(
        *pooled_counts, weight * is_pooled.sum(), discount, rng
    )
    mailbox.report(parent_mass=(masses.sum(dtype=np.float64) + pooled_mass) / MASS_UNIT)
    rates = franchise.contexts.draw_rate(own_tables, rng).astype(np.float32)
    mailbox.send(
        "weights",
        readers.cell[readers.swept],
        mass=masses[resampled_words],
        rate=rates[resampled_words],
    )


def reseat_cell(
    mailbox: Mailbox, franchise: ModelParams, number: int, parent_mass: float
) -> None:
    """Cell: resample bigram table counts and send the ledgers those beyond each bigram's first."""
    pairs = mailbox.read("repeated")
    weights = mailbox.read("weights")
    rng = np.random.default_rng([franchise.seed, _CONTEXTS, number, mailbox.address])
    parent_probs = weights.mass[pairs.word] / np.float64(parent_mass)
    pair_weights = weights.rate[pairs.context] * parent_probs
    tables = sample_table_counts(
        pairs.count, pair_weights, franchise.contexts.discount, rng
    )
    mailbox.keep("seating", tables=tables)
    extra_by_word = _sum_by_index(pairs.word, tables - 1, len(weights.mass))
    extra_by_context = _sum_by_index(pairs.context, tables - 1, len(weights.mass))
    mailbox.send(
        "further_tables", weights.sender, serving=extra_by_word, own=extra_by_context
    )


def publish_figures(mailbox: Mailbox, samples: int) -> None:
    """Ledger: send each cell the frequencies and sampled seating counts of its words."""
    vocabulary, readers, parent_seating = map(
        mailbox.read, ("vocabulary", "readers", "parent_seating")
    )
    word_stats = {"count": vocabulary.count[readers.word]}
    for name in ("customers", "tables", "own_tables"):
        for sample, values in enumerate(
            np.split(getattr(parent_seating, name), samples)
        ):
            word_stats[f"{name}_{sample}"] = values[readers.word]
    mailbox.send("figures", readers.cell, **word_stats)


def answer_blocks(
    mailbox: Mailbox, franchise: ModelParams, sweeps: list[Sweep]
) -> None:
    """Cell: average each bigram's predictive probability over samples and reply to requesters."""
    pairs, requesters, seating = map(mailbox.read, ("cell", "askers", "seating"))
    word_stats = vars(mailbox.read("figures"))
    counts = word_stats["count"]
    tables = np.minimum(pairs.count, 1)
    prob_sum = np.zeros(len(pairs.count))
    for sample, sweep in enumerate(sweeps):
        if seating:
            tables[pairs.count > 1] = np.split(seating.tables, len(sweeps))[sample]
        parent_counts = (
            word_stats[f"customers_{sample}"],
            word_stats[f"tables_{sample}"],
        )
        parent_probs = franchise.parent.predict(
            *parent_counts, sweep.customers, sweep.tables, 1 / (franchise.types + 1)
        )
        # Each token is the context of one other, so a context's customer count is its frequency.
        context_totals = (
            counts[pairs.context],
            word_stats[f"own_tables_{sample}"][pairs.context],
        )
        prob_sum += franchise.contexts.predict(
            pairs.count, tables, *context_totals, parent_probs[pairs.word]
        )
    neg_log_prob = np.rint(-np.log10(prob_sum / len(sweeps)) / _LOG_UNIT).astype(
        np.int64
    )
    mailbox.send(
        "answers",
        requesters.block,
        cost=neg_log_prob[requesters.pair],
        count=counts[pairs.word][requesters.pair],
    )


def score_block(received: pa.Table) -> pa.Table:
    """Block: aggregate the responses into per-row token counts and scores."""
    mailbox = Mailbox(received["to"][0].as_py(), received)
    layout = mailbox.read("layout")
    responses = mailbox.read("answers")
    rows = pa.ipc.open_stream(mailbox.bodies("rows")[1][0]).read_all()
    row_totals = {
        "n_tokens": np.bincount(layout.row),
        "n_known": _sum_by_index(
            layout.row, (responses.count > 0)[layout.question], len(rows)
        ),
        "log_counts": np.bincount(
            layout.row, np.log10(responses.count + 1)[layout.question]
        ),
        "score": np.bincount(layout.row, -responses.cost[layout.question]) * _LOG_UNIT,
    }
    for name, values in row_totals.items():
        rows = rows.append_column(name, pa.array(values))
    return rows


def build_pair_table(received: pa.Table, samples: int) -> pa.Table:
    """Cell: return one row per bigram, with its table count in each sample."""
    mailbox = Mailbox(received["to"][0].as_py(), received)
    pairs, seating, words = map(mailbox.read, ("cell", "seating", "words"))
    hashes = words.hash.view(np.int64)
    tables = np.ones((samples, len(pairs.count)), np.int64)
    if seating:
        tables[:, pairs.count > 1] = seating.tables.reshape(samples, -1)
    pair_cols = {"context": hashes[pairs.context], "word": hashes[pairs.word]}
    return pa.table(
        {**pair_cols, "count": pairs.count, "tables": _to_sample_lists(tables, samples)}
    )


def build_word_table(received: pa.Table, samples: int) -> pa.Table:
    """Ledger: return one row per word, with its parent seating and its table count as a context."""
    mailbox = Mailbox(received["to"][0].as_py(), received)
    vocabulary, parent_seating, words = map(
        mailbox.read, ("vocabulary", "parent_seating", "words")
    )
    columns = {"word": np.unique(words.hash).view(np.int64), "count": vocabulary.count}
    for name in ("customers", "tables", "own_tables"):
        columns[name] = _to_sample_lists(getattr(parent_seating, name), samples)
    return pa.table(columns)


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct token hashes, each token's index into them, and its row index."""
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = split_texts.flatten().dictionary_encode()
    # Words are never empty, so the empty string can serve as the end-of-text token.
    vocabulary = [*encoded.dictionary.cast(pa.large_binary()).to_pylist(), b""]
    vocabulary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
    )
    hashes, inverse = np.unique(vocabulary_hashes, return_inverse=True)
    word_ids = inverse[encoded.indices.to_numpy()]
    eos_id = inverse[-1]
    row_indices = pc.list_parent_indices(split_texts).to_numpy()
    lengths = np.bincount(row_indices[word_ids != eos_id], minlength=len(texts))
    tokens = np.insert(word_ids[word_ids != eos_id], np.cumsum(lengths), eos_id)
    return hashes, tokens, arrays.get_group_indices(lengths + 1)


def _to_sample_lists(values: np.ndarray, samples: int) -> pa.Array:
    """Reshape concatenated samples into one list per row."""
    rows = values.reshape(samples, -1).T
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1) * samples, rows.ravel())


def _send_pair_requests(
    mailbox: Mailbox, pairs: tuple[np.ndarray, ...], side: int, span: int, salt: int
) -> np.ndarray:
    """Route bigrams and their counts towards their cells, and return each response's position."""
    contexts, words, counts = pairs
    cell = _hash_range_index(contexts, side) * side + _hash_range_index(words, side)
    destinations = cell - cell % span + salt
    order = np.argsort(destinations, kind="stable")
    mailbox.send(
        "pairs",
        destinations[order],
        context=contexts[order],
        word=words[order],
        count=counts[order],
    )
    return _invert_permutation(order)


def _merge_pair_requests(mailbox: Mailbox) -> tuple[np.ndarray, ...]:
    """Deduplicate the requested bigrams and record their requesters.

    Return the token hashes, then each distinct bigram's context index, word index and total count.
    """
    requests = mailbox.read("pairs")
    hashes, inverse = _unique_with_inverse(
        np.concatenate([requests.context, requests.word])
    )
    context, word = np.split(inverse, 2)
    pairs, inverse = np.unique(context * len(hashes) + word, return_inverse=True)
    mailbox.keep("askers", block=requests.sender, pair=inverse)
    return (
        hashes,
        *np.divmod(pairs, len(hashes)),
        _sum_by_index(inverse, requests.count, len(pairs)),
    )


def _hash_range_index(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    return ((hashes >> 32) * num_ranges >> 32).astype(np.int64)


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.unique(values, return_inverse=True)``, but sort only the distinct values."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    return distinct[order], _invert_permutation(order)[encoded.indices.to_numpy()]


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _sum_by_index(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(index, values, size).astype(np.int64)


def _retain_messages(mailbox: Mailbox, *kinds: str) -> None:
    for kind in kinds:
        for body in mailbox.bodies(kind)[1]:
            mailbox.keep_bytes(kind, body)


def _serialise_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
