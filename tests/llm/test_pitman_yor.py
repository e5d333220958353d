import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lauda.llm import queries, seating, stirling
from lauda.llm.parcels import Mailbox
from lauda.llm.pitman_yor import SamplingConfig, score_documents
from tests.llm.support import TEXT_SCHEMA, collect_by_id, generate_text
from tests.support import assert_same_rows

FAST_SAMPLING_PARAMS = {"burn_in": 0, "samples": 2}


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def partitions(customers):
    """Yield the table sizes of every Chinese restaurant process (CRP) seating arrangement."""
    if not customers:
        yield []
        return
    for sizes in partitions(customers - 1):
        yield [*sizes, 1]
        for table_index in range(len(sizes)):
            yield [size + (i == table_index) for i, size in enumerate(sizes)]


def test_sampled_table_counts_match_exhaustive_enumeration():
    unnormalised_pmf = np.zeros(7)
    discount = 0.6
    weight = 1.3
    for sizes in partitions(6):
        seating_weight = math.prod(
            occupancy - discount for size in sizes for occupancy in range(1, size)
        )
        unnormalised_pmf[len(sizes)] += seating_weight * weight ** len(sizes)
    rng, n_samples = np.random.default_rng(0), 200_000
    samples = seating.sample_table_counts(
        np.full(n_samples, 6), np.full(n_samples, weight), discount, rng
    )
    assert np.bincount(samples) / n_samples == pytest.approx(
        unnormalised_pmf / unnormalised_pmf.sum(), abs=0.005
    )


@pytest.mark.parametrize(
    ("discount", "weight"), list(product([0.1, 0.5, 0.9], [0.01, 8, 300, 1e5]))
)
def test_table_counts_follow_exact_distribution_for_large_customer_counts(
    discount, weight
):
    log_weights = stirling.log_stirling(800, discount)[800] + np.arange(801) * math.log(
        weight
    )
    exact_pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    rng = np.random.default_rng(0)
    samples = seating.sample_table_counts(
        np.full(4_000, 800), np.full(4_000, weight), discount, rng
    )
    # Kolmogorov-Smirnov test: an exact sampler exceeds this critical value about 0.1% of the time.
    cdf_errors = np.cumsum(
        np.bincount(samples, minlength=801) / len(samples) - exact_pmf
    )
    assert np.abs(cdf_errors).max() < 1.95 / math.sqrt(len(samples))


@pytest.mark.parametrize(
    ("discount", "strength"), list(product([0.02, 0.5, 0.95], [0.1, 3.0]))
)
def test_sampled_probabilities_match_crp_predictive_distribution(discount, strength):
    prior = seating.Prior(discount, strength)
    rng = np.random.default_rng(0)
    customers = np.array([3, 1, 0])
    tables = np.array([2, 1, 0])
    repeats = 50
    tiled_counts = np.tile(customers, repeats), np.tile(tables, repeats)
    # Approximate the rate distribution by the medians of 200 equal-probability bins.
    rates = np.sort(prior.draw_rate(np.full(200_000, tables.sum()), rng))[500::1000]
    samples = [
        seating.sample_dish_masses(*tiled_counts, rate / 3, discount, rng)
        for rate in rates
    ]
    masses = np.reshape(samples, (-1, 3))
    probabilities = masses / masses.sum(axis=1, keepdims=True)
    joint_probs = 1
    next_states = [
        ((customers - discount * tables), tables, tables.sum()),
        ((strength + discount * tables.sum()) / 3, tables + 1, tables.sum() + 1),
    ]
    first_draw_probs = prior.predict(customers, tables, 4, tables.sum(), 1 / 3)
    repeat_draw_probs = sum(
        weight
        / (strength + 4)
        * prior.predict(customers + 1, dish_tables, 5, total_tables, 1 / 3)
        for weight, dish_tables, total_tables in next_states
    )
    for expected in (first_draw_probs, repeat_draw_probs):
        joint_probs = joint_probs * probabilities
        standard_error = joint_probs.std(axis=0) / math.sqrt(len(masses))
        assert (np.abs(joint_probs.mean(axis=0) - expected) < 4 * standard_error).all()


@pytest.mark.parametrize(
    ("discount", "weight"), list(product([0.05, 0.5, 0.95], [0.02, 0.7, 3]))
)
def test_empty_table_mass_follows_tilted_stable_distribution(discount, weight):
    zero_counts = np.zeros(50_000)
    rng = np.random.default_rng(0)
    masses = seating.sample_dish_masses(zero_counts, zero_counts, weight, discount, rng)
    for point in (0.1, 1, 10, 100):
        laplace_transform = math.exp(-weight / discount * ((1 + point) ** discount - 1))
        assert np.exp(-point * masses).mean() == pytest.approx(
            laplace_transform, abs=0.006
        )


@pytest.mark.parametrize(
    ("discount", "weight"), list(product([0.02, 0.5, 0.99], [40, 1e4, 1e9]))
)
def test_pooled_dish_mass_matches_cumulants_of_sum(discount, weight):
    zero_counts = np.zeros(200_000)
    rng = np.random.default_rng(0)
    std_dev = math.sqrt(weight * (1 - discount))
    standardised = (
        seating.sample_dish_masses(zero_counts, zero_counts, weight, discount, rng)
        - weight
    ) / std_dev
    moments = [(standardised**power).mean() for power in (1, 2, 3)]
    assert moments == pytest.approx(
        [0, 1, (2 - discount) / std_dev], abs=0.03, rel=0.05
    )


@pytest.mark.parametrize("discount", [0.01, 0.5, 0.99])
def test_stirling_integral_matches_recurrence(discount):
    tables = np.arange(1, 601)
    actual = stirling.log_seating_weights(
        np.full(600, 600), tables, discount
    ) + math.lgamma(601)
    assert actual == pytest.approx(
        stirling.log_stirling(600, discount)[600, 1:], abs=1e-6
    )

    tables = np.geomspace(2, 10**9, 50).astype(np.int64)
    customers = np.full(50, 10**9)
    new_table_term, existing_table_term = (
        stirling.log_seating_weights(customers, t, discount)
        for t in (tables - 1, tables)
    )
    from_recurrence = np.logaddexp(
        new_table_term, existing_table_term + np.log(customers - discount * tables)
    )
    from_integral = stirling.log_seating_weights(
        customers + 1, tables, discount
    ) + math.log(10**9 + 1)
    assert from_integral == pytest.approx(from_recurrence, abs=1e-4)


def test_mailbox_round_trips_columns_in_sender_order():
    rng, sender = np.random.default_rng(0), Mailbox(7)
    columns = {
        "hashes": rng.choice(rng.integers(2**64, size=20, dtype=np.uint64), 100),
        "rising": np.sort(rng.integers(-(2**63), 2**63, 100)),
        "weights": rng.random(100, np.float32),
        "flags": rng.random(100) < 0.5,
    }
    sender.send("x", np.repeat([0, 3], [1, 99]), **columns)
    received = Mailbox(3, sender.outgoing().slice(1)).read("x")
    assert all(
        (getattr(received, name) == values[1:]).all()
        for name, values in columns.items()
    )
    assert set(received.sender) == {7}


def test_scores_match_closed_form_when_seating_is_unique(table):
    docs = table([(0, "a B"), (1, "b\tz")], TEXT_SCHEMA)
    config = SamplingConfig(discount=0.5, strength=2.0, **FAST_SAMPLING_PARAMS)
    new_table_weight = (2 + 0.5 * 3) / 4
    p_known = (0.5 + new_table_weight) / (2 + 3)
    p_unknown = new_table_weight / (2 + 3)
    p_seen_bigram = (0.5 + 2.5 * p_known) / 3
    backoff_weight = 2.5 / 3
    expected = [
        p_seen_bigram**3,
        (backoff_weight * p_known) * (backoff_weight * p_unknown) * p_known,
    ]
    scored_rows = sorted(score_documents(docs, F.col("doc_id") == 0, config).collect())
    assert [10**row.score for row in scored_rows] == pytest.approx(expected, rel=1e-4)
    assert scored_rows[0].perplexity == pytest.approx(1 / p_seen_bigram, rel=1e-4)


def test_frequent_context_predicts_empirical_word_frequencies(table):
    words = "abcde"
    rng = np.random.default_rng(0)
    training_rows = [
        (None, " ".join(rng.choice(list(words), 4, p=[0.8] + [0.05] * 4)))
        for _ in range(900)
    ]
    # The probes share a prefix, so the ratio of their probabilities isolates the final words.
    probes = ["? a", *(f"? a {word}" for word in words)]
    docs = table([*training_rows, *zip(probes, probes)], "doc_id string, text string")
    scored_df = score_documents(
        docs, F.isnull("doc_id"), SamplingConfig(discount=0.5, **FAST_SAMPLING_PARAMS)
    )
    text_probs = {
        text: 10**score for text, score in collect_by_id(scored_df, "score").items()
    }

    last_word_counts = Counter(text[-1] for _, text in training_rows)
    word_counts = Counter(word for _, text in training_rows for word in text.split())
    end_probs = {word: last_word_counts[word] / word_counts[word] for word in words}
    prefix_prob = text_probs["? a"] / end_probs["a"]
    next_word_prob = (
        sum(text_probs[f"? a {word}"] / end_probs[word] for word in words) / prefix_prob
    )
    assert next_word_prob + end_probs["a"] == pytest.approx(1, abs=0.01)
    bigram_counts = Counter(
        bigram for _, text in training_rows for bigram in pairwise(text.split())
    )
    assert text_probs["? a a"] / text_probs["? a"] == pytest.approx(
        bigram_counts["a", "a"] / word_counts["a"], rel=0.01
    )


def reference_scores(training_texts, texts, discount, sweeps=60):
    """Score texts with a sequential Gibbs sampler for a Chinese restaurant franchise of strength 1."""
    rng = random.Random(0)
    table_sizes = defaultdict(list)
    customers = Counter()
    tables = Counter()
    training_bigrams = [
        bigram for text in training_texts for bigram in pairwise([b"", *tokens(text)])
    ]
    uniform_prob = 1 / (len({word for _, word in training_bigrams}) + 1)

    def get_table_weights(context, word):
        parent_prob = uniform_prob if context is None else predict_prob(None, word)
        new_table_weight = (1 + discount * tables[context]) * parent_prob
        return [
            *(size - discount for size in table_sizes[context, word]),
            new_table_weight,
        ]

    def predict_prob(context, word):
        return sum(get_table_weights(context, word)) / (1 + customers[context])

    def update_seating(context, word, delta):
        sizes = table_sizes[context, word]
        weights = get_table_weights(context, word) if delta > 0 else [*sizes, 0]
        [table_index], new_sizes = rng.choices(range(len(weights)), weights), [
            *sizes,
            0,
        ]
        new_sizes[table_index] += delta
        table_sizes[context, word] = list(filter(None, new_sizes))
        customers[context] += delta
        if len(table_sizes[context, word]) != len(sizes):
            tables[context] += delta
            if context is not None:
                update_seating(None, word, delta)

    bigrams_per_text = [list(pairwise([b"", *tokens(text)])) for text in texts]
    prob_sums = Counter()
    for sweep in range(2 * sweeps):
        for bigram in training_bigrams:
            if sweep:
                update_seating(*bigram, -1)
            update_seating(*bigram, 1)
        if sweep >= sweeps:
            prob_sums.update(
                {
                    bigram: predict_prob(*bigram)
                    for bigrams in bigrams_per_text
                    for bigram in bigrams
                }
            )
    return [
        sum(math.log10(prob_sums[bigram] / sweeps) for bigram in bigrams)
        for bigrams in bigrams_per_text
    ]


def test_scores_match_reference_sampler_on_repetitive_text(table):
    rng = random.Random(1)
    words = [f"w{rank}" for rank in range(40)]
    weights = [1 / (rank + 1) ** 1.8 for rank in range(40)]
    texts = [" ".join(rng.choices(words, weights, k=100)) for _ in range(20)]
    docs = table(enumerate(texts), TEXT_SCHEMA)
    scored_rows = sorted(
        score_documents(
            docs, F.col("doc_id") < 15, SamplingConfig(discount=0.6)
        ).collect()
    )
    expected = reference_scores(texts[:15], texts, 0.6)
    assert [row.score for row in scored_rows] == pytest.approx(expected, rel=0.02)


def test_job_counts_tokens_exactly_and_beats_unigram_baseline_on_held_out_text(
    spark, medium_corpus
):
    texts = collect_by_id(
        spark.read.parquet(f"{medium_corpus}/documents.parquet"), "text"
    )
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    train_counts = Counter(
        token
        for doc_id in texts
        if not held_out[doc_id]
        for token in tokens(texts[doc_id])
    )
    train_tokens = train_counts.total()

    def compute_expected_row(doc_id):
        token_counts = np.array(
            [train_counts[token] for token in tokens(texts[doc_id])]
        )
        base_score = np.log10(
            (token_counts + 1) / (train_tokens + len(train_counts) + 1)
        ).sum()
        return (
            doc_id,
            held_out[doc_id],
            len(token_counts),
            int(np.count_nonzero(token_counts)),
            train_tokens,
            float(base_score),
        )

    rows = queries.language_model_scores(spark, medium_corpus).collect()
    assert_same_rows([row[:6] for row in rows], map(compute_expected_row, texts))
    model_score, base_score = (
        sum(row[column] for row in rows if row.held_out)
        for column in ("score", "base_score")
    )
    assert base_score * 0.9 < model_score < 0


def test_scores_are_independent_of_block_size_fan_out_and_partitioning(table):
    docs = table(
        [(doc_id, generate_text(doc_id % 40, 200)) for doc_id in range(60)], TEXT_SCHEMA
    )
    is_training = F.col("doc_id") % 9 != 0
    baseline_df = score_documents(
        docs.coalesce(1), is_training, SamplingConfig(**FAST_SAMPLING_PARAMS)
    )
    small_block_config = SamplingConfig(
        block_bytes=4_000, fan_out=2, **FAST_SAMPLING_PARAMS
    )
    assert_same_rows(
        score_documents(docs.repartition(5), is_training, small_block_config),
        baseline_df,
    )


def test_handles_edge_case_rows(awkward):
    rows = score_documents(
        awkward,
        F.col("doc_id") < 11,
        SamplingConfig(cell_bytes=50_000, **FAST_SAMPLING_PARAMS),
    ).collect()
    expected = [
        (row.doc_id, row.doc_id in range(11), len(tokens(row.text)))
        for row in awkward.collect()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(
        -math.inf < row.score < 0 and row.train_tokens == 9 * 61 + 3 for row in rows
    )
    assert len({row.score for row in rows if row.n_tokens == 1}) == 1


def test_handles_empty_training_set_and_empty_input(table, no_documents):
    untrained_df = score_documents(
        table([(1, "a b")], TEXT_SCHEMA), False, SamplingConfig(**FAST_SAMPLING_PARAMS)
    )
    assert_same_rows(untrained_df, [(1, False, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert (
        score_documents(
            no_documents, True, SamplingConfig(**FAST_SAMPLING_PARAMS)
        ).count()
        == 0
    )
