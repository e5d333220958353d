import math
import random

import pytest

from lauda.llm.bigram_model import BigramModel
from lauda.llm.pitman_yor import SamplingConfig, fit_model, score_documents
from tests.llm.support import TEXT_SCHEMA, collect_by_id
from tests.support import assert_same_rows

# Training on "a b" allows only one Pitman-Yor seating arrangement: one table for each of the
# three tokens at both the unigram and bigram levels.
KNOWN = (0.5 + 2.5 / 4) / 4
UNKNOWN = 2.5 / 4 / 4
BACK_OFF = 1.5 / 2
SEEN_BIGRAM_PROB = 0.5 / 2 + BACK_OFF * KNOWN


@pytest.fixture(scope="module")
def two_words(table):
    return fit_model(
        table([(1, "a b")], TEXT_SCHEMA),
        SamplingConfig(burn_in=0, samples=1, discount=0.5),
    )


def test_saved_model_scores_match_sampler(table, store):
    rng = random.Random(0)
    sampling = SamplingConfig(burn_in=0, samples=2)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    docs_df = table(
        ((doc_id, " ".join(words[doc_id::40])) for doc_id in range(40)), TEXT_SCHEMA
    )
    fit_model(docs_df, sampling).save(store, "model")
    actual = collect_by_id(BigramModel.load(store, "model").score(docs_df), "score")
    expected = collect_by_id(score_documents(docs_df, sampling=sampling), "score")
    assert actual == pytest.approx(expected, abs=2e-4)


def test_backoff_for_unseen_bigrams_and_words_matches_manual_calculation(
    table, two_words, limit_broadcasts
):
    docs_df = table([(1, "A b"), (2, "b zz"), (None, None), (1, "A b")], TEXT_SCHEMA)
    log_probs = [
        3 * math.log10(SEEN_BIGRAM_PROB),
        math.log10(BACK_OFF**2 * KNOWN**2 * UNKNOWN),
    ]
    log_probs += [math.log10(BACK_OFF * KNOWN), log_probs[0]]
    assert_same_rows(
        two_words.perplexity_by_sweep(docs_df), [(1, 10 ** (-sum(log_probs) / 10))]
    )
    limit_broadcasts(0)
    expected = zip([1, 2, None, 1], [3, 3, 1, 3], [3, 2, 1, 3], log_probs)
    assert_same_rows(two_words.score(docs_df).drop("perplexity"), expected)


def test_handles_edge_case_rows_and_empty_input(awkward, no_documents, two_words):
    untrained_model = fit_model(no_documents, SamplingConfig(burn_in=0, samples=1))
    token_counts = (
        (row.doc_id, len((row.text or "").split()) + 1) for row in awkward.collect()
    )
    assert_same_rows(
        untrained_model.score(awkward),
        [(*id_and_count, 0, 0.0, 1.0) for id_and_count in token_counts],
    )
    assert two_words.score(no_documents).isEmpty()
