"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed character n-grams, counted from all
labelled texts. A document is a sequence of short segments, each drawn from one of its languages.
Expectation-maximisation (EM) estimates the language proportions, and a language is added to a
document only if it improves the likelihood by more than a penalty (after Lui, Lau and Baldwin,
2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauda.llm import arrays
from lauda.llm.columns import ColumnOrName, column, select_as
from lauda.operators.joins import get_broadcast_limit
from lauda.session import materialize

UNDETERMINED = "und"
TOLERANCE = 1e-3

_NGRAM_ORDERS = (1, 3, 5)
_BUCKET_BITS = 18
_NGRAM_HASH_BASE = np.uint32(0x9E3779B1)
_SEGMENT_CHARACTERS = 48
_SMOOTHING = 0.01
_CELL_BYTES, _LANGUAGES_IN_A_TASK = 8, 16
# N-grams overlap, so an unscaled product of their probabilities would overcount each character.
_TEMPERATURE = 2.0 * len(_NGRAM_ORDERS)
_ANY_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, proportions: map<string, double>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities of the n-gram buckets for each of the ``languages``.

    ``seen`` holds each language's observed buckets and their log probabilities. All other buckets
    fall back to the log probabilities in ``unseen``.
    """

    languages: tuple[str, ...]
    seen: tuple[tuple[np.ndarray, np.ndarray], ...]
    unseen: np.ndarray


def fit_language_profiles(
    docs_df: DataFrame, *, text: ColumnOrName = "text", lang: ColumnOrName = "lang"
) -> LanguageProfiles:
    """Fit n-gram profiles for any number of languages from all labelled texts.

    Texts are counted in full, including duplicates. Rows with no label or no letters are ignored.
    The profiles are broadcast to every executor, so their size is checked first. If they exceed the
    broadcast limit, adjacent buckets are merged until they fit, without dropping any n-gram counts.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = {}

        def flush_counts(language: str) -> pa.RecordBatch:
            buckets = np.flatnonzero(counts := counts_by_language.pop(language))
            columns = [
                pa.repeat(language, len(buckets)),
                buckets.astype(np.int32),
                counts[buckets],
            ]
            return pa.record_batch(columns, ["lang", "bucket", "count"])

        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                counts = counts_by_language.setdefault(
                    language, np.zeros(2**_BUCKET_BITS, np.int64)
                )
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for row_slice in arrays.iter_row_slices(texts):
                    slice_counts = np.bincount(
                        _hash_ngram_buckets(texts[row_slice])[0].ravel()
                    )
                    counts[: len(slice_counts)] += slice_counts
                if len(counts_by_language) > _LANGUAGES_IN_A_TASK:
                    yield flush_counts(language)
        yield from map(flush_counts, list(counts_by_language))

    labelled_df = select_as(
        docs_df, lang=column(lang).cast("string"), text=text
    ).dropna(subset="lang")
    counts_df = labelled_df.mapInArrow(
        count_ngrams, "lang string, bucket int, count long"
    )
    for bucket_bits in range(_BUCKET_BITS, 0, -1):
        counts_df = materialize(
            counts_df.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
        )
        if counts_df.count() * _CELL_BYTES <= get_broadcast_limit(docs_df.sparkSession):
            grouped_df = counts_df.groupBy("lang").agg(
                F.collect_list(F.struct("bucket", "count"))
            )
            return _build_smoothed_profiles(
                grouped_df.toDF("lang", "cells").toArrow().sort_by("lang"),
                2**bucket_bits,
            )
        counts_df = counts_df.withColumn("bucket", F.shiftright("bucket", 1))
    raise ValueError("The language labels alone exceed the broadcast limit.")


def identify_languages(
    docs_df: DataFrame,
    profiles: LanguageProfiles,
    *,
    penalty: float = 8.0,
    tolerance: float = TOLERANCE,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Predict each document's languages using only its full text, without a shuffle.

    Returns one row per input row with ``doc_id``, the language ``proportions``, the dominant
    language as ``lang_pred``, and a ``score`` from 0 to 1. The score is the dominant proportion
    multiplied by the confidence that this part of the text is not in another language, known or
    unknown. ``penalty`` is the log-likelihood gain required to add a language, on top of the
    standard per-parameter cost. EM runs per text until an iteration gains at most ``tolerance``.

    Texts that are null or have no letters are labelled ``und`` with score 0, as are all texts if
    the profiles are empty. Ties are broken by language sort order. Null ids and duplicate rows pass
    through, other columns are ignored, and empty input returns no rows.
    """
    prediction = _predict_language(
        docs_df.sparkSession, profiles, penalty, tolerance, text
    )
    return select_as(docs_df, doc_id=doc_id, found=prediction).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs_df: DataFrame,
    profiles: LanguageProfiles,
    *,
    min_score: float = 0.5,
    penalty: float = 8.0,
    tolerance: float = TOLERANCE,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Return the rows whose language score is at least ``min_score``, with columns unchanged.

    If the profiles are empty, texts cannot be scored and every text containing a letter is kept.
    """
    with_letters_df = docs_df.filter(column(text).rlike(_ANY_LETTER))
    if not profiles.languages:
        return with_letters_df
    prediction = _predict_language(
        docs_df.sparkSession, profiles, penalty, tolerance, text
    )
    return with_letters_df.filter(prediction.score >= min_score)


def infer_mixtures(
    log_likelihoods: np.ndarray,
    segment_counts: np.ndarray,
    penalty: float,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the proportions (language x document) and the posterior (language x segment).

    ``log_likelihoods`` has one row per language and one column per segment. ``segment_counts``
    gives the number of columns per document, which must be at least one. Languages are chosen by
    greedy forward selection: start with the best single language, then try the others in order of
    their weight in the unrestricted mixture, stopping when the gain does not exceed the penalty.
    """
    starts = np.cumsum(segment_counts) - segment_counts
    doc_idx = np.arange(len(segment_counts))
    likelihoods = np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -200)
    )
    monolingual_loglik = np.add.reduceat(np.log(likelihoods), starts, axis=1)
    unrestricted, _ = _run_em(
        likelihoods, segment_counts, np.ones_like(monolingual_loglik), tolerance
    )

    proportions = np.zeros_like(monolingual_loglik)
    best_loglik = monolingual_loglik.max(axis=0)
    proportions[monolingual_loglik.argmax(axis=0), doc_idx] = 1
    min_gain = penalty + 0.5 * np.log(segment_counts)
    is_active = np.ones(len(segment_counts), bool)
    for candidates in np.argsort(
        -(unrestricted + 2 * proportions), axis=0, kind="stable"
    )[1:]:
        language_mask = proportions > 0
        language_mask[candidates, doc_idx] = True
        active_likelihoods = likelihoods[:, np.repeat(is_active, segment_counts)]
        trial_proportions, trial_loglik = _run_em(
            active_likelihoods,
            segment_counts[is_active],
            language_mask[:, is_active],
            tolerance,
        )
        is_accepted = trial_loglik - best_loglik[is_active] > min_gain[is_active]
        is_active[is_active] = is_accepted
        proportions[:, is_active], best_loglik[is_active] = (
            trial_proportions[:, is_accepted],
            trial_loglik[is_accepted],
        )
        if not is_active.any():
            break
    joint = likelihoods * np.repeat(proportions, segment_counts, axis=1)
    return proportions, joint / joint.sum(axis=0)


def _run_em(
    likelihoods: np.ndarray,
    segment_counts: np.ndarray,
    language_mask: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's selected languages; return proportions and log likelihoods."""
    proportions = language_mask / language_mask.sum(axis=0)
    doc_loglik = np.full(len(segment_counts), -np.inf)
    active_docs = np.arange(len(segment_counts))
    while len(active_docs):
        starts = np.cumsum(segment_counts) - segment_counts
        joint = likelihoods * np.repeat(
            proportions[:, active_docs], segment_counts, axis=1
        )
        marginal = joint.sum(axis=0)
        new_loglik = np.add.reduceat(np.log(marginal), starts)
        is_improving = new_loglik - doc_loglik[active_docs] > tolerance
        doc_loglik[active_docs] = new_loglik
        new_proportions = (
            np.add.reduceat(joint / marginal, starts, axis=1) / segment_counts
        )
        proportions[:, active_docs[is_improving]] = new_proportions[:, is_improving]
        likelihoods = likelihoods.compress(
            np.repeat(is_improving, segment_counts), axis=1
        )
        active_docs = active_docs[is_improving]
        segment_counts = segment_counts[is_improving]
    return proportions, doc_loglik


def _hash_ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets (n-gram order x position) and the number of positions per text.

    An n-gram ends at every letter and just after every word, and never extends into an earlier word.
    """
    chars = arrays.classify_characters(texts)
    is_letter = chars.kinds >= arrays.LETTER
    positions = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    in_word = is_letter[positions]
    code_points = chars.folded[positions] * in_word
    buckets = np.empty((len(_NGRAM_ORDERS), len(code_points)), np.intp)
    ngram_hashes = np.zeros_like(code_points)
    for order in range(1, max(_NGRAM_ORDERS) + 1):
        ngram_hashes = (
            np.roll(ngram_hashes * in_word, 1) + code_points
        ) * _NGRAM_HASH_BASE
        if order in _NGRAM_ORDERS:
            salted_hashes = (
                ngram_hashes ^ (ngram_hashes >> 15) ^ np.uint32(order)
            ) * _NGRAM_HASH_BASE
            buckets[_NGRAM_ORDERS.index(order)] = salted_hashes >> (32 - _BUCKET_BITS)
    return buckets, np.diff(np.searchsorted(positions, chars.bounds))


def _build_smoothed_profiles(counts: pa.Table, num_buckets: int) -> LanguageProfiles:
    """Smooth counts with a shared background distribution, so unseen n-grams favour no language."""
    distributions, background = [], np.full(num_buckets, 1 / num_buckets)
    for language_counts in counts["cells"]:
        buckets, bucket_counts = (
            field.to_numpy() for field in language_counts.values.flatten()
        )
        distributions.append((buckets, bucket_counts / bucket_counts.sum()))
        background[buckets] += distributions[-1][1]
    background *= _SMOOTHING / (len(distributions) + 1)
    seen = tuple(
        (
            buckets,
            np.log(
                (1 - _SMOOTHING) * frequencies + background[buckets], dtype=np.float32
            ),
        )
        for buckets, frequencies in distributions
    )
    languages = tuple(counts["lang"].to_pylist())
    return LanguageProfiles(languages, seen, np.log(background, dtype=np.float32))


def _predict_language(
    spark: SparkSession,
    profiles: LanguageProfiles,
    penalty: float,
    tolerance: float,
    text: ColumnOrName,
) -> Column:
    broadcast_profiles = spark.sparkContext.broadcast(vars(profiles))
    proportions_type = pa.map_(pa.string(), pa.float64())
    result_type = pa.struct(
        {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "proportions": proportions_type,
        }
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        model = LanguageProfiles(**broadcast_profiles.value)
        predictions = (
            _predict(texts[row_slice], model, penalty, tolerance)
            for row_slice in arrays.iter_row_slices(texts)
        )
        return pa.array([row for rows in predictions for row in rows], result_type)

    return predict(F.when(column(text).rlike(_ANY_LETTER), column(text)))


def _predict(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float, tolerance: float
) -> list[tuple]:
    languages = profiles.languages
    num_buckets = len(profiles.unseen)
    results = [(UNDETERMINED, 0.0, [])] * len(texts)
    buckets, lengths = _hash_ngram_buckets(texts)
    nonempty_rows = np.flatnonzero(lengths)
    if not languages or not len(nonempty_rows):
        return results

    lengths = lengths[nonempty_rows]
    segment_counts = -(-lengths // _SEGMENT_CHARACTERS)
    doc_idx = arrays.get_group_indices(segment_counts)
    offsets_in_doc = (
        arrays.offsets(segment_counts) * lengths[doc_idx] // segment_counts[doc_idx]
    )
    segment_starts = (np.cumsum(lengths) - lengths)[doc_idx] + offsets_in_doc
    buckets >>= _BUCKET_BITS + 1 - num_buckets.bit_length()
    segment_logliks = []
    for seen_buckets, log_probabilities in profiles.seen:
        profile = profiles.unseen.copy()
        profile[seen_buckets] = log_probabilities
        segment_logliks.append(
            np.add.reduceat(profile.take(buckets).sum(axis=0), segment_starts)
        )
    log_likelihoods = np.array(segment_logliks, np.float64) / _TEMPERATURE
    proportions, posterior = infer_mixtures(
        log_likelihoods, segment_counts, penalty, tolerance
    )

    top_languages = proportions.argmax(axis=0)
    top_posterior = posterior[top_languages[doc_idx], np.arange(len(doc_idx))]
    known_loglik = np.add.reduceat(
        log_likelihoods * top_posterior,
        np.cumsum(segment_counts) - segment_counts,
        axis=1,
    )
    # For an unknown language, assume an n-gram probability between uniform and that of an unseen one.
    unknown_log_prob = np.log(_SMOOTHING**0.5 / num_buckets)
    unknown_loglik = (
        proportions.max(axis=0)
        * lengths
        * len(_NGRAM_ORDERS)
        * unknown_log_prob
        / _TEMPERATURE
    )
    confidence = np.exp(
        known_loglik - np.logaddexp.reduce([*known_loglik, unknown_loglik], axis=0)
    )
    scores = np.minimum(proportions * confidence, 1.0)
    for row, top_language, doc_scores, doc_proportions in zip(
        nonempty_rows, top_languages, scores.T.tolist(), proportions.T.tolist()
    ):
        mixture = [
            (language, proportion)
            for language, proportion in zip(languages, doc_proportions)
            if proportion > 0
        ]
        results[row] = (languages[top_language], doc_scores[top_language], mixture)
    return results
