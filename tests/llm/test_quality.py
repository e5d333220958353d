import zlib

import numpy as np
import pyarrow as pa
import pytest

from lauda.llm import quality, queries
from tests.llm.support import TEXT_SCHEMA, collect_by_id, generate_text
from tests.support import physical_plan

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed, num_words=60):
    """Generate text that is deliberately degraded with upper case and excess punctuation."""
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def labelled(table):
    docs = table(
        [
            (n, generate_text(n) if n % 2 else generate_low_quality_text(n))
            for n in range(100, 180)
        ],
        TEXT_SCHEMA,
    )
    return docs, table([(n, n % 2) for n in range(100, 180)], LABEL_SCHEMA)


def test_weighted_vote_matches_full_sort_reference():
    rng = np.random.default_rng(0)
    cosines = rng.uniform(-1, 0.3, (200, 30))
    labels = rng.integers(2, size=30)

    def reference_vote(row):
        nearest = [index for index in np.argsort(-row)[:7] if row[index] > 0]
        return np.average(labels[nearest], weights=row[nearest]) if nearest else 0

    assert quality.weighted_vote(cosines, labels, 7) == pytest.approx(
        list(map(reference_vote, cosines))
    )


def test_weighted_vote_includes_all_tied_neighbours():
    cosines = np.array([[0.8, 0.4, 0.4, 0.1]])
    assert quality.weighted_vote(cosines, np.array([1, 0, 1, 1]), 2) == pytest.approx(
        [0.75]
    )


def test_held_out_recall_is_high_for_both_labels(spark, medium_corpus):
    true_labels = collect_by_id(
        spark.read.parquet(f"{medium_corpus}/labels.parquet"), "quality"
    )
    rows = queries.quality_scores(spark, medium_corpus).collect()
    assert len(rows) == spark.read.parquet(f"{medium_corpus}/documents.parquet").count()
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9


def test_examples_are_capped_and_texts_are_scored_in_full(table, labelled):
    model = quality.fit_quality_model(*labelled, max_examples=50)
    assert model.examples.shape == (50, 64)
    assert np.linalg.norm(model.examples, axis=1) == pytest.approx(1, abs=1e-5)
    texts = [
        generate_text(1),
        generate_low_quality_text(2),
        f"{generate_text(3, 2_000)} {generate_low_quality_text(4, 100_000)}",
    ]
    scored = quality.score_quality(table(enumerate(texts), TEXT_SCHEMA), model)
    assert collect_by_id(scored, "score") == {0: 1.0, 1: 0.0, 2: 0.0}
    assert "Exchange" not in physical_plan(scored)


def test_handles_edge_case_rows_and_labels(table, awkward):
    label_rows = [
        (0, 1),
        (0, 0),
        (1, 1),
        (2, None),
        (None, 1),
        (8, 1),
        (11, 1),
        (77, 0),
    ]
    model = quality.fit_quality_model(awkward, table(label_rows, LABEL_SCHEMA))
    assert sorted(model.labels) == [0.5, 1, 1, 1]
    rows = quality.score_quality(awkward, model).collect()
    assert len(rows) == awkward.count()
    assert {row.doc_id for row in rows if row.score == 0} == {8, 9, 10, None}
    assert all(row.score == 0 or 0.5 <= row.score <= 1 for row in rows)


def test_scores_are_zero_without_training_examples(table, labelled, no_documents):
    model = quality.fit_quality_model(no_documents, table([], LABEL_SCHEMA))
    assert set(
        collect_by_id(quality.score_quality(labelled[0], model), "score").values()
    ) == {0}
    assert quality.score_quality(no_documents, model).count() == 0


def test_batched_scores_match_per_document_reference(table, labelled):
    model = quality.fit_quality_model(*labelled)
    texts = [
        f"{generate_text(n, 900 - 20 * n)} {generate_low_quality_text(n, 20 * n)}"
        for n in range(45)
    ] * 2

    def reference_score(text):
        [latent] = (
            quality._build_term_vectors(pa.array([text])).astype(float)
            @ model.projection
        )
        cosines = [
            example @ latent / np.linalg.norm(latent) for example in model.examples
        ]
        weights, labels = zip(*sorted(zip(cosines, model.labels))[-15:])
        return np.average(labels, weights=weights)

    docs = table(enumerate(texts), TEXT_SCHEMA).coalesce(1)
    scores = collect_by_id(quality.score_quality(docs, model), "score")
    assert scores == pytest.approx(
        dict(enumerate(map(reference_score, texts))), abs=1e-4
    )
