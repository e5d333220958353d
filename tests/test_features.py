"""Tests for sparse vectors, embeddings, clustering and NER. All people and places are fictional."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lauda.models import subwords, themes
from lauda.models.name_tagger import NameTagger
from lauda.models.word_vectors import fit_word_vectors
from lauda.operators.entities import ANNOTATED_TYPES, score_mentions
from lauda.plans.features import count_entities, read_sparse_vectors
from lauda.plans.training import prepare_basic_training_text
from lauda.queries import cleaning, features
from lauda.sources.corpus import Corpus
from tests.support import assert_same_rows, garble

POINT_SCHEMA = "id long, category long, embedding array<double>"
ANNOTATED_TEXT_SCHEMA = (
    "id long, text string, marks array<struct<start_at int, end_at int, kind string>>"
)


@pytest.fixture(scope="module")
def training_tokens(spark, medium_corpus):
    pages_df = prepare_basic_training_text(
        Corpus(spark, medium_corpus).table("train_pages")
    )
    return {page.id: page.body_basica.split() for page in pages_df.collect()}


def similarity_above_baseline(rows, pairs):
    """Return the mean cosine similarity of `pairs` minus that of all pairs, after mean-centring."""
    matrix = np.array([row.embedding for row in rows])
    matrix -= matrix.mean(axis=0)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    unit_vectors = dict(zip((row.term for row in rows), matrix))
    n = len(rows)
    baseline = (np.square(matrix.sum(axis=0)).sum() - n) / (n * (n - 1))
    return np.mean([unit_vectors[a] @ unit_vectors[b] for a, b in pairs]) - baseline


def test_every_page_has_a_stored_sparse_vector(spark, odd_corpus, store):
    entries_df = features.bow_tfidf_vectors(spark, odd_corpus, store.root)
    vocabulary = dict(store.read("vocabulary").select("term_index", "term").collect())
    vectors = read_sparse_vectors(store, "test").collect()
    assert len(vectors) == Corpus(spark, odd_corpus).table("test_pages").count()
    assert {page.weights.size for page in vectors} == {len(vocabulary)}
    stored_entries = [
        (
            "test",
            page.id,
            vocabulary[index],
            int(page.term_counts[index]),
            float(page.weights[index]),
        )
        for page in vectors
        for index in page.weights.indices.tolist()
    ]
    assert_same_rows(entries_df.filter("split_name = 'test'"), stored_entries)


def test_singular_and_plural_have_similar_word_vectors(
    spark, medium_corpus, training_tokens, store
):
    rows = features.word2vec_embeddings(spark, medium_corpus, store.root).collect()
    counts = Counter(token for tokens in training_tokens.values() for token in tokens)
    assert {row.term: row.freq for row in rows} == {
        t: n for t, n in counts.items() if n >= 5
    }
    vectors = {row.term: row.embedding for row in rows}
    assert {len(vector) for vector in vectors.values()} == {100}
    plural_pairs = [(term, f"{term}s") for term in vectors if f"{term}s" in vectors]
    assert similarity_above_baseline(rows, plural_pairs) > 0.04

    pages = store.read("page_vectors").collect()
    assert len(pages) == len(training_tokens)
    for page in pages:
        token_vectors = [
            vectors[token] for token in training_tokens[page.id] if token in vectors
        ]
        assert page.embedding == (
            pytest.approx(np.mean(token_vectors, axis=0)) if token_vectors else None
        )


def test_word_vectors_are_independent_of_broadcast_limit(table, limit_broadcasts):
    texts = ["o juiz decide", "a parte recorre"] * 50 + ["o relator decide", "só"] * 5
    pages_df = table([(page_id, text, 0) for page_id, text in enumerate(texts)])
    rows = fit_word_vectors(pages_df, F.split("body", " ")).collect()
    vectors = {row.term: np.array(row.embedding) for row in rows}
    assert [row.term for row in rows if not row.trained] == ["só"] and vectors[
        "só"
    ].any()
    assert (
        vectors["relator"] @ vectors["juiz"]
        > 0.99
        > 0.4
        > vectors["relator"] @ vectors["parte"]
    )
    limit_broadcasts(100)
    assert_same_rows(fit_word_vectors(pages_df, F.split("body", " ")), rows)


def test_subword_embeddings_of_ocr_errors_are_close_to_originals(
    spark, table, medium_corpus, training_tokens, store
):
    rows = features.subword_embeddings(spark, medium_corpus, store.root).collect()
    counts = Counter(token for tokens in training_tokens.values() for token in tokens)
    test_pages = cleaning.preprocess_corpus(spark, medium_corpus).collect()
    test_terms = {token for page in test_pages for token in page.body_basica.split()}
    assert sorted(row[:2] for row in rows) == sorted(
        (term, counts[term]) for term in test_terms
    )
    assert np.isfinite([row.embedding for row in rows]).all()

    def get_wildcard_keys(term):
        return [(term[:i], term[i + 1 :]) for i in range(len(term)) if len(term) >= 8]

    terms_by_key = defaultdict(list)
    for term in test_terms:
        for key in get_wildcard_keys(term) if counts[term] >= 5 else ():
            terms_by_key[key].append(term)
    oov_terms = [term for term in test_terms if not counts[term]]
    pairs = [
        (t, original)
        for t in oov_terms
        for key in get_wildcard_keys(t)
        for original in terms_by_key[key]
    ]
    assert similarity_above_baseline(rows, pairs) > 0.4

    recomputed_df = subwords.embed_terms(
        table([rows[0][:1]], "term string"), store.read("piece_vectors")
    )
    assert recomputed_df.first().embedding == pytest.approx(rows[0].embedding)


def test_theme_clusters_converge(spark, medium_corpus, store):
    vectors_df = features.pretrained_page_vectors(spark, medium_corpus).filter(
        "known_tokens > 0"
    )
    clustered_df = features.page_theme_clusters(spark, medium_corpus, store.root)
    rows = clustered_df.join(vectors_df, ["id", "category"], "full").collect()
    points = np.array([r.embedding for r in rows])
    cluster_ids = np.array([r.cluster_no for r in rows])
    assert set(cluster_ids) == set(range(8))

    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.98
    assert (
        np.square(assigned_distances).sum()
        <= 0.85 * np.square(points - points.mean(axis=0)).sum()
    )
    counts = Counter((row.cluster_no, row.category) for row in rows)
    assert_same_rows(
        store.read("themes_by_class"), [(*key, n) for key, n in counts.items()]
    )


def test_theme_clusters_are_independent_of_row_order(table):
    points = [
        (n, 0, v)
        for n, v in enumerate(np.random.default_rng(0).random((200, 3)).tolist())
    ]
    reordered_df = table(points[::-1], POINT_SCHEMA).repartition(5)
    assert_same_rows(
        themes.cluster_pages(table(points, POINT_SCHEMA)),
        themes.cluster_pages(reordered_df),
    )


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_at_most_k_distinct_points_get_one_cluster_each(table, distinct):
    points_df = table(
        [(n, 0, [10.0 ** min(n, distinct - 1)]) for n in range(60)], POINT_SCHEMA
    )
    rows = themes.cluster_pages(points_df).collect()
    assert len({row.cluster_no for row in rows}) == distinct
    assert {row.distance for row in rows} == {0.0}


def test_clustering_raises_if_not_converged(table, monkeypatch):
    monkeypatch.setattr(themes, "SETTLED_SHARE", 1.1)
    with pytest.raises(RuntimeError, match="not settled"):
        themes.cluster_pages(table([(1, 0, [0.0]), (2, 0, [1.0])], POINT_SCHEMA))


def test_long_entity_name_is_a_single_mention(table, store):
    entity_types = {
        "Tribunal de Justiça do Rio Grande do Sul": "organisation",
        "Tribunal de Justiça do Rio de Janeiro": "organisation",
        "Vara Cível de São Zorã do Vale do Rio Preto": "organisation",
        "Rua Ana Zumba de Sá Reis": "place",
    }
    cased_texts = [*entity_types, "Juiz Dr. Bruno Tavira da Costa Lima de Sá Relator"]
    pages_df = table([(page_id, text, 0) for page_id, text in enumerate(cased_texts)])
    count_entities(
        {"train": pages_df, "test": pages_df.withColumn("body", F.lower("body"))}, store
    )
    expected = [
        *((name.lower(), entity_type) for name, entity_type in entity_types.items()),
        ("bruno tavira da costa lima de sá", "person"),
    ]
    assert_same_rows(store.read("mentions").select("name", "entity_type"), expected * 2)


def test_mentions_are_scored_against_valid_annotations(table):
    annotations = [(6, 17, "person"), (6, 17, "person"), (29, 33, "person")]
    annotations += [
        (0, 99, "place"),
        (None, 1, "place"),
        (9, 9, "place"),
        (6, 11, "animal"),
    ]
    pages = [
        (1, "𝐀 Dr. Bruno Zumba Comarca de Zorã", annotations),
        (2, "em zorã", [(3, 7, "place")]),
    ]
    mentions = [
        (1, 2, "person"),
        (1, 6, "place"),
        (2, 1, "place"),
        (2, 0, "other_name"),
    ]
    scores_df = score_mentions(
        table(mentions, "id long, position int, entity_type string"),
        table(pages, ANNOTATED_TEXT_SCHEMA),
    )
    assert_same_rows(
        scores_df,
        [("person", 2, 1, 1, 1.0, 0.5, 2 / 3), ("place", 1, 2, 1, 0.5, 1.0, 2 / 3)],
    )


def test_tagger_extracts_full_spans_of_unseen_names(table):
    annotations = [(9, 26, "person"), (36, 41, "place")]
    texts = [
        f"o perito {initial}rilde de {initial}uzezim falou em {initial}uvar hoje"
        for initial in "bcdfg"
    ]
    tagger = NameTagger.fit(
        table(
            [(n, text, annotations) for n, text in enumerate(texts)],
            ANNOTATED_TEXT_SCHEMA,
        )
    )
    pages_df = table(
        [(1, "Em Tuvar o perito Zanilde de Morezim falou", None), (2, None, None)],
        ANNOTATED_TEXT_SCHEMA,
    )
    expected = [(1, 1, "tuvar", "place"), (1, 4, "zanilde de morezim", "person")]
    assert_same_rows(tagger.mentions(pages_df, ["id"]), expected)
    assert (
        NameTagger.fit(table([], ANNOTATED_TEXT_SCHEMA))
        .mentions(pages_df, ["id"])
        .count()
        == 0
    )


def test_tagger_outperforms_gazetteer_on_held_out_pages(spark, medium_corpus):
    rows = features.named_entity_accuracy(spark, medium_corpus).collect()
    f1_scores = {row[:2]: row.f1_score for row in rows}
    for entity_type in ANNOTATED_TYPES:
        assert f1_scores["tagger", entity_type] > max(
            0.7, f1_scores["gazetteer", entity_type]
        )


def test_entities_learned_from_context_cues_are_matched_on_all_pages(table, store):
    train = [
        (
            1,
            garble(
                "TRIBUNAL REGIONAL DE ZORÃ\nDiz o Dr. Bruno da Zumba, da Comarca de Zorã."
            ),
            0,
        ),
        (
            2,
            "Comarca de Recurso. O recurso e outro recurso, mais recurso sobre recurso.",
            0,
        ),
        (3, None, 0),
    ]
    test = [(1, "em zorã bruno da zumba recorreu ao stf e à lima reis advocacia", None)]
    test += [(2, "Lima & Reis Advocacia, Rua Alta, 8, com Tavira", None)]
    test += [(3, "zumba disse que bruno zumba viu tavira", None)]
    counts_df = count_entities({"train": table(train), "test": table(test)}, store)
    assert_same_rows(
        counts_df,
        [
            ("train", 1, 1, 1, 1, 0),
            ("train", 2, 0, 0, 0, 0),
            ("train", 3, 0, 0, 0, 0),
            ("test", 1, 1, 2, 1, 0),
            ("test", 2, 0, 1, 1, 1),
            ("test", 3, 2, 0, 0, 1),
        ],
    )
