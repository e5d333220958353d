"""Full-table jobs for each training-data operator, with the signature ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``conversations``. Jobs that can be expressed in SQL are followed by a constant holding the
equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauda.llm import (
    chat,
    collocations,
    decontamination,
    embedding_dedup,
    language,
    mixing,
    pitman_yor,
    quality,
    sharding,
    simhash,
)
from lauda.llm.columns import in_fold, null_to_empty
from lauda.llm.exact_dedup import DigestIndex
from lauda.llm.tables import read_documents, read_table
from lauda.session import new_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
INDEX_BATCHES = 3
SHINGLE_WORDS, SIMHASH_RADIUS = 3, 2
SHARDS, RECORD_OVERHEAD_BYTES = 40, 16
QUALITY_THRESHOLD = 0.7
PHRASE_WORDS = 4
PHRASE_MIN_COUNT = 30
PHRASES_PER_LANGUAGE = 2000
COSINE_THRESHOLD = 0.9


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix of 150% of the corpus size."""
    weights = mixing.assign_cyclic_weights(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, weights, budget=MIX_BUDGET, max_epochs=MAX_EPOCHS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages using profiles trained on 80% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 0, 5)
    predictions = language.identify_languages(
        docs, language.fit_language_profiles(docs.filter(~held_out))
    )
    language_shares = F.transform(
        F.map_entries("proportions"),
        lambda entry: F.struct(entry.value.alias("share"), entry.key.alias("lang")),
    )
    languages = F.array_join(F.sort_array(language_shares, asc=False).lang, ",").alias(
        "languages"
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Mark the document to keep for each distinct text. ``index_dir`` deduplicates across runs."""
    index = DigestIndex(spark, index_dir or new_scratch_dir(spark))
    return index.add(read_documents(spark, data_dir), instalments=INDEX_BATCHES)


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with its values changed."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
        F.coalesce(F.array_max("leaks.changed_slots"), F.lit(0)).alias("changed_slots"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, training on 6 of 7 folds."""
    scored = pitman_yor.score_documents(
        read_documents(spark, data_dir), ~in_fold("doc_id", 2, 7)
    )
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask and a valid-turn-order flag."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal row count, and report their sizes and checksums."""
    payload = null_to_empty("text").cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(payload).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(payload).alias("text_crc32"),
    )
    return sharding.assign_shards(records, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash.near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, radius=SIMHASH_RADIUS
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained on 75% of the labels."""
    held_out = in_fold("doc_id", 2, 4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)
    return quality.score_quality(read_documents(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def set_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words per language, over all documents."""
    docs = read_documents(spark, data_dir)
    counts = collocations.count_phrases(
        docs, max_words=PHRASE_WORDS, min_count=PHRASE_MIN_COUNT
    )
    return collocations.rank_collocations(counts, PHRASES_PER_LANGUAGE)


SET_PHRASES_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
starts AS (
    SELECT lang, w, unnest(range(1, len(w) + 1)) AS i
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces)),
counts AS (
    SELECT lang, w[i : i + size - 1] AS p, count(*) AS f
    FROM starts, range(1, 5) AS sizes(size) WHERE i + size - 1 <= len(w) GROUP BY ALL),
candidates AS (SELECT * FROM counts WHERE len(p) > 1 AND f >= 30),
insides AS (
    SELECT lang, p[i : j] AS p, max(f) AS longer
    FROM candidates, range(1, 5) AS firsts(i), range(1, 5) AS lasts(j)
    WHERE i < j AND j <= len(p) AND j - i + 1 < len(p) GROUP BY ALL),
scored AS (
    SELECT c.lang, c.p, c.f AS a, head.f AS l, rest.f AS r,
        (2000000::HUGEINT * c.f // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(p))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.p = c.p[: k]
    JOIN counts rest ON rest.lang = c.lang AND rest.p = c.p[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.p ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM (SELECT *, array_to_string(p, ' ') AS phrase FROM scored) LEFT JOIN insides USING (lang, p)
JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
WHERE 100 * coalesce(longer, 0) < 80 * a QUALIFY rank <= 2000
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.9) and near-duplicate group."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.group_near_duplicate_vectors(vectors, COSINE_THRESHOLD)
