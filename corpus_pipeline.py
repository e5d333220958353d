"""Turn raw documents into shuffled training shards using five ``lauda.llm`` stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory.
It takes the previous stage's full output and preserves its schema; the last stage adds or
overwrites ``shard`` and ``slot``. Null and duplicate ids, null sources and extra columns all pass
through, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauda.llm import decontamination, language, mixing, sharding, simhash
from lauda.llm.queries import (
    MAX_EPOCHS,
    MIX_BUDGET,
    SHARDS,
    SHINGLE_WORDS,
    SIMHASH_RADIUS,
    SOURCE_WEIGHTS,
)
from lauda.llm.tables import read_documents, read_table
from lauda.sources.store import TableStore


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or are not mostly in one labelled language.

    Null and empty texts are dropped. Ties between languages are broken by sort order.
    """
    return language.filter_by_language_score(docs, language.fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Ties on id are broken by a row hash.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, radius=SIMHASH_RADIUS
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Identical texts are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count.

    Null and empty texts are included only in full epochs. Ties on length are broken by the seed.
    """
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_documents(docs, weights, budget=MIX_BUDGET, max_epochs=MAX_EPOCHS)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including repeats, a slot in a shard that matches the source mixture.

    Null and empty texts are assigned slots too. Ties on rank are broken by source.
    """
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the last stage's output.

    Each stage is written to Parquet and read back, under ``output_dir`` or else in a new directory
    under ``spark.checkpoint.dir``. Losing an executor thus only recomputes its part of one stage.
    """
    store = TableStore(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs
