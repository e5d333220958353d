"""Named entity recognition with a hidden Markov model trained on reader annotations.

Words are BIO-tagged with three entity types. Emission scores come from the word, its suffix and
its neighbours, all lowercased, so unseen names can be detected on pages without capitalisation.
The scores are stored in a table that is joined to the words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions import tokens
from lauda.functions.numbers import total
from lauda.operators.entities import ANNOTATED_TYPES, get_valid_annotations
from lauda.operators.joins import tiered_lookup
from lauda.session import materialize, repartition_across_cores

# BIO encoding: tag 0 is outside. Entity type n uses 2n + 1 for begin and 2n + 2 for inside.
_TAGS = range(1 + 2 * len(ANNOTATED_TYPES))
_SUFFIX_LENGTH = 3


@dataclass(frozen=True)
class NameTagger:
    """Per-tag emission scores (``evidence``) by ``feature``, and log transition probabilities."""

    features: DataFrame
    transitions: np.ndarray

    @classmethod
    def fit(cls, annotated_pages: DataFrame) -> NameTagger:
        """Fit from counts over all pages, which need a unique ``id``, ``text`` and ``marks``."""
        tagged = materialize(_with_tags(annotated_pages))
        tags = F.col("tags")
        prev_tags = F.slice(F.array_prepend(tags, 0), 1, F.size(tags)).alias("before")
        tag_pairs = tagged.select(
            F.inline(F.arrays_zip(prev_tags, tags)).alias("before", "tag")
        )

        transition_counts = np.full((len(_TAGS), len(_TAGS)), 1e-6)
        for prev_tag, tag, count in (
            tag_pairs.groupBy("before", "tag").count().collect()
        ):
            transition_counts[prev_tag, tag] += count
        priors = transition_counts.sum(axis=0) / transition_counts.sum()

        def log_lift(tag: int) -> Column:
            return F.log(
                (F.count_if(F.col("tag") == tag) / priors[tag] + 1) / (F.count("*") + 1)
            )

        features = (
            tagged.select("words", F.posexplode(tags).alias("position", "tag"))
            .select(F.explode(_word_features()).alias("feature"), "tag")
            .groupBy("feature")
            .agg(
                F.count("*").alias("freq"),
                F.array(*map(log_lift, _TAGS)).alias("evidence"),
            )
        )
        return cls(
            materialize(features),
            np.log(transition_counts / transition_counts.sum(axis=1, keepdims=True)),
        )

    def mentions(self, pages: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Extract every ``name`` in each page, with its entity type and start word ``position``."""
        features = _extract_word_features(pages, keys).withColumn(
            "feature", F.explode("features")
        )
        emissions = F.array(*(total(F.col("evidence")[tag]) for tag in _TAGS)).alias(
            "evidence"
        )
        page_words = (
            tiered_lookup(
                features.drop("features"), self.features, ["feature"], frequency="freq"
            )
            .groupBy(*keys, "position", "word")
            .agg(emissions)
            .groupBy(*keys)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("position", "word", "evidence"))
                ).alias("all")
            )
        )
        spans = F.inline_outer(self._likeliest_spans(F.col("all.evidence")))
        name = F.array_join(
            F.slice("all", F.col("position") + 1, F.col("length")).word, " "
        )
        entities = page_words.select(*keys, "all", spans).filter(
            F.isnotnull("position")
        )
        return entities.select(*keys, "position", name.alias("name"), "entity_type")

    def _likeliest_spans(self, emissions: Column) -> Column:
        transitions = self.transitions

        def viterbi(scores: np.ndarray) -> list[int]:
            best_scores = transitions[0] + scores[0]
            backpointers = []
            for score in scores[1:]:
                path_scores = best_scores[:, None] + transitions
                backpointers.append(path_scores.argmax(axis=0))
                best_scores = path_scores.max(axis=0) + score
            tags = [best_scores.argmax()]
            for backpointer in reversed(backpointers):
                tags.append(backpointer[tags[-1]])
            return tags[::-1]

        def extract_spans(page: pa.ListScalar) -> list[dict]:
            tags = np.array(
                viterbi(page.values.flatten().to_numpy().reshape(-1, len(_TAGS)))
            )
            boundaries = np.flatnonzero(
                np.append((tags == 0) | (tags % 2 == 1), True)
            ).tolist()
            return [
                {
                    "position": start,
                    "length": end - start,
                    "entity_type": ANNOTATED_TYPES[tags[start] // 2],
                }
                for start, end in zip(boundaries, boundaries[1:])
                if tags[start]
            ]

        span_type = pa.struct(
            {"position": pa.int32(), "length": pa.int32(), "entity_type": pa.string()}
        )

        @F.arrow_udf("array<struct<position: int, length: int, entity_type: string>>")
        def decode(pages: pa.Array) -> pa.Array:
            return pa.array(map(extract_spans, pages), pa.list_(span_type))

        return decode(emissions)


def _with_tags(annotated_pages: DataFrame) -> DataFrame:
    """Return each page's ``words`` and ``tags``. Only annotated words are exploded into rows."""
    begin_tag = (
        2 * F.array_position(F.lit(list(ANNOTATED_TYPES)), F.col("entity_type")) - 1
    )
    entity_tags = (
        get_valid_annotations(annotated_pages)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .groupBy("id", (F.col("position") + F.col("offset")).alias("position"))
        .agg(
            F.min(begin_tag + (F.col("offset") > 0).cast("int"))
            .cast("int")
            .alias("tag")
        )
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("position", "tag"))).alias("named"))
    )

    def pad_with_outside_tags(word: Column, index: Column) -> Column:
        prev_position = F.coalesce(F.get("named", index - 1)["position"], F.lit(-1))
        outside_tags = F.array_repeat(F.lit(0), word["position"] - prev_position - 1)
        return F.array_append(outside_tags, word["tag"])

    word_count = F.size("words")
    leading_tags = F.coalesce(
        F.flatten(F.transform("named", pad_with_outside_tags)), F.array()
    )
    tags = F.slice(
        F.concat(leading_tags, F.array_repeat(F.lit(0), word_count)), 1, word_count
    )
    return (
        repartition_across_cores(annotated_pages.select("id", "text"), "id")
        .join(entity_tags, "id", "left")
        .withColumn("words", _lowercase_words())
        .select("words", tags.alias("tags"))
    )


def _extract_word_features(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``features`` per ``word``. Repartition first, as raw text is cheaper to shuffle."""
    return (
        repartition_across_cores(pages.select(*keys, "text"), *keys)
        .withColumn("words", _lowercase_words())
        .select(*keys, "words", F.posexplode_outer("words").alias("position", "word"))
        .filter(F.isnotnull("word"))
        .select(*keys, "position", "word", _word_features().alias("features"))
    )


def _lowercase_words() -> Column:
    return F.transform(tokens.extract_words(F.col("text")), lambda word: F.lower(word))


def _word_features() -> Column:
    """Build the feature array for the word at ``position`` in ``words``."""

    def word_at(offset: int) -> Column:
        return F.coalesce(F.get("words", F.col("position") + offset), F.lit(""))

    def suffix_at(offset: int) -> Column:
        return F.translate(
            F.right(word_at(offset), F.lit(_SUFFIX_LENGTH)), "123456789", "0" * 9
        )

    features = {
        "word": word_at(0),
        "ending": suffix_at(0),
        "after": word_at(-1),
        "before": suffix_at(1),
    }
    return F.array(
        *(F.concat(F.lit(f"{name} "), value) for name, value in features.items())
    )
