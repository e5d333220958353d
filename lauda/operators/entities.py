"""Gazetteer-based named entity recognition for people, organizations and places.

Most pages are already lowercased, so capitalization cannot identify names in them. Names are
instead extracted from the pages that are still cased, using cues such as ``Dr.`` or
``Comarca de``. These names form a gazetteer, which is then joined to the words of all pages.

Input pages must have a ``text`` column with repaired encoding and the original casing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauda.functions import tokens
from lauda.functions.numbers import share
from lauda.operators.joins import lookup
from lauda.operators.ranking import top_n_per_group
from lauda.session import materialize, create_literal_df

ANNOTATED_TYPES = ("person", "organisation", "place")
# "other_name" is the fallback for capitalized words with no cue indicating their type.
ENTITY_TYPES = (*ANNOTATED_TYPES, "other_name")

# National institutions, which are matched without a cue.
INSTITUTIONS = (
    "inss",
    "ministério público",
    "poder judiciário",
    "stf",
    "stj",
    "superior tribunal de justiça",
    "supremo tribunal federal",
    "tj",
    "tre",
    "trf",
    "tse",
    "tst",
)

# Cue words that indicate an adjacent entity name.
_TITLES = r"Dra?\.|Sra?\.|Juiz|Juíza|Ministr[oa]|Desembargadora?|Relatora?"
_COURTS = r"tribunal (?:regional|de justiça)|vara (?:cível|criminal|federal)"
_AREA_CUES = r"cidade|comarca|estado|foro|município|protocolo"
_STREET_CUES = r"Avenida|Praça|Rua"
_COMPANY_CUES = r"Advocacia|Advogados|Ltda"

_CUE_WORDS = rf"{_TITLES}|{_AREA_CUES}|{_STREET_CUES}|{_COMPANY_CUES}"
_CUE_WORD_PATTERN = rf"(?iu)\A(?:{_CUE_WORDS})\z"
_NAME_TOKEN = r"\p{Lu}\p{L}++(?![\p{N}_-])"
_NAME_CONNECTOR = r" (?i:d[aeo]s?) "
# Match consecutive capitalized words, stopping before the next cue word.
_FULL_NAME = rf"{_NAME_TOKEN}(?:(?:{_NAME_CONNECTOR}| )(?!(?iu:{_CUE_WORDS}|{_COURTS})(?!\p{{L}})){_NAME_TOKEN})*+"
# Group 1 of each pattern captures the name.
_CUE_PATTERNS = (
    ("person", rf"\b(?:(?:{_TITLES}) )+({_FULL_NAME})"),
    ("organisation", rf"\b((?iu:{_COURTS}){_NAME_CONNECTOR}{_FULL_NAME})"),
    ("organisation", rf"\b((?:{_NAME_TOKEN} & )?{_NAME_TOKEN} (?:{_COMPANY_CUES})\b)"),
    ("place", rf"\b(?iu:{_AREA_CUES}|{_COURTS}){_NAME_CONNECTOR}({_FULL_NAME})"),
    ("place", rf"\b((?:{_STREET_CUES}) {_FULL_NAME})"),
    ("other_name", r"(\p{Lu}(?<=\p{Ll} .)\p{Ll}{2,}+)(?![\p{L}\p{N}_-])"),
)
_CAPITALISED = r"\p{Lu}\p{Ll}{2}"
_MIN_CAPITALISED_SHARE = 0.5


def gazetteer(pages: DataFrame) -> DataFrame:
    """Build a gazetteer of each lowercased ``name`` and its most frequent ``entity_type``.

    The cue patterns also match ordinary words. These false positives are filtered out because
    they mostly appear in lowercase in the same pages.
    """
    page_no = F.monotonically_increasing_id().alias("page_no")
    cased_df = materialize(
        pages.filter(F.col("text").rlike(_CAPITALISED)).select(page_no, "text")
    )
    type_counts_df = (
        _extract_cued_names(cased_df).groupBy("name", "entity_type").count()
    )
    order_by = [F.col("entity_type") == "other_name", F.desc("count"), "entity_type"]
    top_types_df = top_n_per_group(
        type_counts_df, 1, order_by, "rank", by=["name"]
    ).select("name", "entity_type")
    candidates_df = materialize(top_types_df.filter(~F.col("name").isin(*INSTITUTIONS)))
    proper_nouns_df = (
        _find_name_matches(cased_df, candidates_df, ["page_no"])
        .groupBy("name", "entity_type")
        .agg(F.avg(F.col("capitalised").cast("int")).alias("capitalised_share"))
        .filter(F.col("capitalised_share") >= _MIN_CAPITALISED_SHARE)
        .drop("capitalised_share")
    )
    institution_rows = [(institution, "organisation") for institution in INSTITUTIONS]
    return proper_nouns_df.union(
        create_literal_df(
            pages.sparkSession, institution_rows, "name string, entity_type string"
        )
    )


def mentions(
    pages: DataFrame, gazetteer_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find each ``name`` of a materialized gazetteer in the pages, with its start word ``position``.

    Matches nested in a longer name are excluded, as are surnames directly after a first name.
    """
    end = F.col("position") + F.col("length")
    is_person = F.col("entity_type") == "person"
    page_window = Window.partitionBy(*keys).orderBy("position", F.desc("length"))
    preceding_window = page_window.rowsBetween(Window.unboundedPreceding, -1)
    is_nested = end <= F.max(end).over(preceding_window)
    is_continuation = is_person & (
        F.col("position") == F.max(F.when(is_person, end)).over(preceding_window)
    )
    return (
        _find_name_matches(pages, gazetteer_df, keys)
        .withColumn("dependent", F.coalesce(is_nested | is_continuation, F.lit(False)))
        .filter(~F.col("dependent"))
        .select(*keys, "position", "name", "entity_type")
    )


def entity_counts(
    pages: DataFrame, mentions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``persons``, ``organisations``, ``places`` and ``other_names`` per page (0 if none)."""
    counts = {
        f"{entity_type}s": F.count_if(F.col("entity_type") == entity_type)
        for entity_type in ENTITY_TYPES
    }
    page_counts_df = mentions_df.groupBy(*keys).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return (
        pages.select(*keys)
        .join(page_counts_df, list(keys), "left")
        .fillna(0, list(counts))
    )


def get_valid_annotations(annotated_df: DataFrame) -> DataFrame:
    """Return the distinct annotated entities as word spans (``position`` and ``length``).

    Each entry in ``marks`` has a ``kind`` and the code point offsets ``start_at`` and ``end_at``.
    Annotations with an unsupported kind, no words or out-of-bounds offsets are dropped.
    """
    start, end = F.col("start_at"), F.col("end_at")
    position = F.size(tokens.extract_words(F.left("text", start))).alias("position")
    length = F.size(
        tokens.extract_words(F.substr(F.left("text", end), F.try_add(start, F.lit(1))))
    )
    return (
        annotated_df.select("id", "text", F.inline("marks"))
        .filter(
            F.col("kind").isin(*ANNOTATED_TYPES)
            & (start >= 0)
            & (end <= F.length("text"))
        )
        .select(
            "id", position, length.alias("length"), F.col("kind").alias("entity_type")
        )
        .filter(F.col("length") > 0)
        .distinct()
    )


def score_mentions(mentions_df: DataFrame, annotated_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per entity type for mentions found in annotated pages.

    A mention is correct if a valid annotation of the same type starts at the same word.
    """
    join_keys = ["id", "position", "entity_type"]
    ground_truth_df = (
        get_valid_annotations(annotated_df)
        .select(*join_keys, F.lit(True).alias("is_marked"))
        .distinct()
    )
    predicted_df = mentions_df.filter(F.col("entity_type").isin(*ANNOTATED_TYPES))
    joined_df = ground_truth_df.join(
        predicted_df.select(*join_keys, F.lit(True).alias("is_found")),
        join_keys,
        "full",
    )
    counts_df = joined_df.groupBy("entity_type").agg(
        F.count("is_marked").alias("marked"),
        F.count("is_found").alias("found"),
        F.count_if(F.col("is_marked") & F.col("is_found")).alias("correct"),
    )
    scores = {
        "precision_score": share("correct", "found"),
        "recall_score": share("correct", "marked"),
        "f1_score": share(2 * F.col("correct"), F.col("marked") + F.col("found")),
    }
    return counts_df.withColumns(scores)


def _extract_cued_names(pages: DataFrame) -> DataFrame:
    """Return one row per cue match and name.

    The parts of a person's name are also emitted, since later mentions may use only one of them.
    """

    def extract_matches(entity_type: str, pattern: str) -> Column:
        matches = F.regexp_extract_all("text", F.lit(pattern), 1)
        return F.struct(
            F.lit(entity_type).alias("entity_type"), matches.alias("spellings")
        )

    words = tokens.extract_words(F.lower("spelling"))
    full_name = F.array(F.array_join(words, " "))
    name_variants = F.array_union(
        full_name, F.filter(words, lambda word: F.length(word) > 3)
    )
    names = F.when(F.col("entity_type") == "person", name_variants).otherwise(full_name)
    return (
        pages.select(
            F.inline(F.array(*[extract_matches(*cue) for cue in _CUE_PATTERNS]))
        )
        .select("entity_type", F.explode("spellings").alias("spelling"))
        .select(F.explode(names).alias("name"), "entity_type")
        .filter(~F.col("name").rlike(_CUE_WORD_PATTERN))
    )


def _find_name_matches(
    pages: DataFrame, gazetteer_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find all n-grams in materialized pages that match a gazetteer name, including overlaps."""
    name_words = F.split("name", " ")
    lengths = F.collect_set(F.size(name_words)).alias("lengths")
    first_words_df = materialize(
        gazetteer_df.groupBy(name_words[0].alias("opening")).agg(lengths)
    )

    # Join on the first word so that n-grams are only built where a name could start.
    words = tokens.extract_words(F.col("text"))
    exploded_df = pages.select(
        *keys, F.posexplode_outer(words).alias("position", "word")
    )
    candidate_spans_df = (
        lookup(
            exploded_df.withColumn("opening", F.lower("word")),
            first_words_df,
            ["opening"],
            "inner",
        )
        .withColumn("length", F.explode("lengths"))
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("position", "length")).alias("starts"))
    )
    ngram = F.slice("words", F.col("position") + 1, F.col("length"))
    ngrams_df = (
        pages.join(candidate_spans_df, list(keys))
        .withColumn("words", words)
        .select(*keys, "words", F.inline("starts"))
        .filter(F.col("position") + F.col("length") <= F.size("words"))
        .select(
            *keys,
            "position",
            "length",
            F.lower(F.array_join(ngram, " ")).alias("name"),
            (ngram[0] != F.lower(ngram[0])).alias("capitalised"),
        )
    )
    return lookup(ngrams_df, gazetteer_df, ["name"], "inner")
