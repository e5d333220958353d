"""Cluster sets into connected components by exact Jaccard similarity, with no false negatives.

Elements are sorted by frequency, rarest first. The first element that two similar sets share comes
early in both, so only their prefixes are joined (Xiao, Wang, Lin and Yu, 2008). Prefix filtering
alone would generate every pair in a large cluster of near-duplicates, so each set is first compared
with a single pivot per prefix element, which connects such a cluster in linear time. The exact join
then runs only between sets that are still in different components. Sets with too many unique
elements to match any other set are pruned up front.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions import batches, run_hashes
from lauda.functions.numbers import as_fraction, integer_divide, total
from lauda.operators.components import with_component_roots
from lauda.operators.hash_counts import build_frequent_hash_filter
from lauda.operators.joins import lookup, salted_join
from lauda.session import materialize


def cluster_similar_sets(sets: DataFrame, min_share: float) -> DataFrame:
    """Return a materialized table mapping each ``node`` to the ``root`` of its component.

    ``sets`` must be materialized, with a unique numeric ``node`` and an array of distinct
    ``elements``. Two sets are linked if their Jaccard similarity is at least ``min_share``.
    Empty sets are never linked.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1.")
    share = as_fraction(min_share)
    nodes = sets.select("node")
    ordered = materialize(
        _shared_elements(materialize(_prune_unlinkable_sets(sets, share)))
    )
    prefixes = _explode_prefixes(ordered, share)

    components = with_component_roots(
        nodes, _verified(_pair_with_pivots(prefixes), ordered, share)
    )
    candidates = _cross_group_candidates(
        _explode_prefixes(ordered.join(components, "node"), share)
    )
    cross_edges = materialize(_verified(candidates, ordered, share))
    return (
        components
        if cross_edges.isEmpty()
        else with_component_roots(nodes, cross_edges.union(components))
    )


def _prune_unlinkable_sets(sets: DataFrame, share: Fraction) -> DataFrame:
    """Keep the sets that may have at least ``share`` of their elements in other sets.

    The hash filter has false positives but no false negatives, so no linked set is dropped.
    """
    hashes = F.transform("elements", lambda element: F.xxhash64(element))
    size = F.size("elements")

    def hash_batch(batch: pa.RecordBatch) -> np.ndarray:
        return batch["hashes"].flatten().to_numpy()

    [(num_elements,)] = sets.agg(total(size)).collect()
    hash_filter = build_frequent_hash_filter(
        sets.select(hashes.alias("hashes")), hash_batch, num_elements, 2
    )

    @F.arrow_udf("long")
    def max_overlap(hash_lists: pa.Array) -> pa.Array:
        mask = run_hashes.might_contain(
            hash_filter.value, hash_lists.flatten().to_numpy()
        )
        return pa.array(
            np.bincount(
                batches.get_parent_indices(hash_lists)[mask], minlength=len(hash_lists)
            )
        )

    may_match = (
        max_overlap(hashes) * share.denominator >= size.cast("long") * share.numerator
    )
    return sets.select("node", "elements").filter(may_match)


def _shared_elements(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and the elements ``shared`` with other sets, rarest first."""
    size = F.size("elements").cast("long").alias("size")
    exploded = sets.select("node", size, F.explode("elements").alias("element"))
    counts = materialize(exploded.groupBy("element").count().filter(F.col("count") > 1))
    sorted_elements = F.sort_array(F.collect_list(F.struct("count", "element")))[
        "element"
    ]
    with_counts = lookup(exploded, counts, ["element"], "inner", frequency="count")
    return with_counts.groupBy("node", "size").agg(sorted_elements.alias("shared"))


def _explode_prefixes(ordered: DataFrame, share: Fraction) -> DataFrame:
    """Return one row per prefix ``element``: any that can be a set's first match with a similar set.

    The overlap is then bounded by the number of elements from that position on. ``reach`` is the
    largest partner size for which that overlap meets the threshold.
    """
    remaining = F.col("shared_size") - F.col("place")
    size = F.col("size")
    max_partner_size = (
        integer_divide(
            remaining * (share.numerator + share.denominator), share.numerator
        )
        - size
    )
    return (
        ordered.withColumn("shared_size", F.size("shared").cast("long"))
        .select("*", F.posexplode("shared").alias("place", "element"))
        .withColumn("reach", max_partner_size)
        .filter(F.col("reach") * share.denominator >= size * share.numerator)
        .drop("shared", "shared_size", "place")
    )


def _to_partner_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return the shorter prefixes that suffice for a pair's smaller set, as ``partner_*`` columns."""
    renames = {name: f"partner_{name}" for name in prefixes.drop("element").columns}
    return prefixes.filter(F.col("reach") >= F.col("size")).withColumnsRenamed(renames)


def _passes_size_filter() -> Column:
    return (F.col("partner_size") <= F.col("reach")) & (
        F.col("size") <= F.col("partner_reach")
    )


def _pair_with_pivots(prefixes: DataFrame) -> DataFrame:
    """Pair each set with one pivot per prefix element: the set with the largest ``reach - size``."""
    slack = F.col("partner_reach") - F.col("partner_size")
    pivot = F.max(F.struct(slack, "partner_node", "partner_size", "partner_reach"))
    pivots = materialize(
        _to_partner_prefixes(prefixes)
        .groupBy("element")
        .agg(pivot.alias("leader"), F.count("*").alias("sets"))
        .select("element", "sets", "leader.*")
    )
    pairs = lookup(prefixes, pivots, ["element"], "inner", frequency="sets")
    return pairs.filter(
        _passes_size_filter() & (F.col("node") != F.col("partner_node"))
    )


def _cross_group_candidates(prefixes: DataFrame) -> DataFrame:
    """Return all candidate pairs with different roots.

    Partners are first aggregated by element and root, so a set joins its own component as a
    single row per element.
    """
    prefixes = materialize(prefixes)
    partners = _to_partner_prefixes(prefixes)
    component_bounds = partners.groupBy("element", "partner_root").agg(
        F.min("partner_size").alias("partner_size"),
        F.max("partner_reach").alias("partner_reach"),
    )
    component_matches = (
        salted_join(prefixes, component_bounds, ["element"])
        .filter(_passes_size_filter() & (F.col("root") != F.col("partner_root")))
        .drop("partner_size", "partner_reach")
    )
    return salted_join(partners, component_matches, ["element", "partner_root"]).filter(
        _passes_size_filter()
    )


def _verified(candidates: DataFrame, ordered: DataFrame, share: Fraction) -> DataFrame:
    """Return the distinct candidate pairs (``left``, ``right``) that meet the Jaccard threshold."""
    node_columns = ("node", "partner_node")
    pairs = candidates.select(
        F.least(*node_columns).alias("left"), F.greatest(*node_columns).alias("right")
    )
    pairs = materialize(pairs.distinct())
    degrees = (
        pairs.select(F.explode(F.array("left", "right")).alias("node"))
        .groupBy("node")
        .count()
    )
    candidate_sets = materialize(degrees.join(ordered, "node"))
    for side in ("left", "right"):
        side_sets = candidate_sets.toDF(side, "uses", f"{side}_size", f"{side}_shared")
        pairs = lookup(pairs, side_sets, [side], "inner", frequency="uses").drop("uses")
    overlap = F.size(F.array_intersect("left_shared", "right_shared")).cast("long")
    total_size = F.col("left_size") + F.col("right_size")
    is_similar = (
        overlap * (share.numerator + share.denominator) >= total_size * share.numerator
    )
    return pairs.filter(is_similar).select("left", "right")
