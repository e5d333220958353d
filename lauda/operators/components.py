"""Distributed connected components using randomized contraction.

Each iteration assigns the nodes a new random order. Every task runs union-find on its local
edges, each node is mapped to the lowest-ordered node that any task connected it to, and the edges
are relabeled. Each iteration is expected to eliminate at least a quarter of the non-isolated
nodes, regardless of graph topology (Bögeholz, Brand and Todor, 2020).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.session import materialize
from lauda.sources.store import TableStore

_MAX_BUFFERED_BATCHES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return the component ID (``root``) of each ``node`` in a ``left``/``right`` edge list.

    Node IDs are 64-bit integers, and self-loops are ignored. Edges are contracted within each
    task before any shuffle, and the joins allow Spark to split the skewed partitions caused by
    high-degree nodes. As the graph shrinks it is coalesced into fewer partitions, so each task
    contracts a larger share of the remaining edges.
    """
    root_mappings: list[DataFrame] = []
    edges = _distinct_links(edges)
    while edge_count := edges.count():
        coalesced_df = edges.coalesce(math.ceil(edge_count / edges_per_task))
        root_mappings.append(
            materialize(_contract_graph(coalesced_df, seed=len(root_mappings)))
        )
        for endpoint in ("left", "right"):
            joined_df = edges.join(root_mappings[-1], F.col(endpoint) == F.col("node"))
            edges = joined_df.drop(endpoint, "node").withColumnRenamed("root", endpoint)
        edges = _distinct_links(edges)

    roots_df = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for mapping_df in reversed(root_mappings):
        resolved_df = mapping_df.join(roots_df.toDF("root", "final"), "root", "left")
        roots_df = resolved_df.select("node", F.coalesce("final", "root").alias("root"))
    return roots_df


def with_component_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``node`` and materialize. An isolated node is its own root."""
    joined_df = nodes.join(connected_components(edges), "node", "left")
    return materialize(joined_df.withColumn("root", F.coalesce("root", "node")))


def union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. ``parents`` maps every element to its set's minimum."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents


def _distinct_links(edges: DataFrame) -> DataFrame:
    low = F.least("left", "right")
    high = F.greatest("left", "right")
    canonical_df = edges.filter(low != high).select(
        low.alias("left"), high.alias("right")
    )
    # Write a table: a checkpoint would retain Spark's size estimate, which is cubed every iteration.
    return TableStore(edges.sparkSession).write("links", canonical_df.distinct())


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    salt = np.random.default_rng(seed).integers(2**64, dtype=np.uint64)

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
            endpoints = np.concatenate(
                [batch[side] for side in ("left", "right") for batch in chunk]
            )
            salted = endpoints.view(np.uint64) ^ salt
            hashes = ((salted ^ (salted >> 32)) * _HASH_MULTIPLIER).view(np.int64)
            order, first_index, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_index]
            parents = np.arange(len(first_index))
            union_sets(parents, *np.split(inverse, 2))
            yield pa.record_batch(
                {"node": nodes, "root": nodes[parents], "order": order[parents]}
            )

    local_roots_df = edges.mapInArrow(
        find_local_roots, "node long, root long, order long"
    )
    return local_roots_df.groupBy("node").agg(F.min_by("root", "order").alias("root"))
