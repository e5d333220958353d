"""Build a trie of shared conversation prefixes and count the tokens saved by prefix sharing.

Each node is identified by a 128-bit hash of its turns, so one aggregation finds the nodes at every
depth. Subtree totals are rolled up in depth bands of fixed height. A node contributes only to its
ancestors within the same band. The band roots form a shallower tree that is rolled up recursively,
and each root's final total is then added to its ancestors in the band above. Each node therefore
expands to at most two bands of rows, and the number of rounds is logarithmic in the length of the
longest conversation.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauda.functions.numbers import integer_divide
from lauda.llm.columns import ColumnOrName, column, null_to_empty, select_as
from lauda.operators.joins import salted_join
from lauda.session import materialize

_HASH_COLUMNS = ("high", "low")
_SUM_COLUMNS = ("n_leaves", "saved_tokens")
_TURNS_PER_SLICE = _IDS_PER_PIECE = 4096
_ROWS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie's ``nodes`` and its ``endings``, which map each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    band_height: int = 16,
    conv_id: ColumnOrName = "conv_id",
    turn: ColumnOrName = "turn",
    role: ColumnOrName = "role",
    text: ColumnOrName = "text",
    tokens: ColumnOrName | None = None,
) -> PrefixTrie:
    """Build the prefix trie of all conversations. ``conversations`` may add ids that have no turns.

    Each distinct prefix of turns, compared by role and text, is a node, and its members are the
    conversations that start with that prefix. A node has a ``node`` id, ``parent``, ``depth``, the
    minimum member ``conv_id`` of both itself and its parent, ``n_convs`` (member count),
    ``n_children``, and the ``tokens`` in its last turn (UTF-8 byte length by default). Two columns
    aggregate over its subtree, including the node itself: ``n_leaves`` counts the leaf nodes, and
    ``saved_tokens`` sums ``tokens * (n_convs - 1)``.

    Turns are ordered by the numeric ``turn`` column, nulls first, with ties broken by content hash.
    A null role or text is treated as empty, and texts are not truncated. Duplicate rows count as
    additional turns, and rows with a null id are dropped. Other columns are ignored. With no
    conversations, the trie is empty and has no root.
    """
    if band_height < 2:
        raise ValueError("band_height must be at least 2.")
    role = null_to_empty(role)
    text = null_to_empty(text)
    token_count = (
        F.octet_length(text) if tokens is None else F.coalesce(column(tokens), F.lit(0))
    )
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))
    hashed_turns = select_as(
        turns,
        conv_id=conv_id,
        turn=turn,
        digest=digest,
        tokens=token_count.cast("long"),
    )
    hashed_turns = materialize(hashed_turns.dropna(subset="conv_id"))
    conv_ids = hashed_turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(select_as(conversations, conv_id=conv_id).dropna())
    paths = materialize(_build_node_paths(hashed_turns, conv_ids.distinct()))

    distinct_nodes = paths.groupBy("node", "parent", "depth", "tokens").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    child_counts = distinct_nodes.groupBy("parent").count().toDF("node", "n_children")
    nodes = materialize(
        distinct_nodes.join(child_counts, "node", "left").fillna(0, ["n_children"])
    )
    [(max_depth,)] = nodes.agg(F.max("depth")).collect()
    node_metrics = nodes.select(
        "node",
        "conv_id",
        "depth",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens"),
    )
    subtree_totals = _aggregate_subtrees(
        node_metrics, paths, band_height, max_depth or 0
    )

    internal_nodes = nodes.filter(F.col("n_children") > 0)
    parents = select_as(
        internal_nodes, parent="node", parent_conv_id="conv_id", siblings="n_children"
    )
    with_parents = salted_join(
        nodes, parents, ["parent"], "left", frequency="siblings"
    ).drop("siblings")
    terminal_hash = (
        F.max_by(F.col("node")[field], "depth").alias(field) for field in _HASH_COLUMNS
    )
    endings = paths.groupBy("conv_id").agg(F.struct(*terminal_hash).alias("node"))
    return PrefixTrie(with_parents.join(subtree_totals, "node"), endings)


def summarise_trie(trie: PrefixTrie) -> DataFrame:
    """Return per-node statistics, with an ``ends_sha256`` checksum of the conversations ending there.

    The checksum is the SHA-256 of their integer ids, sorted ascending and comma-separated. The ids
    are streamed to the hash in bounded chunks, so the full list is never held in memory.
    """

    def hash_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_digests() -> Iterator[dict]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for node, chunks in groupby(rows, operator.itemgetter(0, 1)):
                hasher = hashlib.sha256()
                for chunk_index, (*_, ids) in enumerate(chunks):
                    hasher.update(b"," + ids if chunk_index else ids)
                yield {
                    **dict(zip(_HASH_COLUMNS, node)),
                    "ends_sha256": hasher.hexdigest(),
                }

        for output_rows in batched(iter_digests(), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(output_rows))

    sorted_ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    checksums = (
        trie.endings.groupBy(
            "node", integer_divide(F.col("conv_id"), _IDS_PER_PIECE).alias("piece")
        )
        .agg(F.array_join(sorted_ids, ",").cast("binary").alias("ids"))
        .select("node.*", "piece", "ids")
        .repartition(*_HASH_COLUMNS)
        .sortWithinPartitions(*_HASH_COLUMNS, "piece")
        .mapInArrow(hash_id_chunks, "high long, low long, ends_sha256 string")
        .select(F.struct(*_HASH_COLUMNS).alias("node"), "ends_sha256")
    )
    return trie.nodes.join(checksums, "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_SUM_COLUMNS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def with_depth(turns: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add ``depth``, the 1-based row number within each ``conv_id`` ordered by ``turn``, nulls first."""
    increment = {"depth": F.lit(1).cast("long")}
    return _with_running_aggregates(
        turns, increment, ["turn", *tiebreakers], F.sum, operator.add
    )


def _with_running_aggregates(
    turns: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running aggregates per conversation, slicing each one so it can be spread across tasks."""
    keys = ["conv_id", "slice"]
    slice_id = integer_divide(F.col(order_by[0]).cast("long"), _TURNS_PER_SLICE)
    sliced = turns.withColumn("slice", F.coalesce(slice_id, F.lit(-(2**62))))
    preceding_window = Window.partitionBy("conv_id").orderBy("slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_offsets = (
        sliced.groupBy(*keys)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            *(
                aggregate(name).over(preceding_window).alias(f"{name}_before")
                for name in values
            ),
        )
        .dropna()
    )
    slice_aggs = {
        name: aggregate(value).over(running_window) for name, value in values.items()
    }
    combined_aggs = {
        name: combine(F.col(name), F.coalesce(f"{name}_before", F.lit(0)))
        for name in values
    }
    joined = sliced.withColumns(slice_aggs).join(slice_offsets, keys, "left")
    return joined.withColumns(combined_aggs).select(*turns.columns, *values)


def _build_node_paths(hashed_turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return the ``node`` and ``parent`` of each conversation at every depth, including the root.

    A node's id is the XOR of the hashes of each (depth, turn) pair in its prefix.
    """
    turn_hashes = {
        field: F.xxhash64(F.lit(field), "depth", "digest") for field in _HASH_COLUMNS
    }
    numbered_turns = with_depth(hashed_turns, ["digest"])
    prefixes = _with_running_aggregates(
        numbered_turns, turn_hashes, ["depth"], F.bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    parent = F.struct(
        *(
            F.col(field).bitwiseXOR(turn_hash).alias(field)
            for field, turn_hash in turn_hashes.items()
        )
    )
    root = F.struct(*(F.lit(0).cast("long").alias(field) for field in _HASH_COLUMNS))
    non_root_nodes = prefixes.select(
        "conv_id",
        "depth",
        "tokens",
        F.struct(*_HASH_COLUMNS).alias("node"),
        parent.alias("parent"),
    )
    return non_root_nodes.union(
        conv_ids.select("conv_id", F.lit(0), F.lit(0), root, F.lit(None))
    )


def _aggregate_subtrees(
    node_metrics: DataFrame,
    paths: DataFrame,
    band_height: int,
    max_depth: int,
    stride: int = 1,
) -> DataFrame:
    """Sum ``node_metrics`` over the subtree of each node whose depth is a multiple of ``stride``.

    A node's ancestors are looked up on the path of its minimum ``conv_id``. Nodes with the same
    path and band land in the same task, so their contributions are pre-aggregated before the shuffle.
    """
    depth, span = F.col("depth"), stride * band_height
    band = integer_divide(depth, span)
    band_paths = (
        paths.filter(depth % stride == 0)
        .groupBy("conv_id", band.alias("band"))
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", "node")))["node"].alias(
                "path"
            )
        )
    )

    def explode_to_ancestors(
        nodes: DataFrame, target_band: Column, ancestors: Column
    ) -> DataFrame:
        with_paths = nodes.withColumn("band", target_band).join(
            band_paths, ["conv_id", "band"]
        )
        return with_paths.select(F.explode(ancestors).alias("node"), *_SUM_COLUMNS)

    def sum_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )

    ancestors_and_self = F.slice(
        "path", 1, integer_divide(depth % span, stride).cast("int") + 1
    )
    band_totals = sum_by_node(
        explode_to_ancestors(node_metrics, band, ancestors_and_self)
    )
    if max_depth < span:
        return band_totals
    band_totals = materialize(band_totals)
    band_roots = node_metrics.filter(depth % span == 0).drop(*_SUM_COLUMNS)
    root_totals = _aggregate_subtrees(
        materialize(band_roots.join(band_totals, "node")),
        paths,
        band_height,
        max_depth,
        span,
    )
    return sum_by_node(
        band_totals.union(
            explode_to_ancestors(
                band_roots.join(root_totals, "node"), band - 1, F.col("path")
            )
        )
    )
