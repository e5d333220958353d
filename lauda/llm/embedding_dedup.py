"""Near-duplicate detection for embeddings, using an inverted file with product quantisation.

Each distinct vector is assigned to its nearest inverted list (as a *member*) and queries the lists
that it probes (as a *visitor*). Queries are shuffled as compact PQ codes, so probing does not
replicate the full vectors. Distances from members to codes are computed with lookup tables. The
few remaining candidates are then joined to their full vectors and reranked by exact cosine
similarity. Matches (*links*) are counted and merged locally, so pairs never materialise as rows.

Skewed lists are split into *tiles* of bounded size. Vectors within half the threshold angle of the
same dense cluster centroid (a *hub*) all match each other, so large clusters of near duplicates
are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauda.llm.columns import ColumnOrName, select_as, seeded_uniform
from lauda.llm.quantisers import Codebooks, Quantiser, estimate_min_probes, l2_normalize
from lauda.operators.components import union_sets, with_component_roots
from lauda.operators.joins import lookup, salted_join
from lauda.session import materialize

_NO_HUB = -1
_HUB_CANDIDATES = 1024
_HUB_SAMPLE_MEMBERS = 32
_HUB_MARGIN = 1e-9
_FINE_CENTROIDS = 256
_ROWS_AT_ONCE = 2048
_CODE_COLUMNS = "hub int, lists array<long>, code binary, bar float"


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building the IVF-PQ index.

    The index is trained on a seeded sample of at most ``sample_size`` distinct vectors, but
    contains all vectors. Inverted lists have about ``list_size`` members, and each coarse codebook
    has at most ``coarse_centroids`` centroids. Enough lists are probed to reach ``recall`` for
    pairs exactly at the threshold; recall is higher for closer pairs. PQ codes use one byte per
    ``subspace_width`` dimensions. A tile is limited to roughly ``tile_members`` indexed vectors and
    ``tile_visitors`` queries. These last three settings do not affect the results.
    """

    sample_size: int = 32_768
    list_size: int = 256
    coarse_centroids: int = 1024
    recall: float = 0.995
    subspace_width: int = 4
    tile_members: int = 512
    tile_visitors: int = 8192
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.recall <= 1 or self.coarse_centroids < 2:
            raise ValueError(
                "recall must lie in (0, 1], and coarse_centroids be at least 2."
            )


def group_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    settings: IndexSettings | None = None,
    *,
    vec_id: ColumnOrName = "vec_id",
    embedding: ColumnOrName = "embedding",
) -> DataFrame:
    """Group vectors into connected components of pairs with cosine similarity >= ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it
    matches), ``component_id`` (the smallest id in its component) and ``kept`` (whether that id is
    its own). Matches are verified in double precision; for recall, see ``IndexSettings.recall``.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, match nothing.
    Vectors of different lengths never match. Identical valid vectors always match, and the
    threshold is inclusive. ``component_id`` is null only if every id in the component is null.
    Duplicate rows get identical results, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    settings = settings or IndexSettings()
    input_df = select_as(vectors_df, vec_id=vec_id, vector=embedding)
    valid_df = input_df.filter(_is_valid_vector())
    distinct_df = (
        valid_df.groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    quantiser, hubs = _fit_index(valid_df, threshold, settings)
    encoded_df = materialize(_encode_vectors(distinct_df, quantiser, hubs))
    matches_df = materialize(
        _rerank(
            _select_candidates(_tiles(encoded_df, settings), quantiser),
            encoded_df,
            threshold,
        )
    )

    keyed_df = valid_df.select("vec_id", _vector_key())
    grouped_df = salted_join(
        keyed_df,
        _build_duplicate_groups(encoded_df, matches_df),
        ["key"],
        frequency="copies",
    )
    invalid_df = input_df.filter(~_is_valid_vector()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    result_df = grouped_df.select("vec_id", "n_links", "component_id").union(invalid_df)
    return result_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return (is_finite & F.exists("vector", lambda x: x != 0)).eqNullSafe(True)


def _vector_key() -> Column:
    return F.struct(*(F.xxhash64(F.lit(seed), "vector") for seed in range(2))).alias(
        "key"
    )


def _fit_index(
    valid_df: DataFrame, threshold: float, settings: IndexSettings
) -> tuple[Quantiser, np.ndarray]:
    """Train the quantiser and find the hubs on a sample of the distinct vectors."""
    [(num_distinct,)] = valid_df.agg(
        F.approx_count_distinct(F.xxhash64("vector"))
    ).collect()
    sample_key = seeded_uniform(settings.seed, "vector")
    sampled_df = (
        valid_df.select("vector")
        .filter(sample_key * num_distinct < 2 * settings.sample_size)
        .distinct()
    )
    sample = (
        sampled_df.orderBy(sample_key)
        .limit(settings.sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    if not len(sample):
        sample = pa.array([[1.0]])
    dimension = int(np.bincount(sample.value_lengths().to_numpy()).argmax())
    points = _to_index_vectors(sample, dimension).astype(np.float32)

    num_lists = max(math.ceil(num_distinct / settings.list_size), 1)
    num_subspaces = min(
        max(math.ceil(math.log(num_lists, settings.coarse_centroids)), 1), dimension
    )
    num_centroids = min(
        round(num_lists ** (1 / num_subspaces)), settings.coarse_centroids
    )
    coarse = Codebooks.fit(points, num_subspaces, num_centroids)
    residuals = points - coarse.decode(coarse.encode(points))
    fine = Codebooks.fit(
        residuals, math.ceil(dimension / settings.subspace_width), _FINE_CENTROIDS
    )
    num_probes = estimate_min_probes(
        coarse, points, threshold, settings.recall, settings.seed
    )
    return Quantiser(coarse, fine, dimension, num_probes, threshold), _find_hubs(
        points, threshold
    )


def _find_hubs(points: np.ndarray, threshold: float) -> np.ndarray:
    """Return the centroids of the sample's dense clusters as unit vectors."""
    hubs = []
    is_unassigned = np.ones(len(points), bool)
    for candidate in range(min(len(points), _HUB_CANDIDATES)):
        if is_unassigned[candidate]:
            is_neighbour = is_unassigned & (points @ points[candidate] >= threshold)
            if is_neighbour.sum() >= _HUB_SAMPLE_MEMBERS:
                hubs.append(points[is_neighbour].mean(axis=0, dtype=np.float64))
                is_unassigned &= ~is_neighbour
    return l2_normalize(np.reshape(hubs, (-1, points.shape[1])))


def _encode_vectors(
    distinct_df: DataFrame, quantiser: Quantiser, hubs: np.ndarray
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_hub_cosine = math.sqrt((1 + quantiser.threshold) / 2) + _HUB_MARGIN
        for input_batch in batches:
            for batch in pa.Table.from_batches([input_batch]).to_batches(_ROWS_AT_ONCE):
                points = _to_index_vectors(batch["vector"], quantiser.dimension)
                list_ids, codes, cutoffs = quantiser.encode(points.astype(np.float32))
                has_index_dimension = (
                    batch["vector"].value_lengths().to_numpy() == quantiser.dimension
                )
                cosines = np.column_stack(
                    [
                        np.where(has_index_dimension, min_hub_cosine, np.inf),
                        points @ hubs.T,
                    ]
                )
                offsets = np.arange(len(batch) + 1) * list_ids.shape[1]
                columns = {
                    "hub": (cosines.argmax(axis=1) + _NO_HUB).astype(np.int32),
                    "lists": pa.ListArray.from_arrays(offsets, list_ids.ravel()),
                    "code": pa.array([code.tobytes() for code in codes], pa.binary()),
                    "bar": cutoffs,
                }
                yield pa.record_batch(
                    dict(zip(batch.column_names, batch.columns)) | columns
                )

    schema = StructType([*distinct_df.schema, *StructType.fromDDL(_CODE_COLUMNS)])
    return distinct_df.mapInArrow(encode_batches, schema)


def _tiles(coded: DataFrame, settings: IndexSettings) -> DataFrame:
    """Assign tiles so that a list's queries pair exactly once with each member outside their hub."""
    nearest_list = F.col("lists")[0]
    dimension = F.size("vector").alias("width")
    members_df = coded.select(
        "node", "hub", dimension, nearest_list.alias("list"), "vector"
    )
    probed_list = F.explode("lists").alias("list")
    queries_df = coded.select(
        "node", "hub", dimension, probed_list, nearest_list.alias("home"), "code", "bar"
    )

    def count_blocks(df: DataFrame, side: str, block_size: int) -> DataFrame:
        by_hub = df.groupBy("width", "list", F.col("hub").alias(f"{side}_hub"))
        return by_hub.agg(F.ceil(F.count("*") / block_size).alias(f"{side}_blocks"))

    # Most lists fit in a single tile and have no hub, so they need no entry in the layout table.
    num_tiles = F.col("member_blocks") * F.col("visitor_blocks")
    needs_layout = (num_tiles > 1) | (
        F.greatest("member_hub", "visitor_hub") != _NO_HUB
    )
    layout_df = materialize(
        count_blocks(members_df, "member", settings.tile_members)
        .join(
            count_blocks(queries_df, "visitor", settings.tile_visitors),
            ["width", "list"],
        )
        .withColumn(
            "special", F.bool_or(needs_layout).over(Window.partitionBy("width", "list"))
        )
        .filter("special")
        .withColumn("tiles", num_tiles)
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        side_df = df.withColumnRenamed("hub", f"{side}_hub")
        joined_df = lookup(
            side_df, layout_df, ["width", "list", f"{side}_hub"], frequency="tiles"
        ).fillna(
            {f"{other_side}_hub": _NO_HUB, "member_blocks": 1, "visitor_blocks": 1}
        )
        no_shared_hub = (F.col("member_hub") != F.col("visitor_hub")) | (
            F.col("member_hub") == _NO_HUB
        )
        tile_key = F.struct(
            "width", "list", "member_hub", "visitor_hub", "member", "visitor"
        )
        return (
            joined_df.filter(no_shared_hub)
            .withColumn(side, F.pmod(F.xxhash64("node"), f"{side}_blocks"))
            .withColumn(
                other_side,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
            )
            .select(tile_key.alias("tile"), *df.drop("hub", "width", "list").columns)
        )

    return assign_tiles(members_df, "member", "visitor").unionByName(
        assign_tiles(queries_df, "visitor", "member"), allowMissingColumns=True
    )


def _select_candidates(tiles_df: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Return the members and queries that may match within each tile, with no false negatives."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        tile = tile.append_column("is_member", tile["vector"].is_valid())
        members, queries = _split_tile(tile)
        if not (len(members) and len(queries)):
            return tile.select(output_columns).slice(0, 0)
        codes = np.frombuffer(b"".join(queries["code"].to_pylist()), np.uint8)
        is_candidate = quantiser.may_link(
            queries["home"].to_numpy(),
            codes.reshape(len(queries), -1),
            queries["bar"].to_numpy(),
            _to_index_vectors(members["vector"], quantiser.dimension).astype(
                np.float32
            ),
        )
        is_candidate &= (
            queries["node"].to_numpy()[:, None] != members["node"].to_numpy()
        )
        candidates = [
            members.filter(is_candidate.any(axis=0)),
            queries.filter(is_candidate.any(axis=1)),
        ]
        return pa.Table.from_batches(candidates).select(output_columns)

    schema = tiles_df.select(
        "tile", "node", F.isnotnull("vector").alias("is_member")
    ).schema
    output_columns = schema.names
    return tiles_df.groupBy("tile").applyInArrow(filter_tile, schema)


def _rerank(candidates_df: DataFrame, coded: DataFrame, threshold: float) -> DataFrame:
    """Verify candidates by exact cosine similarity.

    Returns one row per tile and matched ``node``, with the number of rows it matches (``links``)
    and a node in the same connected component (``peer``).
    """

    def rerank_tile(tile: pa.Table) -> pa.Table:
        members, queries = _split_tile(tile.sort_by("node"))
        member_nodes = members["node"].to_numpy()
        query_nodes = queries["node"].to_numpy()
        left = _rescale_vectors(queries["vector"])
        right = _rescale_vectors(members["vector"])
        norm_products = np.sqrt(
            np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1))
        )
        is_match = left @ right.T / norm_products >= threshold

        # Vectors that probe each other's lists are compared twice. Count the pair only where the
        # member has the lower node id.
        nearest_lists, list_idx = np.unique(
            pc.list_element(queries["lists"], 0), return_inverse=True
        )
        probed_lists = members["lists"].flatten().to_numpy().reshape(len(members), -1)
        is_mutual_probe = np.array(
            [(probed_lists == list_id).any(axis=1) for list_id in nearest_lists]
        )
        is_match &= ~is_mutual_probe[list_idx] | (member_nodes < query_nodes[:, None])

        nodes = np.concatenate([member_nodes, query_nodes])
        parents = np.arange(len(tile))
        query_idx, member_idx = np.nonzero(is_match)
        union_sets(parents, member_idx, len(member_nodes) + query_idx)
        weights = queries["copies"].to_numpy(), members["copies"].to_numpy()
        match_counts = np.concatenate([weights[0] @ is_match, is_match @ weights[1]])
        return pa.table(
            {"node": nodes, "links": match_counts, "peer": nodes[parents]}
        ).filter(match_counts > 0)

    candidate_vectors_df = candidates_df.join(
        coded.select("node", "vector", "lists", "copies"), "node"
    )
    return candidate_vectors_df.groupBy("tile").applyInArrow(
        rerank_tile, "node long, links long, peer long"
    )


def _build_duplicate_groups(coded: DataFrame, found: DataFrame) -> DataFrame:
    """Return a materialised table of ``n_links`` and ``component_id`` per distinct vector."""
    hub_members_df = coded.filter(F.col("hub") != _NO_HUB)
    # Node ids are never negative, so hubs can use negative ids without collisions.
    hub_edges_df = select_as(hub_members_df, left="node", right=-1 - F.col("hub"))
    hub_sizes_df = hub_members_df.groupBy("hub").agg(F.sum("copies").alias("hub_rows"))
    n_links = F.coalesce("hub_rows", "copies") - 1 + F.coalesce("links", F.lit(0))
    nodes_df = (
        coded.select("node", _vector_key(), "first_id", "copies", "hub")
        .join(F.broadcast(hub_sizes_df), "hub", "left")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select("node", "key", "first_id", "copies", n_links.alias("n_links"))
    )
    node_roots_df = with_component_roots(
        nodes_df, select_as(found, left="node", right="peer").union(hub_edges_df)
    )
    components_df = materialize(
        node_roots_df.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.count("*").alias("nodes")
        )
    )
    return materialize(
        salted_join(node_roots_df, components_df, ["root"], frequency="nodes")
    )


def _split_tile(tile: pa.Table) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a tile into its member rows and its query rows."""
    [batch] = tile.combine_chunks().to_batches()
    return batch.filter(batch["is_member"]), batch.filter(pc.invert(batch["is_member"]))


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale equal-length vectors, each by a power of two, so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_index_vectors(vectors: pa.Array, dimension: int) -> np.ndarray:
    """L2-normalise vectors, then zero-pad or truncate them to the index dimension.

    Neither padding nor truncation increases the distance between two vectors.
    """
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(vectors), dimension))
    for length in np.unique(lengths):
        row_idx = np.flatnonzero(lengths == length)
        points[row_idx, :length] = l2_normalize(
            _rescale_vectors(vectors.take(row_idx))
        )[:, :dimension]
    return points
