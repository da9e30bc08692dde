"""Group near-duplicate embeddings using a forest of random-projection trees.

Each tree node splits its vectors by its own random hyperplane, and vectors near the plane spill into both children.
Exact cosine similarity is computed only within leaves, and the resulting edges are merged into connected components.
Hyperplanes pass through the origin and are generated from a seed, so nothing is fitted or broadcast, and the
probability of missing a pair depends only on its angle. Tree depth and count scale with the table size to meet the
target miss rate.

Each pair is counted in its first shared leaf and is never emitted: a leaf returns one count and one edge per vector.
Identical vectors are deduplicated before routing. An oversized leaf, such as one with thousands of near-duplicates,
is split into tiles that are compared exhaustively across many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.partitioning import repartition_by_tile, explode_tiles
from tillhouse.llm.workers import (
    Batches,
    to_list_array,
    flatten_list_array,
    map_batches,
    apply_to_groups,
    sizes_to_offsets,
    sizes_to_parent_indices,
    mix64,
)
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.sources.storage import materialise

MIN_COSINE = 0.95
MISS_RATE = 0.001
LEAF_SIZE = 256
BLOCK_VECTORS = 768

_PROJECTION_COUNT = 1024
_ROWS_PER_BATCH = 256
_LEAVES_PER_BATCH = 1024
_CONTENT_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class RandomProjectionForest:
    """A forest of `trees` trees of equal `depth`. A unit vector spills if its projection is within `spill` of zero."""

    trees: int
    depth: int
    spill: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        vector_count: int,
        min_cosine: float,
        miss_rate: float = MISS_RATE,
        leaf_size: int = LEAF_SIZE,
    ) -> RandomProjectionForest:
        """Size a forest for `vector_count` vectors so that pairs exactly at `min_cosine` are missed at about `miss_rate`.

        For two unit vectors at distance d, the difference of their projections is normal with standard deviation d.
        A split separates them only if that difference spans the whole spill zone, whose width is two thirds of d.
        """
        depth = math.ceil(math.log2(max(vector_count / leaf_size, 1)))
        distance = math.sqrt(2 - 2 * min_cosine)
        spill_ratio = 2 / 3
        normal = NormalDist()
        split_miss_rate = (
            2
            * distance
            * normal.pdf(0)
            * (normal.pdf(spill_ratio) - spill_ratio * normal.cdf(-spill_ratio))
        )
        tree_miss_rate = 1 - (1 - split_miss_rate) ** depth
        tree_count = (
            math.ceil(math.log(miss_rate) / math.log(tree_miss_rate))
            if tree_miss_rate
            else 1
        )
        return cls(tree_count, depth, distance * spill_ratio / 2)

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors through the forest and return their flattened leaf ids and per-vector offsets."""
        vector_count, dimensions = unit_vectors.shape
        directions = _generate_projections(self.seed, dimensions)
        tree_roots = np.random.default_rng([self.seed, dimensions]).integers(
            2**63, size=self.trees, dtype=np.uint64
        )
        rows = np.repeat(np.arange(vector_count), self.trees)
        nodes = np.tile(tree_roots, vector_count)
        for _ in range(self.depth):
            projections = np.einsum(
                "ij,ij->i",
                unit_vectors[rows],
                directions[nodes % np.uint64(_PROJECTION_COUNT)],
            )
            indices, branches = np.nonzero(
                np.column_stack([projections <= self.spill, projections > -self.spill])
            )
            rows = rows[indices]
            nodes = mix64(nodes[indices] + branches.astype(np.uint64))
        return nodes.view(np.int64), sizes_to_offsets(
            np.bincount(rows, minlength=vector_count)
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    leaf_size: int = LEAF_SIZE,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` per distinct id in a table of `vec_id` and `embedding`.

    `n_links` counts the other vectors found with cosine similarity of at least `min_cosine`, in double precision.
    `component_id` is the smallest id in the connected component, and that vector is marked `kept`. Vectors that are
    null, empty or zero, or contain a null or non-finite value, never match; nor do vectors of different lengths.
    Rows are deduplicated by id, keeping the maximum vector. Rows with a null id collapse into one unmatched row.
    """
    vector = F.col("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
        & F.exists(vector, lambda x: x != 0)
    )
    deduplicated = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("embedding")
    )
    content_hashes = {
        name: F.when(is_valid, F.xxhash64(F.lit(name), vector))
        for name in _CONTENT_HASH_COLUMNS
    }
    vectors = materialise(deduplicated.withColumns(content_hashes), "vectors")

    valid_vectors = vectors.filter("high IS NOT NULL")
    distinct_vectors = valid_vectors.groupBy(*_CONTENT_HASH_COLUMNS).agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first(vector).alias("embedding"),
    )
    forest = RandomProjectionForest.sized_for(
        valid_vectors.count(), min_cosine, miss_rate, leaf_size
    )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*distinct_vectors.dtypes, ("leaves", "array<long>")]
    )
    routed = materialise(
        map_batches(distinct_vectors, partial(_route_task, forest), schema),
        "routed-vectors",
    )
    matches = _match_leaves(routed, min_cosine, block_vectors)

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    joined = routed.join(link_counts, "node", "left").join(
        find_connected_components(matches.select("node", "root")), "node", "left"
    )
    components = joined.selectExpr(
        *_CONTENT_HASH_COLUMNS,
        "copies - 1 + coalesce(links, 0) AS links",
        "coalesce(root, node) AS root",
    )
    return join_lookups(
        vectors.drop("embedding"),
        Lookup(components, *_CONTENT_HASH_COLUMNS),
        spread_by="vec_id",
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root = vec_id, true) AS kept",
    )


def _match_leaves(
    routed: DataFrame, min_cosine: float, block_vectors: int
) -> DataFrame:
    leaf = F.col("leaf")
    block_count = F.coalesce("blocks", F.lit(1))
    exploded = routed.select(
        "node", "copies", "embedding", "leaves", F.explode("leaves").alias("leaf")
    )
    members = exploded.withColumn(
        "earlier", F.filter("leaves", lambda other_leaf: other_leaf < leaf)
    ).drop("leaves")
    oversized_leaves = (
        members.groupBy("leaf")
        .agg(F.ceil(F.count("*") / block_vectors).alias("blocks"))
        .filter("blocks > 1")
    )
    with_block_counts = join_lookups(
        members,
        Lookup(materialise(oversized_leaves, "crowded-leaves"), "leaf"),
        spread_by="node",
    )
    tile_members = with_block_counts.select(
        "node",
        "copies",
        "embedding",
        "earlier",
        explode_tiles(leaf, F.pmod(F.xxhash64("node"), block_count), block_count),
    )
    matches = apply_to_groups(
        repartition_by_tile(tile_members, "node"),
        "tile",
        partial(_match_tile, min_cosine),
        "node long, links long, root long",
    )
    return materialise(matches, "leaf-matches")


@lru_cache(maxsize=2)
def _generate_projections(seed: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((_PROJECTION_COUNT, dimensions))


def _normalise_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalise each vector, first dividing by its largest absolute value to avoid overflow and underflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _route_task(forest: RandomProjectionForest, batches: Batches) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"])
        for length in lengths.unique():
            same_length_rows = batch.filter(pc.equal(lengths, length))
            for start in range(0, len(same_length_rows), _ROWS_PER_BATCH):
                chunk = same_length_rows.slice(start, _ROWS_PER_BATCH)
                yield chunk.append_column(
                    "leaves",
                    to_list_array(
                        *forest.leaves(_normalise_vectors(chunk["embedding"]))
                    ),
                )


def _match_tile(min_cosine: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return the count of new links and the tile-local component root for each matched node, in ascending id order."""
    unit_vectors = _normalise_vectors(tile["embedding"])
    sides = tile["side"].to_numpy()
    left_indices = np.flatnonzero(sides <= 0)
    right_indices = np.flatnonzero(sides >= 0)
    is_similar = (
        unit_vectors[left_indices] @ unit_vectors[right_indices].T >= min_cosine
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left_indices, right_indices)] = (
        is_similar if sides.any() else np.triu(is_similar, 1)
    )
    adjacency |= adjacency.T

    matched_indices = np.flatnonzero(adjacency.any(axis=1))
    adjacency = adjacency[np.ix_(matched_indices, matched_indices)]
    members = tile.select(["node", "copies", "earlier"]).take(matched_indices)
    is_new_link = adjacency & ~_shared_leaf_mask(members["earlier"])
    nodes = members["node"].to_numpy()
    link_counts = is_new_link @ members["copies"].to_numpy()
    return pa.record_batch(
        {
            "node": nodes,
            "links": link_counts,
            "root": nodes[_label_components(adjacency)],
        }
    )


def _shared_leaf_mask(leaf_lists: pa.Array) -> np.ndarray:
    leaves, offsets = flatten_list_array(leaf_lists)
    _, leaf_indices, member_counts = np.unique(
        leaves, return_inverse=True, return_counts=True
    )
    is_shared = member_counts[leaf_indices] > 1
    rows = sizes_to_parent_indices(np.diff(offsets))[is_shared]
    columns = (np.cumsum(member_counts > 1) - 1)[leaf_indices[is_shared]]
    mask = np.zeros((len(leaf_lists), len(leaf_lists)), bool)
    shared_leaf_count = np.count_nonzero(member_counts > 1)
    for start in range(0, shared_leaf_count, _LEAVES_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _LEAVES_PER_BATCH)
        membership = np.zeros(
            (len(leaf_lists), min(_LEAVES_PER_BATCH, shared_leaf_count - start)),
            np.float32,
        )
        membership[rows[in_batch], columns[in_batch] - start] = 1
        mask |= membership @ membership.T > 0
    return mask


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, using breadth-first search."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
