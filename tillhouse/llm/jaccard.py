"""An exact Jaccard self-join on word shingles that groups near-duplicate documents.

Documents are compared in tiles within a size band. In a tile, each document has a hashed bitmap of its shingles.
The Hamming distance between two bitmaps gives an upper bound on the overlap, and only the pairs that pass this
filter have their sorted shingle arrays intersected.

Tiling whole bands would be quadratic in the corpus size, so two lossless steps prune the candidate pairs:

- Two similar documents share several shingles in their prefixes under any fixed order (the extended prefix filter
  of Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Common shingles sort last, so boilerplate
  rarely enters a prefix. Documents that share a prefix shingle are grouped by a pivot, the smallest of their ids.
- A multi-block group is first compared, block by block, against one anchor document. Members connected to the
  anchor need no further comparison with each other, so a large cluster of near duplicates takes linear work.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import index_range, select_id_and_text
from tillhouse.llm.partitioning import (
    repartition_by_tile,
    collect_most_frequent,
    explode_tiles,
)
from tillhouse.llm.words import build_shingle_sets, split_words
from tillhouse.llm.workers import (
    Batches,
    to_binary_array,
    flatten_binary_array,
    map_batches,
    apply_to_groups,
    sizes_to_parent_indices,
    mix64,
    slice_batches_by_text_size,
)
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import Lookup, join_null_safe, join_lookups
from tillhouse.sources.storage import materialise

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# Maximum number of common shingles to broadcast. The selection affects performance only, never the result.
COMMON_SHINGLES = 2**18

# Target number of documents per tile block, reduced if their total shingle count would exceed BLOCK_SHINGLES.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 2**20

_MIN_SLICE_FREQUENCY = 3
_OVERLAP_PER_SPARE = 16
_BITS_PER_SHINGLE = 2
_MATCH_SCHEMA = "group long, doc_id long, root long, anchored boolean, shingles binary"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two documents match if their sets of `width`-word shingles overlap in at least `percent` of their union."""

    width: int = SHINGLE_WORDS
    percent: int = MIN_PERCENT

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingle hashes of each text as a flat array with offsets."""
        return build_shingle_sets(split_words(texts), self.width)

    def prefix_sizes(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix lengths that guarantee a shared shingle with any match, plus the prefix extension."""
        min_overlap = -(-sizes * self.percent // 100)
        return sizes - min_overlap + 1 + min_overlap // _OVERLAP_PER_SPARE

    def spare(self, size: Column) -> Column:
        """Return the guaranteed prefix overlap beyond the first shingle, even with the smallest possible match."""
        return F.floor(size * self.percent**2 / (100**2 * _OVERLAP_PER_SPARE)).cast(
            "int"
        )

    def band(self, size: Column) -> Column:
        """Return the logarithmic size band. Matching documents fall in the same band or in adjacent ones."""
        return F.floor(F.log(size) / (math.log(100 / self.percent) + 0.01))


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the connected component's smallest id) per distinct id.

    Words are split on ASCII whitespace and ASCII-lowercased. A text shorter than the shingle width forms a single
    shingle; a null text or one without words has no shingles and never matches. Shingles are compared by 64-bit
    hash. Rows that share an id count as one document, represented by its largest shingle set. Rows with a null id
    also count as one document, which never matches and has a null component id.
    """
    texts = select_id_and_text(docs)
    schema = "doc_id long, size long, digest binary, shingle long"
    shingle_stats = materialise(
        map_batches(texts, partial(_profile_task, similarity), schema),
        "shingle-profiles",
    )
    largest_sets = (
        shingle_stats.filter("shingle IS NULL")
        .groupBy("doc_id")
        .agg(F.max(F.struct("size", "digest")).alias("set"))
    )
    profiles = materialise(largest_sets.select("doc_id", "set.*"), "shingle-sizes")
    eligible = profiles.filter("doc_id IS NOT NULL AND size > 0")
    distinct_sets = materialise(
        eligible.groupBy("digest", "size").agg(F.min("doc_id").alias("doc_id")),
        "distinct-sets",
    )

    shared_prefixes = _find_shared_prefixes(
        texts, _broadcast_common_shingles(shingle_stats), similarity
    )
    members = _assign_candidate_groups(
        shared_prefixes, distinct_sets, similarity, block_documents
    )
    roots = find_connected_components(
        _find_verified_edges(members, texts, similarity)
    ).withColumnRenamed("node", "doc_id")

    digest_roots = distinct_sets.join(roots, "doc_id", "left").select(
        "digest", F.coalesce("root", "doc_id").alias("root")
    )
    labelled = join_lookups(
        profiles, Lookup(digest_roots, "digest"), spread_by="doc_id"
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return labelled.select(
        "doc_id", F.col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the rows with the smallest id in each near-duplicate group, unchanged. Rows with a null id are kept."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"))
    return join_null_safe(
        rows, materialise(duplicate_ids, "near-duplicates"), ["doc_id"], "left_anti"
    ).select("row.*")


def label_tile_components(
    shingle_sets: pa.Array, sides: np.ndarray, percent: int
) -> np.ndarray:
    """Return a connected-component label for each tile member. The sets must be sorted by ascending size.

    Two members are compared only if their `sides` sum to 0. Pairs that are already connected are skipped.
    """
    data, byte_offsets = flatten_binary_array(shingle_sets)
    shingles = data.view(np.int64)
    offsets = byte_offsets // 8
    sizes = np.diff(offsets)
    bitmaps = _build_bitmaps(shingles, sizes)
    ends = np.searchsorted(sizes * percent, sizes * 100, side="right")
    labels = np.arange(len(sizes))
    for i, end in enumerate(ends[:-1]):
        size_window = slice(i + 1, end)
        candidates = (
            i
            + 1
            + np.flatnonzero(
                (labels[size_window] != labels[i]) & (sides[size_window] == -sides[i])
            )
        )
        if not len(candidates):
            continue
        # Each differing bit implies a distinct shingle in the symmetric difference, which bounds the overlap.
        size_sums = sizes[i] + sizes[candidates]
        max_overlap = (
            size_sums
            - np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                axis=1, dtype=np.int64
            )
        ) // 2
        left = shingles[offsets[i] : offsets[i + 1]]
        for j in candidates[100 * max_overlap >= percent * (size_sums - max_overlap)]:
            if labels[j] != labels[i]:
                right = shingles[offsets[j] : offsets[j + 1]]
                overlap = np.count_nonzero(
                    right.take(right.searchsorted(left), mode="clip") == left
                )
                if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                    labels[labels == labels[j]] = labels[i]
    return labels


def _broadcast_common_shingles(shingle_stats: DataFrame) -> Broadcast:
    """Broadcast the most common shingles by ascending frequency, each with the pivot id that keys its group."""
    shingle_counts = (
        shingle_stats.filter("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(
            F.sum("size").alias("holders"),
            F.coalesce(F.min("doc_id"), F.lit(0)).alias("pivot"),
        )
    )
    common = collect_most_frequent(
        shingle_counts, "holders", "shingle", COMMON_SHINGLES
    )
    return shingle_stats.sparkSession.sparkContext.broadcast(
        [common[name].to_numpy()[::-1] for name in ("shingle", "pivot")]
    )


def _find_shared_prefixes(
    texts: DataFrame, common: Broadcast, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the pivots of each document's prefix shingles that also occur in other prefixes, rarest first.

    Common shingles have a precomputed pivot and a salted key, which avoids skewed window partitions.
    """
    schema = "doc_id long, shingle long, common_rank int, common_pivot long"
    postings = map_batches(
        texts.filter("doc_id IS NOT NULL"),
        partial(_prefix_task, similarity, common),
        schema,
    )
    shingle_window = Window.partitionBy("shingle")
    with_counts = postings.withColumns(
        {
            "holders": F.count("*").over(shingle_window),
            "pivot": F.coalesce("common_pivot", F.min("doc_id").over(shingle_window)),
        }
    )
    sorted_by_frequency = F.sort_array(
        F.collect_set(F.struct("common_rank", "holders", "shingle", "pivot"))
    )
    shared_postings = with_counts.filter("holders > 1 OR common_rank IS NOT NULL")
    return shared_postings.groupBy("doc_id").agg(
        sorted_by_frequency["pivot"].alias("pivots")
    )


def _assign_candidate_groups(
    shared_prefixes: DataFrame,
    distinct_sets: DataFrame,
    similarity: JaccardSimilarity,
    block_documents: int,
) -> DataFrame:
    """Return one row per document and candidate `group`, with its `anchor`, `block_size` and number of `blocks`.

    Each document's `similarity.spare` most frequent prefix shingles are dropped to prune false-positive candidates.
    For each remaining pivot, the document is assigned to the groups of its own size band and of the next band up.
    """
    size = F.col("size")
    band = similarity.band(F.col("size"))
    required_pivots = F.slice(
        "pivots", 1, F.greatest(F.size("pivots") - similarity.spare(size), F.lit(0))
    )
    pivots = shared_prefixes.join(distinct_sets, "doc_id").select(
        "doc_id",
        "digest",
        "size",
        F.explode(F.array_distinct(required_pivots)).alias("pivot"),
    )
    groups = F.posexplode(
        F.array(F.xxhash64("pivot", band), F.xxhash64("pivot", band + 1))
    ).alias("visits", "group")
    candidates = materialise(
        pivots.select("doc_id", "digest", "size", groups), "group-candidates"
    )

    block_size = F.least(F.lit(block_documents), F.ceil(BLOCK_SHINGLES / F.max("size")))
    layouts = candidates.groupBy("group").agg(
        ((F.count("*") > 1) & (F.min("visits") == 0)).alias("has_pairs"),
        F.min_by("doc_id", F.xxhash64("group", "doc_id")).alias("anchor"),
        block_size.alias("block_size"),
        F.ceil(F.count("*") / block_size).alias("blocks"),
    )
    members = join_lookups(
        candidates, Lookup(layouts.filter("has_pairs"), "group"), spread_by="doc_id"
    ).filter("has_pairs")
    return materialise(
        members.select("group", "doc_id", "digest", "anchor", "block_size", "blocks"),
        "group-members",
    )


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return verified edges that span the components of the similarity graph, at most one per member of a tile."""
    initial_matches = _compare_candidates(
        _assign_initial_blocks(members, texts, similarity), similarity
    )
    group_counts = initial_matches.groupBy("group").agg(
        F.expr("count_if(NOT anchored) AS loose"), F.expr("count_if(anchored) AS tied")
    )
    unresolved_groups = group_counts.filter("loose > 0").join(
        members.filter("doc_id = anchor AND blocks > 1"), "group"
    )
    layouts = unresolved_groups.selectExpr(
        "group", "ceil(loose / block_size) AS loose", "ceil(tied / block_size) AS tied"
    )
    layouts = materialise(layouts, "crowded-groups")
    if layouts.isEmpty():
        return initial_matches.select("doc_id", "root")

    # Unanchored blocks come first and are compared with all blocks; anchored blocks only with unanchored ones.
    anchored = F.col("anchored")
    unanchored_blocks = F.col("loose")
    anchored_blocks = F.col("tied")
    pending = join_lookups(
        initial_matches.filter("shingles IS NOT NULL"),
        Lookup(layouts, "group"),
        spread_by="doc_id",
    ).filter(unanchored_blocks > 0)
    block = F.when(
        anchored, unanchored_blocks + _hash_to_block(anchored_blocks)
    ).otherwise(_hash_to_block(unanchored_blocks))
    tiles = explode_tiles(
        F.col("group"),
        block,
        F.when(anchored, unanchored_blocks).otherwise(
            unanchored_blocks + anchored_blocks
        ),
    )
    assignments = pending.select("group", "doc_id", "shingles", tiles).selectExpr(
        "*", "false AS is_anchor", "false AS crowded"
    )
    return initial_matches.union(_compare_candidates(assignments, similarity)).select(
        "doc_id", "root"
    )


def _assign_initial_blocks(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Assign each member, with its full shingle set, to one block of its group. Replicate the anchor to all blocks."""
    group = F.col("group")
    n_blocks = F.col("blocks")
    is_anchor = F.col("doc_id") == F.col("anchor")
    block_ids = F.when(is_anchor, index_range(n_blocks.cast("int"))).otherwise(
        F.array(_hash_to_block(n_blocks))
    )

    def build_assignment(block: Column) -> Column:
        tile = F.xxhash64(group, block).alias("tile")
        return F.struct(
            group,
            tile,
            F.lit(0).alias("side"),
            is_anchor.alias("is_anchor"),
            (n_blocks > 1).alias("crowded"),
        )

    assignments = F.flatten(
        F.collect_list(F.transform(block_ids, build_assignment))
    ).alias("seats")
    assigned_docs = texts.join(
        members.groupBy("doc_id", "digest").agg(assignments), "doc_id"
    )
    schema = (
        f"doc_id long, seats {dict(assigned_docs.dtypes)['seats']}, shingles binary"
    )
    return map_batches(
        assigned_docs, partial(_shingle_set_task, similarity), schema
    ).select("doc_id", "shingles", F.inline("seats"))


def _hash_to_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "group"), n_blocks)


def _compare_candidates(
    assignments: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    partitioned = repartition_by_tile(
        assignments.withColumn("bytes", F.length("shingles")), "bytes", "doc_id"
    )
    return materialise(
        apply_to_groups(
            partitioned, "tile", partial(_match_tile, similarity), _MATCH_SCHEMA
        ),
        "tile-matches",
    )


def _build_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    width = max(64, 1 << int(_BITS_PER_SHINGLE * sizes.max() - 1).bit_length())
    bits = np.zeros((len(sizes), width), bool)
    bits[sizes_to_parent_indices(sizes), shingles & (width - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
    )


def _profile_task(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    """Yield one row per document, plus one per frequent shingle in a batch slice, with its frequency as `size`."""
    for batch in slice_batches_by_text_size(batches):
        shingles, offsets = similarity.sets(batch["text"])
        ids, sizes = batch["doc_id"], np.diff(offsets)
        null_shingles = pa.nulls(len(batch), pa.int64())
        yield pa.record_batch(
            {
                "doc_id": ids,
                "size": sizes,
                "digest": _hash_shingle_sets(shingles, offsets),
                "shingle": null_shingles,
            }
        )

        sorted_shingles = np.sort(shingles)
        lag = _MIN_SLICE_FREQUENCY - 1
        common, repeats = np.unique(
            sorted_shingles[lag:][sorted_shingles[lag:] == sorted_shingles[:-lag]],
            return_counts=True,
        )
        positions = pc.indices_nonzero(pc.is_in(shingles, pa.array(common))).to_numpy()
        first_positions = positions[
            np.unique(shingles[positions], return_index=True)[1]
        ]
        first_doc_ids = ids.take(
            np.searchsorted(offsets, first_positions.astype(np.int64), side="right") - 1
        )
        null_digests = pa.nulls(len(common), pa.binary())
        yield pa.record_batch(
            {
                "doc_id": first_doc_ids,
                "size": repeats + lag,
                "digest": null_digests,
                "shingle": common,
            }
        )


def _prefix_task(
    similarity: JaccardSimilarity, common: Broadcast, batches: Batches
) -> Batches:
    common_shingles, common_pivots = map(pa.array, common.value)
    for batch in slice_batches_by_text_size(batches):
        shingles, offsets = similarity.sets(batch["text"])
        sizes = np.diff(offsets)
        doc_indices = sizes_to_parent_indices(sizes)
        ranks = pc.index_in(shingles, common_shingles)
        order = np.argsort(
            doc_indices * (COMMON_SHINGLES + 1) + ranks.fill_null(-1).to_numpy(),
            kind="stable",
        )
        prefix_indices = order[
            np.arange(len(order))
            < (offsets[:-1] + similarity.prefix_sizes(sizes))[doc_indices]
        ]

        ids = batch["doc_id"].to_numpy()[doc_indices[prefix_indices]]
        keys = shingles[prefix_indices]
        ranks = ranks.take(prefix_indices)
        is_common = ranks.is_valid().to_numpy(zero_copy_only=False)
        keys[is_common] = mix64(
            keys[is_common].view(np.uint64) + ids[is_common].view(np.uint64)
        ).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": ids,
                "shingle": keys,
                "common_rank": ranks,
                "common_pivot": common_pivots.take(ranks),
            }
        )


def _shingle_set_task(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    """Yield the shingle sets of rows that match the expected digest, deduplicated by id within each batch slice."""
    for batch in slice_batches_by_text_size(batches):
        shingles, offsets = similarity.sets(batch["text"])
        matching_rows = pc.indices_nonzero(
            pc.equal(_hash_shingle_sets(shingles, offsets), batch["digest"])
        ).to_numpy()
        unique_rows = matching_rows[
            np.unique(batch["doc_id"].to_numpy()[matching_rows], return_index=True)[1]
        ]
        shingle_sets = (
            to_binary_array(shingles, offsets * 8).take(unique_rows).cast(pa.binary())
        )
        yield batch.select(["doc_id", "seats"]).take(unique_rows).append_column(
            "shingles", shingle_sets
        )


def _match_tile(similarity: JaccardSimilarity, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Find each tile member's component root. Multi-block groups keep their shingles for a possible second pass."""
    ids = tile["doc_id"].to_numpy()
    labels = label_tile_components(
        tile["shingles"], tile["side"].to_numpy(), similarity.percent
    )
    roots = ids.copy()
    np.minimum.at(roots, labels, ids)
    has_anchor = np.zeros(len(ids), bool)
    has_anchor[labels[tile["is_anchor"].to_numpy(zero_copy_only=False)]] = True
    shingle_sets = (
        tile["shingles"]
        if tile["crowded"][0].as_py()
        else pa.nulls(len(ids), pa.binary())
    )
    return pa.record_batch(
        {
            "group": tile["group"],
            "doc_id": ids,
            "root": roots[labels],
            "anchored": has_anchor[labels],
            "shingles": shingle_sets,
        }
    )
