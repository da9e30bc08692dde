"""Best-fit bin packing of tokenised documents into training sequences, without splitting documents that fit whole.

Pieces are placed in bulk-synchronous steps. Each step selects the pending pieces that are over half as long as the
longest, saving short pieces for the gaps (remaining capacity) that long ones leave. It opens a lower bound on the
number of new sequences they need, then range-sorts the pieces together with the open gaps, largest first. In that
order, assignment reduces to bracket matching, with gaps as opening brackets and pieces as closing brackets: each
piece matches the smallest free gap that fits it, and the higher-ranked piece wins when several compete for a gap.
Matched pairs share a nesting depth, which can be derived from a row's rank alone, so the successor search is a window
partitioned by depth. The gaps are then updated, and unmatched pieces carry over to the next step. Only counts by
size, at most two per possible size, are collected to the driver.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.errors import SourceError
from tillhouse.llm.expressions import select_id_and_text
from tillhouse.llm.tokens import ID_BYTES, get_library_encoder, broadcast_tokenizer
from tillhouse.llm.workers import (
    Batches,
    to_binary_array,
    map_batches,
    sizes_to_offsets,
    sizes_to_parent_indices,
    slice_batches_by_text_size,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.sources.storage import materialise

CAPACITY = 2048
EOS_TOKEN_ID = 0

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise and split each document into rows of `doc_id`, zero-based `piece`, `start`, `length` and `token_ids`.

    Each document is encoded as its token ids followed by `end_id`, stored as little-endian 32-bit integers. Only
    documents longer than `capacity` are split, into full-length pieces and a remainder. Null or empty text yields
    one piece containing only `end_id`. Duplicate rows and rows with a null id are processed like any other.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return map_batches(
        select_id_and_text(docs),
        partial(_split_task, definition, capacity, end_id),
        _PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, overwriting those columns if present.

    Each `length` must be between 1 and `capacity`. Sequences are numbered from 0 and their pieces are contiguous.
    Pieces of equal length are placed in input order. Empty input produces no sequences.
    """
    size = F.col("length").try_cast("int").alias("size")
    indexed_pieces = materialise(
        pieces.select(
            F.struct("*").alias("row"),
            size,
            F.monotonically_increasing_id().alias("item"),
        ),
        "pieces",
    )
    entries = indexed_pieces.select(
        "item", F.lit(None).cast("long").alias("sequence"), "size"
    )
    placements, sequence_count = [entries.limit(0)], 0
    while True:
        pending_counts, gap_counts = _count_by_size(entries, capacity)
        if not pending_counts.any():
            break
        shortest, longest = np.flatnonzero(pending_counts)[[0, -1]].tolist()
        size_threshold = max(shortest, longest // 2 + 1)
        entry_count = int(pending_counts.sum() + gap_counts.sum())
        pending_counts[:size_threshold] = gap_counts[:size_threshold] = 0

        new_count = min_sequences_needed(pending_counts, gap_counts)
        new_sequences = pieces.sparkSession.range(
            sequence_count, sequence_count + new_count
        ).selectExpr("id AS sequence", f"{capacity} AS size")
        gap_counts[capacity] += new_count
        sequence_count += new_count

        # Drop gaps that are too small for any pending piece.
        deferred = entries.filter(F.col("size").between(shortest, size_threshold - 1))
        assignments = _assign_pieces_to_gaps(
            union_all([entries.filter(F.col("size") >= size_threshold), new_sequences]),
            pending_counts,
            gap_counts,
        )
        step_result = materialise(
            assignments.union(deferred),
            "packing-step",
            row_count=entry_count + new_count,
        )
        placements.append(
            step_result.filter("item IS NOT NULL AND sequence IS NOT NULL")
        )
        entries = _get_pending_entries(step_result)

    sequence_window = Window.partitionBy("sequence").orderBy(F.desc("size"), "item")
    piece_offsets = union_all(placements).select(
        "item",
        "sequence",
        (F.sum("size").over(sequence_window) - F.col("size")).alias("offset"),
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed_pieces.join(piece_offsets, "item")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces into `token_ids`, with their `doc_ids` and `offsets` for masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def min_sequences_needed(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences, given counts of pending pieces and gaps by size.

    For each size, pieces at least that long need enough total space in gaps at least that long, as well as one slot
    of that size per piece. The bound is positive whenever the longest piece fits in no existing gap.
    """
    capacity = len(pending_counts) - 1
    sizes = np.arange(len(pending_counts))
    lower_bound = 0
    for size in np.flatnonzero(pending_counts):
        length_deficit = (pending_counts[size:] - gap_counts[size:]) @ sizes[size:]
        slot_deficit = pending_counts[size:].sum() - gap_counts[size:] @ (
            sizes[size:] // size
        )
        lower_bound = max(
            lower_bound,
            -(-length_deficit // capacity),
            -(-slot_deficit // (capacity // size)),
        )
    return int(lower_bound)


def _count_by_size(entries: DataFrame, capacity: int) -> np.ndarray:
    """Count pending pieces (entries with an `item`) and gaps (entries with a `sequence`) by size."""
    size = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
    counts = np.zeros((2, capacity + 1), np.int64)
    for row in (
        entries.groupBy(size).agg(F.count("item"), F.count("sequence")).collect()
    ):
        counts[:, row[0]] = row[1:]
    if counts[0, 0]:
        raise SourceError(
            f"{counts[0, 0]} pieces have no length between 1 and {capacity}."
        )
    return counts


def _assign_pieces_to_gaps(
    entries: DataFrame, pending_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Return the gaps and pieces, with each matched piece assigned the `sequence` of its gap.

    A gap that fits the longest piece several times is exploded into multiple slots, so short pieces do not need one
    step each. Extra slots are allocated from the smallest gaps first, until there are enough for all pieces.
    """
    max_slots = np.arange(len(gap_counts)) // np.flatnonzero(pending_counts)[-1]
    slot_deficit = pending_counts.sum() - sizes_to_offsets(gap_counts * max_slots)[:-1]
    slots_per_gap = np.maximum(
        np.minimum(-(-slot_deficit // np.maximum(gap_counts, 1)), max_slots), 1
    )
    slot_counts = gap_counts * slots_per_gap

    is_piece = F.col("item").isNotNull()
    size = F.col("size")
    copies = F.when(is_piece, 1).otherwise(_lookup_constant(slots_per_gap, size))
    exploded = entries.withColumns(
        {
            "slot": F.explode(F.sequence(F.lit(1), copies)),
            "order": is_piece.cast("int") - 2 * size,
        }
    )
    row_count = int(pending_counts.sum() + slot_counts.sum())
    ranked = add_row_numbers(
        exploded,
        ["order", "item", "sequence", "slot"],
        "rank",
        start=0,
        row_count=row_count,
    )

    # Depth is the running slot count minus the number of preceding pieces. Each size reaches a given depth at most
    # twice, so the capacity bounds the size of each window partition.
    rank = F.col("rank")
    cumulative_slots = slot_counts[::-1].cumsum()[::-1]
    longer_piece_counts = pending_counts.sum() - pending_counts.cumsum()
    depth = F.when(
        is_piece, 2 * _lookup_constant(cumulative_slots, size) - rank
    ).otherwise(rank + 1 - 2 * _lookup_constant(longer_piece_counts, size))
    matched_sequence = F.lag("sequence").over(
        Window.partitionBy("depth").orderBy("rank")
    )
    return ranked.withColumn("depth", depth).select(
        "item", F.coalesce("sequence", matched_sequence).alias("sequence"), "size"
    )


def _get_pending_entries(step_result: DataFrame) -> DataFrame:
    remaining_capacity = F.expr(
        "int(max(size) - sum(if(item IS NULL, 0, size))) AS size"
    )
    gaps = (
        step_result.filter("sequence IS NOT NULL")
        .groupBy("sequence")
        .agg(remaining_capacity)
        .filter("size > 0")
    )
    return union_all([step_result.filter("sequence IS NULL"), gaps])


def _lookup_constant(values: np.ndarray, index: Column) -> Column:
    """Index into a constant array. Spark parses a single string much faster than it builds thousands of literals."""
    return F.get(
        F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast("array<long>"),
        index,
    )


def _split_task(
    definition: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Batches:
    for batch in slice_batches_by_text_size(batches):
        ids, offsets = get_library_encoder(definition.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        lengths = np.diff(offsets) + 1
        piece_counts = -(-lengths // capacity)
        doc_indices = sizes_to_parent_indices(piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
        )
        piece_lengths = np.minimum(
            capacity, lengths[doc_indices] - piece_indices * capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "token_ids": to_binary_array(
                    ids, sizes_to_offsets(piece_lengths) * ID_BYTES
                ).cast(pa.binary()),
            }
        )
