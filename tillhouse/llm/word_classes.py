"""Brown word classes by distributed exchange clustering.

The items to cluster are numbered units, and their bigram counts over the whole corpus are stored once, by unit.
In each pass every task tries its units in every class against the same class bigram counts, and moves a unit to
where the likelihood of the class bigram model is highest (Kneser and Ney, 1993). Only half of the units may move at
a time, which keeps them from chasing each other (Uszkoreit and Brants, "Distributed Word Clustering for Large Scale
Class-Based Language Modeling in Machine Translation", 2008). A pass costs the same however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.partitioning import repartition_by_tile
from tillhouse.llm.workers import (
    Batches,
    to_binary_array,
    flatten_binary_array,
    map_batches,
    sizes_to_offsets,
    find_run_offsets,
    group_sorted_batches,
    mix64,
)
from tillhouse.settings import get_shuffle_partitions
from tillhouse.sources.storage import materialise

UNITS = 2**13

# This unit ends every text and precedes its first word. It has this class to itself.
BOUNDARY = 0

TILE_SCHEMA = "tile long, cells binary"

# The matrix of bigram counts is dealt out in square tiles. Units that share a remainder share a row of tiles, so
# the frequent ones are spread evenly. A count is stored in one number together with its cell, above these bits.
_TILES_PER_AXIS = 32
_TILE_SIDE = UNITS // _TILES_PER_AXIS
_CELL_BITS = 16
_CELL_MASK = 2**_CELL_BITS - 1
_BIGRAM_BUFFER_SIZE = 2**22


def build_bigram_tiles(unit_streams: Iterable[np.ndarray]) -> Batches:
    """Inside a task: the counts of adjacent units in the streams, as rows of `TILE_SCHEMA`."""
    pending: list[np.ndarray] = []
    for units in unit_streams:
        place, stripe = np.divmod(units.astype(np.int32), _TILES_PER_AXIS)
        pending.append(
            (stripe[:-1] * _TILES_PER_AXIS + stripe[1:]) << _CELL_BITS
            | place[:-1] * _TILE_SIDE + place[1:]
        )
        if sum(map(len, pending)) >= _BIGRAM_BUFFER_SIZE:
            yield _encode_tiles(np.concatenate(pending))
            pending = []
    if pending:
        yield _encode_tiles(np.concatenate(pending))


def exchange_clustering(
    tiles: DataFrame, class_count: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """The class of every unit and the matrix of class bigram counts, from the best of `passes` passes.

    Units must be numbered by falling frequency. At first the most frequent have a class each and the rest share one.
    """
    if class_count < 2:
        raise ValueError(
            "There must be a class for the boundary and at least one for words."
        )
    halves = map_batches(
        repartition_by_tile(tiles), _sum_tiles, "unit long, cells binary"
    )
    by_unit = halves.repartition(
        get_shuffle_partitions(tiles.sparkSession), "unit"
    ).groupBy("unit")
    contexts = materialise(
        by_unit.agg(F.collect_list("cells").alias("cells")), "unit-contexts"
    )

    classes = np.minimum(np.arange(UNITS), class_count - 1)
    attempts = [(classes, _count_class_bigrams(contexts, classes, class_count))]
    for number in range(passes):
        exchange = partial(_exchange_task, *attempts[-1], number)
        moves = map_batches(contexts, exchange, "unit long, target long").toArrow()
        classes = classes.copy()
        classes[moves["unit"].to_numpy()] = moves["target"].to_numpy()
        attempts.append((classes, _count_class_bigrams(contexts, classes, class_count)))
    return max(attempts, key=lambda attempt: class_log_likelihood(attempt[1]))


def class_log_likelihood(bigrams: np.ndarray) -> float:
    """The part of the corpus's log likelihood under a class bigram model that depends on the classes."""
    return float(
        _n_log_n(bigrams).sum()
        - _n_log_n(bigrams.sum(axis=0)).sum()
        - _n_log_n(bigrams.sum(axis=1)).sum()
    )


def find_best_class(
    bigrams: np.ndarray,
    own: int,
    followers: np.ndarray,
    leaders: np.ndarray,
    repeats: float,
) -> int:
    """The class in which a unit of class `own` gives the highest `likelihood`.

    `followers` and `leaders` count the other units after and before it by class; `repeats` how often it follows itself.
    """
    without = bigrams.astype(np.float64)
    without[own, :] -= followers
    without[:, own] -= leaders
    without[own, own] -= repeats
    before = _n_log_n(without)
    inner = without.diagonal()
    totals = without.sum(axis=1) + leaders
    in_row = _n_log_n(without + followers) - before
    in_column = _n_log_n(without + leaders[:, None]) - before
    gains = (
        in_row.sum(axis=1)
        - in_row.diagonal()
        + in_column.sum(axis=0)
        - in_column.diagonal()
    )
    gains += _n_log_n(inner + followers + leaders + repeats) - before.diagonal()
    gains -= 2 * (_n_log_n(totals + followers.sum() + repeats) - _n_log_n(totals))
    gains[BOUNDARY] = -np.inf
    return int(gains.argmax()) if gains.max() > gains[own] else own


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _encode_tiles(bigrams: np.ndarray) -> pa.RecordBatch:
    keys, counts = np.unique(bigrams, return_counts=True)
    tiles = (keys >> _CELL_BITS).astype(np.int64)
    bounds = find_run_offsets(tiles)
    cells = to_binary_array(counts << _CELL_BITS | keys & _CELL_MASK, bounds * 8)
    return pa.record_batch(
        {"tile": tiles[bounds[:-1]], "cells": cells.cast(pa.binary())}
    )


def _unpack_cells(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    entries = flatten_binary_array(cells)[0].view(np.int64)
    return entries & _CELL_MASK, entries >> _CELL_BITS


def _sum_tiles(batches: Batches) -> Batches:
    """Add up each tile, and hand its rows and its columns to their units. Units before count from `UNITS` on."""
    for tile, parts in group_sorted_batches(batches, "tile"):
        sums = np.zeros(_TILE_SIDE**2, np.int64)
        for part in parts:
            np.add.at(sums, *_unpack_cells(part["cells"]))
        square, (first_stripe, second_stripe) = sums.reshape(
            _TILE_SIDE, _TILE_SIDE
        ), divmod(tile, _TILES_PER_AXIS)
        for matrix, stripe, neighbour_base in (
            (square, first_stripe, second_stripe),
            (square.T, second_stripe, UNITS + first_stripe),
        ):
            places, neighbours = np.nonzero(matrix)
            entries = (
                matrix[places, neighbours] << _CELL_BITS
                | neighbours * _TILES_PER_AXIS + neighbour_base
            )
            present, sizes = np.unique(places, return_counts=True)
            cells = to_binary_array(entries, sizes_to_offsets(sizes) * 8).cast(
                pa.binary()
            )
            yield pa.record_batch(
                {"unit": present * _TILES_PER_AXIS + stripe, "cells": cells}
            )


def _iter_class_contexts(
    batches: Batches, classes: np.ndarray, class_count: int
) -> Iterator[tuple]:
    """Each unit with the `followers`, `leaders` and `repeats` that `best_class` takes."""
    class_by_side = np.concatenate([classes, classes + class_count])
    for batch in batches:
        for unit, cells in zip(batch["unit"].to_pylist(), batch["cells"], strict=True):
            neighbours, counts = _unpack_cells(cells.values)
            sides = np.bincount(
                class_by_side[neighbours], counts, 2 * class_count
            ).reshape(2, class_count)
            repeats = counts[neighbours == unit].sum()
            sides[:, classes[unit]] -= repeats
            yield unit, *sides, repeats


def _count_class_bigrams(
    contexts: DataFrame, classes: np.ndarray, class_count: int
) -> np.ndarray:
    partial_sums = map_batches(
        contexts, partial(_bigram_task, classes, class_count), "cell long, count long"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    bigrams = np.zeros(class_count**2, np.int64)
    bigrams[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return bigrams.reshape(class_count, class_count)


def _bigram_task(classes: np.ndarray, class_count: int, batches: Batches) -> Batches:
    bigrams = np.zeros((class_count, class_count))
    for unit, followers, _, repeats in _iter_class_contexts(
        batches, classes, class_count
    ):
        bigrams[classes[unit]] += followers
        bigrams[classes[unit], classes[unit]] += repeats
    cells = np.flatnonzero(bigrams)
    yield pa.record_batch(
        {"cell": cells, "count": bigrams.ravel()[cells].astype(np.int64)}
    )


def _exchange_task(
    classes: np.ndarray, bigrams: np.ndarray, pass_number: int, batches: Batches
) -> Batches:
    """All units may move in the first pass. Later, two passes share a random halving, and each takes one half."""
    halving, half = divmod(pass_number + 1, 2)
    halves = mix64(np.arange(UNITS, dtype=np.uint64) + np.uint64(halving * UNITS)) % 2
    may_move = (halves == half) | (pass_number == 0)
    may_move[BOUNDARY] = False
    movable = (batch.filter(may_move[batch["unit"].to_numpy()]) for batch in batches)
    targets = {
        unit: find_best_class(bigrams, classes[unit], *context)
        for unit, *context in _iter_class_contexts(movable, classes, len(bigrams))
    }
    yield pa.record_batch(
        {
            "unit": pa.array(targets.keys(), pa.int64()),
            "target": pa.array(targets.values(), pa.int64()),
        }
    )
