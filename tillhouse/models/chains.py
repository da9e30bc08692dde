"""Expected visits in an absorbing Markov chain of any size, computed with sparse Gaussian elimination.

A state is eliminated by replacing every path through it with a direct transition. Non-adjacent states are eliminated
together in a few joins, lowest degree first to keep the chain sparse. Once the remaining core fits in a single dense
matrix, it is inverted. Back substitution then restores the states in reverse order, computing only the entries of
the inverse that correspond to a transition (Erisman and Tinney, "On Computing Certain Elements of the
Inverse of a Sparse Matrix", 1975). The result is exact regardless of path length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import sum_columns, union_all
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.sources.storage import materialise

# Elimination continues until at most this many states remain.
MAX_CORE_STATES = 2048

_TRANSITION_KEYS = ("origin", "target")


def compute_expected_visits(
    transitions: DataFrame, max_core_states: int = MAX_CORE_STATES
) -> DataFrame:
    """For each transition, compute the expected `visits` to `origin` by a random walk starting at `target`.

    `transitions` holds integer states and each transition's probability in `chance`. If a state's probabilities sum
    to less than 1, the remainder is its absorption probability. Every state must have a self-loop. A zero-probability
    transition requests the result for that pair of states without changing the chain.
    """
    elimination_rounds = []
    transitions = materialise(
        transitions.groupBy(*_TRANSITION_KEYS).agg(*sum_columns("chance")), "steps"
    )
    while transitions.filter("origin = target").count() > max_core_states:
        pivots = materialise(_select_pivots(transitions), "pivots")
        pivot_paths, transitions = _eliminate_pivots(transitions, pivots)
        elimination_rounds.append((pivots, pivot_paths))

    visits = _invert_core_matrix(transitions)
    for pivots, pivot_paths in reversed(elimination_rounds):
        paths_with_visits = join_lookups(
            pivot_paths, Lookup(visits, *_TRANSITION_KEYS), spread_by="via"
        )
        restored_visits = paths_with_visits.selectExpr(
            "stack(3, origin, via, leave * visits, via, target, visits * enter, via, via, leave * visits * enter)"
            " AS (origin, target, visits)"
        )
        self_loop_visits = pivots.selectExpr(
            "via AS origin", "via AS target", "stays AS visits"
        )
        visits = materialise(
            union_all([visits, restored_visits, self_loop_visits])
            .groupBy(*_TRANSITION_KEYS)
            .agg(*sum_columns("visits")),
            "visits",
        )
    return visits


def _select_pivots(transitions: DataFrame) -> DataFrame:
    """Select states with a lower degree than all their neighbours, breaking ties by hash.

    Returns each pivot as `via`, with its expected number of consecutive visits as `stays`.
    """
    adjacency = transitions.selectExpr(
        "stack(2, origin, target, target, origin) AS (via, neighbour)"
    )
    degree_ranks = adjacency.groupBy("neighbour").agg(
        F.expr(
            "struct(count(*) AS steps, xxhash64(neighbour) AS lot, neighbour) AS rank"
        )
    )
    ranked_neighbours = join_lookups(
        adjacency,
        Lookup(materialise(degree_ranks, "ranks"), "neighbour"),
        spread_by="via",
    )
    local_minima = (
        ranked_neighbours.groupBy("via")
        .agg(F.min("rank").alias("rank"))
        .filter("rank.neighbour = via")
    )
    self_loops = transitions.filter("origin = target").selectExpr(
        "origin AS via", "1 / (1 - chance) AS stays"
    )
    return self_loops.join(local_minima, "via", "left_semi")


def _eliminate_pivots(
    transitions: DataFrame, pivots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the two-hop paths through the pivots and the reduced chain with the pivots eliminated."""
    pivot_lookups = (
        Lookup(pivots.toDF(key, f"{key}_stays"), key) for key in _TRANSITION_KEYS
    )
    joined = join_lookups(transitions, *pivot_lookups, spread_by="origin, target")
    incoming = joined.filter("origin_stays IS NULL AND target_stays IS NOT NULL")
    outgoing = joined.filter("origin_stays IS NOT NULL AND target_stays IS NULL")
    pivot_paths = materialise(
        incoming.selectExpr(
            "origin", "target AS via", "chance * target_stays AS enter"
        ).join(
            outgoing.selectExpr(
                "origin AS via", "target", "chance * origin_stays AS leave", "chance"
            ),
            "via",
        ),
        "detours",
    )
    unaffected = joined.filter("origin_stays IS NULL AND target_stays IS NULL").select(
        *_TRANSITION_KEYS, "chance"
    )
    reduced = (
        unaffected.union(pivot_paths.selectExpr(*_TRANSITION_KEYS, "enter * chance"))
        .groupBy(*_TRANSITION_KEYS)
        .agg(*sum_columns("chance"))
    )
    return pivot_paths, materialise(reduced, "steps")


def _invert_core_matrix(core_transitions: DataFrame) -> DataFrame:
    table = core_transitions.toArrow()
    states, state_indices = np.unique(
        [table[key].to_numpy() for key in _TRANSITION_KEYS], return_inverse=True
    )
    origins, targets = state_indices.reshape(2, -1)
    matrix = np.eye(len(states))
    matrix[origins, targets] -= table["chance"].to_numpy()
    visits = pa.array(np.linalg.inv(matrix)[targets, origins])
    return core_transitions.sparkSession.createDataFrame(
        table.select(_TRANSITION_KEYS).append_column("visits", visits)
    )
