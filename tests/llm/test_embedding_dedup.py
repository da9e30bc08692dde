"""Test the random projection forest against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.plain import reference_connected_components
from tillhouse.llm import jobs
from tillhouse.llm.embedding_dedup import (
    RandomProjectionForest,
    find_near_duplicate_vectors,
)

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_duplicates(rows):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(
            ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True
        )
    )


def make_pairs_with_cosine(cosine, num_pairs):
    base, orthogonal = np.random.default_rng(1).standard_normal((2, num_pairs, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    return base, cosine * base + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_job_matches_brute_force(spark, medium_dir):
    expected = brute_force_duplicates(
        read_table_rows(medium_dir, "embeddings", "vec_id", "embedding")
    )
    assert collect_sorted_rows(jobs.similar_embeddings(spark, medium_dir)) == expected


def test_high_recall_at_threshold_without_false_positives(spark):
    vectors = np.concatenate(
        [
            *make_pairs_with_cosine(0.9501, 600),
            *(-side for side in make_pairs_with_cosine(0.9499, 600)),
        ]
    )
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(
            make_documents_df(spark, enumerate(vectors.tolist()), SCHEMA), leaf_size=8
        )
    )
    assert sum(degree for _, degree, _, _ in actual[:1200]) >= 0.99 * 1200
    assert max(degree for _, degree, _, _ in actual) == 1 and not any(
        degree for _, degree, _, _ in actual[1200:]
    )


@pytest.mark.parametrize("count", [10**4, 10**10])
def test_forest_maintains_recall_across_dataset_sizes(count):
    forest = RandomProjectionForest.sized_for(count, 0.95)
    (left_leaves, left_offsets), (right_leaves, right_offsets) = map(
        forest.leaves, make_pairs_with_cosine(0.95, 500)
    )
    leaf_pairs = zip(
        np.split(left_leaves, left_offsets[1:-1]),
        np.split(right_leaves, right_offsets[1:-1]),
        strict=True,
    )
    assert sum(not set(left).isdisjoint(right) for left, right in leaf_pairs) >= 495


def test_counts_each_edge_once_with_oversized_leaves_and_duplicates(shuffling_spark):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(16) + 0.17 * rng.standard_normal((150, 16))
    rows = list(
        enumerate(
            np.concatenate(
                [
                    rng.standard_normal((200, 16)),
                    cluster,
                    cluster[[3] * 40],
                    2 * cluster[:5],
                ]
            ).tolist()
        )
    )
    result_df = find_near_duplicate_vectors(
        make_documents_df(shuffling_spark, rows, SCHEMA),
        miss_rate=1e-9,
        leaf_size=32,
        block_vectors=24,
    )
    assert collect_sorted_rows(result_df) == brute_force_duplicates(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (23, [-2.0, 9.0]),
        (None, [1.0, 1.0]),
        (None, [2.0, 2.0]),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(make_documents_df(spark, rows, SCHEMA))
        )
    ) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(make_documents_df(spark, [], SCHEMA)).count() == 0
    )
