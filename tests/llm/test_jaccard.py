"""Test the Jaccard similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.plain import reference_jaccard_groups
from tillhouse.llm import jaccard, jobs
from tillhouse.llm.jaccard import (
    JaccardSimilarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def make_numbered_words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


def make_near_duplicate_texts(seed):
    """Repeatedly mutate a few base texts so that many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    boilerplate = generate_text(999, 30).split()
    for cluster_id in range(8):
        variants = [
            generate_text(cluster_id, rng.choice([12, 40, 90, 300])).split()
            + boilerplate * (cluster_id % 2)
        ]
        for _ in range(45):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(len(words) // 12 + 2)] = [
                f"new{rng.random()}"
            ] * rng.randrange(3)
            variants.append(words)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def test_job_matches_brute_force(spark, medium_dir):
    expected = reference_jaccard_groups(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(jobs.similar_documents(spark, medium_dir)) == expected


@pytest.mark.parametrize(
    ("width", "percent", "block", "common"),
    [(5, 75, 4, 2**18), (3, 90, 512, 20), (1, 50, 16, 0)],
)
def test_blocking_and_shingle_order_do_not_drop_matches(
    spark, monkeypatch, width, percent, block, common
):
    monkeypatch.setattr(jaccard, "COMMON_SHINGLES", common)
    rows = make_near_duplicate_texts(percent)
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), JaccardSimilarity(width, percent), block
    )
    assert collect_sorted_rows(result_df) == reference_jaccard_groups(
        rows, width, percent
    )


def test_handles_threshold_boundaries_and_edge_case_rows(shuffling_spark):
    long_text = make_numbered_words(10_000, 400_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (101, make_numbered_words(0, 79)),
        (102, make_numbered_words(0, 104)),
        (103, make_numbered_words(1000, 78)),
        (104, make_numbered_words(1000, 104)),
        (105, "TWO\t\nWords"),
        (106, long_text),
        (107, f"{long_text} more"),
        (108, "x " * 50),
        (109, "x " * 5),
    ]
    duplicate_id_rows = [
        rows[-3],
        (102, "a smaller version"),
        (None, make_numbered_words(0, 104)),
        (None, "one"),
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(
            with_conflicting_columns(
                make_documents_df(shuffling_spark, rows + duplicate_id_rows)
            )
        )
    )
    assert actual == [(None, 100, None), *reference_jaccard_groups(rows)]
    expected_subset = {
        (102, 100, 101),
        (104, 100, 104),
        (105, 1, 7),
        (107, 399_997, 106),
        (109, 1, 108),
        (16, 0, 16),
    }
    assert expected_subset <= set(actual)


def test_keeps_one_document_per_group(spark):
    rows = [
        (None, "same text"),
        (1, None),
        (2, None),
        (3, "same text"),
        (4, "Same  text"),
        (5, "other text"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        *rows[:4],
        rows[5],
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
