"""Test Merkle trees against a pure Python reference, and their diffs against paragraph and phrase multisets."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_as_dict, get_physical_plan, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tillhouse.llm import jobs, merkle
from tillhouse.llm.merkle import (
    compare_trees,
    diff_fingerprints,
    compute_fingerprints,
    build_merkle_tree,
)


def reference_root_hash(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()[:32]

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += hash_node("paragraph", paragraph)
        if not paragraph or sections[-1][-1] in "08":
            sections.append("")
    return hash_node(
        "text",
        "".join(hash_node("section", section) for section in sections if section),
    )


def reference_phrases(text):
    return {
        (paragraph_index, phrase_index): phrase
        for paragraph_index, paragraph in enumerate((text or "").split("\n"))
        for phrase_index, phrase in enumerate(
            re.split(f"(?<=[{re.escape(string.punctuation)}]) ", paragraph)
        )
    }


def reference_diff(old, new):
    def compute_weight(phrases):
        return sum(len(phrase) + 1 for phrase in phrases.elements())

    old_phrases, new_phrases = (
        Counter(reference_phrases(text).values()) for text in (old, new)
    )
    old, new = (Counter((text or "").split("\n")) for text in (old, new))
    return (
        compute_weight(old_phrases & new_phrases)
        / compute_weight(old_phrases | new_phrases),
        old - new,
        new - old,
    )


def compute_diffs(spark, pairs):
    pairs_df = make_documents_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n long, old string, new string",
    )
    trees_df = pairs_df.select(
        "n",
        build_merkle_tree("old").alias("old"),
        build_merkle_tree("new").alias("new"),
    )
    diffs = collect_as_dict(
        trees_df.withColumn("edit", compare_trees(F.col("old"), F.col("new"))),
        "n",
        "edit",
    )
    similarities = collect_as_dict(
        trees_df.withColumn(
            "alone", merkle.tree_similarity(F.col("old"), F.col("new"))
        ),
        "n",
        "alone",
    )
    assert similarities == {n: diff["likeness"] for n, diff in diffs.items()}
    return [diffs[n] for n in range(len(pairs))]


def test_root_hashes_match_reference_without_python_udfs_or_shuffle(spark, small_dir):
    result_df = jobs.document_fingerprints(spark, small_dir)
    expected = {
        doc_id: reference_root_hash(text)
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    }
    assert collect_as_dict(result_df, "doc_id", "fingerprint") == expected
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_handles_edge_case_rows(spark):
    rows = [(None, "x"), *enumerate(EDGE_CASE_TEXTS), (99, "a\nb"), (99, "a\nb")]
    actual = collect_sorted_rows(
        compute_fingerprints(
            with_conflicting_columns(make_documents_df(spark, rows))
        ).drop("tree")
    )
    assert actual == [(doc_id, reference_root_hash(text)) for doc_id, text in rows]
    assert len({root_hash for _, root_hash in actual}) == len(
        {text or "" for _, text in rows}
    )
    assert compute_fingerprints(make_documents_df(spark, [])).count() == 0


def test_diffs_match_multiset_differences(spark):
    rng = random.Random(2)
    lines = [
        "",
        "",
        "again",
        "so, so, ",
        *(f"paragraph {n} é😀. Clause {n % 4}, again" for n in range(25)),
    ]
    pairs = [
        tuple("\n".join(rng.choices(lines, k=rng.randrange(1, 40))) for _ in "ab")
        for _ in range(60)
    ]
    pairs += [(old, f"{old}\nmore") for old, _ in pairs] + [
        (None, ""),
        (None, "x"),
        ("a\nb", "b\na"),
        ("same", "same"),
    ]
    for (old, new), diff in zip(pairs, compute_diffs(spark, pairs), strict=True):
        similarity, removed, added = reference_diff(old, new)
        assert diff["likeness"] == pytest.approx(similarity)
        assert Counter((old or "").split("\n")[n] for n in diff["removed"]) == removed
        assert Counter(new.split("\n")[n] for n in diff["added"]) == added
        for change_type, text, other_text in (
            ("removed", old, new),
            ("added", new, old),
        ):
            phrases = reference_phrases(text)
            expected_phrases = Counter(phrases.values()) - Counter(
                reference_phrases(other_text).values()
            )
            assert (
                Counter(
                    phrases[tuple(position.values())]
                    for position in diff[f"{change_type}_phrases"]
                )
                == expected_phrases
            )


def test_locates_edit_in_long_paragraph(spark):
    old = " ".join(f"Sentence {n}." for n in range(50_000))
    (diff,) = compute_diffs(
        spark, [(old, old.replace("Sentence 31000.", "Another one."))]
    )
    assert (
        diff["removed_phrases"]
        == diff["added_phrases"]
        == [{"paragraph": 0, "phrase": 31_000}]
    )
    assert 0.9999 < diff["likeness"] < 1


def test_detects_changes_between_corpus_snapshots(spark):
    old = [
        (None, "x"),
        (1, "same"),
        (1, "same"),
        (2, "gone"),
        (3, "head\none, two"),
        (4, None),
    ]
    new = [(None, "y"), (1, "same"), (3, "head\none, six"), (4, ""), (5, None)]
    old, new, empty = (
        with_conflicting_columns(compute_fingerprints(make_documents_df(spark, rows)))
        for rows in (old, new, [])
    )
    assert [
        tuple(row) for row in diff_fingerprints(old, new).orderBy("doc_id").collect()
    ] == [
        (None, "edited", 0.0, [0], [0], [(0, 0)], [(0, 0)]),
        (2, "removed", *[None] * 5),
        (3, "edited", 10 / 18, [1], [1], [(1, 1)], [(1, 1)]),
        (5, "added", *[None] * 5),
    ]
    assert (
        diff_fingerprints(old, old).isEmpty()
        and diff_fingerprints(empty, empty).isEmpty()
    )


def test_locates_edits_in_long_text(spark):
    old = [f"paragraph {n}" for n in range(60_000)]
    new = [*old[:10], "inserted", *old[10:41_000], "changed", *old[41_001:]]
    (diff,) = compute_diffs(spark, [("\n".join(old), "\n".join(new))])
    assert (diff["removed"], diff["added"]) == ([41_000], [10, 41_001])
