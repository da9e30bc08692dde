"""Tests for the quality classifier, including its accuracy on held-out labels."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_as_dict, get_physical_plan, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tillhouse.llm import jobs, quality


def make_corrupted_text(seed: int) -> str:
    """Generate synthetic text corrupted by uppercasing, inserted symbols or repetition."""
    words = generate_text(seed, 120).split()
    return (" ".join(words).upper(), " ## ".join(words), " ".join(words[:6] * 20))[
        seed % 3
    ]


@pytest.fixture(scope="module")
def mixture(spark):
    """Return documents and their features. 70% are clean, and a third of those are labelled as trusted."""
    docs = make_documents_df(
        spark,
        [
            (n, generate_text(n, 120) if n < 700 else make_corrupted_text(n))
            for n in range(1000)
        ],
    )
    return docs, quality.extract_features(docs, spark.range(0, 700, 3).toDF("doc_id"))


@pytest.fixture(scope="module")
def model(mixture):
    return quality.train(mixture[1])


def test_predicts_held_out_labels(spark, medium_dir):
    scored = {
        row["doc_id"]: row for row in jobs.quality_scores(spark, medium_dir).collect()
    }
    assert sorted(scored) == sorted(
        doc_id for (doc_id,) in read_table_rows(medium_dir, "documents", "doc_id")
    )
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    for expected in (0, 1):
        is_correct = [
            scored[n]["predicted"] == expected
            for n, label in labels
            if label == expected and scored[n]["held_out"]
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct)


def test_estimates_positive_class_prior(model):
    assert 0.6 < model.prior < 0.72


def test_filter_keeps_clean_and_drops_corrupted_documents(mixture, model):
    retained_ids = {
        doc_id
        for doc_id, _ in collect_sorted_rows(quality.filter_by_score(mixture[0], model))
    }
    assert retained_ids == set(range(700))


def test_model_is_independent_of_partitioning(mixture, model):
    assert quality.train(mixture[1].repartition(7)) == model


def test_classifier_stays_accurate_with_far_fewer_cells_than_features(mixture):
    docs, features_df = mixture
    retained_ids = {
        doc_id
        for doc_id, _ in collect_sorted_rows(
            quality.filter_by_score(docs, quality.train(features_df, cells=64))
        )
    }
    assert len(retained_ids ^ set(range(700))) < 20


def test_scoring_uses_full_text(spark, model):
    docs = make_documents_df(
        spark,
        [
            (1, generate_text(1, 200_000)),
            (2, generate_text(1, 2000) + generate_text(2, 200_000).upper()),
        ],
    )
    assert collect_sorted_rows(
        quality.filter_by_score(docs, model).select("doc_id")
    ) == [(1,)]


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 50)),
        (99, generate_text(2, 50)),
        (99, generate_text(2, 50)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    features_df = quality.extract_features(
        docs, make_documents_df(spark, [(99,), (99,), (None,), (-5,)], "doc_id long")
    )
    scores = collect_sorted_rows(
        features_df.select("doc_id", "trusted", model.score(F.col("features")))
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for *_, score in scores)
    assert [doc_id for doc_id, trusted, _ in scores if trusted] == [99, 99]
    assert [score for doc_id, _, score in scores if doc_id in range(6)] == [0] * 6

    filtered_df = quality.filter_by_score(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.filter("doc_id = 99 OR doc_id IS NULL").count() == 3
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_rejects_no_text_without_trusted_documents(spark, rows):
    features_df = quality.extract_features(
        make_documents_df(spark, rows), make_documents_df(spark, [], "doc_id long")
    )
    scored_df = features_df.withColumn(
        "score", quality.train(features_df).score(F.col("features"))
    )
    assert collect_as_dict(scored_df, "doc_id", "score") == {
        doc_id: pytest.approx(0.75) for doc_id, _ in rows
    }


def test_filter_does_not_shuffle(spark, small_dir, model):
    assert "Exchange" not in get_physical_plan(
        quality.filter_by_score(
            spark.read.parquet(f"{small_dir}/documents.parquet"), model
        )
    )
