"""Tests that each corpus pipeline stage applies its changes and handles edge-case input."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.comparing import collect_as_dict, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.sources.storage import materialise

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "This page is offered as it is, and no more."

# The low-quality text and the password are synthetic test data.
INJECTED_TEXTS = {
    200: " $$$ ".join(generate_text(200, 100).upper().split()),
    201: generate_text(5, 200) + " Two more.",
    202: generate_text(6, 200),
    203: f"{generate_text(203, 200)} The password=k8Wq2Lp0Zx is it.",
    **{n: f"{generate_text(n, 200)}\n{FOOTER}" for n in (204, 205, 206)},
}


def write_corpus(spark, folder, texts):
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    with_conflicting_columns(make_documents_df(spark, rows, SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [*((n, 1) for n in range(100)), (None, 1), (1, None)]
    make_documents_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=300),
        (None, generate_text(400, 200)),
        (401, generate_text(401, 200)),
        (401, generate_text(401, 200)),
    ]
    texts = [
        *((n, generate_text(n, 200)) for n in range(150)),
        *INJECTED_TEXTS.items(),
        (402, generate_text(402, 60_000)),
        *edge_cases,
    ]
    texts += [(n, INJECTED_TEXTS[200] + " ###" * n) for n in range(500, 530)]
    folder = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)
    results = {"input": (docs := spark.read.parquet(f"{folder}/documents.parquet"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialise(stage(spark, docs, folder), name)
    return results


def get_stage_texts(stage_results, stage_name):
    return collect_as_dict(
        stage_results[stage_name].filter("doc_id < 300"), "doc_id", "text"
    )


def test_stages_preserve_schema(stage_results):
    *document_dfs, _ = stage_results.values()
    assert all(df.dtypes == stage_results["input"].dtypes for df in document_dfs)
    assert stage_results["secret_scan"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_quality_classifier_drops_only_low_quality_documents(stage_results):
    assert get_stage_texts(stage_results, "input").keys() - get_stage_texts(
        stage_results, "quality_classifier"
    ).keys() == {200}


def test_line_dedup_keeps_one_copy_of_footer(stage_results):
    assert [
        doc_id
        for doc_id, text in get_stage_texts(stage_results, "line_dedup").items()
        if FOOTER in text
    ] == [206]


def test_removes_exact_and_near_duplicates(stage_results):
    before, after = (
        get_stage_texts(stage_results, name) for name in ("line_dedup", "jaccard_join")
    )
    assert before.keys() - after.keys() == {201, 202}


def test_only_the_secret_is_redacted(stage_results):
    expected = get_stage_texts(stage_results, "jaccard_join") | {
        203: f"{generate_text(203, 200)} The [SECRET] is it."
    }
    assert get_stage_texts(stage_results, "secret_scan") == expected


def test_all_retained_rows_are_packed(stage_results):
    packed = collect_sorted_rows(
        stage_results["best_fit_packing"].filter("piece = 0").select("doc_id")
    )
    assert packed == collect_sorted_rows(stage_results["secret_scan"].select("doc_id"))
    assert (None,) in packed and packed.count((401,)) == 2 and (402,) in packed


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result.count() == 0
