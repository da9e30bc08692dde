"""Test line deduplication against its reference SQL and hand-computed results."""

from __future__ import annotations

from tests.comparing import (
    assert_same_rows,
    collect_as_dict,
    run_reference_query,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm import jobs
from tillhouse.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps

FOOTER = "All rights are reserved"


def test_job_matches_reference_sql_without_python_udfs(spark, medium_dir):
    result_df = jobs.repeated_lines(spark, medium_dir)
    plan = get_physical_plan(result_df)
    assert (
        "rangepartitioning(high" in plan
        and "Python" not in plan
        and "Arrow" not in plan
    )
    assert_same_rows(result_df, run_reference_query(medium_dir, "repeated_lines"))


def test_key_normalization_and_thresholds(spark):
    short_line = "😀" * 19
    min_length_line = "é" * 20
    two_doc_line = "in two documents only, often"
    umlaut_line = "ärger über lange Zeilen"
    rows = [
        (
            1,
            f" \t{FOOTER.upper()}\r\n{short_line}\n{min_length_line}\n{two_doc_line}\n{two_doc_line}\n{umlaut_line}\n",
        ),
        (
            2,
            f"{short_line}\n{FOOTER}\n{min_length_line}\n{two_doc_line}\n{umlaut_line}",
        ),
        (
            3,
            f"{FOOTER}\n{short_line}\n{min_length_line}\n{FOOTER}\n{umlaut_line.upper()}",
        ),
        (0, FOOTER),
    ]
    docs = make_documents_df(spark, rows)
    assert collect_as_dict(build_keep_bitmaps(docs), "doc_id", "keep_flips") == {
        0: [0, 1],
        1: [0, 1, 2, 3],
        2: [1, 3],
    }
    assert collect_sorted_rows(drop_repeated_lines(docs)) == [
        (0, ""),
        (1, f"{short_line}\n{two_doc_line}\n{two_doc_line}\n{umlaut_line}\n"),
        (2, f"{short_line}\n{two_doc_line}\n{umlaut_line}"),
        rows[2],
    ]


def test_deduplicates_hot_and_rare_lines_consistently(shuffling_spark):
    def make_body_lines(n):
        return [f"only in document number {n}"] * 3 + [
            f"shared by the trio number {n // 3}"
        ] * 2

    rows = [(n, "\n".join([FOOTER, *make_body_lines(n)])) for n in range(600)] + [
        (-1, "one document, many times\n" * 500)
    ]
    expected = {
        n: "\n".join(
            [FOOTER] * (n == 599) + make_body_lines(n)[: 5 if n % 3 == 2 else 3]
        )
        for n in range(600)
    }
    assert collect_as_dict(
        drop_repeated_lines(make_documents_df(shuffling_spark, rows)), "doc_id", "text"
    ) == expected | dict(rows[-1:])


def test_handles_edge_case_rows_and_preserves_columns(shuffling_spark):
    unchanged_rows = [*enumerate(EDGE_CASE_TEXTS), (70, FOOTER)]
    rows = [
        *unchanged_rows,
        (None, FOOTER),
        (60, f"a\n{FOOTER}"),
        (60, f"a\n{FOOTER}"),
        (60, f"{FOOTER}\nb"),
    ]
    docs = with_conflicting_columns(make_documents_df(shuffling_spark, rows))
    result_df = drop_repeated_lines(docs)
    assert result_df.columns == docs.columns
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == [
        (None, ""),
        *unchanged_rows[:-1],
        (60, "a"),
        (60, "a"),
        (60, "b"),
        (70, FOOTER),
    ]
    assert drop_repeated_lines(make_documents_df(shuffling_spark, [])).count() == 0


def test_handles_long_text_with_many_bitmap_flips(spark):
    rows = [
        (1, "\n".join(f"{n}\n{FOOTER}" for n in range(50_000))),
        (2, FOOTER),
        (3, FOOTER),
    ]
    deduplicated_texts = collect_as_dict(
        drop_repeated_lines(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert deduplicated_texts[1] == "\n".join(map(str, range(50_000)))
