"""Tests for the secret scan against a Python regex reference implementation. All credentials are fake."""

from __future__ import annotations

import hashlib
import random

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.plain import reference_base_secrets
from tillhouse.llm import jobs
from tillhouse.llm.secret_scan import BASE_KINDS, find_secrets, redact

SCHEMA = "doc_id long, text string, source string"
HEX = "0f1e2d3c4b5a6978" * 2


def scan_rows(spark, rows):
    return find_secrets(
        with_conflicting_columns(make_documents_df(spark, rows, SCHEMA)),
        repository="doc_id",
        owner="source",
    )


def test_job_matches_reference_without_python_udfs(spark, medium_dir):
    result = jobs.secret_spans(spark, medium_dir)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    rows = result.collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_base_secrets(texts[row["doc_id"]])
        labels = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(labels).encode()).hexdigest()
        )
        assert set(labels) <= set(row["spans"].split(","))


def test_base_spans_match_reference_on_fuzzed_text(shuffling_spark):
    rng = random.Random(1)
    fragments = [
        "password",
        "PassWd",
        "ſecret",
        "toKen",
        "toKen",
        "api_key",
        "APIKEY",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "1234567",
        "AKIA",
        "ABCDEFGHIJK",
        "L",
        HEX,
        HEX[:31],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)),
        f"é {HEX} " * 20_000,
    ]
    findings = scan_rows(
        shuffling_spark, [(n, text, None) for n, text in enumerate(texts)]
    )
    expected = sorted(
        (n, *span)
        for n, text in enumerate(texts)
        for span in reference_base_secrets(text)
    )
    assert (
        collect_sorted_rows(
            findings.filter(findings["kind"].isin(*BASE_KINDS)).select(
                "doc_id", "kind", "start", "end"
            )
        )
        == expected
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    shared_token = "Bearer q7Lk2Zp9Xw4Rt8Vb"
    private_token = "Bearer m3Nd6Hs1Jy5Fc0Ga"
    rows = [
        *((n, f"{shared_token} token=x9y8z7w6v5", f"owner {n}") for n in (1, 2, 3)),
        *((n, f"{private_token} {private_token}", "one owner") for n in (4, 5, 6, 6)),
        (7, "password=changeme", "owner 1"),
        (8, "see db://app:Tr0ub4dor@host and Zx81Kq7Lm2Np5Rs9Tu3Vw6Yb4", None),
    ]
    findings = scan_rows(spark, rows).select(
        "doc_id", "kind", "repositories", "owners", "verdict"
    )
    assert collect_sorted_rows(findings) == [
        *((n, "assign", 3, 3, "example") for n in (1, 2, 3)),
        *((n, "bearer", 3, 1, "live") for n in (4, 4, 5, 5, 6, 6)),
        (7, "assign", 1, 1, "placeholder"),
        (8, "login", 1, 1, "live"),
        (8, "opaque", 1, 1, "live"),
    ]


def test_redacts_every_mention_of_live_secret(shuffling_spark):
    private_key = "-----BEGIN EC PRIVATE KEY-----\nmadeupmadeupq7lk2zp9\nxw4rt8vbmadeup==\n-----END EC PRIVATE KEY-----"
    cases = [
        ("My password: w4Rt8Vb2q. Yes, w4Rt8Vb2q.", "a", "My [SECRET] Yes, [SECRET]."),
        (
            "😀 log in with pw=w4Rt8Vb2q, not w4Rt8Vb2qq",
            "a",
            "😀 log in with pw=[SECRET], not w4Rt8Vb2qq",
        ),
        ("token=x9y8z7w6v5", "a", "[SECRET]"),
        *(
            ("the manual shows x9y8z7w6v5", owner, "the manual shows x9y8z7w6v5")
            for owner in "bc"
        ),
        ("order k3Jd92Lq0 has left", "a", "order k3Jd92Lq0 has left"),
        (f"key:\n{private_key}\nend", "a", "key:\n[SECRET]\nend"),
    ]
    rows = [(n, text, owner) for n, (text, owner, _) in enumerate(cases)]
    findings = scan_rows(shuffling_spark, rows)
    assert collect_sorted_rows(
        findings.filter("kind = 'mention'").select("doc_id", "start", "end")
    ) == [(0, 29, 38), (1, 17, 26)]
    redacted = redact(make_documents_df(shuffling_spark, rows, SCHEMA), findings)
    assert collect_sorted_rows(redacted.select("doc_id", "text")) == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_very_long_tokens_are_not_flagged(spark):
    texts = ["z1" * 100_000, "abcdefg1." * 50_000, "a." * 200_000, "-" * 200_000]
    assert scan_rows(spark, [(n, text, None) for n, text in enumerate(texts)]).isEmpty()


def test_redaction_preserves_non_secret_text_and_columns(shuffling_spark):
    cases = [
        (None, f"{HEX}", "[SECRET]"),
        (
            50,
            f'é😀 token = "{HEX}" ü {HEX}AKIA0A1B2C3D4E5F!',
            'é😀 [SECRET]" ü [SECRET]!',
        ),
        (51, f"a {HEX}", "a [SECRET]"),
        (51, f"a {HEX}", "a [SECRET]"),
        (51, f"other {HEX} b", "other [SECRET] b"),
    ]
    rows = [(n, text, "x") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (n, text, f"y{i}") for i, (n, text, _) in enumerate(cases)
    ]
    docs = with_conflicting_columns(make_documents_df(shuffling_spark, rows, SCHEMA))
    redacted = redact(docs, scan_rows(shuffling_spark, rows))
    assert redacted.columns == docs.columns
    assert collect_sorted_rows(redacted.select("doc_id", "text")) == [
        cases[0][::2],
        *enumerate(EDGE_CASE_TEXTS),
        *(case[::2] for case in cases[1:]),
    ]


def test_handles_empty_input(spark):
    assert (
        redact(make_documents_df(spark, [], SCHEMA), scan_rows(spark, [])).count() == 0
    )
