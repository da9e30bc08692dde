"""Tests for WARC archives (round trip and independent parsing) and the capture index (against a reference sort)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tillhouse.errors import SourceError
from tillhouse.llm import jobs, warc
from tillhouse.llm.capture_index import build_index, merge_runs, url_key

PAGE_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

# Synthetic pages, including a body and a URL that mimic WARC record syntax.
EDGE_CASE_PAGES = [
    (1, "http://example.org/a", "same"),
    (7, "http://example.org/b", "same"),
    (3, "http://example.org/a", "same"),
    (3, "http://example.org/a", "same"),
    (None, "http://example.org/c", "same"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "http://example.org/ü x\r\nWARC-Type: revisit",
        "größer 😀\r\n\r\nWARC/1.1\r\n\r\n",
    ),
    (-8, "no url", random.Random(0).randbytes(400_000).hex()),
    (None, "http://[::1]:8080/", "only without an id"),
]


def build_expected_report(pages):
    max_id_by_html = {}
    for page_id, _, html in pages:
        if page_id is not None:
            max_id_by_html[html or ""] = max(
                page_id, max_id_by_html.get(html or "", page_id)
            )
    report = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max_id_by_html.get(html or "")
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        report.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return sorted(report, key=repr)


def local_path(uri):
    return Path(unquote(urlsplit(uri).path))


def test_every_page_is_reported(spark, small_dir):
    report = collect_sorted_rows(
        jobs.archive_pages(spark, small_dir).select(*REPORT_COLUMNS)
    )
    assert sorted(report, key=repr) == build_expected_report(
        read_table_rows(small_dir, "pages", "page_id", "url", "html")
    )


def test_edge_case_pages_round_trip(shuffling_spark, tmp_path):
    folder = str(tmp_path / "with space")
    warc.write_archives(
        with_conflicting_columns(
            make_documents_df(shuffling_spark, EDGE_CASE_PAGES, PAGE_SCHEMA)
        ),
        folder,
    )
    archives = warc.read_archive_manifest(shuffling_spark, folder)
    assert sorted(
        collect_sorted_rows(build_index(archives).select(*REPORT_COLUMNS)), key=repr
    ) == build_expected_report(EDGE_CASE_PAGES)

    records = warc.read_archives(archives.union(archives)).collect()
    payloads = {
        record["page_id"]: record["payload"].decode()
        for record in records
        if record["record_type"] == "response"
    }
    assert payloads == {
        7: "same",
        5: "",
        6: EDGE_CASE_PAGES[7][2],
        -8: EDGE_CASE_PAGES[8][2],
        None: "only without an id",
    }
    assert len(records) == len(EDGE_CASE_PAGES)
    for record in records:
        compressed = local_path(record["archive"]).read_bytes()[record["offset"] :][
            : record["length"]
        ]
        header, _, block = gzip.decompress(compressed).partition(b"\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {record['record_type']}\r\n".encode()
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        ) and block.endswith(b"\r\n\r\n")


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    archives = warc.write_archives(
        make_documents_df(spark, EDGE_CASE_PAGES[:7], PAGE_SCHEMA),
        str(tmp_path),
        revisit_from_bytes=4,
    )
    responses = warc.read_archives(archives).filter("record_type = 'response'")
    assert collect_sorted_rows(responses.select("page_id")) == [(4,), (5,), (7,)]


def test_index_is_sorted_across_runs_and_shards(shuffling_spark, tmp_path):
    rng = random.Random(1)
    start = datetime(2025, 1, 1, tzinfo=UTC)
    pages = [
        (
            n,
            f"https://site{rng.randrange(40) if n % 2 else 7}.example/",
            str(n),
            start + timedelta(hours=rng.randrange(200)),
        )
        for n in range(900)
    ]
    pages_df = make_documents_df(
        shuffling_spark, pages, f"{PAGE_SCHEMA}, seen timestamp"
    )
    archives = warc.write_archives(
        pages_df, str(tmp_path), time_column="seen", archive_bytes=30_000
    )
    assert archives.count() > 5

    index = build_index(archives, run_lines=40, block_lines=3).collect()
    assert [(row["url_key"], row["timestamp"]) for row in index] == sorted(
        (url_key(url), f"{captured_at:%Y%m%d%H%M%S}")
        for _, url, _, captured_at in pages
    )
    shard_positions = [(row["shard"], row["position"]) for row in index]
    assert shard_positions == sorted(set(shard_positions))
    assert (
        len({row["shard"] for row in index if row["url_key"] == "example,site7)/"}) > 2
    )


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        build_index(
            warc.write_archives(
                make_documents_df(spark, [], PAGE_SCHEMA), str(tmp_path)
            )
        ).count()
        == 0
    )


def test_truncated_archive_raises_source_error(spark, tmp_path):
    ((uri, _),) = collect_sorted_rows(
        warc.write_archives(
            make_documents_df(spark, EDGE_CASE_PAGES[:1], PAGE_SCHEMA), str(tmp_path)
        )
    )
    local_path(uri).write_bytes(local_path(uri).read_bytes()[:-9])
    with pytest.raises(SourceError, match="ends inside"):
        list(warc.read_records(uri))


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.text("abc", max_size=3))))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs([iter(sorted(run)) for run in runs])) == sorted(
        line for run in runs for line in run
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org:443/a?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://guest@blog.example.org:8080", "org,example,blog:8080)/"),
        ("about:blank", "about:blank"),
        ("", "-"),
    ],
)
def test_url_key_canonicalization(url, key):
    assert url_key(url) == key
