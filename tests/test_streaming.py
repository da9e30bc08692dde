"""Tests that streaming tables match their reference SQL, regardless of how rows arrive or when the stream crashes."""

from __future__ import annotations

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_reference_query, collect_sorted_rows
from tests.made_up import (
    BASE_TIMESTAMP,
    generate_edge_case_sources,
    make_sale,
    source_table,
)
from tests.stopping import crash_before_commit
from tillhouse.plans.visits import build_partial_visits
from tillhouse.streaming import jobs
from tillhouse.streaming.monitors import FeedQualityMonitor
from tillhouse.streaming.visits import WebVisits


class StreamHarness:
    """Manage the input and output directories of a streaming job under test."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.files = folder / "feed"
        self.table = folder / "table"
        self.files.mkdir()

    def deliver(self, source: str, rows: list[dict]) -> None:
        pq.write_table(
            source_table(source, rows),
            self.files / f"{len(list(self.files.iterdir()))}.parquet",
        )

    def run(self, job, **options):
        return job(self.spark, str(self.files), str(self.table), **options)

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = self.table / "checkpoint" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return StreamHarness(session, tmp_path)


@pytest.mark.parametrize(
    ("job", "source", "definition", "last_table"),
    [
        (jobs.stream_feed_quality, "sales_master", "feed_quality", "counters"),
        (jobs.stream_daily_revenue, "sales_master", "daily_revenue", "days"),
        (jobs.stream_delay_alerts, "sales_master", "delay_alerts", "alerts"),
        (jobs.stream_demand_spikes, "sales_master", "demand_spikes", "signals"),
        (jobs.stream_web_sessions, "web_traffic", "web_visits", "visits"),
    ],
)
def test_crashes_and_replayed_batches_do_not_lose_or_duplicate_rows(
    feed, awkward_dir, job, source, definition, last_table
):
    rows = generate_edge_case_sources()[source]
    batches = [rows[0::3], rows[1::3], rows[2::3]]
    if job is jobs.stream_delay_alerts:
        arrival_times = sorted({row["received_at"] for row in rows})
        time_ranges = (arrival_times[:2], arrival_times[2:3], arrival_times[3:])
        batches = [
            [row for row in rows if row["received_at"] in time_range]
            for time_range in time_ranges
        ]

    feed.deliver(source, batches[0])
    assert not feed.run(job).isEmpty()
    feed.forget_last_commit()
    feed.deliver(source, batches[1])
    with crash_before_commit(f"{last_table}/batch=1"):
        feed.run(job)
    feed.deliver(source, batches[2])
    assert_same_rows(feed.run(job), run_reference_query(awkward_dir, definition))


@pytest.mark.parametrize("job", [jobs.stream_daily_revenue, jobs.stream_demand_spikes])
def test_aggregate_row_is_deleted_when_its_last_sale_is_retracted(feed, job):
    feed.deliver("sales_master", [make_sale("A")])
    assert feed.run(job).count() == 1
    feed.deliver("sales_master", [make_sale("A", sale_date=None)])
    assert feed.run(job).isEmpty()


def test_backlog_can_be_processed_in_small_batches(feed, awkward_dir):
    rows = generate_edge_case_sources()["sales_master"]
    feed.deliver("sales_master", rows[:100])
    feed.deliver("sales_master", rows[100:])
    assert_same_rows(
        feed.run(jobs.stream_feed_quality, batch_files=1),
        run_reference_query(awkward_dir, "feed_quality"),
    )
    assert FeedQualityMonitor(feed.spark, str(feed.table)).last_written.batches() == [
        0,
        1,
    ]


def test_late_hit_merges_two_visits_and_resent_hit_is_deduplicated(feed):
    def make_hit(minute, **fields):
        return {
            "visitor_id": 1,
            "hit_at": BASE_TIMESTAMP + timedelta(minutes=minute),
            "hit_type": "view",
            **fields,
        }

    feed.deliver(
        "web_traffic",
        [make_hit(0), make_hit(60, lead_source="Ads", hit_type="purchase")],
    )
    assert feed.run(jobs.stream_web_sessions).count() == 2
    feed.deliver(
        "web_traffic",
        [
            make_hit(30, lead_source="SEO"),
            make_hit(0, received_at=BASE_TIMESTAMP + timedelta(days=400)),
        ],
    )
    assert collect_sorted_rows(feed.run(jobs.stream_web_sessions)) == [
        (1, BASE_TIMESTAMP, make_hit(60)["hit_at"], 3, True, "SEO")
    ]


def test_web_visits_stream_reads_each_batch_once_and_has_no_state_operators(feed):
    feed.deliver(
        "web_traffic",
        [
            {"visitor_id": visitor_id, "hit_at": BASE_TIMESTAMP}
            for visitor_id in range(5)
        ],
    )
    query = WebVisits(feed.spark, str(feed.table)).start(str(feed.files))
    query.awaitTermination()
    assert (
        query.lastProgress.numInputRows == 5 and not query.lastProgress.stateOperators
    )


def test_late_hit_recomputes_only_visits_of_the_same_visitor(feed):
    def make_hit(visitor_id, days):
        return {"visitor_id": visitor_id, "hit_at": BASE_TIMESTAMP + timedelta(days)}

    feed.deliver(
        "web_traffic",
        [
            make_hit(visitor_id, days)
            for visitor_id in range(50)
            for days in (1, 100, 200)
        ],
    )
    feed.run(jobs.stream_web_sessions)
    batch_df = feed.spark.createDataFrame(
        source_table(
            "web_traffic",
            [make_hit(7, 0), *(make_hit(visitor_id, 300) for visitor_id in range(50))],
        )
    )
    affected_visits_df = WebVisits(feed.spark, str(feed.table)).touched_by(
        build_partial_visits(batch_df)
    )
    assert collect_sorted_rows(affected_visits_df.select("visitor_id")) == [(7,)] * 3


def test_file_with_old_modification_time_is_not_skipped(feed):
    feed.deliver("sales_master", [make_sale("A")])
    feed.run(jobs.stream_feed_quality)
    feed.deliver("sales_master", [make_sale("B")])
    os.utime(feed.files / "1.parquet", (1, 1))
    assert collect_sorted_rows(
        feed.run(jobs.stream_feed_quality).select("raw_rows")
    ) == [(2,)]


def test_each_landing_file_is_ingested_exactly_once(feed):
    csv_text = "transaction_id,city\nT1,Hof\nT1\nNA,Ulm\nT2,Ulm,surplus\n"
    for name in ("first.csv", "_b.csv"):
        (feed.files / name).write_text(csv_text)
    feed.run(jobs.stream_sales_files)
    feed.forget_last_commit()
    for name in ("copy [1] 100%+.csv", ".c.csv"):
        (feed.files / name).write_text(csv_text)
    (feed.files / "bare.csv").write_text("transaction_id\n")
    expected_files = (".c.csv", "_b.csv", "copy [1] 100%+.csv", "first.csv")
    assert collect_sorted_rows(feed.run(jobs.stream_sales_files)) == [
        (name, 3, 1, 1) for name in expected_files
    ]


@pytest.mark.parametrize(
    "job",
    [jobs.stream_sales_files, jobs.stream_daily_revenue, jobs.stream_web_sessions],
)
def test_table_is_empty_before_first_batch(feed, job):
    assert feed.run(job).isEmpty()


def test_running_stream_updates_table_after_every_batch(feed):
    monitor = FeedQualityMonitor(feed.spark, str(feed.table))
    query = monitor.start(str(feed.files), every="1 second")
    try:
        for expected_count in (1, 2):
            feed.spark.createDataFrame(
                source_table("sales_master", [make_sale("A")])
            ).write.parquet(str(feed.files), mode="append")
            query.processAllAvailable()
            assert collect_sorted_rows(monitor.read().select("raw_rows")) == [
                (expected_count,)
            ]
    finally:
        query.stop()
