"""Streaming jobs that update the table in `table_dir` from the files that arrive in `feed_dir`.

Each job resumes from its checkpoint, processes the available files and returns the table. If `every` is set, for
example to `5 minutes`, the job runs at that trigger interval until its query is stopped. `batch_files` splits a
backlog into micro-batches of at most that many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.landing import file_summary
from tillhouse.streaming.files import SalesLandingTable
from tillhouse.streaming.monitors import DelayAlerts, FeedQualityMonitor
from tillhouse.streaming.sales import DailyRevenue, DemandSpikes
from tillhouse.streaming.visits import WebVisits


def stream_sales_files(
    spark: SparkSession,
    feed_dir: str,
    table_dir: str,
    every: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Append each incoming sales CSV file to the raw table exactly once, and count its records."""
    return file_summary(
        SalesLandingTable(spark, table_dir).follow(feed_dir, every, batch_files)
    )


def stream_feed_quality(
    spark: SparkSession,
    feed_dir: str,
    table_dir: str,
    every: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Count late rows and invalid dates, codes and prices in the sales feed, by arrival date."""
    return FeedQualityMonitor(spark, table_dir).follow(feed_dir, every, batch_files)


def stream_daily_revenue(
    spark: SparkSession,
    feed_dir: str,
    table_dir: str,
    every: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Update revenue, orders and returns per sale date as new, late and corrected sales arrive."""
    return DailyRevenue(spark, table_dir).follow(feed_dir, every, batch_files)


def stream_delay_alerts(
    spark: SparkSession, feed_dir: str, table_dir: str, every: str | None = None
) -> DataFrame:
    """Emit one alert per transaction as soon as any of its versions has a processing time of nine days or more.

    A backlog is processed as a single batch, because the files of a delivery may not be in arrival order.
    """
    return DelayAlerts(spark, table_dir).follow(feed_dir, every)


def stream_demand_spikes(
    spark: SparkSession,
    feed_dir: str,
    table_dir: str,
    every: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Update each SKU's moving averages and stock-out signal as sales and corrections arrive."""
    return DemandSpikes(spark, table_dir).follow(feed_dir, every, batch_files)


def stream_web_sessions(
    spark: SparkSession,
    feed_dir: str,
    table_dir: str,
    every: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Sessionise incoming web hits into visits, each with its lead source and conversion flag."""
    return WebVisits(spark, table_dir).follow(feed_dir, every, batch_files)
