"""Tests for scan counts and partition pruning on the large tables."""

from __future__ import annotations

from datetime import date

from tests.comparing import collect_scan_metrics
from tillhouse.plans import star
from tillhouse.plans.lake import Lake
from tillhouse.reports import board, jobs


def test_fact_sales_scans_sales_once_without_broadcast_joins(
    shuffling_spark, small_dir
):
    lake = Lake(shuffling_spark, small_dir)
    scans = collect_scan_metrics(
        star.fact_sales(lake.sales(), **lake.tables(*star.DIMENSIONS))
    )
    assert sum("/silver_sales/" in scan.path for scan in scans) == 1


def test_kpi_summary_scans_fact_table_and_each_mart_once(spark, small_dir):
    scans = collect_scan_metrics(jobs.kpi_summary(spark, small_dir))
    assert sorted(scan.path.split("/")[-2] for scan in scans) == sorted(
        board.KPI_TABLES
    )


def test_thirty_day_sales_window_prunes_other_month_partitions(spark, small_dir):
    (sales_scan,) = (
        scan
        for scan in collect_scan_metrics(jobs.stock_days_of_cover(spark, small_dir))
        if "/silver_sales/" in scan.path
    )
    sales_df = Lake(spark, small_dir).sales()
    assert (
        0
        < sales_scan.rows
        <= sales_df.filter(sales_df["sale_month"] == date(2025, 12, 1)).count()
    )
