"""Tests for the warehouse load, its views, and data quality checks against deliberately corrupted data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_as_dict, collect_sorted_rows
from tests.made_up import make_sale, write_sources
from tillhouse.plans.lake import GOLD_TABLES, Lake
from tillhouse.quality.jobs import check_orphans
from tillhouse.quality.reconciliation import reconcile_kpis
from tillhouse.warehouse.jobs import sql, warehouse_load, warehouse_sql, warehouse_views


@pytest.fixture(scope="module")
def gold(spark, awkward_dir):
    return Lake(spark, awkward_dir).tables(*GOLD_TABLES)


def test_reconciliation_detects_drift_in_mart(gold):
    baseline = collect_as_dict(reconcile_kpis(gold), "kpi", "agrees")
    drifted_df = gold["analytics_clv_cac"].withColumn("clv_eur", F.col("clv_eur") + 1)
    assert baseline["customer_revenue"]
    assert collect_as_dict(
        reconcile_kpis(gold | {"analytics_clv_cac": drifted_df}), "kpi", "agrees"
    ) == baseline | {"customer_revenue": False}


def test_views_are_available_in_new_session_and_exclude_rejected_rows(spark, tmp_path):
    sales = [
        make_sale("A", quantity="0.5", state_name="Hessen", processing_time_days=300),
        make_sale("B", return_status="1"),
        make_sale(
            "C",
            customer_ref="other",
            state_name=None,
            quantity="2",
            shipping_id="quick",
            sale_date="2024-11-05",
        ),
        make_sale(None, customer_ref="rejected", quantity="9", sale_date="2024-12-01"),
    ]
    warehouse_load(
        spark,
        write_sources(tmp_path / "in", sales_master=sales),
        f"{tmp_path}/warehouse",
    )
    new_session = spark.newSession()
    assert collect_sorted_rows(
        warehouse_views(new_session, f"{tmp_path}/warehouse")
    ) == [
        (
            "v_clv_summary",
            "1",
            1,
            None,
            119.0,
            119.0,
            None,
            None,
            None,
            None,
            "Low-CLV",
        ),
        (
            "v_clv_summary",
            "2",
            1,
            None,
            238.0,
            238.0,
            None,
            None,
            None,
            None,
            "High-CLV",
        ),
        (
            "v_logistics_alerts",
            "B",
            None,
            None,
            119.0,
            None,
            None,
            None,
            300,
            None,
            None,
        ),
        (
            "v_marketing_attribution",
            "SEO",
            2,
            2,
            357.0,
            None,
            None,
            None,
            None,
            8.93,
            None,
        ),
        (
            "v_monthly_revenue",
            "2024-01",
            1,
            None,
            119.0,
            119.0,
            19.0,
            None,
            None,
            None,
            None,
        ),
        (
            "v_monthly_revenue",
            "2024-11",
            1,
            None,
            238.0,
            238.0,
            38.0,
            None,
            None,
            None,
            None,
        ),
        ("v_state_performance", None, 1, 1, 238.0, 238.0, None, 0.0, None, None, None),
        (
            "v_state_performance",
            "Hessen",
            1,
            1,
            119.0,
            119.0,
            None,
            100.0,
            None,
            None,
            None,
        ),
    ]
    roas_df = warehouse_sql(
        new_session, f"{tmp_path}/warehouse", "SELECT roas FROM v_marketing_attribution"
    )
    assert collect_sorted_rows(roas_df) == [(20.0,)]
