"""Tests for report behaviour the reference SQL cannot cover: text, estimates, parameters and the dashboard extract."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    collect_as_dict,
    run_reference_query,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.made_up import make_df
from tillhouse.plans.marts import QUADRANT_STRATEGIES
from tillhouse.quality.jobs import check_dashboard
from tillhouse.reports import board, customers, extract, jobs
from tillhouse.sources.storage import write_table


def test_insights_include_formatted_kpi_value(spark, small_dir):
    for insight in jobs.kpi_insights(spark, small_dir).collect():
        formatted_value = (
            f"{insight.kpi_value:.2f} stars"
            if insight.topic == "feedback"
            else f"{insight.kpi_value:.2%}"
        )
        assert formatted_value in insight.sentence
        assert insight.sentence.startswith(board.RISKS[insight.topic].subject)


def test_risk_severity_is_unknown_without_sales(spark, empty_dir):
    risks = jobs.risk_register(spark, empty_dir).collect()
    assert [risk.severity for risk in risks] == ["Unknown"] * len(board.RISKS)
    assert all(risk.sentence.endswith("cannot be measured yet.") for risk in risks)


def test_severity_increases_as_each_kpi_worsens(spark):
    expected = [
        ("feedback", "Critical", 2.0),
        ("feedback", "High", 2.4),
        ("feedback", "Low", 3.6),
        ("feedback", "Medium", 3.0),
        ("returns", "Critical", 0.3),
        ("returns", "High", 0.12),
        ("returns", "Low", 0.0),
        ("returns", "Medium", 0.05),
    ]
    insights_df = make_df(
        spark, "topic string, sentence string, kpi_value double", expected
    )
    assert (
        collect_sorted_rows(
            board.build_risk_register(insights_df).select(
                "topic", "severity", "kpi_value"
            )
        )
        == expected
    )


def test_channels_are_sorted_by_alert_count_descending(spark, small_dir):
    counts = [
        row.alert_count for row in jobs.logistics_by_channel(spark, small_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)


@pytest.fixture(scope="module")
def cube(awkward_dir):
    """Return the reference SQL's orders and revenue by `filters_off`, state, channel, year and wholesale flag."""
    cells = run_reference_query(awkward_dir, "dashboard_filter_cube").to_pylist()
    return {
        tuple(cell.values())[:5]: (cell["orders"], cell["revenue_eur"])
        for cell in cells
    }


@pytest.mark.parametrize(
    "setting",
    [
        (15, None, None, None, None),
        (14, None, None, None, False),
        (0, "Bayern", "Mobile", 2024, True),
    ],
)
def test_filtered_kpi_totals_match_cube_cell(spark, awkward_dir, cube, setting):
    monthly_df = jobs.filtered_kpis(spark, awkward_dir, *setting[1:])
    assert tuple(
        monthly_df.agg(F.sum("orders"), F.sum("revenue_eur")).first()
    ) == pytest.approx(cube[setting])


def test_filtered_kpis_use_partition_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(jobs.filtered_kpis(spark, small_dir))
    assert any(
        "PartitionFilters" in line and "= 2025" in line for line in plan.splitlines()
    )
    assert "EqualTo(channel,Mobile)" in plan
    assert "postal_code_clean" not in plan


@pytest.fixture(scope="module")
def published_extract(spark, awkward_dir):
    return jobs.dashboard_extract(spark, awkward_dir)


def test_extract_contains_full_kpi_strip_and_quadrant_strategies(
    published_extract, awkward_dir
):
    unfiltered_df = published_extract.filter(
        F.col("filters_off") == extract.ALL_FILTERS_OFF
    )
    actual = collect_as_dict(
        unfiltered_df.filter("panel = 'kpi_health'"), "metric", "value"
    )
    expected = {
        name.removeprefix("total_"): value
        for name, value in run_reference_query(awkward_dir, "kpi_summary")
        .to_pylist()[0]
        .items()
    }
    assert [actual[name] for name in extract.KPI_STRIP] == pytest.approx(
        [expected[name] for name in extract.KPI_STRIP]
    )

    quadrants_df = unfiltered_df.filter(
        "panel = 'customer_quadrants' AND metric = 'unique_customers'"
    )
    expected_counts = run_reference_query(awkward_dir, "quadrant_counts").to_pylist()
    assert collect_sorted_rows(quadrants_df.select("label", "value", "note")) == sorted(
        (row["quadrant"], row["customers"], QUADRANT_STRATEGIES[row["quadrant"]])
        for row in expected_counts
    )


def test_extract_has_customer_counts_and_insights_for_each_filter_combination(
    published_extract, awkward_dir
):
    filter_columns = ["filters_off", *extract.FILTER_BITS]
    expected = {
        tuple(cell.values())[:5]: cell["customers"]
        for cell in run_reference_query(
            awkward_dir, "dashboard_filter_cube"
        ).to_pylist()
    }
    customer_counts_df = published_extract.filter(
        "panel = 'customer_quadrants' AND metric = 'unique_customers'"
    )
    assert {
        row[:5]: row[5]
        for row in collect_sorted_rows(
            customer_counts_df.groupBy(*filter_columns).sum("value")
        )
    } == expected
    insights_df = published_extract.filter("panel = 'insights' AND label = 'returns'")
    assert set(collect_sorted_rows(insights_df.select(*filter_columns))) == set(
        expected
    )


def test_dashboard_check_detects_drift_in_extract(
    spark, published_extract, awkward_dir, tmp_path
):
    baseline = collect_as_dict(check_dashboard(spark, awkward_dir), "kpi", "agrees")
    assert len(baseline) == 9 and all(baseline.values())
    drift_sql = "CASE WHEN metric = 'return_rate' THEN 0.0001 WHEN label = 'SEO' AND panel_no = 6 THEN 0.01 ELSE 0 END"
    drifted_df = published_extract.withColumn(
        "value", F.expr(f"value + {drift_sql}")
    ).filter("metric != 'avg_order_eur'")
    write_table(drifted_df, str(tmp_path))
    actual = collect_as_dict(
        check_dashboard(spark, awkward_dir, str(tmp_path)), "kpi", "agrees"
    )
    assert actual == baseline | dict.fromkeys(
        ["return_rate", "seo_revenue", "avg_order_eur"], False
    )


def test_extract_without_sales_reconciles_with_empty_gold_tables(spark, empty_dir):
    jobs.dashboard_extract(spark, empty_dir)
    assert (
        collect_sorted_rows(check_dashboard(spark, empty_dir).select("agrees"))
        == [(True,)] * 9
    )


def test_sketch_estimates_stay_within_tolerance_at_high_cardinality(spark):
    sales_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS customer_ref",
        "string(id % 3) AS lead_source",
        "DATE '2024-01-01' AS sale_date",
    )
    estimates_df = customers.estimate_customers(
        customers.build_customer_sketches(sales_df)
    )
    assert [row.approx_customers for row in estimates_df.collect()] == pytest.approx(
        [200_000] * 8, rel=0.05
    )


@pytest.mark.parametrize(
    "job", [jobs.approx_unique_customers, jobs.approx_value_percentiles]
)
def test_approximate_reports_are_empty_without_sales(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
