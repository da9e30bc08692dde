"""Reconciliation of mart and dashboard KPIs against the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_eur
from tillhouse.operators.frames import union_all
from tillhouse.plans.demand import total_units
from tillhouse.plans.marts import GROWTH_TARGET, build_alert_predicate
from tillhouse.reports.board import kpi_summary
from tillhouse.reports.extract import ALL_FILTERS_OFF
from tillhouse.warehouse.views import calculate_monthly_revenue

# Small enough to catch a difference of one order, large enough to allow a few cents of rounding error.
TOLERANCE = 0.5

# Half a unit in the last decimal place that the dashboard displays.
DISPLAY_TOLERANCE = 0.005
DISPLAY_RATE_TOLERANCE = 0.00005

# Maps KPI summary columns to metric names on the dashboard's KPI panel.
PANEL_METRICS = {
    "total_revenue_eur": "revenue_eur",
    "total_orders": "orders",
    "avg_order_eur": "avg_order_eur",
    "return_rate": "return_rate",
    "avg_processing_days": "avg_processing_days",
    "p90_alerts": "alerts",
    "oos_skus": "oos_skus",
}
_MEAN_KPIS = ("avg_order_eur", "return_rate", "avg_processing_days")


def reconcile_kpis(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute eight KPIs from both the fact table and the corresponding mart, and report whether they match.

    `tables` holds the stored fact table, date dimension and marts, keyed by name.
    """
    fact = tables["fact_sales"]
    revenue = sum_eur("revenue_eur")
    seo_revenue = _seo_revenue()
    fact_kpis = _aggregate_kpis(
        fact.withColumn("alerts", build_alert_predicate(fact)),
        "fact_value",
        revenue=revenue,
        monthly_revenue=revenue,
        customer_revenue=revenue,
        seo_revenue=seo_revenue,
        orders=F.count("*"),
        units=total_units(),
        p90_alerts=F.count_if("alerts"),
        uplift_target=revenue * float(1 + GROWTH_TARGET),
    )
    mart_aggs = [
        (
            tables["analytics_marketing"],
            {"revenue": revenue, "seo_revenue": seo_revenue, "orders": F.sum("orders")},
        ),
        (
            calculate_monthly_revenue(fact, tables["dim_date"]),
            {"monthly_revenue": revenue},
        ),
        (tables["analytics_clv_cac"], {"customer_revenue": sum_eur("clv_eur")}),
        (tables["analytics_inventory"], {"units": total_units("units_sold")}),
        (tables["analytics_logistics_alerts"], {"p90_alerts": F.count("*")}),
        (
            tables["analytics_revenue_simulation"],
            {"uplift_target": sum_eur("uplift_15pct_eur")},
        ),
    ]
    return (
        union_all(
            [
                fact_kpis,
                *(
                    _aggregate_kpis(mart, "mart_value", **aggs)
                    for mart, aggs in mart_aggs
                ),
            ]
        )
        .groupBy("kpi")
        .agg(
            F.max("fact_value").alias("fact_value"),
            F.max("mart_value").alias("mart_value"),
        )
        .fillna(0.0)
        .withColumn(
            "agrees", F.abs(F.col("fact_value") - F.col("mart_value")) < TOLERANCE
        )
    )


def reconcile_extract(extract: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile nine unfiltered KPIs in a published extract against the gold `tables`.

    If the extract has no row for a KPI, totals default to 0 and means to null.
    """
    unfiltered = extract.filter(F.col("filters_off") == ALL_FILTERS_OFF)

    def build_metric_sql(panel: str, metric: str, label_sql: str = "label") -> str:
        return f"if(panel = '{panel}' AND metric = '{metric}' AND label = {label_sql}, value, NULL)"

    kpi_exprs = {
        kpi: build_metric_sql("kpi_health", metric)
        for kpi, metric in PANEL_METRICS.items()
    }
    kpi_dfs = [
        _aggregate_kpis(
            unfiltered,
            "dashboard_value",
            **{
                kpi: F.expr(f"max({expr})") if kpi in _MEAN_KPIS else sum_eur(expr)
                for kpi, expr in kpi_exprs.items()
            },
            seo_revenue=sum_eur(
                build_metric_sql("cac_and_roas", "revenue_eur", "'SEO'")
            ),
            uplift_target=sum_eur(
                build_metric_sql("growth_target", "uplift_15pct_eur")
            ),
        ),
        _aggregate_kpis(
            kpi_summary(tables),
            "gold_value",
            **{kpi: F.max(kpi) for kpi in PANEL_METRICS},
        ),
        _aggregate_kpis(
            tables["analytics_marketing"], "gold_value", seo_revenue=_seo_revenue()
        ),
        _aggregate_kpis(
            tables["analytics_revenue_simulation"],
            "gold_value",
            uplift_target=sum_eur("uplift_15pct_eur"),
        ),
    ]
    gold_value = F.max("gold_value")
    dashboard_value = F.max("dashboard_value")
    tolerance = F.when(F.col("kpi") == "return_rate", DISPLAY_RATE_TOLERANCE).otherwise(
        DISPLAY_TOLERANCE
    )
    is_match = F.coalesce(
        F.abs(gold_value - dashboard_value) < tolerance,
        gold_value.eqNullSafe(dashboard_value),
    )
    aggs = (
        gold_value.alias("gold_value"),
        dashboard_value.alias("dashboard_value"),
        is_match.alias("agrees"),
    )
    return union_all(kpi_dfs).groupBy("kpi").agg(*aggs)


def _seo_revenue() -> Column:
    return sum_eur("if(lead_source = 'SEO', revenue_eur, NULL)")


def _aggregate_kpis(rows: DataFrame, side: str, **aggs: Column) -> DataFrame:
    totals = rows.agg(*(expr.cast("double").alias(name) for name, expr in aggs.items()))
    return totals.unpivot([], list(aggs), "kpi", side)
