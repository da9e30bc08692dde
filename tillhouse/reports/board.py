"""Board reports: the KPI summary, the marketing table, the customer quadrants and the risk register."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    as_eur,
    exact_sum,
    mean_eur,
    safe_divide,
    rounded_ratio,
    sum_eur,
)
from tillhouse.operators.frames import (
    grand_total,
    create_label_df,
    cross_join_aggregates,
    union_all,
)
from tillhouse.plans import marts
from tillhouse.plans.demand import daily_demand, count_flagged_products


class Risk(NamedTuple):
    """A risk register entry. Severity rises as the KPI crosses the `medium`, `high` and `critical` thresholds."""

    subject: str
    wording: str
    owner: str
    medium: float
    high: float
    critical: float
    percent: bool = True


RISKS = {
    "oos_risk": Risk(
        "Stock-out (OOS) risk",
        "affects %.2f%% of the products sold.",
        "Supply Chain",
        0.1,
        0.25,
        0.5,
    ),
    "processing_delay": Risk(
        "Processing delay",
        "raises an alert for %.2f%% of sales.",
        "Logistics Ops",
        0.12,
        0.15,
        0.25,
    ),
    "returns": Risk(
        "Returns", "run at a rate of %.2f%% of sales.", "Quality / CRM", 0.05, 0.12, 0.2
    ),
    "feedback": Risk(
        "Customer feedback",
        "averages %.2f stars.",
        "Customer Experience",
        3.5,
        2.5,
        2.0,
        percent=False,
    ),
    "completeness": Risk(
        "Data completeness",
        "after cleaning is %.2f%%.",
        "Data Engineering",
        0.95,
        0.8,
        0.7,
    ),
}

KPI_TABLES = (
    "fact_sales",
    "analytics_inventory",
    "analytics_marketing",
    "analytics_logistics_alerts",
    "analytics_clv_cac",
)


def kpi_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of headline KPIs from the stored `KPI_TABLES`, keyed by name. Each table is scanned once."""
    totals = tables["fact_sales"].agg(
        sum_eur("revenue_eur").alias("total_revenue_eur"),
        F.count("*").alias("total_orders"),
        mean_eur("revenue_eur").alias("avg_order_eur"),
        F.avg("return_status").alias("return_rate"),
        F.avg("processing_time_days").alias("avg_processing_days"),
        F.avg("customer_feedback").alias("avg_feedback"),
        sum_eur("if(is_wholesale, revenue_eur, NULL)").alias("wholesale_eur"),
    )
    alerts = tables["analytics_logistics_alerts"].selectExpr("count(*) AS p90_alerts")
    customers = tables["analytics_clv_cac"].selectExpr("count(*) AS customers")
    products = count_flagged_products(tables["analytics_inventory"], "product_key")
    spend = tables["analytics_marketing"].agg(
        sum_eur("simulated_spend_eur").alias("spend_eur")
    )
    return cross_join_aggregates(totals, alerts, customers, products, spend).select(
        "total_revenue_eur",
        "total_orders",
        "avg_order_eur",
        "return_rate",
        "avg_processing_days",
        "avg_feedback",
        safe_divide("wholesale_eur", "total_revenue_eur").alias("wholesale_share"),
        safe_divide("total_revenue_eur", "customers").alias("avg_clv_eur"),
        "p90_alerts",
        "active_skus",
        "oos_skus",
        safe_divide("total_revenue_eur", "spend_eur").alias("roas"),
    )


def build_lead_source_board(sales: DataFrame, marketing: DataFrame) -> DataFrame:
    """Return the marketing mart with growth targets and a total row that counts distinct customers across sources."""
    uplift = marts.build_revenue_uplift_mart(marketing)
    totals = cross_join_aggregates(
        marketing.agg(
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            sum_eur("simulated_spend_eur").alias("simulated_spend_eur"),
        ),
        marts.compute_uplift_totals(uplift).withColumnRenamed(
            "baseline_revenue_eur", "revenue_eur"
        ),
        sales.filter("lead_source IS NOT NULL").agg(
            F.count_distinct("customer_hash").alias("unique_customers")
        ),
    )
    report_dfs = [
        marketing.join(uplift, "lead_source").withColumn("is_total", F.lit(False)),
        totals.withColumn("is_total", F.lit(True)),
    ]
    return union_all(report_dfs).select(
        "is_total",
        "lead_source",
        "revenue_eur",
        "orders",
        "unique_customers",
        "simulated_spend_eur",
        "uplift_15pct_eur",
        "incremental_eur",
    )


def quadrant_counts(customers: DataFrame) -> DataFrame:
    """Return the customer count, customer share and total CLV for all four quadrants, including empty ones."""
    quadrant_totals = customers.groupBy("quadrant").agg(
        F.count("*").alias("customers"), exact_sum("clv_eur").alias("clv")
    )
    all_quadrants = create_label_df(
        customers.sparkSession, quadrant=marts.QUADRANTS.values()
    ).join(quadrant_totals, "quadrant", "left")
    return all_quadrants.fillna(0, ["customers"]).select(
        "quadrant",
        "customers",
        safe_divide("customers", grand_total(quadrant_totals, "customers")).alias(
            "customer_share"
        ),
        as_eur("clv").alias("clv_eur"),
    )


def build_kpi_insights(sales: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Return the five risk KPIs, each with its numerator, denominator and a summary sentence."""
    totals = sales.withColumn("alerts", marts.build_alert_predicate(sales)).selectExpr(
        "count(*) AS orders",
        "count_if(alerts) AS alerts",
        "coalesce(sum(return_status), 0) AS returns",
        "coalesce(sum(customer_feedback), 0) AS stars",
        "count(customer_feedback) AS rated",
    )
    products = count_flagged_products(daily_demand(sales), "product_sku")
    return format_risk_insights(
        cross_join_aggregates(
            totals, products, raw_sales.selectExpr("count(*) AS raw_rows")
        )
    )


def format_risk_insights(totals: DataFrame, *key_cols: str) -> DataFrame:
    """Unpivot each row of `totals`, identified by `key_cols`, into the five rows of `build_kpi_insights`."""
    topics = totals.selectExpr(
        *key_cols,
        """stack(
            5,
            'oos_risk', oos_skus, active_skus,
            'processing_delay', alerts, orders,
            'returns', returns, orders,
            'feedback', stars, rated,
            'completeness', orders, raw_rows
        ) AS (topic, numerator, denominator)""",
    )
    display_value = rounded_ratio(
        F.col("numerator") * F.when(F.col("percent"), 100).otherwise(1),
        F.col("denominator"),
    )
    message = F.when(display_value.isNull(), "cannot be measured yet.").otherwise(
        F.printf("wording", display_value)
    )
    return _with_risk_definitions(topics).select(
        *key_cols,
        "topic",
        "numerator",
        "denominator",
        safe_divide("numerator", "denominator").alias("kpi_value"),
        F.concat_ws(" ", "subject", message).alias("sentence"),
    )


def build_risk_register(insights: DataFrame) -> DataFrame:
    """Assign a severity and an owning team to each risk KPI."""
    severity_sql = """CASE
        WHEN kpi_value IS NULL THEN 'Unknown'
        WHEN (kpi_value - critical) * (critical - high) >= 0 THEN 'Critical'
        WHEN (kpi_value - high) * (critical - high) >= 0 THEN 'High'
        WHEN (kpi_value - medium) * (critical - high) >= 0 THEN 'Medium'
        ELSE 'Low'
    END AS severity"""
    return _with_risk_definitions(insights).selectExpr(
        "topic", "kpi_value", severity_sql, "owner AS action_owner", "sentence"
    )


def _with_risk_definitions(topics: DataFrame) -> DataFrame:
    fields = dict(zip(Risk._fields, zip(*RISKS.values(), strict=True), strict=True))
    return topics.join(
        create_label_df(topics.sparkSession, topic=RISKS, **fields), "topic"
    )
