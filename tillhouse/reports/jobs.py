"""Report jobs. Each takes a SparkSession and the source directory, and reads its inputs from the lake."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import marts
from tillhouse.plans.lake import Lake
from tillhouse.reports import (
    board,
    bundles,
    customers,
    extract,
    finance,
    inventory,
    logistics,
    marketing,
    procurement,
    sales,
)
from tillhouse.warehouse.views import get_delayed_sales

logger = logging.getLogger(__name__)

STOCK_REPORT_DATE = date(2025, 12, 31)


def dashboard_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the PII-checked extract for all fifteen dashboard panels and every filter combination."""
    lake = Lake(spark, source_dir)
    tables = lake.tables(*extract.INPUT_TABLES)
    crm = lake.source("crm_customers") if lake.has_source("crm_customers") else None
    return lake.publish(
        "dashboard_extract",
        extract.build_dashboard_extract(tables, lake.source("sales_master"), crm),
    )


def dashboard_filter_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the headline KPIs for every combination of the state, channel, year and wholesale filters."""
    lake = Lake(spark, source_dir)
    return lake.publish(
        "dashboard_filter_cube",
        sales.build_filter_cube(lake.sales(), lake.table("dim_customers")),
    )


def filtered_kpis(
    spark: SparkSession,
    source_dir: str,
    state: str | None = "Bayern",
    channel: str | None = "Mobile",
    year: int | None = 2025,
    wholesale: bool | None = None,
) -> DataFrame:
    """Compute monthly KPIs for one dashboard selection from the stored star schema; None disables a filter."""
    star_tables = Lake(spark, source_dir).tables(
        "fact_sales", "dim_date", "dim_customers"
    )
    return sales.calculate_filtered_kpis(
        *star_tables.values(), sales.FilterSelection(state, channel, year, wholesale)
    )


def revenue_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down revenue by channel, by payment method and by wholesale versus retail."""
    return sales.calculate_revenue_mix(Lake(spark, source_dir).sales())


def days_and_feedback_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count sales by processing days and by feedback rating."""
    return sales.count_by_processing_days_and_feedback(Lake(spark, source_dir).sales())


def geo_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up revenue at the store, city, state and country levels."""
    lake = Lake(spark, source_dir)
    return sales.build_geo_rollup(lake.sales(), lake.table("dim_stores"))


def return_rate_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute return rates and revenue net of returns by lead source, channel and customer type."""
    return sales.calculate_returns_by_segment(Lake(spark, source_dir).sales())


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the board's headline KPIs as a single row."""
    return board.kpi_summary(Lake(spark, source_dir).tables(*board.KPI_TABLES))


def kpi_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the five risk KPIs, each with a one-sentence summary for the insight panel."""
    lake = Lake(spark, source_dir)
    return board.build_kpi_insights(lake.sales(), lake.source("sales_master"))


def risk_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign a severity and an owning team to each of the five risk KPIs."""
    return board.build_risk_register(kpi_insights(spark, source_dir))


def lead_source_board(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report spend, revenue and growth target per lead source, with a total row."""
    lake = Lake(spark, source_dir)
    return board.build_lead_source_board(
        lake.sales(), lake.table("analytics_marketing")
    )


def quadrant_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers and sum their lifetime value in each of the four CLV/CAC quadrants."""
    return board.quadrant_counts(
        marts.build_clv_cac_mart(
            Lake(spark, source_dir).sales(), customer="customer_hash"
        )
    )


def logistics_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank channels by the number of sales in delayed shipments, with the mean delay."""
    lake = Lake(spark, source_dir)
    return logistics.aggregate_delays_by_channel(
        get_delayed_sales(lake.sales(), lake.table("dim_logistics"), "shipping_id")
    )


def logistics_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile processing time: 90th percentile, share of sales at or above it, mean, minimum and maximum."""
    return logistics.profile_processing_times(Lake(spark, source_dir).sales())


def alert_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate processing alerts and the affected revenue by channel."""
    return logistics.aggregate_alerts_by_channel(Lake(spark, source_dir).sales())


def carrier_bottlenecks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute processing, transit and delivery times per carrier and month."""
    lake = Lake(spark, source_dir)
    return logistics.compute_carrier_metrics(
        lake.sales(), lake.source("logistics_transport")
    )


def oos_risk_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish each SKU's stock-out risk tier and recommended purchasing action."""
    lake = Lake(spark, source_dir)
    skus = lake.publish("oos_risk_tiers", inventory.assign_risk_tiers(lake.sales()))
    logger.info(
        "SKUs per risk tier: %s", dict(skus.groupBy("risk_tier").count().collect())
    )
    return skus


def oos_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the count and share of SKUs in each stock-out risk tier."""
    return inventory.summarise_tiers(
        inventory.assign_risk_tiers(Lake(spark, source_dir).sales())
    )


def replenishment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a procurement reorder alert for every demand spike."""
    lake = Lake(spark, source_dir)
    return lake.publish(
        "reorder_alerts",
        inventory.build_replenishment_plan(lake.sales(), lake.source("stock_levels")),
    )


def priority_reorder_skus(
    spark: SparkSession, source_dir: str, count: int = inventory.PRIORITY_SKUS
) -> DataFrame:
    """List the top SKUs by revenue, which are reordered first, with their stock-out signal."""
    return inventory.get_priority_skus(Lake(spark, source_dir).sales(), count)


def stock_days_of_cover(
    spark: SparkSession, source_dir: str, report_date: date = STOCK_REPORT_DATE
) -> DataFrame:
    """Compute each SKU's days of cover from its latest stock count and recent sales rate."""
    lake = Lake(spark, source_dir)
    return inventory.compute_days_of_cover(
        lake.sales(), lake.source("stock_levels"), report_date
    )


def stockout_conversion_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the web purchases lost to stock-outs for each SKU."""
    return inventory.estimate_stockout_losses(
        *Lake(spark, source_dir).sources("web_traffic", "stock_levels").values()
    )


def stockout_cac_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute purchases lost to stock-outs to lead sources and estimate the impact on acquisition cost."""
    lake = Lake(spark, source_dir)
    web, stock, spend = lake.sources(
        "web_traffic", "stock_levels", "marketing_spend"
    ).values()
    return marketing.estimate_stockout_cac_impact(
        web, stock, marketing.compute_actual_roas(lake.sales(), spend)
    )


def reorder_points(
    spark: SparkSession, source_dir: str, report_date: date = STOCK_REPORT_DATE
) -> DataFrame:
    """Publish each SKU's safety stock and reorder point for procurement, and flag those to reorder now."""
    lake = Lake(spark, source_dir)
    sources = lake.sources("goods_receipts", "supplier_terms", "stock_levels").values()
    return lake.publish(
        "reorder_points",
        procurement.calculate_reorder_points(lake.sales(), *sources, report_date),
    )


def stock_shrinkage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calculate shrinkage by reconciling each stock count with the previous count, receipts and sales."""
    lake = Lake(spark, source_dir)
    return procurement.calculate_shrinkage(
        lake.sales(), *lake.sources("goods_receipts", "stock_levels").values()
    )


def bundle_offers(
    spark: SparkSession,
    source_dir: str,
    min_customers: int = bundles.MIN_PAIR_CUSTOMERS,
) -> DataFrame:
    """Find bundle candidates: product pairs that retail customers buy together more often than expected by chance."""
    return bundles.find_bundle_pairs(Lake(spark, source_dir).sales(), min_customers)


def spike_signal_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest the demand-spike signal against stock counts, reporting the stock-out rate per risk tier."""
    lake = Lake(spark, source_dir)
    return inventory.backtest_spike_signal(lake.sales(), lake.source("stock_levels"))


def sku_abc_xyz(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every SKU by revenue (ABC) and demand variability (XYZ) to set reorder priorities."""
    return inventory.classify_abc_xyz(Lake(spark, source_dir).sales())


def growth_target_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track each lead source's monthly revenue against its 15% growth target."""
    return marketing.calculate_target_attainment(Lake(spark, source_dir).sales())


def visit_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report web visits, bounces and conversions per lead source and month."""
    return marketing.calculate_visit_conversion(
        Lake(spark, source_dir).source("web_traffic")
    )


def marketing_actual_roas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute CAC and ROAS per lead source and month from booked spend."""
    lake = Lake(spark, source_dir)
    return marketing.compute_actual_roas(lake.sales(), lake.source("marketing_spend"))


def clv_cac_actual_quadrant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign customers to the four CLV/CAC quadrants using booked acquisition spend."""
    lake = Lake(spark, source_dir)
    return marketing.get_customer_value_cost_quadrants(
        lake.sales(), lake.source("marketing_spend")
    )


def lead_source_penetration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank states by each lead source's customer penetration, lowest first, to target growth spend."""
    lake = Lake(spark, source_dir)
    return marketing.calculate_lead_source_penetration(
        lake.sales(), lake.table("dim_customers")
    )


def fx_revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restate monthly revenue in USD, GBP and CHF using the exchange rate as of each sale date."""
    lake = Lake(spark, source_dir)
    return finance.compute_fx_revenue(lake.sales(), lake.source("exchange_rates"))


def vat_by_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the VAT due, with the reduced rate on food and books, to the flat rate charged."""
    lake = Lake(spark, source_dir)
    return finance.build_vat_statement(lake.sales(), lake.source("product_catalog"))


def price_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the price waterfall (list value, discount, VAT, revenue) per month and discount code."""
    return finance.build_price_waterfall(Lake(spark, source_dir).sales())


def cohort_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track retention and cumulative revenue per customer for each monthly cohort of new customers."""
    return customers.compute_cohort_values(Lake(spark, source_dir).sales())


def approx_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a customer sketch per lead source and month, and estimate distinct customers from the sketches."""
    lake = Lake(spark, source_dir)
    return customers.estimate_customers(
        lake.publish(
            "customer_sketches", customers.build_customer_sketches(lake.sales())
        )
    )


def approx_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the percentiles of order value and of customer lifetime value."""
    return customers.estimate_percentiles(Lake(spark, source_dir).sales())
