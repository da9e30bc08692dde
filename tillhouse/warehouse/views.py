"""The five reporting views over the star schema.

Where a view only needs totals, the fact table is pre-aggregated by the dimension key before the join.
The join then processes one row per key, regardless of how many sales that key has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import exact_sum, mean_eur, safe_divide, rounded_ratio
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.quantiles import MEDIAN, Distribution
from tillhouse.plans.marts import ALERT_TYPE, ASSUMED_SPEND_SHARE
from tillhouse.sources.storage import materialise


def calculate_monthly_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate revenue, orders, average order value, VAT and net revenue by month, in chronological order."""
    daily_totals = fact.groupBy("date_key").agg(
        exact_sum("revenue_eur").alias("revenue"),
        F.count("revenue_eur").alias("priced"),
        F.count("transaction_id").alias("orders"),
        exact_sum("vat_amount").alias("vat"),
        exact_sum("net_total_calc").alias("net"),
    )
    return (
        daily_totals.join(dim_date, "date_key")
        .groupBy("year", "month", "month_name", "quarter")
        .agg(
            F.sum("revenue").cast("double").alias("revenue_eur"),
            F.sum("orders").alias("orders"),
            safe_divide(F.sum("revenue"), F.sum("priced")).alias("avg_order_eur"),
            F.sum("vat").cast("double").alias("total_vat_eur"),
            F.sum("net").cast("double").alias("net_revenue_eur"),
        )
        .orderBy("year", "month")
    )


def calculate_state_performance(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Aggregate customers, orders, revenue, feedback and returns by the customer's state, not the sale's."""
    customer_totals = fact.groupBy("customer_key").agg(
        F.count("*").alias("sales"),
        F.count("transaction_id").alias("orders"),
        exact_sum("revenue_eur").alias("revenue"),
        F.count("revenue_eur").alias("priced"),
        F.sum("customer_feedback").alias("stars"),
        F.count("customer_feedback").alias("rated"),
        F.sum("return_status").alias("returns"),
    )
    return (
        customer_totals.join(dim_customers, "customer_key")
        .groupBy("state_full")
        .agg(
            F.count("*").alias("unique_customers"),
            F.sum("orders").alias("total_orders"),
            F.sum("revenue").cast("double").alias("revenue_eur"),
            safe_divide(F.sum("revenue"), F.sum("priced")).alias("avg_order_eur"),
            safe_divide(F.sum("stars"), F.sum("rated")).alias("avg_feedback"),
            F.sum("returns").alias("returns"),
            rounded_ratio(F.sum("returns") * 100, F.sum("sales")).alias(
                "return_rate_pct"
            ),
        )
    )


def get_delayed_sales(
    sales: DataFrame, dim_logistics: DataFrame, shipment: str = "logistics_key"
) -> DataFrame:
    """Return sales with delayed shipments, using the shipment's processing time instead of the sale's.

    `shipment` is the join key: the surrogate key for the fact table, or `shipping_id` for cleaned sales.
    """
    delayed = dim_logistics.filter("is_delayed").select(
        *sorted({shipment, "shipping_id", "processing_time_days"})
    )
    projected_sales = sales.select("transaction_id", shipment, "channel", "revenue_eur")
    return (
        join_lookups(
            projected_sales, Lookup(delayed, shipment), spread_by="transaction_id"
        )
        .filter("processing_time_days IS NOT NULL")
        .select(
            "transaction_id",
            "shipping_id",
            "channel",
            "processing_time_days",
            F.lit(ALERT_TYPE).alias("alert_type"),
            F.col("revenue_eur").cast("double"),
        )
    )


def calculate_lead_source_roi(fact: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by lead source. Unlike the mart, CAC and ROAS use unrounded spend."""
    lead_source_totals = fact.groupBy("lead_source").agg(
        F.count("transaction_id").alias("orders"),
        F.count_distinct("customer_key").alias("unique_customers"),
        exact_sum("revenue_eur").alias("revenue"),
    )
    revenue = F.col("revenue")
    spend_numerator = revenue * ASSUMED_SPEND_SHARE.numerator
    spend_denominator = F.lit(ASSUMED_SPEND_SHARE.denominator)
    return lead_source_totals.select(
        "lead_source",
        "orders",
        "unique_customers",
        revenue.cast("double").alias("revenue_eur"),
        rounded_ratio(spend_numerator, spend_denominator).alias("simulated_spend_eur"),
        rounded_ratio(
            spend_numerator, spend_denominator * F.col("unique_customers")
        ).alias("cac_eur"),
        F.when(revenue != 0, float(round(1 / ASSUMED_SPEND_SHARE, 2))).alias("roas"),
    )


def build_clv_summary(fact: DataFrame) -> DataFrame:
    """Aggregate lifetime value, orders, feedback and returns per pseudonymised customer, segmented at median CLV."""
    totals = fact.groupBy("customer_key", "customer_hash").agg(
        F.count("transaction_id").alias("order_count"),
        exact_sum("revenue_eur").cast("double").alias("clv_eur"),
        mean_eur("revenue_eur").alias("avg_order_eur"),
        F.avg("customer_feedback").alias("avg_feedback"),
        F.sum("return_status").alias("total_returns"),
    )
    customers = materialise(totals, "customers")
    is_high_clv = Distribution(customers, "clv_eur").reaches(MEDIAN)
    return customers.withColumn(
        "clv_segment", F.when(is_high_clv, "High-CLV").otherwise("Low-CLV")
    )


class ViewDefinition(NamedTuple):
    """A view's builder function, its input tables in argument order, and a SQL expression for its string row key."""

    define: Callable[..., DataFrame]
    tables: tuple[str, ...]
    row_key: str


VIEWS = {
    "v_monthly_revenue": ViewDefinition(
        calculate_monthly_revenue,
        ("fact_sales", "dim_date"),
        "format_string('%04d-%02d', year, month)",
    ),
    "v_state_performance": ViewDefinition(
        calculate_state_performance, ("fact_sales", "dim_customers"), "state_full"
    ),
    "v_logistics_alerts": ViewDefinition(
        get_delayed_sales, ("fact_sales", "dim_logistics"), "transaction_id"
    ),
    "v_marketing_attribution": ViewDefinition(
        calculate_lead_source_roi, ("fact_sales",), "lead_source"
    ),
    "v_clv_summary": ViewDefinition(
        build_clv_summary, ("fact_sales",), "string(customer_key)"
    ),
}

# Metric columns in the combined overview, and aliases that standardise view-specific column names.
OVERVIEW_METRICS = (
    "orders",
    "unique_customers",
    "revenue_eur",
    "avg_order_eur",
    "total_vat_eur",
    "return_rate_pct",
    "processing_time_days",
    "cac_eur",
    "clv_segment",
)
_OVERVIEW_COLUMN_ALIASES = {
    "total_orders": "orders",
    "order_count": "orders",
    "clv_eur": "revenue_eur",
}


def create_view(name: str, star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the named view, register it as a temporary view and return its DataFrame."""
    definition = VIEWS[name]
    view_df = definition.define(
        *(star_tables[table_name] for table_name in definition.tables)
    )
    view_df.createOrReplaceTempView(name)
    return view_df


def create_all_views(star_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register the given tables and all five reporting views as temporary views, and return the reporting views."""
    for name, table_df in star_tables.items():
        table_df.createOrReplaceTempView(name)
    return {name: create_view(name, star_tables) for name in VIEWS}


def build_views_overview(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union all five views into one table keyed by `view_name` and `row_key`. Metrics missing from a view are null."""
    keyed_views = (
        view_df.withColumnsRenamed(_OVERVIEW_COLUMN_ALIASES).selectExpr(
            "*", f"'{name}' view_name", f"{VIEWS[name].row_key} row_key"
        )
        for name, view_df in views.items()
    )
    return union_all(keyed_views).select("view_name", "row_key", *OVERVIEW_METRICS)
