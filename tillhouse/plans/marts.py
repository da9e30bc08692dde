"""The five marts: inventory, marketing, logistics alerts, revenue uplift and CLV/CAC."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.money import (
    round_to_cents,
    exact_sum,
    mean_eur,
    safe_divide,
    sum_eur,
)
from tillhouse.operators.quantiles import MEDIAN, Distribution
from tillhouse.plans.demand import daily_demand
from tillhouse.sources.storage import materialise, scratch_scope

# Planning assumptions: marketing spend as a share of revenue, customer acquisition cost (CAC) and growth target.
ASSUMED_SPEND_SHARE = Fraction(5, 100)
ASSUMED_CAC_EUR = 18.5
GROWTH_TARGET = Fraction(15, 100)

# Sales with a processing time at or above this quantile trigger an alert.
ALERT_QUANTILE = Fraction(9, 10)
ALERT_TYPE = "PROCESSING_DELAY_P90"

# Quadrant names keyed by (high value, low cost).
QUADRANTS = {
    (True, True): "Star",
    (False, True): "Optimize",
    (True, False): "Develop",
    (False, False): "Churn",
}

# Marketing strategy for each customer quadrant.
QUADRANT_STRATEGIES = {
    "Star": "Loyalty programmes, VIP service",
    "Optimize": "Upsell campaigns, bundle offers",
    "Develop": "Win them through cheaper lead sources",
    "Churn": "Spend no more on winning them",
}

MARTS = (
    "analytics_inventory",
    "analytics_marketing",
    "analytics_logistics_alerts",
    "analytics_revenue_simulation",
    "analytics_clv_cac",
)


def build_marts(fact: DataFrame, store: Callable[[str, DataFrame], DataFrame]) -> None:
    """Build all five marts concurrently from a stored fact. `store` writes one by name and returns the stored table."""

    def build_marketing_and_uplift(df: DataFrame) -> DataFrame:
        return build_revenue_uplift_mart(
            store("analytics_marketing", build_marketing_mart(df))
        )

    builders = {
        "analytics_inventory": build_inventory_mart,
        "analytics_logistics_alerts": build_logistics_alerts_mart,
        "analytics_clv_cac": build_clv_cac_mart,
        "analytics_revenue_simulation": build_marketing_and_uplift,
    }

    def build_mart(name: str) -> None:
        with scratch_scope(fact.sparkSession):
            store(name, builders[name](fact))

    map_concurrently(fact.sparkSession, build_mart, builders)


def build_inventory_mart(fact: DataFrame) -> DataFrame:
    """Return units sold, both moving averages and the spike flag per product and day with sales."""
    return daily_demand(fact, "product_key", "date_key").drop("critical")


def build_marketing_mart(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and customers per lead source, and add the assumed spend, CAC and ROAS."""
    lead_source_totals = (
        sales.filter("lead_source IS NOT NULL")
        .groupBy("lead_source")
        .agg(
            sum_eur("revenue_eur").alias("revenue_eur"),
            F.count("transaction_id").alias("orders"),
            F.count_distinct("customer_hash").alias("unique_customers"),
        )
    )
    return with_assumed_spend(lead_source_totals)


def with_assumed_spend(lead_source_totals: DataFrame) -> DataFrame:
    """Add the assumed spend, rounded to cents, and derive CAC and ROAS from the rounded value."""
    spend = round_to_cents(F.col("revenue_eur") * float(ASSUMED_SPEND_SHARE))
    return lead_source_totals.withColumn("simulated_spend_eur", spend).withColumns(
        {
            "cac_eur": round_to_cents(
                safe_divide("simulated_spend_eur", "unique_customers")
            ),
            "roas": round_to_cents(safe_divide("revenue_eur", "simulated_spend_eur")),
        }
    )


def with_growth_target(lead_source_totals: DataFrame) -> DataFrame:
    """Add baseline, target and incremental revenue. The target and increment are rounded separately."""
    baseline = F.col("revenue_eur")
    return lead_source_totals.withColumns(
        {
            "baseline_revenue_eur": baseline,
            "uplift_15pct_eur": round_to_cents(baseline * float(1 + GROWTH_TARGET)),
            "incremental_eur": round_to_cents(baseline * float(GROWTH_TARGET)),
        }
    )


def build_revenue_uplift_mart(marketing_mart: DataFrame) -> DataFrame:
    """Compute the growth target for each lead source in the marketing mart."""
    return with_growth_target(marketing_mart.select("lead_source", "revenue_eur")).drop(
        "revenue_eur"
    )


def compute_uplift_totals(uplift_mart: DataFrame) -> DataFrame:
    """Return a single row with the total baseline, the total target and their difference."""
    incremental_revenue = exact_sum("uplift_15pct_eur") - exact_sum(
        "baseline_revenue_eur"
    )
    return uplift_mart.agg(
        sum_eur("baseline_revenue_eur").alias("baseline_revenue_eur"),
        sum_eur("uplift_15pct_eur").alias("uplift_15pct_eur"),
        F.coalesce(incremental_revenue.cast("double"), F.lit(0.0)).alias(
            "incremental_eur"
        ),
    )


def processing_times(sales: DataFrame) -> Distribution:
    """Return the processing time distribution used to compute the alert threshold."""
    return Distribution(sales, "processing_time_days")


def build_alert_predicate(sales: DataFrame) -> Column:
    """Return a predicate for processing times at or above the 90th percentile of `sales`; null for a null time."""
    return processing_times(sales).reaches(ALERT_QUANTILE)


def build_logistics_alerts_mart(fact: DataFrame) -> DataFrame:
    """Return the sales whose own processing time is at or above the 90th percentile."""
    return fact.filter(build_alert_predicate(fact)).select(
        "transaction_id",
        "logistics_key",
        "channel",
        "processing_time_days",
        F.lit(ALERT_TYPE).alias("alert_type"),
    )


def build_clv_cac_mart(sales: DataFrame, customer: str = "customer_key") -> DataFrame:
    """Compute each customer's lifetime value (CLV) and quadrant.

    The assumed CAC is a constant that also serves as the threshold, so every customer is classified as low-cost.
    """
    customer_metrics = sales.groupBy(customer).agg(
        sum_eur("revenue_eur").alias("total_revenue"),
        F.count("transaction_id").alias("order_count"),
        mean_eur("revenue_eur").alias("avg_order"),
        F.avg("customer_feedback").alias("feedback"),
    )
    customers = materialise(customer_metrics, "customers").withColumns(
        {"clv_eur": F.col("total_revenue"), "cac_eur": F.lit(ASSUMED_CAC_EUR)}
    )
    is_high_value = Distribution(customers, "clv_eur").reaches(MEDIAN)
    return customers.withColumn(
        "quadrant", quadrant(is_high_value, F.col("cac_eur") <= ASSUMED_CAC_EUR)
    )


def quadrant(is_high_value: Column, is_low_cost: Column) -> Column:
    """Map a customer's value and acquisition cost flags to a quadrant name."""

    def classify_by_cost(is_high_clv: bool) -> Column:
        return F.when(is_low_cost, QUADRANTS[is_high_clv, True]).otherwise(
            QUADRANTS[is_high_clv, False]
        )

    return F.when(is_high_value, classify_by_cost(True)).otherwise(
        classify_by_cost(False)
    )
