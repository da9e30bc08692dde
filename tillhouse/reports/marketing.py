"""Marketing reports: ROAS and CAC from booked rather than assumed spend, and lead source performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, to_utc_date
from tillhouse.functions.money import (
    as_eur,
    round_to_cents,
    exact_sum,
    safe_divide,
    sum_eur,
)
from tillhouse.operators.frames import grand_total, sum_columns, union_all
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.operators.picking import group_by_with_key_hash
from tillhouse.operators.quantiles import MEDIAN, Distribution
from tillhouse.plans.marts import GROWTH_TARGET, quadrant
from tillhouse.plans.star import FIRST_SALE_ORDER
from tillhouse.plans.visits import sessionise_hits, time_slot, get_slot_lead_sources
from tillhouse.reports import inventory
from tillhouse.sources.storage import materialise


def get_booked_spend(spend: DataFrame) -> DataFrame:
    """Return deduplicated spend records with a non-null date and amount."""
    return spend.dropna(subset=["spend_date", "spend_eur"]).distinct()


def compute_actual_roas(sales: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute ROAS and CAC from booked spend per lead source and month, keeping sales-only and spend-only months."""
    monthly_sales = sales.groupBy(
        "lead_source", month_start("sale_date").alias("month_start")
    ).agg(
        exact_sum("revenue_eur").alias("revenue"),
        F.count_distinct("customer_hash").alias("customers"),
    )
    monthly_totals = (
        union_all([monthly_sales, _aggregate_monthly_spend(spend, "month_start")])
        .groupBy("lead_source", "month_start")
        .agg(
            as_eur(F.sum("revenue")).alias("revenue_eur"),
            as_eur(F.sum("spend")).alias("spend_eur"),
            F.coalesce(F.sum("customers"), F.lit(0)).alias("unique_customers"),
        )
    )
    return monthly_totals.withColumns(
        {
            "cac_eur": safe_divide("spend_eur", "unique_customers"),
            "roas": F.when(
                F.col("spend_eur") > 0, safe_divide("revenue_eur", "spend_eur")
            ),
        }
    )


def estimate_stockout_cac_impact(
    web: DataFrame, stock: DataFrame, roas: DataFrame
) -> DataFrame:
    """Estimate lost purchases and the CAC without stock-outs per lead source and month of `compute_actual_roas`.

    Hits are attributed to their visit's lead source. The customer count is assumed to be proportional to purchases.
    """
    hit_counts = inventory.count_views_and_purchases(
        inventory.get_shopping_hits(web).groupBy(
            "visitor_id", time_slot(), "product_sku", "day"
        )
    )
    attributed = hit_counts.join(
        get_slot_lead_sources(web).dropna(), ["visitor_id", "slot"]
    )
    daily_counts = materialise(
        attributed.groupBy("product_sku", "day", "lead_source").agg(
            *sum_columns("views", "purchases")
        ),
        "interest",
    )
    stock_states = inventory.with_stock_state(
        daily_counts.select("product_sku", "day").distinct(), stock
    )
    grouped = daily_counts.join(stock_states, ["product_sku", "day"]).groupBy(
        "lead_source", month_start("day").alias("month_start")
    )
    monthly_counts = inventory.aggregate_by_stock_state(grouped)

    joined = roas.filter("lead_source IS NOT NULL").join(
        monthly_counts, ["lead_source", "month_start"], "left"
    )
    purchases = F.col("purchases_in") + F.col("purchases_out")
    lost = inventory.lost_purchases()
    in_stock_cac = F.when(
        F.col("purchases_in") > 0,
        safe_divide(F.col("cac_eur") * purchases, purchases + lost),
    )
    return joined.fillna(0, monthly_counts.columns[2:]).select(
        *monthly_counts.columns,
        lost.alias("lost_purchases"),
        "cac_eur",
        in_stock_cac.alias("cac_in_stock_eur"),
    )


def get_customer_value_cost_quadrants(sales: DataFrame, spend: DataFrame) -> DataFrame:
    """Assign each customer a quadrant by lifetime value (CLV) and acquisition cost (CAC).

    CAC is the customer's share of their first lead source's spend in the month of their first sale. It is low if it
    does not exceed the mean across all customers; the comparison cross-multiplies to avoid rounding errors.
    """
    cohort_keys = ["lead_source", "cohort_month"]
    customer_summaries = group_by_with_key_hash(
        sales.filter("customer_ref IS NOT NULL"), "customer_ref"
    ).agg(
        F.min(F.struct(*FIRST_SALE_ORDER, "lead_source")).alias("first"),
        sum_eur("revenue_eur").alias("clv_eur"),
    )
    customers = materialise(
        customer_summaries.select(
            "customer_ref",
            "first.lead_source",
            month_start("first.sale_date").alias("cohort_month"),
            "clv_eur",
        ),
        "customers",
    )
    clv_distribution = Distribution(customers, "clv_eur")
    cohorts = materialise(
        customers.groupBy(*cohort_keys)
        .agg(F.count("*").alias("members"))
        .join(_aggregate_monthly_spend(spend, "cohort_month"), cohort_keys, "left")
        .fillna(0, ["spend"]),
        "cohorts",
    )
    is_low_cost = F.col("spend") * clv_distribution.size <= grand_total(
        cohorts, "spend"
    ) * F.col("members")
    return join_lookups(
        customers, Lookup(cohorts, *cohort_keys), spread_by="customer_ref"
    ).select(
        *customers.columns,
        safe_divide("spend", "members").alias("cac_eur"),
        quadrant(clv_distribution.reaches(MEDIAN), is_low_cost).alias("quadrant"),
    )


def calculate_lead_source_penetration(
    sales: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Calculate the share of each state's customers reached by each lead source."""
    customer_states = dim_customers.dropna(
        subset=["customer_ref", "state_full"]
    ).select("customer_ref", "state_full")
    reach_counts = materialise(
        sales.select("customer_ref", "lead_source")
        .distinct()
        .join(customer_states, "customer_ref")
        .groupBy("state_full", "lead_source")
        .agg(F.count("*").alias("reached_customers")),
        "reach",
    )
    states = add_row_numbers(
        customer_states.groupBy("state_full").agg(
            F.count("*").alias("state_customers")
        ),
        ["state_full"],
        "state_no",
        0,
    )
    sources = add_row_numbers(
        reach_counts.select("lead_source").distinct(), ["lead_source"], "source_no", 0
    )
    # Include pairs with zero reach: build the state/source Cartesian product from an ID range, then join the names.
    state_count = states.count()
    pair_ids = sales.sparkSession.range(state_count * sources.count())
    pairs = pair_ids.selectExpr(
        f"id % {state_count} AS state_no", f"id DIV {state_count} AS source_no"
    )
    pairs = pairs.join(states, "state_no").join(sources, "source_no")
    shares = (
        union_all([pairs, reach_counts])
        .groupBy("lead_source", "state_full")
        .agg(
            F.max("state_customers").alias("state_customers"),
            F.max("reached_customers").alias("reached_customers"),
        )
        .fillna(0)
        .withColumn("penetration", safe_divide("reached_customers", "state_customers"))
    )
    return shares.withColumn(
        "weakness_rank",
        F.rank().over(Window.partitionBy("lead_source").orderBy("penetration")),
    )


def calculate_target_attainment(sales: DataFrame) -> DataFrame:
    """Compare each lead source's monthly revenue with its year-over-year growth target.

    Include only months in which the source had sales a year earlier, up to the latest sale month in the dataset.
    """
    last_month = sales.agg(month_start(F.max("sale_date"))).scalar()
    monthly_targets = (
        sales.groupBy("lead_source", month_start("sale_date").alias("month"))
        .agg(sum_eur("revenue_eur").alias("revenue"))
        .selectExpr(
            "lead_source",
            "stack(2, month, revenue, NULL, add_months(month, 12), 0D, revenue)"
            " AS (month_start, revenue_eur, baseline_eur)",
        )
        .groupBy("lead_source", "month_start")
        .agg(*sum_columns("revenue_eur", "baseline_eur"))
        .filter(
            F.col("baseline_eur").isNotNull() & (F.col("month_start") <= last_month)
        )
        .withColumn(
            "target_eur",
            round_to_cents(F.col("baseline_eur") * float(1 + GROWTH_TARGET)),
        )
    )
    ytd_window = Window.partitionBy("lead_source", F.year("month_start")).orderBy(
        "month_start"
    )
    return monthly_targets.withColumns(
        {
            "attainment": F.when(
                F.col("target_eur") > 0, safe_divide("revenue_eur", "target_eur")
            ),
            "ytd_surplus_eur": round_to_cents(
                F.sum(F.expr("revenue_eur - target_eur")).over(ytd_window)
            ),
        }
    )


def calculate_visit_conversion(web: DataFrame) -> DataFrame:
    """Aggregate visits, bounces and conversions by referring lead source (null if none) and UTC month."""
    return (
        sessionise_hits(web)
        .groupBy(
            F.col("referral.lead_source"),
            month_start(to_utc_date("first_hit_at")).alias("month_start"),
        )
        .agg(
            F.count("*").alias("visits"),
            F.expr("count_if(hits = 1) AS bounced_visits"),
            F.count_if("converted").alias("converted_visits"),
            F.avg("hits").alias("avg_hits"),
        )
        .withColumn("conversion_rate", safe_divide("converted_visits", "visits"))
    )


def _aggregate_monthly_spend(spend: DataFrame, month_col: str) -> DataFrame:
    grouped_spend = get_booked_spend(spend).groupBy(
        "lead_source", month_start("spend_date").alias(month_col)
    )
    return grouped_spend.agg(F.sum("spend_eur").alias("spend"))
