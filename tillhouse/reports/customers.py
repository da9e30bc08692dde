"""Customer cohort analysis and sketch-based approximate customer metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_start
from tillhouse.functions.money import as_eur, exact_sum, safe_divide, sum_eur
from tillhouse.operators.frames import union_all
from tillhouse.settings import get_shuffle_partitions

# 2^14 registers give an 8 kB sketch with a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000


def compute_cohort_values(sales: DataFrame) -> DataFrame:
    """Compute active customers, revenue and cumulative CLV by monthly acquisition cohort and age in months."""
    customer_months = (
        sales.filter("customer_ref IS NOT NULL")
        .groupBy("customer_ref", month_start("sale_date").alias("month"))
        .agg(exact_sum("revenue_eur").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_ref"))
        )
    )
    age_months = month_index("month") - month_index("cohort_month")
    cohort_activity = customer_months.groupBy(
        "cohort_month", age_months.alias("age_months")
    ).agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    cumulative_window = Window.partitionBy("cohort_month").orderBy("age_months")
    cohort_size = F.first("active_customers").over(cumulative_window)
    return cohort_activity.select(
        "cohort_month",
        "age_months",
        cohort_size.alias("cohort_size"),
        "active_customers",
        as_eur("revenue").alias("revenue_eur"),
        safe_divide(
            as_eur(F.sum("revenue").over(cumulative_window)), cohort_size
        ).alias("cumulative_clv_eur"),
    )


def build_customer_sketches(sales: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customers for each lead source and month."""
    return (
        sales.filter("customer_ref IS NOT NULL")
        .groupBy("lead_source", month_start("sale_date").alias("month_start"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_ref", SKETCH_REGISTER_BITS).alias("customers"),
        )
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct customers by source and month, by source, by month and overall."""
    grain = F.get(
        F.lit(["source_month", "source", "month", "all"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("lead_source", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
        .select("grain", "lead_source", "month_start", "orders", "approx_customers")
    )


def estimate_percentiles(sales: DataFrame) -> DataFrame:
    """Compute approximate percentiles of order value and customer lifetime value, each in a single pass."""
    orders = sales.filter("revenue_eur IS NOT NULL").selectExpr("revenue_eur AS value")
    customers = sales.groupBy("customer_hash").agg(
        sum_eur("revenue_eur").alias("value")
    )
    # Each task sends one summary to the final merge, so repartition to cap the task count on inputs with many splits.
    num_partitions = get_shuffle_partitions(sales.sparkSession)
    measures = {
        "order_value": orders.repartition(num_partitions),
        "customer_value": customers,
    }
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], PERCENTILE_ACCURACY
    )
    summaries = union_all(
        df.agg(
            F.lit(measure).alias("measure"),
            F.count("*").alias("value_count"),
            estimates.alias("estimates"),
        )
        for measure, df in measures.items()
    )
    return summaries.select(
        "measure", "value_count", F.posexplode("estimates").alias("place", "approx_eur")
    ).select(
        "measure",
        F.get(F.lit(list(PERCENTILES)), "place").alias("percentile_no"),
        "value_count",
        "approx_eur",
    )
