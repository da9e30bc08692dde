"""Procurement reports: reorder points per SKU and shrinkage between stock counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.picking import max_row_per_key
from tillhouse.plans.demand import total_units
from tillhouse.reports.inventory import get_daily_stock_counts, get_latest_stock_counts

DEMAND_DAYS = 365

# Safety stock z-score for a 95% cycle service level.
SERVICE_FACTOR = 1.645


def calculate_reorder_points(
    sales: DataFrame,
    receipts: DataFrame,
    terms: DataFrame,
    stock: DataFrame,
    report_date: date,
) -> DataFrame:
    """Calculate each sold SKU's safety stock and reorder point, and flag it if its latest count is below that point.

    Demand covers the year up to `report_date`, including days without sales. SKUs with at least two receipts use
    their observed lead time; the rest fall back to the supplier's quoted lead time.
    """
    in_demand_window = F.col("sale_date").between(
        report_date - timedelta(DEMAND_DAYS - 1), report_date
    )
    # Pool zero-sale days into the variance as a second group to avoid precision loss from subtracting large squares.
    selling_days = F.count("units")
    mean = F.avg("units")
    variance = F.var_pop("units")
    pooled_variance = (
        selling_days
        / DEMAND_DAYS
        * (variance + mean**2 * (1 - selling_days / DEMAND_DAYS))
    )
    demand = (
        sales.filter("product_sku IS NOT NULL")
        .groupBy(
            "product_sku", F.when(in_demand_window, F.col("sale_date")).alias("day")
        )
        .agg(total_units().alias("units"))
        .withColumn("units", F.when(F.col("day").isNotNull(), F.col("units")))
        .groupBy("product_sku")
        .agg(
            (total_units("units") / DEMAND_DAYS).alias("daily_demand"),
            F.sqrt(pooled_variance).alias("demand_stddev"),
        )
    )
    lead_time = F.datediff("received_on", "ordered_on")
    observed_lead_times = (
        receipts.filter((lead_time >= 0) & (F.col("received_on") <= report_date))
        .distinct()
        .groupBy("product_sku")
        .agg(
            F.count("*").alias("receipts"),
            F.avg(lead_time).alias("mean_wait"),
            F.stddev_pop(lead_time).alias("wait_stddev"),
        )
    )
    valid_terms = terms.filter(
        (F.col("valid_from") <= report_date) & (F.col("lead_time_days") > 0)
    )
    quoted_lead_times = max_row_per_key(
        valid_terms, ["product_sku"], ["valid_from", "lead_time_days"]
    )

    skus = demand
    for lookup in (
        observed_lead_times,
        quoted_lead_times,
        get_latest_stock_counts(stock, report_date),
    ):
        skus = skus.join(lookup, "product_sku", "left")
    lead_time_demand_stddev = F.expr(
        "sqrt(lead_days * pow(demand_stddev, 2) + pow(daily_demand * lead_stddev, 2))"
    )
    reorder_point = (
        F.col("daily_demand") * F.col("lead_days")
        + SERVICE_FACTOR * lead_time_demand_stddev
    )
    skus_with_lead_time = skus.fillna(0, ["demand_stddev", "receipts"]).withColumns(
        {
            "lead_days": F.expr("if(receipts > 1, mean_wait, lead_time_days)"),
            "lead_stddev": F.expr("if(receipts > 1, wait_stddev, 0)"),
        }
    )
    return skus_with_lead_time.select(
        "product_sku",
        "daily_demand",
        "demand_stddev",
        "receipts",
        "lead_days",
        "lead_stddev",
        (SERVICE_FACTOR * lead_time_demand_stddev).alias("safety_stock"),
        reorder_point.alias("reorder_point"),
        "stock_on_hand",
        (F.col("stock_on_hand") < reorder_point).alias("reorder_now"),
    )


def calculate_shrinkage(
    sales: DataFrame, receipts: DataFrame, stock: DataFrame
) -> DataFrame:
    """Reconcile each stock count against the previous count plus units received minus units sold in between.

    Counts and daily totals are unioned into one time series per SKU, so the date range bounds each window partition.
    Each day is assigned to the first count on or after it, which avoids both double counting and a range join.
    """
    sku_window = Window.partitionBy("product_sku").orderBy("day")
    counts = get_daily_stock_counts(stock).select(
        "product_sku",
        "day",
        F.col("day").alias("count_date"),
        F.lag("day").over(sku_window).alias("previous_date"),
        F.lag("stock_on_hand").over(sku_window).alias("opening_units"),
        F.col("stock_on_hand").alias("closing_units"),
    )
    daily_sales = sales.groupBy("product_sku", F.col("sale_date").alias("day")).agg(
        total_units().alias("sold")
    )
    daily_receipts = (
        receipts.distinct()
        .groupBy("product_sku", F.col("received_on").alias("day"))
        .agg(F.sum("received_qty").alias("received"))
    )
    next_count_date = F.min("count_date").over(
        Window.partitionBy("product_sku").orderBy(F.desc("day"))
    )
    return (
        union_all([counts, daily_sales, daily_receipts])
        .dropna(subset=["product_sku", "day"])
        .withColumn("count_date", next_count_date)
        .groupBy("product_sku", "count_date")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("previous_date", "opening_units", "closing_units")
            ),
            F.coalesce(F.sum("received"), F.lit(0)).alias("received_units"),
            total_units("sold").alias("sold_units"),
        )
        .filter("previous_date IS NOT NULL")
        .withColumn(
            "missing_units",
            F.expr("opening_units + received_units - closing_units - sold_units"),
        )
    )
