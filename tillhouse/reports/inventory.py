"""Inventory reports: stock-out risk, replenishment and stock coverage per SKU."""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_utc_date
from tillhouse.functions.money import as_eur, exact_sum, safe_divide, sum_eur
from tillhouse.operators.frames import grand_total, create_label_df, union_all
from tillhouse.operators.joins import join_as_of
from tillhouse.operators.picking import min_row_per_key
from tillhouse.operators.quantiles import Distribution
from tillhouse.plans.demand import daily_demand, total_units
from tillhouse.sources.schemas import get_content_columns
from tillhouse.sources.storage import materialise

# Purchasing rules: the action per risk tier, the safety factors, and the number of top-revenue SKUs to prioritise.
TIER_ACTIONS = {
    "Critical": "Emergency reorder",
    "High": "Scheduled reorder",
    "Normal": "Monitor weekly",
}
CRITICAL_SAFETY_FACTOR = 1.5
STANDARD_SAFETY_FACTOR = 1.2
PRIORITY_SKUS = 50

DEMAND_WINDOW_DAYS = 30

# Cumulative revenue share thresholds for classes A and B; the remaining SKUs are class C.
A_SHARE = Fraction(80, 100)
AB_SHARE = Fraction(95, 100)
# Maximum coefficient of variation of weekly units for classes X and Y; the remaining SKUs are class Z.
X_VARIATION = 0.5
Y_VARIATION = 1.0

_WORST_TIER = "CASE WHEN bool_or(critical) THEN 'Critical' WHEN bool_or(oos_risk) THEN 'High' ELSE 'Normal' END"


def assign_risk_tiers(sales: DataFrame) -> DataFrame:
    """Assign each SKU a risk tier and purchasing action based on its most severe demand spike."""
    skus = (
        daily_demand(sales)
        .groupBy("product_sku")
        .agg(
            F.expr(_WORST_TIER).alias("risk_tier"),
            F.count("*").alias("selling_days"),
            F.count_if("oos_risk").alias("spike_days"),
        )
    )
    return skus.join(_create_tier_lookup(sales), "risk_tier").select(
        "product_sku", "risk_tier", "tier_action", "selling_days", "spike_days"
    )


def summarise_tiers(skus: DataFrame) -> DataFrame:
    """Return the count and share of SKUs in each of the three tiers from `assign_risk_tiers`."""
    counts = skus.groupBy("risk_tier").agg(F.count("*").alias("skus"))
    tiers = _create_tier_lookup(skus).join(counts, "risk_tier", "left").fillna(0)
    return tiers.withColumn(
        "sku_share", safe_divide("skus", grand_total(counts, "skus"))
    )


def build_replenishment_plan(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Plan a reorder per demand spike: the 30-day average times a safety factor, capped at the as-of order limit."""
    factor = F.when(F.col("critical"), CRITICAL_SAFETY_FACTOR).otherwise(
        STANDARD_SAFETY_FACTOR
    )
    spikes = (
        daily_demand(sales.filter("product_sku IS NOT NULL"))
        .filter("oos_risk")
        .select("product_sku", "sale_date", "ma_30d", factor.alias("safety_factor"))
    )
    order_limits = (
        stock.filter(
            "product_sku IS NOT NULL AND count_date IS NOT NULL AND reorder_qty > 0"
        )
        .groupBy("product_sku", F.col("count_date").alias("sale_date"))
        .agg(F.max("reorder_qty").alias("reorder_qty"))
    )
    reorders = join_as_of(
        spikes, order_limits, "product_sku", "sale_date", "reorder_qty"
    )
    return reorders.withColumn(
        "order_qty", F.expr("least(double(reorder_qty), ma_30d * safety_factor)")
    )


def get_priority_skus(sales: DataFrame, count: int = PRIORITY_SKUS) -> DataFrame:
    """Return the top `count` SKUs by revenue, computing the stock-out signal for those SKUs only."""
    sku_sales = sales.filter("product_sku IS NOT NULL")
    revenue = sku_sales.groupBy("product_sku").agg(
        sum_eur("revenue_eur").alias("revenue_eur")
    )
    top_skus = materialise(
        revenue.orderBy(F.desc("revenue_eur"), "product_sku").limit(count),
        "bestsellers",
    )
    signals = (
        daily_demand(sku_sales.join(top_skus, "product_sku", "left_semi"))
        .groupBy("product_sku")
        .agg(
            F.bool_or("oos_risk").alias("oos_risk"),
            F.expr("max(if(oos_risk, sale_date, NULL)) AS last_spike_date"),
        )
    )
    # The unpartitioned ranking window processes at most `count` rows.
    return signals.join(top_skus, "product_sku").selectExpr(
        "row_number() OVER (ORDER BY revenue_eur DESC, product_sku) AS revenue_rank",
        "product_sku",
        "revenue_eur",
        "oos_risk",
        "last_spike_date",
    )


def compute_days_of_cover(
    sales: DataFrame, stock: DataFrame, report_date: date
) -> DataFrame:
    """Compute days of cover from each SKU's latest stock count and demand in the 30 days up to `report_date`."""
    demand = (
        sales.filter(
            F.col("sale_date").between(
                report_date - timedelta(DEMAND_WINDOW_DAYS - 1), report_date
            )
        )
        .groupBy("product_sku")
        .agg((total_units() / DEMAND_WINDOW_DAYS).alias("daily_demand"))
    )
    return (
        get_latest_stock_counts(stock, report_date)
        .join(demand, "product_sku", "left")
        .fillna(0.0, ["daily_demand"])
        .selectExpr(
            "product_sku",
            "count_date",
            "stock_on_hand",
            "daily_demand",
            "if(daily_demand > 0, greatest(stock_on_hand, 0) / daily_demand, NULL) AS days_of_cover",
        )
    )


def estimate_stockout_losses(web: DataFrame, stock: DataFrame) -> DataFrame:
    """Return each SKU's views and purchases by stock state, and lost purchases at the in-stock conversion rate."""
    daily_hit_counts = count_views_and_purchases(
        get_shopping_hits(web).groupBy("product_sku", "day")
    )
    skus = aggregate_by_stock_state(
        with_stock_state(daily_hit_counts, stock).groupBy("product_sku")
    )
    return skus.withColumn("lost_purchases", lost_purchases())


def get_shopping_hits(web: DataFrame) -> DataFrame:
    """Return deduplicated SKU view and purchase hits with their UTC `day`."""
    hits = web.filter(
        "hit_at IS NOT NULL AND product_sku IS NOT NULL AND hit_type IN ('view', 'purchase')"
    )
    return (
        hits.select(*get_content_columns("web_traffic"))
        .distinct()
        .withColumn("day", to_utc_date("hit_at"))
    )


def count_views_and_purchases(grouped_hits: GroupedData) -> DataFrame:
    """Count the `views` and `purchases` in each group of hits."""
    return grouped_hits.agg(
        F.expr("count_if(hit_type = 'view') AS views"),
        F.expr("count_if(hit_type = 'purchase') AS purchases"),
    )


def with_stock_state(sku_days: DataFrame, stock: DataFrame) -> DataFrame:
    """Add `in_stock` to rows unique by SKU and `day`, dropping days before the SKU's first stock count."""
    return join_as_of(
        sku_days, _get_stock_states(stock), "product_sku", "day", "in_stock"
    ).filter("in_stock IS NOT NULL")


def aggregate_by_stock_state(grouped_counts: GroupedData) -> DataFrame:
    """Sum each group's views and purchases separately for in-stock and out-of-stock days."""
    return grouped_counts.agg(
        F.expr("sum(if(in_stock, views, 0)) AS views_in"),
        F.expr("sum(if(in_stock, purchases, 0)) AS purchases_in"),
        F.expr("sum(if(in_stock, 0, views)) AS views_out"),
        F.expr("sum(if(in_stock, 0, purchases)) AS purchases_out"),
    )


def lost_purchases() -> Column:
    """Estimate lost purchases for a row of `aggregate_by_stock_state`, using its in-stock conversion rate."""
    numerator = F.expr(
        "views_out::decimal(18,0) * purchases_in - purchases_out::decimal(18,0) * views_in"
    )
    return safe_divide(numerator, "views_in")


def backtest_spike_signal(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Measure how often an in-stock SKU is out of stock at the next count, by the highest risk tier in between.

    Stock counts and demand spikes are unioned into one time series per SKU. Each count starts a period that includes
    the count date.
    """
    sku_window = Window.partitionBy("product_sku").orderBy("day")
    counts = _get_stock_states(stock).withColumn(
        "ran_out", F.when(F.col("in_stock"), ~F.lead("in_stock").over(sku_window))
    )
    spikes = (
        daily_demand(sales)
        .filter("oos_risk OR critical")
        .withColumnRenamed("sale_date", "day")
    )
    return (
        union_all([counts, spikes])
        .withColumn("period", F.count("in_stock").over(sku_window))
        .groupBy("product_sku", "period")
        .agg(
            F.expr(_WORST_TIER).alias("risk_tier"),
            F.bool_or("ran_out").alias("ran_out"),
        )
        .filter("ran_out IS NOT NULL")
        .groupBy("risk_tier")
        .agg(F.count("*").alias("periods"), F.count_if("ran_out").alias("stockouts"))
        .withColumn("stockout_rate", safe_divide("stockouts", "periods"))
    )


def classify_abc_xyz(sales: DataFrame) -> DataFrame:
    """Classify each SKU by revenue share (ABC) and weekly demand variability (XYZ).

    The ABC thresholds are revenue-weighted quantiles, which avoids sorting the SKUs and puts ties in the same class.
    A SKU's weeks run from its first sale to the latest sale in the dataset; weeks without sales count as 0.
    """
    last_week = sales.agg(F.trunc(F.max("sale_date"), "week")).scalar()
    totals = (
        sales.filter("product_sku IS NOT NULL")
        .groupBy("product_sku", F.trunc("sale_date", "week").alias("week"))
        .agg(exact_sum("revenue_eur").alias("revenue"), total_units().alias("units"))
        .groupBy("product_sku")
        .agg(
            as_eur(F.sum("revenue")).alias("revenue_eur"),
            F.min("week").alias("first_week"),
            F.expr("sum(units) AS units"),
            F.expr("sum(units * units) AS squares"),
        )
        .withColumn("weeks", F.datediff(last_week, "first_week") / 7 + 1)
        .selectExpr(
            "product_sku",
            "revenue_eur",
            "units / weeks AS weekly_units",
            "if(units > 0, sqrt(greatest(weeks * squares - units * units, 0)) / units, NULL) AS variation",
        )
    )
    skus = materialise(totals, "skus")
    revenue = Distribution(
        skus.filter("revenue_eur > 0"),
        "revenue_eur",
        weight="(revenue_eur * 100)::decimal(28,0)",
    )
    abc = (
        F.when(revenue.reaches(1 - A_SHARE), "A")
        .when(revenue.reaches(1 - AB_SHARE), "B")
        .otherwise("C")
    )
    xyz = (
        F.when(F.col("variation") <= X_VARIATION, "X")
        .when(F.col("variation") <= Y_VARIATION, "Y")
        .otherwise("Z")
    )
    return skus.withColumns({"abc_class": abc, "xyz_class": xyz})


def get_daily_stock_counts(stock: DataFrame) -> DataFrame:
    """Return the minimum `stock_on_hand` for each SKU and `day` with a stock count."""
    grouped_counts = _get_valid_stock_counts(stock).groupBy(
        "product_sku", F.col("count_date").alias("day")
    )
    return grouped_counts.agg(F.min("stock_on_hand").alias("stock_on_hand"))


def get_latest_stock_counts(stock: DataFrame, report_date: date) -> DataFrame:
    """Return each SKU's latest stock count as of `report_date`, breaking ties by the lowest `stock_on_hand`."""
    counts = _get_valid_stock_counts(stock).filter(F.col("count_date") <= report_date)
    counts_with_age = counts.withColumn(
        "age", F.datediff(F.lit(report_date), "count_date")
    )
    return min_row_per_key(
        counts_with_age, ["product_sku"], ["age", "stock_on_hand", "count_date"]
    ).drop("age")


def _get_stock_states(stock: DataFrame) -> DataFrame:
    return get_daily_stock_counts(stock).selectExpr(
        "product_sku", "day", "stock_on_hand > 0 AS in_stock"
    )


def _get_valid_stock_counts(stock: DataFrame) -> DataFrame:
    return stock.dropna(subset=["product_sku", "count_date", "stock_on_hand"])


def _create_tier_lookup(df: DataFrame) -> DataFrame:
    return create_label_df(
        df.sparkSession, risk_tier=TIER_ACTIONS, tier_action=TIER_ACTIONS.values()
    )
