"""Finance reports: revenue in foreign currencies, VAT at the applicable rate, and the cost of discounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import (
    as_eur,
    round_to_cents,
    exact_sum,
    safe_divide,
    sum_eur,
)
from tillhouse.operators.joins import join_as_of
from tillhouse.plans.silver import STANDARD_VAT

REPORTING_CURRENCIES = ("USD", "GBP", "CHF")

# Germany's reduced VAT rate and the product categories that it applies to.
REDUCED_VAT = 0.07
REDUCED_CATEGORIES = ("food", "books")


def compute_fx_revenue(
    sales: DataFrame, rates: DataFrame, currencies: Sequence[str] = REPORTING_CURRENCIES
) -> DataFrame:
    """Compute monthly revenue in each currency, using the latest rate published on or before each sale date."""
    daily_revenue = (
        sales.filter("revenue_eur IS NOT NULL")
        .groupBy("sale_date")
        .agg(F.count("*").alias("orders"), exact_sum("revenue_eur").alias("revenue"))
        .withColumn("currency", F.explode(F.lit(list(currencies))))
    )
    daily_rates = (
        rates.filter(F.col("currency").isin(*currencies))
        .filter("rate_date IS NOT NULL AND units_per_eur > 0")
        .groupBy("currency", F.col("rate_date").alias("sale_date"))
        .agg(F.max("units_per_eur").alias("rate"))
    )
    return (
        join_as_of(daily_revenue, daily_rates, "currency", "sale_date", "rate")
        .groupBy(month_start("sale_date").alias("month_start"), "currency")
        .agg(
            F.expr("sum(if(rate IS NULL, 0, orders)) AS converted_orders"),
            F.expr("sum(if(rate IS NULL, orders, 0)) AS unconverted_orders"),
            as_eur(F.expr("sum(if(rate IS NULL, NULL, revenue))")).alias("revenue_eur"),
            as_eur(F.expr("sum(cast(revenue AS decimal(25,2)) * rate)")).alias(
                "revenue_fx"
            ),
        )
    )


def build_vat_statement(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute monthly net revenue and VAT by rate, comparing the VAT due with the flat-rate VAT charged.

    VAT is rounded per sale, so reduced-rate VAT is computed for every sale and pre-aggregated. The catalogue
    is then joined to one row per SKU and month.
    """
    monthly_sku_totals = (
        sales.filter("net_total_calc IS NOT NULL")
        .withColumn(
            "reduced_vat", round_to_cents(F.col("net_total_calc") * REDUCED_VAT)
        )
        .groupBy("product_sku", month_start("sale_date").alias("month_start"))
        .agg(
            F.count("*").alias("orders"),
            exact_sum("net_total_calc").alias("net"),
            exact_sum("vat_amount").alias("charged"),
            exact_sum("reduced_vat").alias("reduced_vat"),
        )
    )
    reduced_rate_skus = catalog.filter(
        F.lower("category").isin(*REDUCED_CATEGORIES)
    ).selectExpr("product_sku", "true AS reduced")
    vat_percent = F.when(F.col("reduced"), round(REDUCED_VAT * 100)).otherwise(
        round(STANDARD_VAT * 100)
    )
    return (
        monthly_sku_totals.join(reduced_rate_skus.distinct(), "product_sku", "left")
        .groupBy("month_start", vat_percent.alias("vat_percent"))
        .agg(
            F.sum("orders").alias("orders"),
            as_eur(F.sum("net")).alias("net_eur"),
            as_eur(F.expr("sum(if(reduced, reduced_vat, charged))")).alias(
                "vat_due_eur"
            ),
            as_eur(F.sum("charged")).alias("vat_charged_eur"),
        )
    )


def build_price_waterfall(sales: DataFrame) -> DataFrame:
    """Break down priced sales into list value, discount, net, VAT and revenue, by month and discount code."""
    list_value = exact_sum("list_value")
    discount = list_value - exact_sum("net_total_calc")
    return (
        sales.filter("revenue_eur IS NOT NULL")
        .withColumn(
            "list_value", round_to_cents(F.col("unit_price_eur") * F.col("quantity"))
        )
        .groupBy(month_start("sale_date").alias("month_start"), "discount_code")
        .agg(
            F.count("*").alias("orders"),
            as_eur(list_value).alias("list_value_eur"),
            as_eur(discount).alias("discount_eur"),
            sum_eur("net_total_calc").alias("net_eur"),
            sum_eur("vat_amount").alias("vat_eur"),
            sum_eur("revenue_eur").alias("revenue_eur"),
            safe_divide(discount, list_value).alias("discount_share"),
        )
    )
