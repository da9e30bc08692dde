"""Classifiers that predict returns, processing delays and customer churn."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.classifier import fit_classifier, with_probability
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.plans.star import DELAY_DAYS

RETURN_FEATURES = (
    "category",
    "channel",
    "is_wholesale",
    "discount_code",
    "price_band",
    "wait_band",
)
DELAY_FEATURES = ("store_code", "channel", "is_wholesale", "weekday", "month")
CHURN_FEATURES = (
    "recency",
    "tenure",
    "all_orders",
    "quarter_orders",
    "half_year_orders",
)

# A customer has churned after this many months without a purchase.
CHURN_MONTHS = 6


def fit_return_model(sales: DataFrame, catalog: DataFrame) -> PipelineModel:
    """Fit a return classifier on product category, channel, customer type, discount, price and processing time."""
    return fit_classifier(
        _build_return_features(sales, catalog), RETURN_FEATURES, "returned"
    )


def score_returns(
    sales: DataFrame, catalog: DataFrame, model: PipelineModel
) -> DataFrame:
    """Predict each sale's return probability and include the actual label."""
    scored = with_probability(
        _build_return_features(sales, catalog), model, "return_probability"
    )
    return scored.select("transaction_id", "returned", "return_probability")


def fit_delay_model(sales: DataFrame) -> PipelineModel:
    """Fit a delay classifier on features known at order time: store, channel, customer type and date."""
    return fit_classifier(
        _build_delay_features(sales).filter("is_delayed IS NOT NULL"),
        DELAY_FEATURES,
        "is_delayed",
    )


def score_delays(sales: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict each sale's delay probability and include the actual label where known."""
    scored = with_probability(_build_delay_features(sales), model, "delay_probability")
    return scored.select("transaction_id", "is_delayed", "delay_probability")


def fit_churn_model(sales: DataFrame, as_of_date: date) -> PipelineModel:
    """Fit a churn classifier with labels from the six months before `as_of_date` and features from earlier sales."""
    history = sales.filter(F.col("sale_date") < as_of_date)
    training_df = _build_churn_features(
        history, F.add_months(F.lit(as_of_date), -CHURN_MONTHS)
    )
    return fit_classifier(training_df, CHURN_FEATURES, "churned")


def score_churn(sales: DataFrame, as_of_date: date, model: PipelineModel) -> DataFrame:
    """Predict existing customers' churn probability for the six months from `as_of_date`, with the actual label."""
    scored = with_probability(
        _build_churn_features(sales, F.lit(as_of_date)), model, "churn_probability"
    )
    return scored.select(
        "customer_ref", "past_orders", "last_sale_date", "churned", "churn_probability"
    )


def _build_return_features(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    valid_products = catalog.filter("product_sku IS NOT NULL")
    categories = valid_products.groupBy("product_sku").agg(
        F.min(F.lower("category")).alias("category")
    )
    sale_features = sales.selectExpr(
        "transaction_id",
        "product_sku",
        "channel",
        "is_wholesale",
        "coalesce(discount_code, 'none') AS discount_code",
        "string(floor(log1p(abs(unit_price_eur)))) AS price_band",
        "string(floor(log2(processing_time_days))) AS wait_band",
        "return_status = 1 AS returned",
    )
    return join_lookups(
        sale_features, Lookup(categories, "product_sku"), spread_by="transaction_id"
    )


def _build_delay_features(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "transaction_id",
        "store_code",
        "channel",
        "is_wholesale",
        "string(weekday(sale_date)) AS weekday",
        "string(month(sale_date)) AS month",
        f"processing_time_days >= {DELAY_DAYS} AS is_delayed",
    )


def _build_churn_features(sales: DataFrame, as_of_date: Column) -> DataFrame:
    """Build one row per customer with a purchase before `as_of_date`. Only the `churned` label uses later sales."""
    sale_date = F.col("sale_date")
    is_past = sale_date < as_of_date

    def count_recent_orders(months: int) -> Column:
        return F.count_if(is_past & (sale_date >= F.add_months(as_of_date, -months)))

    def bin_log_scale(value: Column) -> Column:
        return F.rint(F.log1p(value) * 5) / 5

    return (
        sales.filter(
            F.col("customer_ref").isNotNull()
            & (sale_date < F.add_months(as_of_date, CHURN_MONTHS))
        )
        .groupBy("customer_ref")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            F.max(F.when(is_past, sale_date)).alias("last_sale_date"),
            F.bool_and(is_past).alias("churned"),
            bin_log_scale(
                F.datediff(as_of_date, F.max(F.when(is_past, sale_date)))
            ).alias("recency"),
            bin_log_scale(F.datediff(as_of_date, F.min(sale_date))).alias("tenure"),
            bin_log_scale(F.count_if(is_past)).alias("all_orders"),
            bin_log_scale(count_recent_orders(3)).alias("quarter_orders"),
            bin_log_scale(count_recent_orders(6)).alias("half_year_orders"),
        )
        .filter("past_orders > 0")
    )
