"""Logistics reports: warehouse processing delays and carrier delivery times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import safe_divide, sum_eur
from tillhouse.operators.frames import grand_total, sum_columns
from tillhouse.operators.joins import build_hot_key_predicates
from tillhouse.operators.picking import max_row_per_key
from tillhouse.plans.marts import (
    ALERT_QUANTILE,
    processing_times,
    build_alert_predicate,
)


def aggregate_delays_by_channel(delayed_sales: DataFrame) -> DataFrame:
    """Return the delayed sales count and mean delay per channel, ordered by count descending."""
    return (
        delayed_sales.groupBy("channel")
        .agg(
            F.count("*").alias("alert_count"),
            F.avg("processing_time_days").alias("avg_delay"),
        )
        .orderBy(F.desc("alert_count"), "channel")
    )


def profile_processing_times(sales: DataFrame) -> DataFrame:
    """Summarise processing time in one row: exact p90, count and share of sales at or above it, mean, min and max."""
    distribution = processing_times(sales)
    alert_count = F.count_if(distribution.reaches(ALERT_QUANTILE))
    return sales.agg(
        F.lit(distribution.quantile(ALERT_QUANTILE)).cast("double").alias("p90_days"),
        alert_count.alias("alert_count"),
        safe_divide(alert_count, F.count("*")).alias("alert_share"),
        F.avg("processing_time_days").alias("avg_days"),
        F.min("processing_time_days").alias("min_days"),
        F.max("processing_time_days").alias("max_days"),
    )


def aggregate_alerts_by_channel(sales: DataFrame) -> DataFrame:
    """Return each channel's percentile alert count, share of all alerts, alert rate and affected revenue."""
    channels = (
        sales.withColumn("alerts", build_alert_predicate(sales))
        .groupBy("channel")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("alerts").alias("alert_count"),
            sum_eur("if(alerts, revenue_eur, NULL)").alias("revenue_eur"),
        )
    )
    return channels.filter("alert_count > 0").select(
        "channel",
        "alert_count",
        safe_divide("alert_count", grand_total(channels, "alert_count")).alias(
            "alert_share"
        ),
        safe_divide("alert_count", "orders").alias("alert_rate"),
        "revenue_eur",
    )


def compute_carrier_metrics(sales: DataFrame, transport: DataFrame) -> DataFrame:
    """Compute mean processing time, mean transit time and p90 delivery time per carrier and sale month.

    Each shipment uses its valid transport record with the latest delivery date. Sales and transport records are each
    shuffled once, by `shipping_id`. To limit skew, hot keys are pre-aggregated to one sales row per day and one
    transport record. The percentile is computed over whole days, weighted by sales count.
    """
    order_cols = ["delivery_date", "dispatch_date", "carrier"]
    valid_transport = transport.filter(
        "shipping_id IS NOT NULL AND delivery_date >= dispatch_date"
    )
    candidates = _preaggregate_hot_shipments(
        valid_transport.select("shipping_id", *order_cols),
        lambda df: max_row_per_key(df, ["shipping_id"], order_cols),
    )
    # Repartition first: partial aggregation would sort every input split while barely reducing its row count.
    latest = (
        candidates.repartition("shipping_id")
        .groupBy("shipping_id")
        .agg(F.max(F.struct(*order_cols)).alias("kept"))
    )
    sale_metrics = sales.filter("shipping_id IS NOT NULL").selectExpr(
        "shipping_id",
        "sale_date",
        "1L AS orders",
        "bigint(processing_time_days) AS days",
        "bigint(processing_time_days IS NOT NULL) AS timed",
    )
    preaggregated_sales = _preaggregate_hot_shipments(
        sale_metrics,
        lambda df: df.groupBy("shipping_id", "sale_date").agg(
            *sum_columns("orders", "days", "timed")
        ),
    )
    shipments = latest.select("shipping_id", "kept.*")
    shipped_sales = preaggregated_sales.join(shipments, "shipping_id").withColumn(
        "sale_month", month_start("sale_date")
    )
    is_first_in_month = (
        F.row_number().over(
            Window.partitionBy("shipping_id", "sale_month").orderBy("sale_date")
        )
        == 1
    )
    weighted_transit_days = F.datediff("delivery_date", "dispatch_date") * F.col(
        "orders"
    )
    delivery_days = F.datediff("delivery_date", "sale_date")
    return (
        shipped_sales.withColumn("opens_month", is_first_in_month)
        .groupBy("carrier", "sale_month", delivery_days.alias("delivery_days"))
        .agg(
            F.sum("orders").alias("orders"),
            F.count_if("opens_month").alias("shipments"),
            F.sum("days").alias("days"),
            F.sum("timed").alias("timed"),
            F.sum(weighted_transit_days).alias("transit_days"),
        )
        .groupBy("carrier", "sale_month")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("shipments").alias("shipments"),
            safe_divide(F.sum("days"), F.sum("timed")).alias("avg_processing_days"),
            safe_divide(F.sum("transit_days"), F.sum("orders")).alias(
                "avg_transit_days"
            ),
            F.percentile("delivery_days", float(ALERT_QUANTILE), F.col("orders")).alias(
                "p90_delivery_days"
            ),
        )
    )


def _preaggregate_hot_shipments(
    df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate_fn` to rows with hot `shipping_id` keys to limit skew, leaving other rows unchanged."""
    (is_hot,) = build_hot_key_predicates(df, ["shipping_id"])
    return df.filter(~is_hot).unionByName(aggregate_fn(df.filter(is_hot)))
