"""Revenue and orders by channel, geography and segment, and the KPIs for the dashboard's four filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import as_eur, exact_sum, safe_divide, sum_eur
from tillhouse.operators.frames import sum_columns, union_all
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.star import FACT_PARTITION

# The bit that each dashboard filter sets in the `filters_off` bitmask when it is disabled.
FILTER_BITS = {"state_full": 8, "channel": 4, "year": 2, "is_wholesale": 1}

# Filter columns that can vary across a single customer's sales.
SALE_FILTERS = ("channel", "year", "is_wholesale")

GEO_LEVELS = {
    "state": ["state_full"],
    "city": ["state_full", "city"],
    "store": ["state_full", "city", "store_code"],
}


@dataclass(frozen=True)
class FilterSelection:
    """Selected dashboard filter values; None disables a filter. `state` refers to the customer's state."""

    state: str | None = None
    channel: str | None = None
    year: int | None = None
    wholesale: bool | None = None


def calculate_revenue_mix(sales: DataFrame) -> DataFrame:
    """Calculate orders, revenue and revenue share by channel, by payment method and by customer type."""
    base_totals = sales.groupBy("channel", "payment_method", "is_wholesale").agg(
        *_orders_and_revenue_aggs()
    )
    breakdown_totals = (
        base_totals.withColumn(
            "customer_type", F.expr("if(is_wholesale, 'Wholesale', 'Retail')")
        )
        .unpivot(
            ["orders", "revenue"],
            ["channel", "payment_method", "customer_type"],
            "breakdown",
            "member",
        )
        .groupBy("breakdown", "member")
        .agg(*sum_columns("orders", "revenue"))
    )
    total_revenue = F.sum("revenue").over(Window.partitionBy("breakdown"))
    return breakdown_totals.select(
        "breakdown",
        "member",
        "orders",
        as_eur("revenue").alias("revenue_eur"),
        safe_divide(as_eur("revenue"), total_revenue).alias("revenue_share"),
    )


def count_by_processing_days_and_feedback(sales: DataFrame) -> DataFrame:
    """Count sales by processing days and by feedback rating, including null and invalid values."""
    counts = (
        sales.unpivot(
            [],
            ["processing_time_days", "customer_feedback"],
            "measure",
            "measure_value",
        )
        .groupBy("measure", "measure_value")
        .agg(F.count("*").alias("orders"))
    )
    return counts.withColumn(
        "order_share",
        safe_divide("orders", F.sum("orders").over(Window.partitionBy("measure"))),
    )


def build_geo_rollup(sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Roll up store counts, orders and revenue by store location at national, state, city and store level."""
    store_totals = join_null_safe(
        sales.groupBy("store_code").agg(*_orders_and_revenue_aggs()),
        dim_stores,
        ["store_code"],
    )
    aggs = [
        F.count("*").alias("stores"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        as_eur(F.sum("revenue")).alias("revenue_eur"),
    ]
    level = (
        F.when(F.grouping("store_code") == 0, "store")
        .when(F.grouping("city") == 0, "city")
        .otherwise("state")
    )
    grouped = store_totals.groupingSets(list(GEO_LEVELS.values()), *GEO_LEVELS["store"])
    geo_totals = grouped.agg(level.alias("geo_level"), *aggs)
    # Aggregate separately from the grouping sets so that the national row exists even when there are no sales.
    national_totals = store_totals.agg(F.lit("national").alias("geo_level"), *aggs)
    return union_all([geo_totals, national_totals]).select(
        "geo_level", *GEO_LEVELS["store"], "stores", "orders", "revenue_eur"
    )


def calculate_returns_by_segment(sales: DataFrame) -> DataFrame:
    """Calculate return rate, its ratio to the overall rate, and returned revenue per lead source, channel and wholesale flag."""
    is_returned = F.col("return_status") == 1
    segments = sales.groupBy("lead_source", "channel", "is_wholesale").agg(
        F.count("*").alias("orders"),
        F.count_if(is_returned).alias("returned_orders"),
        safe_divide(F.count_if(is_returned), F.count("*")).alias("return_rate"),
        sum_eur("if(return_status = 1, revenue_eur, NULL)").alias(
            "returned_revenue_eur"
        ),
        sum_eur("if(return_status = 1, NULL, revenue_eur)").alias("kept_revenue_eur"),
    )
    overall_rate = sales.agg(F.avg(is_returned.cast("int"))).scalar()
    rate_index = safe_divide("return_rate", overall_rate).alias("rate_index")
    return segments.select(*segments.columns[:-2], rate_index, *segments.columns[-2:])


def calculate_filtered_kpis(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customers: DataFrame,
    selection: FilterSelection,
) -> DataFrame:
    """Calculate monthly KPIs for the selection. The year prunes fact partitions; other fact filters are pushed down."""
    filter_values = {
        FACT_PARTITION: selection.year,
        "channel": selection.channel,
        "is_wholesale": selection.wholesale,
    }
    for column, value in filter_values.items():
        if value is not None:
            fact = fact.filter(F.col(column) == value)
    # The date dimension is safe to broadcast because its size is bounded by the calendar.
    fact_with_dates = fact.join(
        F.broadcast(dim_date.select("date_key", "year", "month")), "date_key"
    )
    aggs = [
        *additive_kpi_aggs(),
        F.sum("processing_time_days").alias("days"),
        F.count("processing_time_days").alias("timed"),
    ]
    if selection.state is None:
        partial_totals = fact_with_dates.groupBy("year", "month").agg(*aggs)
    else:
        state_customers = dim_customers.filter(F.col("state_full") == selection.state)
        partial_totals = (
            fact_with_dates.groupBy("customer_key", "year", "month")
            .agg(*aggs)
            .join(state_customers, "customer_key", "left_semi")
        )
    return partial_totals.groupBy("year", "month").agg(
        F.sum("orders").alias("orders"),
        as_eur(F.sum("revenue")).alias("revenue_eur"),
        safe_divide(F.sum("revenue"), F.sum("priced")).alias("avg_order_eur"),
        safe_divide(F.sum("days"), F.sum("timed")).alias("avg_processing_days"),
        safe_divide(F.sum("returns"), F.sum("orders")).alias("return_rate"),
    )


def build_filter_cube(sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Build a cube of headline KPIs for all 16 on/off filter combinations, with exact distinct customer counts.

    Totals are rolled up from the finest-grained cube cells, of which there are few. Only the customer count needs
    customer-level rows. Each customer belongs to one state, so that count is also additive across states.
    """
    customer_totals = (
        sales.groupBy(
            "customer_hash",
            "channel",
            F.year("sale_date").alias("year"),
            "is_wholesale",
        )
        .agg(*additive_kpi_aggs())
        .join(
            dim_customers.select("customer_hash", "customer_key", "state_full"),
            "customer_hash",
        )
    )
    totals = expand_grouping_sets(
        customer_totals.groupBy(*FILTER_BITS).agg(
            *sum_columns("orders", "revenue", "priced", "returns")
        )
    )

    customer_combinations = explode_member_filter_combinations(
        collect_member_cells(
            customer_totals, ["customer_key", "state_full"], SALE_FILTERS
        ),
        SALE_FILTERS,
    )
    customers_per_state = customer_combinations.groupBy(
        "filters_off", *FILTER_BITS
    ).agg(F.count("*").alias("customers"))
    return (
        union_all([totals, expand_grouping_sets(customers_per_state, ["state_full"])])
        .groupBy("filters_off", *FILTER_BITS)
        .agg(
            *sum_columns("orders", "customers"),
            as_eur(F.sum("revenue")).alias("revenue_eur"),
            safe_divide(F.sum("revenue"), F.sum("priced")).alias("avg_order_eur"),
            safe_divide(F.sum("returns"), F.sum("orders")).alias("return_rate"),
        )
    )


def expand_grouping_sets(
    df: DataFrame, filters: Iterable[str] = tuple(FILTER_BITS)
) -> DataFrame:
    """Replicate each row for every on/off combination of `filters`, setting disabled filter columns to null."""
    base_mask = "filters_off" if "filters_off" in df.columns else "0"
    masks_sql = ", ".join(
        f"{base_mask} + {sum(bits)}"
        for bits in product(*((0, FILTER_BITS[name]) for name in filters))
    )
    masked_columns = {
        name: F.expr(f"if((filters_off & {FILTER_BITS[name]}) = 0, {name}, NULL)")
        for name in filters
    }
    return df.withColumn(
        "filters_off", F.expr(f"explode(array({masks_sql}))")
    ).withColumns(masked_columns)


def collect_member_cells(
    df: DataFrame, member_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Group by `member_keys`, such as a customer key, and collect the distinct combinations of `columns` as `cells`."""
    return df.groupBy(*member_keys).agg(
        F.collect_set(F.struct(*columns)).alias("cells")
    )


def explode_member_filter_combinations(
    members: DataFrame, filters: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Explode each `collect_member_cells` row into the `filters` selections and `extra_columns` values its cells match.

    Deduplication happens within each member's array. Grouping all exploded rows would spill many times the input size.
    """
    masks = [
        sum(bits) for bits in product(*((0, FILTER_BITS[name]) for name in filters))
    ]
    fields = [
        *(
            f"if((filters_off & {FILTER_BITS[name]}) = 0, cell.{name}, NULL) AS {name}"
            for name in filters
        ),
        *(f"cell.{name} AS {name}" for name in extra_columns),
    ]
    return (
        members.withColumn("filters_off", F.explode(F.lit(masks)))
        .withColumn(
            "cells",
            F.expr(
                f"sort_array(transform(cells, cell -> struct({', '.join(fields)})))"
            ),
        )
        .selectExpr(
            "*",
            "inline_outer(filter(cells, (cell, place) -> NOT (cell <=> get(cells, place - 1))))",
        )
        .drop("cells")
    )


def additive_kpi_aggs() -> list[Column]:
    """Return the additive aggregates for the headline KPIs: `orders`, `revenue`, `priced` orders and `returns`."""
    return [
        *_orders_and_revenue_aggs(),
        F.count("revenue_eur").alias("priced"),
        F.sum("return_status").alias("returns"),
    ]


def _orders_and_revenue_aggs() -> list[Column]:
    return [F.count("*").alias("orders"), exact_sum("revenue_eur").alias("revenue")]
