"""Demand spike detection, comparing short and long moving averages of each product's daily units.

Both averages run over selling days, not calendar days. Sales are first aggregated to one row per product and
date, so even a bestseller's window partition is bounded by the number of dates. Units are summed as integers
and the averages are compared by cross-multiplying, so a tie is never mistaken for a spike.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Moving average window lengths in selling days, and thresholds for the ratio of the short average to the long one.
SHORT_WINDOW_DAYS = 7
LONG_WINDOW_DAYS = 30
SPIKE_RATIO = Fraction(13, 10)
CRITICAL_RATIO = Fraction(2)

# Exact quantities are stored as fixed-point values in two integer columns: whole units and billionths of a unit.
UNIT_PARTS = ("whole", "billionths")
_BILLION = 1_000_000_000


def sum_unit_parts(quantity: str = "quantity") -> list[Column]:
    """Sum a column or SQL expression into the two `UNIT_PARTS` columns, returning 0 for empty or all-null input."""
    return [
        F.expr(f"{total} AS {part}")
        for part, total in zip(UNIT_PARTS, _unit_part_sums_sql(quantity), strict=True)
    ]


def total_units(quantity: str = "quantity") -> Column:
    """Sum a column or SQL expression in fixed-point arithmetic and return the total as a double."""
    return F.expr(_parts_to_units_sql(*_unit_part_sums_sql(quantity)))


def daily_demand(
    sales: DataFrame, product_col: str = "product_sku", date_col: str = "sale_date"
) -> DataFrame:
    """Aggregate sales to one row per product and selling day, with the columns from `with_demand_signals`."""
    return with_demand_signals(
        sales.groupBy(product_col, date_col).agg(*sum_unit_parts()),
        product_col,
        date_col,
    )


def with_demand_signals(
    daily_units: DataFrame,
    product_col: str = "product_sku",
    date_col: str = "sale_date",
) -> DataFrame:
    """Derive `units_sold`, `ma_7d`, `ma_30d`, `oos_risk` and `critical` from the `UNIT_PARTS` per product and date.

    Each moving sum is the difference of two running totals, so its cost is independent of the window length.
    """
    window_sql = f"PARTITION BY {product_col} ORDER BY {date_col}"
    window_lengths = {"short": SHORT_WINDOW_DAYS, "long": LONG_WINDOW_DAYS}
    running_totals = daily_units.selectExpr(
        "*",
        f"row_number() OVER ({window_sql}) AS day_no",
        *(
            f"sum({part}) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS all_{part}"
            for part in UNIT_PARTS
        ),
    )
    moving_sums = running_totals.selectExpr(
        "*",
        *(
            f"least(day_no, {days}) AS {name}_days"
            for name, days in window_lengths.items()
        ),
        *(
            f"all_{part} - lag(all_{part}, {days}, 0) OVER ({window_sql}) AS {name}_{part}"
            for name, days in window_lengths.items()
            for part in UNIT_PARTS
        ),
    )
    return moving_sums.selectExpr(
        product_col,
        date_col,
        f"{_parts_to_units_sql(*UNIT_PARTS)} AS units_sold",
        f"{_parts_to_units_sql('short_whole', 'short_billionths')} / short_days AS ma_7d",
        f"{_parts_to_units_sql('long_whole', 'long_billionths')} / long_days AS ma_30d",
        f"{_exceeds_ratio_sql(SPIKE_RATIO)} AS oos_risk",
        f"{_exceeds_ratio_sql(CRITICAL_RATIO)} AS critical",
    )


def count_flagged_products(demand: DataFrame, product_col: str) -> DataFrame:
    """Return one row counting the products sold (`active_skus`) and those with any demand spike (`oos_skus`)."""
    products = demand.groupBy(product_col).agg(F.bool_or("oos_risk").alias("flagged"))
    return products.selectExpr(
        "count(*) AS active_skus", "count_if(flagged) AS oos_skus"
    )


def _unit_part_sums_sql(quantity: str) -> tuple[str, str]:
    """Build SQL sums of the `UNIT_PARTS`, carrying whole units so the billionths stay small in later arithmetic."""
    whole = f"coalesce(sum(bigint({quantity})), 0)"
    billionths = f"coalesce(sum(bigint(rint((({quantity}) - bigint({quantity})) * {_BILLION}))), 0)"
    return f"{whole} + {billionths} DIV {_BILLION}", f"{billionths} % {_BILLION}"


def _parts_to_units_sql(whole: str, billionths: str) -> str:
    return f"(({whole}) + ({billionths}) / {_BILLION})"


def _exceeds_ratio_sql(ratio: Fraction) -> str:
    excess = (
        f"short_{part} * long_days * {ratio.denominator} - long_{part} * short_days * {ratio.numerator}"
        for part in UNIT_PARTS
    )
    return f"{_parts_to_units_sql(*excess)} > 0"
