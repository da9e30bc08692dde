"""Top-down four-week demand forecast per SKU.

SKU-level sales are too sparse to estimate seasonality, so the forecast is the expected total volume times each SKU's
share of it. Total volume is based on the same weeks last year, scaled by recent year-over-year growth. The share is
an exponentially weighted mean whose half-life is selected by backtesting on recent months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.quantiles import MEDIAN, Distribution
from tillhouse.plans.demand import total_units
from tillhouse.sources.storage import materialise

HORIZON_WEEKS = 4
HALF_LIVES_IN_WEEKS = (32, 16, 8, 4, 2)
# Start of each backtest, in weeks before the forecast date.
BACKTEST_OFFSETS_IN_WEEKS = (4, 8, 12)
WEEKS_PER_YEAR = 52
GROWTH_WEEKS = 13

# A quantity is treated as a data entry error if it exceeds `OUTLIER_FACTOR` times the SKU's largest recurring
# quantity: the largest size reached by at least two of its sales and at least `MIN_RECURRING_SHARE` of them.
OUTLIER_FACTOR = 8
MIN_RECURRING_SHARE = 0.002


def forecast_demand(sales: DataFrame, today: date) -> DataFrame:
    """Forecast each SKU's units for the four weeks from `today`, with actuals for that period and the previous one."""
    # Week 1 is the last week before today; weeks 0, -1, ... are in the future and only populate `actual_units`.
    sku_sales = sales.filter("product_sku IS NOT NULL").withColumn(
        "week", F.ceil(F.datediff(F.lit(today), "sale_date") / 7)
    )
    weekly_demand = materialise(
        _aggregate_weekly_demand(sku_sales.filter(F.col("week") > -HORIZON_WEEKS)),
        "weeks",
    )
    history = weekly_demand.filter("week > 0")
    weekly_volumes = dict(history.groupBy("week").agg(F.sum("demand")).collect())
    half_life = _select_best_half_life(history, weekly_volumes)
    return (
        weekly_demand.groupBy("product_sku")
        .agg(
            _sum_weeks("units", 1, HORIZON_WEEKS).alias("previous_units"),
            _sum_weeks("units", 1 - HORIZON_WEEKS, 0).alias("actual_units"),
            (
                _weighted_demand_share(weekly_volumes, 0, half_life)
                * forecast_total_volume(weekly_volumes)
            ).alias("forecast_units"),
            F.max("week").alias("oldest_week"),
        )
        .filter("oldest_week > 0")
        .drop("oldest_week")
    )


def forecast_total_volume(weekly_volumes: dict[int, float]) -> float:
    """Forecast total units from volumes keyed by weeks ago, falling back to the recent mean without prior-year data."""
    recent_volume = _sum_volumes(weekly_volumes, 1, GROWTH_WEEKS)
    prior_year_volume = _sum_volumes(
        weekly_volumes, WEEKS_PER_YEAR + 1, WEEKS_PER_YEAR + GROWTH_WEEKS
    )
    oldest_week = max(weekly_volumes, default=1)
    if oldest_week >= WEEKS_PER_YEAR + GROWTH_WEEKS and prior_year_volume > 0:
        return (
            _sum_volumes(
                weekly_volumes, WEEKS_PER_YEAR - HORIZON_WEEKS + 1, WEEKS_PER_YEAR
            )
            * recent_volume
            / prior_year_volume
        )
    return recent_volume / min(oldest_week, GROWTH_WEEKS) * HORIZON_WEEKS


def _aggregate_weekly_demand(sku_sales: DataFrame) -> DataFrame:
    """Aggregate raw `units` and training `demand` per SKU and week. In `demand`, outliers get a baseline quantity.

    Quantities are bucketed by powers of two, so the number of weeks bounds each SKU's window partition. A SKU with a
    single sale has no recurring quantity, so its baseline is the median quantity across all SKUs.
    """
    median_quantity = (
        Distribution(
            sku_sales.filter("week > 0 AND quantity > 0"), "quantity"
        ).quantile(MEDIAN)
        or 1.0
    )
    buckets = sku_sales.groupBy(
        "product_sku", "week", F.pow(2, F.ceil(F.log2("quantity"))).alias("size")
    ).agg(
        total_units().alias("units"),
        F.expr("count_if(week > 0 AND quantity > 0) AS sales"),
    )
    sku_window = Window.partitionBy("product_sku")
    cumulative_sales, total_sales = (
        F.sum("sales").over(window)
        for window in (sku_window.orderBy(F.desc("size")), sku_window)
    )
    flagged_buckets = buckets.withColumn(
        "repeated",
        F.when(
            cumulative_sales >= 2 + F.floor(MIN_RECURRING_SHARE * total_sales),
            F.col("size"),
        ),
    )
    baseline_quantity = F.coalesce(
        F.max("repeated").over(sku_window), F.lit(median_quantity)
    )
    imputed_demand = F.when(
        F.col("size") > OUTLIER_FACTOR * baseline_quantity,
        F.col("sales") * baseline_quantity,
    )
    cleaned_buckets = flagged_buckets.withColumn(
        "demand", imputed_demand.otherwise(F.greatest("units", F.lit(0.0)))
    )
    return cleaned_buckets.groupBy("product_sku", "week").agg(
        *(total_units(column).alias(column) for column in ("units", "demand"))
    )


def _select_best_half_life(history: DataFrame, weekly_volumes: dict[int, float]) -> int:
    def absolute_error(half_life: int, offset: int) -> Column:
        min_week = offset - HORIZON_WEEKS + 1
        forecast = _weighted_demand_share(
            weekly_volumes, offset, half_life
        ) * _sum_volumes(weekly_volumes, min_week, offset)
        return F.abs(forecast - _sum_weeks("demand", min_week, offset))

    sku_errors = history.groupBy("product_sku").agg(
        *(
            sum(
                absolute_error(half_life, offset)
                for offset in BACKTEST_OFFSETS_IN_WEEKS
            ).alias(f"error_{half_life}")
            for half_life in HALF_LIVES_IN_WEEKS
        )
    )
    total_errors = sku_errors.groupBy().sum().collect()[0]
    return min(
        zip(HALF_LIVES_IN_WEEKS, total_errors, strict=True),
        key=lambda candidate: candidate[1] or 0.0,
    )[0]


def _weighted_demand_share(
    weekly_volumes: dict[int, float], offset: int, half_life: int
) -> Column:
    """Return a SKU's exponentially weighted share of total demand, using data more than `offset` weeks old."""
    total_demand = sum(
        units * 0.5 ** (week / half_life)
        for week, units in sorted(weekly_volumes.items())
        if week > offset
    )
    sku_demand_sql = (
        f"sum(if(week > {offset}, demand * pow(0.5D, week / {half_life}), 0))"
    )
    return F.expr(f"coalesce(try_divide({sku_demand_sql}, {total_demand:.17e}), 0D)")


def _sum_weeks(column: str, min_week: int, max_week: int) -> Column:
    return F.expr(
        f"double(sum(if(week BETWEEN {min_week} AND {max_week}, {column}, 0)))"
    )


def _sum_volumes(
    weekly_volumes: dict[int, float], min_week: int, max_week: int
) -> float:
    return sum(weekly_volumes.get(week, 0.0) for week in range(min_week, max_week + 1))
