"""Jobs that load the warehouse and create its views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.lake import Lake
from tillhouse.plans.star import STAR_TABLES
from tillhouse.warehouse.load import get_load_outcomes, load_warehouse, open_warehouse
from tillhouse.warehouse.views import (
    VIEWS,
    create_all_views,
    create_view,
    build_views_overview,
)


def warehouse_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star schema into typed tables, quarantine invalid sales, and return each sale's load outcome."""
    lake = Lake(spark, source_dir)
    return get_load_outcomes(
        load_warehouse(
            lake.tables(*STAR_TABLES), warehouse_dir or lake.new_folder("warehouse")
        )
    )


def warehouse_views(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Open a loaded warehouse, create the five views over its accepted rows, and return their key metrics."""
    return build_views_overview(create_all_views(open_warehouse(spark, warehouse_dir)))


def warehouse_sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the tables of a loaded warehouse and the five views."""
    create_all_views(open_warehouse(spark, warehouse_dir))
    return spark.sql(statement)


def v_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the view of monthly revenue, orders, average order value, VAT and net revenue."""
    return _create_lake_view(spark, source_dir, "v_monthly_revenue")


def v_state_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the view of customers, orders, revenue, feedback and returns by customer state."""
    return _create_lake_view(spark, source_dir, "v_state_performance")


def v_logistics_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the view of all sales whose shipment took nine days or more to process."""
    return _create_lake_view(spark, source_dir, "v_logistics_alerts")


def v_marketing_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the view of orders, customers, revenue and return on assumed spend per lead source."""
    return _create_lake_view(spark, source_dir, "v_marketing_attribution")


def v_clv_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the view of lifetime value per pseudonymised customer, segmented into high- and low-value halves."""
    return _create_lake_view(spark, source_dir, "v_clv_summary")


def sql(spark: SparkSession, source_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the six tables of the star schema and the five views."""
    create_all_views(Lake(spark, source_dir).tables(*STAR_TABLES))
    return spark.sql(statement)


def _create_lake_view(
    spark: SparkSession, source_dir: str, view_name: str
) -> DataFrame:
    return create_view(
        view_name, Lake(spark, source_dir).tables(*VIEWS[view_name].tables)
    )
