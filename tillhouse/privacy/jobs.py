"""Data protection jobs. Each takes a SparkSession and the source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.incremental.refresh import RefreshedStar
from tillhouse.plans.lake import GOLD_TABLES, Lake
from tillhouse.plans.silver import PSEUDONYMISED_COLUMNS
from tillhouse.privacy.audit import audit_tables, get_known_identifiers, find_pii_cells
from tillhouse.privacy.erasure import ErasableSales, get_erasure_requests
from tillhouse.reports import jobs as reports
from tillhouse.sources.months import MonthlyTable
from tillhouse.warehouse.load import get_or_load_warehouse, open_warehouse

# Tables published in addition to the gold tables and the warehouse, mapped to the jobs that build them.
PUBLICATIONS = {
    "dashboard_extract": reports.dashboard_extract,
    "dashboard_filter_cube": reports.dashboard_filter_cube,
    "reorder_alerts": reports.replenishment_plan,
}

# Excluded from the audit: malformed records are raw data, and the status board contains only counts.
UNPUBLISHED_TABLES = ("malformed_records", "gdpr_status_board")

# These tables link sales or pseudonyms to customers by design, and report users have no access to them.
RESTRICTED_TABLES = (
    "silver_sales",
    "recovered_sales",
    "published_sales",
    "dim_customers",
    "warehouse.dim_customers",
    "star.dim_customers",
)


def gdpr_pseudonymise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the pseudonymised columns of each cleaned sale: customer hash, manager id and redacted note."""
    return (
        Lake(spark, source_dir).sales().select("transaction_id", *PSEUDONYMISED_COLUMNS)
    )


def gdpr_status_board(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    star_dir: str | None = None,
) -> DataFrame:
    """Scan all published tables for residual PII and report a status per table and check.

    Covers every table in the lake's snapshot, the published sales, and the warehouse with its quarantine (from
    `warehouse_dir`, defaulting to the lake's warehouse). Any missing `PUBLICATIONS` are built first.
    If `star_dir` is given, the incrementally refreshed star schema there is scanned as of its last load.
    """
    lake = Lake(spark, source_dir)
    lake.tables(*GOLD_TABLES)
    pending_jobs = [
        job for name, job in PUBLICATIONS.items() if lake.stored(name) is None
    ]
    map_concurrently(spark, lambda job: job(spark, source_dir), pending_jobs)
    warehouse = (
        open_warehouse(spark, warehouse_dir)
        if warehouse_dir
        else get_or_load_warehouse(lake)
    )

    tables = {
        name: df
        for name, df in lake.stored_tables().items()
        if name not in UNPUBLISHED_TABLES
    }
    tables |= {f"warehouse.{name}": df for name, df in warehouse.items()}
    if star_dir:
        tables |= {
            f"star.{name}": df
            for name, df in RefreshedStar(spark, star_dir).tables().items()
        }
    if (published_sales := MonthlyTable(spark, lake.published_dir)).exists():
        tables["published_sales"] = published_sales.read()
    return lake.publish(
        "gdpr_status_board",
        audit_tables(tables, _load_identifiers(lake), RESTRICTED_TABLES),
    )


def partner_data_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the cells that contain PII in the sales published to partners, with their PII categories."""
    lake = Lake(spark, source_dir)
    return find_pii_cells(
        lake.source("partner_sales"), ["line_id"], _load_identifiers(lake)
    )


def customer_erasure(
    spark: SparkSession, source_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Permanently apply the CRM's erasure requests to the published sales and return that table.

    Defaults to the published sales from which the lake then derives all tables, so no downstream job sees the erased
    customers. If the table does not exist yet, it is first created from the cleaned sales.
    """
    lake = Lake(spark, source_dir)
    published_sales = ErasableSales(spark, table_dir or lake.published_dir)
    if not published_sales.table.exists():
        published_sales.table.create(published_sales.publishable(lake.sales()))
    published_sales.erase(get_erasure_requests(lake.source("crm_customers")))
    identifying_columns = ("customer_ref", "city", "postal_code_clean")
    return published_sales.table.read().select(
        "transaction_id",
        "erased",
        *identifying_columns,
        "sale_date",
        "state_full",
        "revenue_eur",
    )


def _load_identifiers(lake: Lake) -> DataFrame:
    return get_known_identifiers(
        *lake.sources("sales_master", "crm_customers").values()
    )
