"""Data quality jobs. Each takes a SparkSession and the source directory, and returns a DataFrame of results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import SourceError
from tillhouse.plans.lake import Lake
from tillhouse.plans.marts import MARTS
from tillhouse.plans.star import DIMENSIONS, STAR_TABLES
from tillhouse.quality import cleaning, masters
from tillhouse.quality.constraints import (
    KeyColumn,
    count_rule_violations,
    count_foreign_key_orphans,
    check_key_uniqueness,
)
from tillhouse.quality.reconciliation import reconcile_extract, reconcile_kpis
from tillhouse.sources.storage import read_table


def cleaning_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report raw-to-clean row counts, repair counts and the completeness of the cleaned sales."""
    lake = Lake(spark, source_dir)
    return cleaning.cleaning_metrics(lake.source("sales_master"), lake.sales())


def lost_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List transactions dropped because deduplication picks a version with an invalid date over a valid one."""
    return cleaning.lost_transactions(Lake(spark, source_dir).source("sales_master"))


def rejected_value_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the raw values rejected during cleaning by pattern, to show what upstream systems should fix."""
    return cleaning.rejected_patterns(Lake(spark, source_dir).source("sales_master"))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the keys of the raw sources and the star schema for nulls and duplicates."""
    lake = Lake(spark, source_dir)
    raw_keys = {"sales_master": "transaction_id", **masters.MASTER_KEYS}
    raw_tables = lake.sources(*raw_keys)
    star_tables = lake.tables(*STAR_TABLES)
    return check_key_uniqueness(
        [
            *(KeyColumn(name, key, raw_tables[name]) for name, key in raw_keys.items()),
            KeyColumn("fact_sales", "transaction_id", star_tables["fact_sales"]),
            *(
                KeyColumn(name, key, star_tables[name])
                for name, keys in DIMENSIONS.items()
                for key in keys
            ),
        ]
    )


def check_column_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the star schema rows that violate a declared not-null, range or length constraint."""
    return count_rule_violations(Lake(spark, source_dir).tables(*STAR_TABLES))


def check_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the fact rows whose foreign keys have no match in the stored dimensions."""
    star_tables = Lake(spark, source_dir).tables(*STAR_TABLES)
    return count_foreign_key_orphans(star_tables["fact_sales"], star_tables)


def master_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how well the customer, product, store and shipment master tables cover the keys in the sales."""
    lake = Lake(spark, source_dir)
    return masters.compute_key_coverage(
        lake.sales(), lake.sources(*masters.MASTER_KEYS)
    )


def attribute_noise_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag undocumented product and customer attributes that are noise and should be excluded from the dimensions."""
    lake = Lake(spark, source_dir)
    return masters.screen_attribute_noise(
        lake.sales(), lake.sources(*masters.UNEXPLAINED_ATTRIBUTES)
    )


def kpi_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the KPIs in the stored marts against the fact table, and flag mismatches."""
    return reconcile_kpis(
        Lake(spark, source_dir).tables("fact_sales", "dim_date", *MARTS)
    )


def check_dashboard(
    spark: SparkSession, source_dir: str, extract_dir: str | None = None
) -> DataFrame:
    """Compare the nine board KPIs in a published dashboard extract with the gold tables, and flag any drift.

    Reads the extract from `extract_dir` if given, and otherwise uses the latest one in the lake.
    """
    lake = Lake(spark, source_dir)
    extract = (
        read_table(spark, extract_dir)
        if extract_dir
        else lake.stored("dashboard_extract")
    )
    if extract is None:
        raise SourceError(
            "No dashboard extract has been published from these sales; run dashboard_extract first."
        )
    return reconcile_extract(extract, lake.tables("fact_sales", *MARTS))
