"""Raw data ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.exports import (
    get_malformed_records,
    parse_sources,
    profile_sources,
)
from tillhouse.sources.landing import accepted_records, ingest_files


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the nine raw sources and count their rows, columns, missing values and malformed records."""
    return profile_sources(spark, source_dir)


def malformed_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the CSV export records that all jobs skip because they have more fields than their header."""
    return get_malformed_records(parse_sources(spark, source_dir))


def ingest_sales_files(
    spark: SparkSession, landing_dir: str, table_dir: str
) -> DataFrame:
    """Ingest sales CSV files from the landing directory into one raw table, and quarantine the malformed records."""
    return accepted_records(ingest_files(spark, landing_dir, table_dir))
