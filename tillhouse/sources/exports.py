"""Read raw sources from CSV or Parquet exports, and write CSV tables for other tools.

A source directory holds each source as `<name>.parquet` or `<name>.csv`, either a single file or a directory of part
files. Set `spark.tillhouse.source.<name>` to override a source's file name.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.errors import SourceError
from tillhouse.functions.parsing import na_to_null_sql
from tillhouse.operators.frames import union_all
from tillhouse.settings import SOURCE_FILE
from tillhouse.sources.csv_records import CsvTable, fields, extract_file_name
from tillhouse.sources.schemas import (
    CORE_SOURCES,
    SOURCE_COLUMNS,
    get_source_schema,
    get_used_columns,
)
from tillhouse.sources.storage import exists, materialise

logger = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Maps legacy CSV header names to their declared column names.
HEADER_ALIASES = {"date": "sale_date", "state": "state_name"}

# Holds the file name and raw text of any record with more fields than its header.
MALFORMED_COLUMN = "malformed"

_TIMEZONE_PATTERN = r"[0-9]:[0-9.]+ *(?:[A-Z]|[+-][0-9])"


def get_source_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Resolve the path of a source within `source_dir`."""
    configured_file = spark.conf.get(SOURCE_FILE.format(name), None)
    candidates = (
        [configured_file] if configured_file else [f"{name}.parquet", f"{name}.csv"]
    )
    for candidate in candidates:
        if exists(spark, path := f"{source_dir}/{candidate}"):
            return path
    raise SourceError(
        f"Source {name} is missing: {source_dir} holds no {' and no '.join(candidates)}"
    )


def is_parquet(path: str) -> bool:
    """Return whether the source at `path` is Parquet; all other sources are read as CSV."""
    return path.rstrip("/").endswith(".parquet")


def parse_source(
    spark: SparkSession,
    source_dir: str,
    name: str,
    needed: Collection[str] | None = None,
) -> DataFrame:
    """Read all records of a source with its declared schema, converting NA tokens to null and adding `MALFORMED_COLUMN`.

    The export must contain the `needed` columns, by default those used by any job. Other missing columns are set to null.
    """
    path = get_source_path(spark, source_dir, name)
    parse = _parse_parquet if is_parquet(path) else _parse_csv
    return parse(
        spark, path, name, get_used_columns(name) if needed is None else needed
    )


def parse_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Run `parse_source` on the nine core sources and return the results keyed by source name."""
    source_dfs = map_concurrently(
        spark, lambda name: parse_source(spark, source_dir, name), CORE_SOURCES
    )
    return dict(zip(CORE_SOURCES, source_dfs, strict=True))


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Drop the malformed records from a parsed source."""
    return parsed_df.filter(F.isnull(MALFORMED_COLUMN)).drop(MALFORMED_COLUMN)


def get_malformed_records(parsed_sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the quarantined records of the parsed sources as `source_table`, `file_name` and `raw_record`."""
    return union_all(
        df.filter(F.isnotnull(MALFORMED_COLUMN)).select(
            F.lit(name).alias("source_table"), f"{MALFORMED_COLUMN}.*"
        )
        for name, df in parsed_sources.items()
    )


def warn_malformed_records(name: str, count: int) -> None:
    """Log a warning if any of a source's records were quarantined."""
    if count:
        logger.warning(
            "Source %s: %d records have more fields than the header; see malformed_exports",
            name,
            count,
        )


def normalize_nulls(df: DataFrame, name: str, *extra_columns: str) -> DataFrame:
    """Select the declared columns of source `name` from a batch or streaming DataFrame, converting NA tokens to null."""
    column_exprs = (
        na_to_null_sql(column) if data_type == "string" else column
        for column, data_type in SOURCE_COLUMNS[name].items()
    )
    return df.selectExpr(*column_exprs, *extra_columns)


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each core source's rows, columns, malformed records and missing values per column.

    Each source is profiled as soon as it is opened, so small sources do not wait for the sales source.
    """

    def build_profile(name: str) -> DataFrame:
        return materialise(
            _profile_source(name, parse_source(spark, source_dir, name)), "profile"
        )

    return union_all(map_concurrently(spark, build_profile, CORE_SOURCES))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV part files with headers, using the given Spark save mode."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def _parse_parquet(
    spark: SparkSession, path: str, name: str, needed: Collection[str]
) -> DataFrame:
    _require_columns(name, path, spark.read.parquet(path).columns, needed)
    null_malformed_expr = (
        f"NULL::struct<file_name: string, raw_record: string> AS {MALFORMED_COLUMN}"
    )
    return normalize_nulls(
        spark.read.schema(get_source_schema(name)).parquet(path),
        name,
        null_malformed_expr,
    )


def _parse_csv(
    spark: SparkSession, path: str, name: str, needed: Collection[str]
) -> DataFrame:
    """Parse a CSV export by header name. A missing `received_at` column defaults to the file modification time."""
    table = CsvTable(spark, path)
    header = [header_name.lower() for header_name in table.titles]
    aliases = {
        alias: column
        for alias, column in HEADER_ALIASES.items()
        if column not in header
    }
    columns = [aliases.get(header_name, header_name) for header_name in header]
    _require_columns(name, path, [*columns, "received_at"], needed)

    def build_column_expr(column: str, data_type: str) -> str:
        if column in columns:
            return _build_cast_expr(f"get(fields, {columns.index(column)})", data_type)
        return "modified" if column == "received_at" else f"NULL::{data_type}"

    raw_record_struct = F.struct(
        extract_file_name("file").alias("file_name"),
        F.col("record").alias("raw_record"),
    )
    # Spark would inline a plain expression into every filter on a column; a generator is evaluated only once.
    fields_df = table.records().withColumn(
        "fields", F.explode_outer(F.array(fields("record")))
    )
    flagged_df = fields_df.withColumn(
        MALFORMED_COLUMN, F.when(F.size("fields") > len(header), raw_record_struct)
    )
    column_exprs = (
        f"{build_column_expr(column, data_type)} AS {column}"
        for column, data_type in SOURCE_COLUMNS[name].items()
    )
    return normalize_nulls(
        flagged_df.selectExpr(*column_exprs, MALFORMED_COLUMN), name, MALFORMED_COLUMN
    )


def _build_cast_expr(expr: str, data_type: str) -> str:
    """Build a SQL cast that returns null for invalid values.

    Integers may be written like `3.0`, as spreadsheets export them. Timestamps without a time zone are treated as UTC.
    """
    if data_type in ("int", "bigint"):
        expr = (
            rf"if(contains({expr}, '.'), regexp_replace({expr}, r'\.0*\z', ''), {expr})"
        )
    if data_type == "timestamp":
        utc_expr = f"concat({expr}, if(contains({expr}, ':'), 'Z', 'T00:00:00Z'))"
        return f"try_cast(if({expr} RLIKE r'{_TIMEZONE_PATTERN}', {expr}, if({expr} = '', NULL, {utc_expr})) AS timestamp)"
    return (
        expr
        if data_type == "string"
        else f"try_cast(nullif({expr}, '') AS {data_type})"
    )


def _require_columns(
    name: str, path: str, actual_columns: Sequence[str], needed: Collection[str]
) -> None:
    present = {column.lower() for column in actual_columns}
    missing = [column for column in needed if column not in present]
    if missing:
        raise SourceError(
            f"Source {name} at {path} lacks the columns {', '.join(missing)}"
        )


def _profile_source(name: str, parsed_df: DataFrame) -> DataFrame:
    columns = SOURCE_COLUMNS[name]
    is_well_formed = f"{MALFORMED_COLUMN} IS NULL"
    null_counts_sql = ", ".join(
        f"'{column}', count_if({is_well_formed} AND {column} IS NULL)"
        for column in columns
    )
    return (
        parsed_df.selectExpr(
            f"count_if({is_well_formed}) AS row_count",
            f"count({MALFORMED_COLUMN}) AS bad",
            f"map({null_counts_sql}) AS missing",
        )
        .selectExpr(
            "row_count", "bad", "explode(missing) AS (column_name, missing_count)"
        )
        .selectExpr(
            f"'{name}' AS source_table",
            "column_name",
            "row_count",
            f"{len(columns)} AS column_count",
            "missing_count",
            "bad AS malformed_records",
        )
    )
