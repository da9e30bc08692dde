"""Load the star schema into typed warehouse tables and read them back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.errors import ConstraintError, SourceError
from tillhouse.operators.frames import create_label_df, union_all
from tillhouse.plans.lake import Lake
from tillhouse.plans.star import STAR_TABLES
from tillhouse.quality.constraints import (
    KeyColumn,
    count_foreign_key_orphans,
    check_key_uniqueness,
)
from tillhouse.sources.storage import (
    create_pending_table,
    children,
    is_latest_committed,
    read_table,
    write_table,
)
from tillhouse.warehouse.tables import TABLE_SPECS, PRIMARY_KEYS, ColumnSpec

QUARANTINE_TABLE = "rejected_fact_sales"
LOADS_DIR = "_loads"

# Reasons for rejecting a fact row that violates the declared schema. Only the first match is recorded.
REJECT_REASONS = {
    "missing_id": "transaction_id IS NULL",
    "missing_quantity": "quantity IS NULL",
    "missing_price": "unit_price_eur IS NULL",
    "bad_quantity": "quantity != rint(quantity) OR quantity NOT BETWEEN -32768 AND 32767",
    "money_overflow": "greatest(abs(unit_price_eur), abs(vat_amount)) >= 99999999.995D",
    "tinyint_overflow": (
        "least(processing_time_days, return_status, customer_feedback) < -128"
        " OR greatest(processing_time_days, return_status, customer_feedback) > 127"
    ),
}


def load_warehouse(
    star_tables: Mapping[str, DataFrame], warehouse_dir: str
) -> dict[str, DataFrame]:
    """Write the six tables and the quarantine table under `warehouse_dir`, and return the stored tables.

    Keys are validated before the first write. Each table is fully overwritten, so the load is idempotent.
    The load manifest is created first and committed last, so readers never open a mix of old and new tables.
    String lengths and value ranges are not enforced here; the column checks report on them.
    """
    filled_tables = {
        name: with_defaults(star_tables[name], columns)
        for name, columns in TABLE_SPECS.items()
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in REJECT_REASONS.items()
    )
    flagged_df = filled_tables["fact_sales"].withColumn(
        "reject_reason", F.expr(f"CASE {when_clauses} END")
    )
    accepted_tables = {
        **filled_tables,
        "fact_sales": flagged_df.filter("reject_reason IS NULL"),
    }
    tables = {
        name: accepted_tables[name].selectExpr(
            *(f"cast({column.name} AS {column.type})" for column in columns)
        )
        for name, columns in TABLE_SPECS.items()
    }
    verify_keys(tables)

    tables[QUARANTINE_TABLE] = flagged_df.filter("reject_reason IS NOT NULL")
    spark = flagged_df.sparkSession
    manifest_path = create_pending_table(spark, f"{warehouse_dir}/{LOADS_DIR}")
    map_concurrently(
        spark, lambda name: write_table(tables[name], f"{warehouse_dir}/{name}"), tables
    )
    write_table(
        create_label_df(spark, table_name=tables).hint("rebalance"), manifest_path
    )
    return open_warehouse(spark, warehouse_dir)


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """Return the six tables and the quarantine table of a committed load, keyed by name. Nothing else is read."""
    if not is_latest_committed(spark, f"{warehouse_dir}/{LOADS_DIR}"):
        raise SourceError(
            f"{warehouse_dir} holds no complete warehouse load; run warehouse_load into it first."
        )
    return {
        name: read_table(spark, f"{warehouse_dir}/{name}")
        for name in (*TABLE_SPECS, QUARANTINE_TABLE)
    }


def get_or_load_warehouse(lake: Lake) -> dict[str, DataFrame]:
    """Return the latest committed warehouse in the lake's snapshot, loading one if none exists."""
    builds_dir = f"{lake.snapshot}/warehouse"
    for build in reversed(children(lake.spark, builds_dir)):
        if is_latest_committed(lake.spark, f"{builds_dir}/{build}/{LOADS_DIR}"):
            return open_warehouse(lake.spark, f"{builds_dir}/{build}")
    return load_warehouse(lake.tables(*STAR_TABLES), lake.new_folder("warehouse"))


def with_defaults(df: DataFrame, columns: tuple[ColumnSpec, ...]) -> DataFrame:
    """Select the declared columns and fill nulls with their defaults. Columns missing from `df` are treated as null."""
    existing_columns = set(df.columns)

    def build_expr(column: ColumnSpec) -> str:
        source_expr = (
            column.name
            if column.name in existing_columns
            else f"cast(NULL AS {column.type})"
        )
        return (
            source_expr
            if column.default is None
            else f"coalesce({source_expr}, {column.default})"
        )

    return df.selectExpr(
        *(f"{build_expr(column)} AS {column.name}" for column in columns)
    )


def verify_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise `ConstraintError` unless all primary keys are unique and no foreign keys are orphaned."""
    pk_checks_df = check_key_uniqueness(
        [KeyColumn(name, key, tables[name]) for name, key in PRIMARY_KEYS.items()]
    )
    fk_checks_df = count_foreign_key_orphans(tables["fact_sales"], tables)
    violations_df = union_all(
        [
            pk_checks_df.filter("NOT passed").selectExpr(
                "concat('primary key of ', table_name) AS broken"
            ),
            fk_checks_df.filter("orphan_rows > 0").selectExpr(
                "concat('foreign key ', foreign_key) AS broken"
            ),
        ]
    )
    violations = sorted(violation for (violation,) in violations_df.collect())
    if violations:
        raise ConstraintError(
            f"The warehouse was not loaded. Broken: {', '.join(violations)}"
        )


def get_load_outcomes(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per sale, with either its reject reason or its loaded amounts."""
    amount_columns = ("quantity", "vat_amount", "revenue_eur")
    loaded_df = warehouse["fact_sales"].select("transaction_id", *amount_columns)
    rejected_df = warehouse[QUARANTINE_TABLE].select("transaction_id", "reject_reason")
    return union_all([rejected_df, loaded_df])
