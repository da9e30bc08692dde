"""A published sales table, partitioned by month, that supports overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import month_start
from tillhouse.operators.frames import create_label_df
from tillhouse.settings import temporary_conf_defaults
from tillhouse.sources.storage import (
    PARTITIONED_WRITE_SETTINGS,
    fingerprint,
    is_committed,
    read_table,
    write_table,
)

MONTH_COLUMN = "sale_month"


class MonthlyTable:
    """A table stored at `<folder>/months` and partitioned by the month of `sale_date`.

    Replacement data is fully staged under `<folder>/pending` before any partition is overwritten. An interrupted
    overwrite is replayed from the staged data at the start of the next read or replacement.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.path = f"{folder}/months"
        self._pending_rows = f"{folder}/pending/rows"
        self._pending_months = f"{folder}/pending/months"

    def exists(self) -> bool:
        """Return whether the initial version of the table has been committed."""
        return is_committed(self.spark, self.path)

    def create(self, rows: DataFrame) -> None:
        """Write the initial version of the table, unless it already exists."""
        if not self.exists():
            write_table(with_month_column(rows), self.path, partition_by=[MONTH_COLUMN])

    def read(self) -> DataFrame:
        """Read the table, including its `sale_month` partition column."""
        self._finish_pending()
        return read_table(self.spark, self.path)

    def fingerprint(self) -> str:
        """Return a digest that changes whenever a month is replaced."""
        self._finish_pending()
        return fingerprint(self.spark, self.path)

    def replace_months(self, months: Collection[date], rows: DataFrame) -> None:
        """Overwrite only the partitions for `months` with their matching `rows`, emptying any that have no matches."""
        self._finish_pending()
        if not months:
            return
        write_table(
            with_month_column(rows.filter(month_start("sale_date").isin(*months))),
            self._pending_rows,
        )
        write_table(
            create_label_df(self.spark, **{MONTH_COLUMN: months}), self._pending_months
        )
        self._finish_pending()

    def _finish_pending(self) -> None:
        if not is_committed(self.spark, self._pending_months):
            return
        staged_rows = read_table(self.spark, self._pending_rows)
        staged_months = read_table(self.spark, self._pending_months)
        with temporary_conf_defaults(self.spark, PARTITIONED_WRITE_SETTINGS):
            writer = staged_rows.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(MONTH_COLUMN).parquet(self.path, compression="zstd")
        for (empty_month,) in staged_months.join(
            staged_rows.select(MONTH_COLUMN).distinct(), MONTH_COLUMN, "left_anti"
        ).collect():
            staged_rows.drop(MONTH_COLUMN).limit(0).write.mode("overwrite").parquet(
                f"{self.path}/{MONTH_COLUMN}={empty_month.isoformat()}"
            )
        self._record_nothing_pending()

    def _record_nothing_pending(self) -> None:
        """Clear the staging area. Staged rows contain personal data that must not survive a later erasure request."""
        for path in (self._pending_months, self._pending_rows):
            self.spark.range(0).write.mode("overwrite").parquet(path)


def with_month_column(rows: DataFrame) -> DataFrame:
    """Add the `sale_month` partition column. To avoid a shuffle, each task writes one file per month in its data."""
    return rows.withColumn(MONTH_COLUMN, month_start("sale_date"))
