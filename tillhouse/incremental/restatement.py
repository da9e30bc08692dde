"""Apply late-arriving and corrected sales to previously published months."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import SourceError
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import sum_eur
from tillhouse.incremental.ledger import SalesLedger
from tillhouse.operators.frames import union_all
from tillhouse.operators.sieves import bloom_anti_join
from tillhouse.plans.silver import with_bookkeeping
from tillhouse.privacy.erasure import ErasableSales
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.months import MONTH_COLUMN
from tillhouse.sources.storage import get_restricted_folder, scratch_scope

_METRICS_SCHEMA = "month_start date, orders bigint, revenue_eur double"


class PublishedSales(ErasableSales):
    """Month-partitioned cleaned sales under `folder`, with metrics per edition. The ledger is stored separately."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ledger = SalesLedger(spark, f"{get_restricted_folder(folder)}/ledger")
        self.editions = BatchTable(spark, f"{folder}/editions", _METRICS_SCHEMA)

    def publish(self, edition: int, raw_sales: DataFrame) -> None:
        """Upsert a batch of raw sales, reading and rewriting only the month partitions with changed transactions.

        Customer erasures apply to both existing and new sales. The edition's metrics are computed from the
        written table and stored last, acting as a commit marker: a retry before that point completes the
        remaining work, and a retry afterwards is a no-op.
        """
        if self.editions.holds(edition):
            return
        if self.table.exists() and not self.ledger.entries.batches():
            raise SourceError(
                f"{self.table.path} was not published from deliveries, so none can be merged into it."
            )
        self.ledger.apply(edition, raw_sales)
        previous = self._previous(edition)
        added = self.ledger.net_changes(max(previous, default=None), edition).filter(
            "sign > 0"
        )
        new_rows = self.publishable(
            with_bookkeeping(added.fillna(self.ledger.fill_values()))
        )

        changes = self._changes(edition)
        months = [
            month
            for (month,) in changes.select(month_start("sale_date"))
            .distinct()
            .collect()
        ]
        if self.table.exists():
            with scratch_scope(raw_sales.sparkSession):
                unchanged = bloom_anti_join(
                    self._months(months), changes, ["transaction_id"]
                )
                self.table.replace_months(
                    months, new_rows.unionByName(unchanged.drop(MONTH_COLUMN))
                )
        else:
            self.table.create(new_rows)

        restated = self._months(months).groupBy(
            F.col(MONTH_COLUMN).alias("month_start")
        )
        restated_metrics = restated.agg(
            F.count("*").alias("orders"), sum_eur("revenue_eur").alias("revenue_eur")
        )
        unchanged_metrics = (
            self.editions.read(previous)
            .filter(~F.col("month_start").isin(months))
            .drop("batch")
        )
        self.editions.append(edition, restated_metrics.union(unchanged_metrics))

    def restatement(self, edition: int) -> DataFrame:
        """Return monthly metrics before and after the edition, with the number of changed transactions."""
        before, after = (
            self.editions.read(editions).selectExpr(
                "month_start",
                f"orders AS orders_{label}",
                f"revenue_eur AS revenue_{label}_eur",
            )
            for editions, label in (
                (self._previous(edition), "before"),
                ([edition], "after"),
            )
        )
        change_counts = (
            self._changes(edition)
            .groupBy(month_start("sale_date").alias("month_start"))
            .agg(
                F.count_distinct(F.struct("transaction_id")).alias(
                    "changed_transactions"
                )
            )
        )
        metric_cols = (
            "orders_before",
            "orders_after",
            "revenue_before_eur",
            "revenue_after_eur",
            "changed_transactions",
        )
        return (
            union_all([before, after, change_counts])
            .groupBy("month_start")
            .agg(*(F.max(name).alias(name) for name in metric_cols))
            .fillna(0)
            .withColumn("restated", F.col("changed_transactions") > 0)
        )

    def _months(self, months: list[date]) -> DataFrame:
        return self.table.read().filter(F.col(MONTH_COLUMN).isin(months))

    def _previous(self, edition: int) -> list[int]:
        """Return the previous published edition as a one-element list, or an empty list if there is none."""
        return [batch for batch in self.editions.batches() if batch < edition][-1:]

    def _changes(self, edition: int) -> DataFrame:
        """Return changes since the previous edition, including ledger batches abandoned before publication."""
        last_published = max(self._previous(edition), default=-math.inf)
        return self.ledger.changes(
            [
                batch
                for batch in self.ledger.entries.batches()
                if last_published < batch <= edition
            ]
        )
