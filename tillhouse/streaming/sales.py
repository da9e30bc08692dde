"""Streaming aggregates over the cleaned sales: daily revenue and the demand signal per SKU.

A correction must retract the previous version's contribution, however old, so these tables maintain a sales
ledger and update incrementally from each batch's signed changes. Late rows are never dropped.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import as_eur, exact_sum
from tillhouse.incremental.ledger import LEDGER_COLUMNS, SalesLedger
from tillhouse.operators.frames import sum_columns, union_all
from tillhouse.plans.demand import UNIT_PARTS, sum_unit_parts, with_demand_signals
from tillhouse.sources.batches import BatchTable, CompactedLog, KeyedTable
from tillhouse.streaming.live import MicroBatchTable

_TOTAL_TYPE = "decimal(38,2)"
_SIGNAL_SCHEMA = "product_sku string, last_sale_date date, units_sold double, ma_7d double, ma_30d double, oos_risk boolean"
_DEMAND_FIELDS = ("sale_date", "product_sku", "quantity")


class LedgerTable(MicroBatchTable):
    """A live table that merges each batch of raw sales into its own ledger and applies the resulting changes."""

    source = "sales_master"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ledger = SalesLedger(spark, f"{folder}/ledger")

    @abstractmethod
    def adjust(self, batch_id: int, changes_df: DataFrame) -> None:
        """Update the stored tables with the sales that the batch added (`sign` 1) and retracted (-1)."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(*LEDGER_COLUMNS)

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        self.ledger.apply(batch_id, batch_df)
        self.adjust(batch_id, self.ledger.changes([batch_id]))


class DailyRevenue(LedgerTable):
    """Orders, revenue, VAT and returns per sale date. With one row per date, it is written in full every batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"sale_date date, orders bigint, revenue_eur {_TOTAL_TYPE}, vat_eur {_TOTAL_TYPE}, returns bigint"
        self.last_written = BatchTable(spark, f"{folder}/days", schema)

    def adjust(self, batch_id: int, changes_df: DataFrame) -> None:
        deltas_df = changes_df.groupBy("sale_date").agg(
            F.sum("sign").alias("orders"),
            exact_sum("revenue_eur * sign").alias("revenue_eur"),
            exact_sum("vat_amount * sign").alias("vat_eur"),
            F.expr("sum(return_status * sign) AS returns"),
        )
        grouped_by_date = union_all(
            [self.last_written.read_newest(), deltas_df]
        ).groupBy("sale_date")
        totals_df = grouped_by_date.agg(
            *sum_columns("orders", "revenue_eur", "vat_eur", "returns")
        )
        self.last_written.append(batch_id, totals_df.filter("orders > 0"))

    def read(self) -> DataFrame:
        return self.last_written.read_newest().withColumns(
            {name: as_eur(name) for name in ("revenue_eur", "vat_eur")}
        )


class DemandSpikes(LedgerTable):
    """Each SKU's latest sale date with its moving averages and stock-out signal.

    Each batch appends its unit deltas per SKU and date, then recomputes the signals of the affected SKUs from
    their history, which compaction keeps to about one row per SKU and date.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "product_sku string, sale_date date, sales bigint, whole bigint, billionths bigint"
        self.moves = CompactedLog(
            spark,
            f"{folder}/moves",
            schema,
            F.col("product_sku"),
            _aggregate_daily_totals,
        )
        self.signals = KeyedTable(
            spark, f"{folder}/signals", _SIGNAL_SCHEMA, keys=["product_sku"]
        )
        self.last_written = self.signals.log

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Null out the fields after date, SKU and quantity; they only break ties between versions of equal demand."""
        versions_df = super().transform(stream_df)
        tiebreak_fields = versions_df.schema.fields[
            max(map(LEDGER_COLUMNS.index, _DEMAND_FIELDS)) + 1 :
        ]
        return versions_df.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in tiebreak_fields}
        )

    def adjust(self, batch_id: int, changes_df: DataFrame) -> None:
        deltas_df = (
            changes_df.filter("product_sku IS NOT NULL")
            .groupBy("product_sku", "sale_date")
            .agg(F.sum("sign").alias("sales"), *sum_unit_parts("quantity * sign"))
        )
        skus_df = (
            self.moves.append(batch_id, deltas_df).select("product_sku").distinct()
        )
        # Repartition by SKU once so that the join, aggregation and windows share a single shuffle.
        history_df = (
            self.moves.near(skus_df)
            .repartition("product_sku")
            .join(skus_df, "product_sku", "left_semi")
        )
        daily_df = with_demand_signals(
            _aggregate_daily_totals(history_df).filter("sales > 0")
        )
        next_day = F.lead("sale_date").over(
            Window.partitionBy("product_sku").orderBy("sale_date")
        )
        latest_df = (
            daily_df.withColumn("next_day", next_day)
            .filter("next_day IS NULL")
            .drop("next_day", "critical")
        )
        self.signals.update(
            batch_id,
            removed=skus_df,
            written=latest_df.withColumnRenamed("sale_date", "last_sale_date"),
        )

    def read(self) -> DataFrame:
        return self.signals.read()


def _aggregate_daily_totals(moves: DataFrame) -> DataFrame:
    return moves.groupBy("product_sku", "sale_date").agg(
        *sum_columns("sales", *UNIT_PARTS)
    )
