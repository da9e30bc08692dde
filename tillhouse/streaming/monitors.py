"""Live tables for feed quality and delay alerts. Both check every delivered row, including superseded versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_utc_date
from tillhouse.functions.parsing import number, parse_date
from tillhouse.plans.marts import ALERT_TYPE
from tillhouse.plans.silver import discount_rejected, is_postal_code_invalid
from tillhouse.plans.star import DELAY_DAYS
from tillhouse.sources.batches import BatchTable
from tillhouse.streaming.live import (
    LARGE_STATE_SETTINGS,
    MicroBatchTable,
    deduplicate_stream,
)

# A row is late if it arrives more than this many days after the sale.
LATE_THRESHOLD_DAYS = 2

FEED_COUNTERS = (
    "raw_rows",
    "missing_ids",
    "invalid_dates",
    "late_rows",
    "invalid_postal",
    "invalid_discounts",
    "unpriced_rows",
)


class FeedQualityMonitor(MicroBatchTable):
    """Data quality counters per arrival date. The state is one row per date, and is written in full every batch."""

    source = "sales_master"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = ", ".join(
            ["arrival_date date", *(f"{name} bigint" for name in FEED_COUNTERS)]
        )
        self.last_written = BatchTable(spark, f"{folder}/counters", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        df = stream_df.withColumns(
            {
                "arrival_date": to_utc_date("received_at"),
                "sale_day": parse_date("sale_date"),
            }
        )
        conditions = {
            "raw_rows": F.lit(True),
            "missing_ids": F.isnull("transaction_id"),
            "invalid_dates": F.isnull("sale_day"),
            "late_rows": F.datediff("arrival_date", "sale_day") > LATE_THRESHOLD_DAYS,
            "invalid_postal": is_postal_code_invalid(),
            "invalid_discounts": discount_rejected(),
            "unpriced_rows": number("quantity").isNull()
            | number("unit_price_eur").isNull(),
        }
        return df.groupBy("arrival_date").agg(
            *(F.count_if(conditions[name]).alias(name) for name in FEED_COUNTERS)
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        self.last_written.append(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.last_written.read_newest()


class DelayAlerts(MicroBatchTable):
    """One alert per transaction, emitted for the first version received with a delay and never retracted.

    Deliveries must arrive in `received_at` order.
    """

    source = "sales_master"
    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "transaction_id string, alerted_at timestamp, processing_time_days int, alert_type string"
        self.last_written = BatchTable(spark, f"{folder}/alerts", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delayed_df = stream_df.filter(
            f"transaction_id IS NOT NULL AND processing_time_days >= {DELAY_DAYS}"
        )
        earliest_version = F.expr(
            "min(struct(received_at, -processing_time_days AS negated_days)) AS earliest"
        )
        return deduplicate_stream(
            delayed_df, ["transaction_id"], earliest_version
        ).selectExpr(
            "transaction_id",
            "earliest.received_at AS alerted_at",
            "-earliest.negated_days AS processing_time_days",
            f"'{ALERT_TYPE}' AS alert_type",
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        self.last_written.append(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.last_written.read().drop("batch")
