"""Streaming sessionisation of web hits into visits.

Spark's session windows require a watermark, which drops late hits. Instead, each batch is aggregated into partial
visits, which are merged with the stored visits they may extend, so late hits are never dropped. The query itself is
stateless: redelivered hits are deduplicated against the stored hashes of the same visitor's hits around that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.plans.visits import (
    SESSION_GAP_MICROSECONDS,
    merge_partial_visits,
    get_valid_hits,
    build_partial_visits,
)
from tillhouse.sources.batches import CompactedLog, KeyedTable
from tillhouse.sources.storage import materialise, scratch_scope
from tillhouse.streaming.live import MicroBatchTable

_HIT_SCHEMA = "visitor_id bigint, hit_at timestamp, digest bigint"
_HIT_KEYS = ["digest", "visitor_id", "hit_at"]
_VISIT_SCHEMA = (
    "visitor_id bigint, first_hit_at timestamp, last_hit_at timestamp, hits bigint, converted boolean,"
    " referral struct<hit_at: timestamp, lead_source: string>"
)


class WebVisits(MicroBatchTable):
    """One row per visit, including open visits. A late hit can extend a visit or merge two visits."""

    source = "web_traffic"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.seen = CompactedLog(
            spark, f"{folder}/seen", _HIT_SCHEMA, F.col("visitor_id")
        )
        self.visits = KeyedTable(
            spark,
            f"{folder}/visits",
            _VISIT_SCHEMA,
            keys=["visitor_id", "first_hit_at"],
        )
        self.last_written = self.visits.log

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_valid_hits(stream_df).withColumn(
            "digest", F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"}))
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        with scratch_scope(self.spark):
            hits_df = materialise(batch_df.distinct(), "hits")
            seen_df = self.seen.near(hits_df, "hit_at").filter(
                F.col("batch") < batch_id
            )
            new_keys_df = self.seen.append(
                batch_id,
                hits_df.select(*_HIT_KEYS).join(seen_df, _HIT_KEYS, "left_anti"),
            )
            partial_df = materialise(
                build_partial_visits(hits_df.join(new_keys_df, _HIT_KEYS, "left_semi")),
                "pieces",
            )
            stored_df = self.touched_by(partial_df)
            self.visits.update(
                batch_id,
                removed=stored_df,
                written=merge_partial_visits(union_all([stored_df, partial_df])),
            )

    def touched_by(self, partial_df: DataFrame) -> DataFrame:
        """Return stored visits that end no earlier than one session gap before their visitor's first partial visit.

        A visit's end time never decreases, so all other entries can be filtered out before the log is resolved.
        """
        cutoff = F.timestamp_micros(
            F.unix_micros(F.min("first_hit_at")) - SESSION_GAP_MICROSECONDS
        )
        cutoffs_df = partial_df.groupBy("visitor_id").agg(cutoff.alias("last_hit_at"))
        candidates_df = self.visits.log.near(cutoffs_df, "last_hit_at")
        join_condition = F.expr("visitor_id = visitor AND last_hit_at >= since")
        return self.visits.resolve(
            candidates_df.join(
                cutoffs_df.toDF("visitor", "since"), join_condition, "left_semi"
            )
        )

    def read(self) -> DataFrame:
        return self.visits.read().select(
            "visitor_id",
            "first_hit_at",
            "last_hit_at",
            "hits",
            "converted",
            "referral.lead_source",
        )
