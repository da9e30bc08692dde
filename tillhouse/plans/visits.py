"""Sessionisation of web hits into visits.

Sorting hits per visitor would cause skew, as all of a crawler's hits go to one task. Hits are therefore pre-aggregated
into partial visits per 30-minute slot, which caps the rows per visitor at the number of slots, and then merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.sources.schemas import get_content_columns

# A visit ends after more than 30 minutes of inactivity.
SESSION_GAP_MICROSECONDS = 30 * 60 * 1_000_000


def get_valid_hits(web_traffic: DataFrame) -> DataFrame:
    """Return hits with a visitor and timestamp, dropping the ingestion time so resent hits are exact duplicates."""
    return web_traffic.filter("visitor_id IS NOT NULL AND hit_at IS NOT NULL").select(
        *get_content_columns("web_traffic")
    )


def sessionise_hits(web_traffic: DataFrame) -> DataFrame:
    """Return one row per visit, with the timestamp and lead source of its first referred hit as `referral`."""
    return merge_partial_visits(
        build_partial_visits(get_valid_hits(web_traffic).distinct())
    )


def time_slot() -> Column:
    """Return a hit's 30-minute `slot`. A visitor's hits in one slot always belong to the same visit and UTC day."""
    return F.expr(
        f"unix_micros(hit_at) - pmod(unix_micros(hit_at), {SESSION_GAP_MICROSECONDS}) AS slot"
    )


def get_slot_lead_sources(web_traffic: DataFrame) -> DataFrame:
    """Return the visit-level `lead_source` for each `visitor_id` and `slot` that has a hit."""
    first_referral = F.min("referral").over(
        Window.partitionBy("visitor_id", "visit_no")
    )
    numbered_visits = _number_visits(build_partial_visits(get_valid_hits(web_traffic)))
    return numbered_visits.select(
        "visitor_id", "slot", first_referral["lead_source"].alias("lead_source")
    )


def build_partial_visits(hits: DataFrame) -> DataFrame:
    """Aggregate hits into one partial visit per visitor and slot."""
    single_hit_visits = hits.select("*", time_slot()).selectExpr(
        "visitor_id",
        "slot",
        "hit_at AS first_hit_at",
        "hit_at AS last_hit_at",
        "1L AS hits",
        "hit_type <=> 'purchase' AS converted",
        "if(lead_source IS NULL, NULL, struct(hit_at, lead_source)) AS referral",
    )
    return _aggregate_partial_visits(single_hit_visits.groupBy("visitor_id", "slot"))


def merge_partial_visits(partial_visits: DataFrame) -> DataFrame:
    """Merge each visitor's partial visits that overlap or are at most the session gap apart."""
    return _aggregate_partial_visits(
        _number_visits(partial_visits).groupBy("visitor_id", "visit_no")
    ).drop("visit_no")


def _number_visits(partial_visits: DataFrame) -> DataFrame:
    window = Window.partitionBy("visitor_id").orderBy("first_hit_at", "last_hit_at")
    previous_end = F.max(F.unix_micros("last_hit_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_visits.withColumn(
        "starts_visit",
        F.unix_micros("first_hit_at") - previous_end > SESSION_GAP_MICROSECONDS,
    )
    return flagged.withColumn("visit_no", F.count_if("starts_visit").over(window))


def _aggregate_partial_visits(grouped_visits: GroupedData) -> DataFrame:
    return grouped_visits.agg(
        F.min("first_hit_at").alias("first_hit_at"),
        F.max("last_hit_at").alias("last_hit_at"),
        F.sum("hits").alias("hits"),
        F.bool_or("converted").alias("converted"),
        F.min("referral").alias("referral"),
    )
