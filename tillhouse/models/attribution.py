"""Multi-touch attribution of web purchases to lead sources, using Markov chain removal effects.

Hits are aggregated into transition counts between sources. The chain has one state per source, supports any number
of sources, and is solved exactly as a sparse table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.models.chains import MAX_CORE_STATES, compute_expected_visits
from tillhouse.operators.frames import grand_total
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.sources.storage import materialise

# Terminal state for converting paths. Lead source states are numbered from 1.
_CONVERSION_STATE = 0


def attribute_conversions(
    web_traffic: DataFrame, max_core_states: int = MAX_CORE_STATES
) -> DataFrame:
    """Return the visitor count, removal effect and attributed conversions for each lead source.

    The conversions lost by removing a source equal the number of walks that reach it times its conversion probability.
    The chain visits a source as often as the observed paths did, so that number of walks is the source's exit count
    divided by the expected visits per arrival.
    """
    touchpoints = _get_ordered_touchpoints(web_traffic)
    transitions = materialise(_count_transitions(touchpoints), "steps")
    exit_counts = transitions.groupBy("lead_source").agg(
        F.expr("sum(steps) AS exits"), F.expr("sum(if(won, steps, 0)) AS wins")
    )
    source_states = add_row_numbers(exit_counts, ["lead_source"], "state")
    visits = (
        compute_expected_visits(
            _build_markov_chain(transitions, source_states), max_core_states
        )
        .groupBy(F.col("target").alias("state"))
        .agg(
            F.expr("sum(if(origin = target, visits, 0)) AS per_arrival"),
            F.expr(f"sum(if(origin = {_CONVERSION_STATE}, visits, 0)) AS win_chance"),
        )
    )
    lost_conversions = source_states.join(visits, "state").selectExpr(
        "lead_source", "wins", "exits / per_arrival * win_chance AS lost"
    )
    visitor_counts = touchpoints.groupBy("lead_source").agg(
        F.count_distinct("visitor_id").alias("visitors")
    )
    effects = materialise(
        visitor_counts.join(lost_conversions, "lead_source"), "effects"
    )
    total_conversions = grand_total(effects, "wins")
    return effects.select(
        "lead_source",
        "visitors",
        safe_divide("lost", total_conversions).alias("removal_effect"),
        (safe_divide("lost", grand_total(effects, "lost")) * total_conversions).alias(
            "attributed_conversions"
        ),
    )


def _get_ordered_touchpoints(web_traffic: DataFrame) -> DataFrame:
    """Return hits with a lead source up to each visitor's first purchase, numbered consecutively along each path.

    Global row numbering, unlike a per-visitor window, spreads a skewed visitor such as a crawler across many tasks.
    """
    hits = web_traffic.filter("visitor_id IS NOT NULL AND hit_at IS NOT NULL")
    first_purchases = (
        hits.filter("hit_type = 'purchase'")
        .groupBy("visitor_id")
        .agg(F.min("hit_at").alias("converted_at"))
    )
    sort_columns = ["visitor_id", "hit_at", "lead_source"]
    referred_hits = (
        hits.filter("lead_source IS NOT NULL").select(*sort_columns).distinct()
    )
    touchpoints = join_lookups(
        referred_hits,
        Lookup(first_purchases, "visitor_id"),
        spread_by="hit_at, lead_source",
    )
    return add_row_numbers(
        touchpoints.filter("converted_at IS NULL OR hit_at <= converted_at"),
        sort_columns,
        "touch_no",
    )


def _count_transitions(touchpoints: DataFrame) -> DataFrame:
    """Count transitions from each source to a different source or the end of a path. `won` flags conversions."""
    next_touchpoints = touchpoints.selectExpr(
        "visitor_id", "touch_no - 1 AS touch_no", "lead_source AS next_source"
    )
    return (
        touchpoints.join(next_touchpoints, ["touch_no", "visitor_id"], "left")
        .filter("NOT lead_source <=> next_source")
        .groupBy(
            "lead_source",
            "next_source",
            F.expr("next_source IS NULL AND converted_at IS NOT NULL AS won"),
        )
        .agg(F.count("*").alias("steps"))
    )


def _build_markov_chain(transitions: DataFrame, source_states: DataFrame) -> DataFrame:
    """Convert transition counts to transition probabilities between states.

    Zero-probability placeholders make the solver compute each source's visits to itself and its conversion probability.
    """
    origin_lookup = Lookup(
        source_states.selectExpr("lead_source", "state AS origin", "exits"),
        "lead_source",
    )
    target_lookup = Lookup(
        source_states.selectExpr("lead_source AS next_source", "state AS target"),
        "next_source",
    )
    observed_transitions = join_lookups(
        transitions.filter("won OR next_source IS NOT NULL"),
        origin_lookup,
        target_lookup,
        spread_by="lead_source, next_source",
    )
    placeholders = source_states.selectExpr(
        f"stack(3, state, state, 0D, {_CONVERSION_STATE}L, state, 0D, {_CONVERSION_STATE}L, {_CONVERSION_STATE}L, 0D)"
    )
    return observed_transitions.selectExpr(
        "origin",
        f"if(won, {_CONVERSION_STATE}, target) AS target",
        "steps / exits AS chance",
    ).union(placeholders)
