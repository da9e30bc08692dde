"""Edge case tests for the data marts: ties, rounding and nulls."""

from __future__ import annotations

import random
from fractions import Fraction
from statistics import mean

import pytest

from tests.comparing import collect_as_dict, collect_sorted_rows
from tests.made_up import make_df
from tillhouse.plans import marts
from tillhouse.plans.demand import daily_demand

DEMAND_SCHEMA = "product_sku string, sale_date int, quantity double"


def test_demand_signals_match_exact_arithmetic(spark):
    rng = random.Random(0)
    quantities = ["0.1", "0.7", "1", "2", "-1.5", "0", "30", None]
    quantities_by_day = {
        day: rng.choices(quantities, k=3) for day in sorted(rng.sample(range(500), 150))
    }
    rows = [
        (None, day, text and float(text))
        for day, texts in quantities_by_day.items()
        for text in texts
    ]
    daily_units = [
        sum(Fraction(text or 0) for text in texts)
        for texts in quantities_by_day.values()
    ]

    actual = collect_sorted_rows(daily_demand(make_df(spark, DEMAND_SCHEMA, rows)))
    assert [row[1] for row in actual] == list(quantities_by_day)
    for end, row in enumerate(actual, start=1):
        short_avg = mean(daily_units[:end][-7:])
        long_avg = mean(daily_units[:end][-30:])
        assert row[2:5] == pytest.approx(
            (daily_units[end - 1], short_avg, long_avg), rel=1e-12
        )
        assert row[5:] == (
            short_avg > long_avg * Fraction(13, 10),
            short_avg > long_avg * 2,
        )


@pytest.mark.parametrize("unit", ["1", "0.1", "0.003", "1000000"])
def test_demand_exactly_thirty_percent_above_long_average_is_not_flagged(spark, unit):
    histories = {"tie": [3] * 3 + [13] * 7, "spike": [3] * 3 + [13] * 6 + [14]}
    rows = [
        (sku, day, float(count * Fraction(unit)))
        for sku, counts in histories.items()
        for day, count in enumerate(counts)
    ]
    last_day_df = daily_demand(make_df(spark, DEMAND_SCHEMA, rows)).filter(
        "sale_date = 9"
    )
    assert collect_as_dict(last_day_df, "product_sku", "oos_risk") == {
        "tie": False,
        "spike": True,
    }


def test_spend_and_targets_match_reference_values_to_the_cent(spark):
    # Columns: lead source, revenue, customers (inputs); spend, CAC, ROAS; target revenue, uplift.
    expected = [
        ("Ads", 22812466.27, 6717, 1140623.31, 169.81, 20.0, 26234336.21, 3421869.94),
        ("Email", 22792265.69, 6713, 1139613.28, 169.76, 20.0, 26211105.54, 3418839.85),
        (
            "Referral",
            22284123.49,
            6643,
            1114206.17,
            167.73,
            20.0,
            25626742.01,
            3342618.52,
        ),
        ("SEO", 27742744.9, 7477, 1387137.24, 185.52, 20.0, 31904156.63, 4161411.73),
        ("Tiny", 0.04, 1, 0.0, 0.0, None, 0.05, 0.01),
    ]
    lead_sources_df = make_df(
        spark,
        "lead_source string, revenue_eur double, unique_customers int",
        [row[:3] for row in expected],
    )
    assert collect_sorted_rows(marts.with_assumed_spend(lead_sources_df)) == [
        row[:6] for row in expected
    ]
    assert collect_sorted_rows(marts.build_revenue_uplift_mart(lead_sources_df)) == [
        row[:2] + row[6:] for row in expected
    ]


def test_alert_predicate_includes_percentile_ties_and_excludes_nulls(spark):
    sales_df = make_df(
        spark,
        "processing_time_days int",
        [(days,) for days in [1] * 7 + [4] * 3 + [None] * 20],
    )
    assert (
        collect_sorted_rows(sales_df.filter(marts.build_alert_predicate(sales_df)))
        == [(4,)] * 3
    )


def test_median_clv_is_in_star_quadrant_and_null_revenue_gives_zero_clv(spark):
    schema = "customer_key int, transaction_id string, revenue_eur double, customer_feedback int"
    fact_df = make_df(
        spark,
        schema,
        [(1, None, None, None), (2, "A", 0.1, 5), (2, "B", 0.2, 2), (3, "C", 0.3, 9)],
    )
    assert collect_sorted_rows(marts.build_clv_cac_mart(fact_df)) == [
        (1, 0.0, 0, None, None, 0.0, 18.5, "Optimize"),
        (2, 0.3, 2, 0.15, 3.5, 0.3, 18.5, "Star"),
        (3, 0.3, 1, 0.3, 9.0, 0.3, 18.5, "Star"),
    ]
