"""Test reports on small datasets against hand-calculated results. Each case covers ties, nulls and boundaries."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.comparing import (
    assert_same_rows,
    approx_rows,
    run_reference_query,
    collect_sorted_rows,
)
from tests.made_up import (
    BASE_DATE,
    BASE_TIMESTAMP,
    make_df,
    make_raw_sales_df,
    make_sale,
    source,
)
from tillhouse.models.identity import resolve_identities
from tillhouse.plans.lake import Lake
from tillhouse.plans.silver import standardise, with_bookkeeping
from tillhouse.plans.star import build_dimension
from tillhouse.quality import masters
from tillhouse.reports import (
    bundles,
    customers,
    finance,
    inventory,
    logistics,
    marketing,
    procurement,
)
from tillhouse.reports import sales as sales_reports
from tillhouse.sources.storage import materialise

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def day(offset):
    return BASE_DATE + timedelta(offset)


def make_cleaned_sales(spark, *rows):
    """Build cleaned sales with sequential IDs, each worth 119 euros unless its fields override the defaults."""
    overrides = (
        {
            name: str(value) if isinstance(value, date) else value
            for name, value in row.items()
        }
        for row in rows
    )
    raw = make_raw_sales_df(
        spark, *(make_sale(f"T{i:03}", **fields) for i, fields in enumerate(overrides))
    )
    return materialise(with_bookkeeping(standardise(raw)), "example")


def make_daily_sales(sku, quantities):
    """Return one sale per quantity, on consecutive days starting at `BASE_DATE`."""
    return [
        {"product_sku": sku, "sale_date": day(i), "quantity": str(qty)}
        for i, qty in enumerate(quantities)
    ]


def table(spark, name, columns, *rows):
    return source(
        spark, name, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


# After 29 days of 7 units, a final day of x gives a 7-day average of (42 + x) / 7 and a 30-day average of
# (203 + x) / 30. Their ratio exceeds 1.3 for x >= 29 and exceeds 2 for x >= 99.
CONSTANT_DEMAND = [7] * 29


def test_risk_tiers(spark):
    high_boundary = [209] * 29 + [839]
    critical_boundary = [16] * 29 + [226]
    histories = {
        "flat": [5] * 3,
        "below": [*CONSTANT_DEMAND, 28],
        "high": [*CONSTANT_DEMAND, 29],
        None: [*CONSTANT_DEMAND, 99],
    }
    histories |= {
        "on 1.3": high_boundary,
        "on 2": critical_boundary,
        "unknown": ["junk"],
    }
    sales = make_cleaned_sales(
        spark,
        *(
            row
            for sku, units in histories.items()
            for row in make_daily_sales(sku, units)
        ),
    )
    assert collect_sorted_rows(inventory.assign_risk_tiers(sales)) == [
        (None, "Critical", "Emergency reorder", 30, 1),
        ("below", "Normal", "Monitor weekly", 30, 0),
        ("flat", "Normal", "Monitor weekly", 3, 0),
        ("high", "High", "Scheduled reorder", 30, 1),
        ("on 1.3", "Normal", "Monitor weekly", 30, 0),
        ("on 2", "High", "Scheduled reorder", 30, 1),
        ("unknown", "Normal", "Monitor weekly", 1, 0),
    ]


def test_replenishment(spark):
    last_units = {"capped": 37, "critical": 127, "uncounted": 37, "calm": 28, None: 127}
    sales = make_cleaned_sales(
        spark,
        *(
            row
            for sku, qty in last_units.items()
            for row in make_daily_sales(sku, [*CONSTANT_DEMAND, qty])
        ),
    )
    stock = table(
        spark,
        "stock_levels",
        "product_sku count_date reorder_qty",
        ("capped", day(1), 500),
        ("capped", day(29), 4),
        ("capped", day(29), 6),
        ("capped", day(29), 6),
        ("capped", day(30), 1),
        ("critical", day(2), 100),
        ("critical", day(9), 0),
        ("critical", None, 1),
        ("UNCOUNTED", day(1), 1),
    )
    assert collect_sorted_rows(
        inventory.build_replenishment_plan(sales, stock)
    ) == approx_rows(
        ("capped", day(29), 8.0, 1.2, 6, 6.0),
        ("critical", day(29), 11.0, 1.5, 100, 16.5),
        ("uncounted", day(29), 8.0, 1.2, None, 9.6),
    )


def test_spike_backtest(spark):
    sales = make_cleaned_sales(
        spark,
        *make_daily_sales("A", [*CONSTANT_DEMAND, 99]),
        *make_daily_sales("B", [*CONSTANT_DEMAND, 29]),
    )
    stock = table(
        spark,
        "stock_levels",
        "product_sku count_date stock_on_hand",
        ("A", day(0), 5),
        ("A", day(29), 5),
        ("A", day(40), 9),
        ("A", day(40), 0),
        ("A", day(50), 3),
        ("B", day(20), 1),
        ("B", day(30), 1),
        ("B", day(35), None),
        ("B", day(40), -1),
    )
    assert collect_sorted_rows(inventory.backtest_spike_signal(sales, stock)) == [
        ("Critical", 1, 1, 1.0),
        ("High", 1, 0, 0.0),
        ("Normal", 2, 1, 0.5),
    ]


def test_abc_xyz(spark):
    weekly_units = {
        "A": (60, 20),
        "B": (0, 15),
        "C": (4, 0),
        "D": (1, 0),
        None: (900, 0),
        "returned": (0, -1),
    }
    rows = [
        {"product_sku": sku, "sale_date": day(7 * week), "quantity": str(qty)}
        for sku, quantities in weekly_units.items()
        for week, qty in enumerate(quantities)
        if qty
    ]
    assert collect_sorted_rows(
        inventory.classify_abc_xyz(make_cleaned_sales(spark, *rows))
    ) == [
        ("A", 9520.0, 40.0, 0.5, "A", "X"),
        ("B", 1785.0, 15.0, 0.0, "B", "X"),
        ("C", 476.0, 2.0, 1.0, "C", "Y"),
        ("D", 119.0, 0.5, 1.0, "C", "Y"),
        ("returned", -119.0, -1.0, None, "C", "Z"),
    ]


def test_days_of_cover(spark):
    sales = make_cleaned_sales(
        spark,
        *make_daily_sales("A", [900, 30, *[0] * 28, 30, 900]),
        *make_daily_sales("B", [0, 3]),
        *make_daily_sales("C", [0, -3]),
    )
    stock = table(
        spark,
        "stock_levels",
        "product_sku count_date stock_on_hand",
        ("A", day(30), 50),
        ("A", day(30), 10),
        ("A", day(31), 1),
        ("B", day(3), -4),
        ("C", day(3), 4),
        ("D", day(3), None),
    )
    assert collect_sorted_rows(
        inventory.compute_days_of_cover(sales, stock, day(30))
    ) == [
        ("A", day(30), 10, 2.0, 5.0),
        ("B", day(3), -4, 0.1, 0.0),
        ("C", day(3), 4, -0.1, None),
    ]


@pytest.fixture(scope="module")
def shop(spark):
    """SKU A is uncounted on day 0, in stock on day 1, then out of stock. Visitor 2's session spans days 1 and 2."""

    def make_hit(visitor_id, days, minutes, hit_type, sku="A", lead_source=None):
        return (
            visitor_id,
            BASE_TIMESTAMP + timedelta(days, minutes=minutes),
            hit_type,
            sku,
            lead_source,
        )

    web_traffic = table(
        spark,
        "web_traffic",
        "visitor_id hit_at hit_type product_sku lead_source",
        make_hit(1, 0, 0, "view", lead_source="SEO"),
        make_hit(1, 1, 0, "view"),
        make_hit(1, 1, 0, "view"),
        make_hit(1, 1, 30, "cart", lead_source="SEO"),
        make_hit(1, 1, 60, "purchase"),
        make_hit(1, 1, 91, "view"),
        make_hit(None, 1, 0, "view", lead_source="SEO"),
        make_hit(2, 2, -1, "view", lead_source="SEO"),
        *(make_hit(2, 2, minute, "view", lead_source="Ads") for minute in range(6)),
        make_hit(2, 2, 9, "purchase"),
        make_hit(2, 2, 10, "Purchase"),
        make_hit(3, 2, 0, "view", "B", "Ads"),
    )
    stock = table(
        spark,
        "stock_levels",
        "product_sku count_date stock_on_hand",
        ("A", day(1), 1),
        ("A", day(2), 9),
        ("A", day(2), 0),
        ("B", day(0), -1),
    )
    return web_traffic, stock


def test_stockout_losses(shop):
    assert collect_sorted_rows(inventory.estimate_stockout_losses(*shop)) == [
        ("A", 4, 1, 6, 1, 0.5),
        ("B", 0, 0, 1, 0, None),
    ]


def test_stockout_cac_impact(spark, shop):
    costs = [
        ("SEO", JANUARY, 30.0),
        ("SEO", FEBRUARY, 9.0),
        ("Ads", JANUARY, 5.0),
        (None, JANUARY, 1.0),
    ]
    roas = make_df(spark, "lead_source string, month_start date, cac_eur double", costs)
    assert collect_sorted_rows(marketing.estimate_stockout_cac_impact(*shop, roas)) == [
        ("Ads", JANUARY, 0, 0, 1, 0, None, 5.0, None),
        ("SEO", JANUARY, 2, 1, 6, 1, 2.0, 30.0, 15.0),
        ("SEO", FEBRUARY, 0, 0, 0, 0, None, 9.0, None),
    ]


def test_reorder_points(spark):
    sales = make_cleaned_sales(
        spark,
        *make_daily_sales("even", [900, *[2] * 365, 900]),
        *make_daily_sales("once", [0, 365]),
        *make_daily_sales("old", [5]),
    )
    receipts = table(
        spark,
        "goods_receipts",
        "product_sku ordered_on received_on",
        ("even", day(0), day(2)),
        ("even", day(0), day(2)),
        ("even", day(357), day(365)),
        ("even", day(9), day(8)),
        ("even", day(0), day(366)),
        ("once", day(0), day(90)),
    )
    terms = table(
        spark,
        "supplier_terms",
        "product_sku valid_from lead_time_days",
        ("once", day(0), 30),
        ("once", day(5), 3),
        ("once", day(5), 4),
        ("once", day(9), 0),
        ("once", day(366), 1),
    )
    stock = table(
        spark,
        "stock_levels",
        "product_sku count_date stock_on_hand",
        ("even", day(1), 19),
        ("old", day(1), 0),
    )
    safety_stock = 1.645 * 2 * math.sqrt(364)
    assert collect_sorted_rows(
        procurement.calculate_reorder_points(sales, receipts, terms, stock, day(365))
    ) == approx_rows(
        ("even", 2.0, 0.0, 2, 5.0, 3.0, 9.87, 19.87, 19, True),
        ("old", 0.0, 0.0, 0, None, 0.0, None, None, 0, None),
        (
            "once",
            1.0,
            math.sqrt(364),
            1,
            4.0,
            0.0,
            safety_stock,
            4 + safety_stock,
            None,
            None,
        ),
    )


def test_shrinkage(spark):
    sales = make_cleaned_sales(
        spark, *make_daily_sales("A", [100, 100, 1, 0.5, "junk", -2, 100])
    )
    receipts = table(
        spark,
        "goods_receipts",
        "receipt_id product_sku received_on received_qty",
        (1, "A", day(1), 100),
        (2, "A", day(3), 5),
        (2, "A", day(3), 5),
        (3, "A", day(3), 5),
        (4, "A", None, 100),
    )
    stock = table(
        spark,
        "stock_levels",
        "product_sku count_date stock_on_hand",
        ("A", day(1), 20),
        ("A", day(3), 99),
        ("A", day(3), 25),
        ("A", day(4), None),
        ("A", day(5), 30),
        ("B", day(1), 1),
    )
    assert collect_sorted_rows(
        procurement.calculate_shrinkage(sales, receipts, stock)
    ) == [
        ("A", day(3), day(1), 20, 25, 10, 1.5, 3.5),
        ("A", day(5), day(3), 25, 30, 0, -2.0, -3.0),
    ]


def test_bundles(spark):
    baskets = {
        "big": "abcdx",
        "large": "abcx",
        "small": "aabx",
        "other": "ax",
        "fifth": "cx",
        "trade": "ab",
        None: "ab",
    }
    rows = [
        {
            "customer_ref": customer,
            "product_sku": sku,
            "is_wholesale": str((customer, sku) in [("trade", "a"), ("big", "a")]),
        }
        for customer, skus in baskets.items()
        for sku in skus
    ]
    assert collect_sorted_rows(
        bundles.find_bundle_pairs(make_cleaned_sales(spark, *rows))
    ) == [("a", "b", 3, 4, 3, 1.25, 0.75, 1.0)]


def test_bundles_are_independent_of_tile_size(spark, small_dir):
    assert_same_rows(
        bundles.find_bundle_pairs(Lake(spark, small_dir).sales(), tile_products=3),
        run_reference_query(small_dir, "bundle_offers"),
    )


def test_identity_resolution(spark):
    sales = make_cleaned_sales(
        spark,
        *({"customer_ref": ref} for ref in ("b", "d", "d", "alone", None)),
        {"customer_ref": "x", "quantity": None},
    )
    crm = table(
        spark,
        "crm_customers",
        "customer_ref merged_into email",
        ("a", "b", None),
        ("b", "a", " KIM@example.test\t"),
        ("c", "d", "kim@example.test"),
        ("x", "x", "none"),
        ("y", "N/A", "none"),
        (None, "z", "kim@example.test"),
        ("Ä", None, "Ä@example.test"),
        ("ä", None, "ä@example.test"),
    )
    assert collect_sorted_rows(resolve_identities(sales, crm)) == [
        ("a", "a", 4, 357.0),
        ("alone", "alone", 1, 119.0),
        *((ref, "a", 4, 357.0) for ref in "bcd"),
        *((ref, ref, 1, 0.0) for ref in "xyzÄä"),
    ]


def test_carrier_metrics(spark):
    shipments = [("S1", 2), ("S1", None), ("S2", 5), ("S3", None), ("S4", 1), (None, 1)]
    sales = make_cleaned_sales(
        spark,
        *(
            {
                "shipping_id": shipping_id,
                "processing_time_days": days,
                "sale_date": day(5),
            }
            for shipping_id, days in shipments
        ),
    )
    transport = table(
        spark,
        "logistics_transport",
        "shipping_id carrier dispatch_date delivery_date",
        ("S1", "Zip", day(5), day(14)),
        ("S1", "Zip", day(6), day(15)),
        ("S1", "Fast", day(9), day(15)),
        ("S1", None, day(9), day(15)),
        ("S2", "Fast", day(22), day(25)),
        ("S2", "Zip", day(40), day(39)),
        ("S3", None, day(3), day(3)),
        ("S4", "Fast", day(3), None),
        (None, "Fast", day(3), day(4)),
    )
    assert collect_sorted_rows(
        logistics.compute_carrier_metrics(sales, transport)
    ) == approx_rows(
        (None, JANUARY, 1, 1, None, 0.0, -2.0), ("Fast", JANUARY, 3, 2, 3.5, 5.0, 18.0)
    )


def test_fx_revenue(spark):
    sales = make_cleaned_sales(
        spark,
        *({"sale_date": day(offset)} for offset in (0, 1, 40)),
        {"sale_date": MARCH, "quantity": None},
    )
    rates = [
        (day(1), "USD", "1.5"),
        (day(1), "USD", "2"),
        (day(1), "USD", "2"),
        (day(39), "USD", "0"),
        (day(41), "USD", "9"),
    ]
    rates += [(day(0), "gbp", "1"), (None, "GBP", "1"), (day(-900), "CHF", "0.5")]
    exchange_rates = table(
        spark,
        "exchange_rates",
        "rate_date currency units_per_eur",
        *((*rate[:2], Decimal(rate[2])) for rate in rates),
    )
    assert collect_sorted_rows(finance.compute_fx_revenue(sales, exchange_rates)) == [
        (JANUARY, "CHF", 2, 0, 238.0, 119.0),
        (JANUARY, "GBP", 0, 2, 0.0, 0.0),
        (JANUARY, "USD", 1, 1, 119.0, 238.0),
        (FEBRUARY, "CHF", 1, 0, 119.0, 59.5),
        (FEBRUARY, "GBP", 0, 1, 0.0, 0.0),
        (FEBRUARY, "USD", 1, 0, 119.0, 238.0),
    ]


def test_vat(spark):
    rows = [{"product_sku": sku} for sku in ("bread", "novel", "toy", "BREAD", None)]
    sales = make_cleaned_sales(
        spark,
        *rows,
        {"product_sku": "bread", "unit_price_eur": "0.07"},
        {"product_sku": "bread", "quantity": None},
    )
    catalog = table(
        spark,
        "product_catalog",
        "product_sku category",
        ("bread", "Food"),
        ("bread", "Food"),
        ("novel", "books"),
        ("novel", "Toys"),
        ("toy", "Toys"),
        (None, "Food"),
    )
    assert collect_sorted_rows(finance.build_vat_statement(sales, catalog)) == [
        (JANUARY, 7, 3, 200.07, 14.0, 38.01),
        (JANUARY, 19, 3, 300.0, 57.0, 57.0),
    ]


def test_attribute_noise(spark):
    sales = make_cleaned_sales(
        spark,
        *(
            {"product_sku": sku, "quantity": units}
            for sku, units in zip("ABCDE", "13299", strict=True)
        ),
    )
    catalog = table(
        spark,
        "product_catalog",
        "product_sku attr_1 attr_2 attr_3 attr_4",
        ("A", 0, 1, 5, 1),
        ("A", 0, 1, 5, None),
        ("A", 2, 1, 5, None),
        ("B", 2, 1, 5, None),
        ("C", 3, 0, 5, None),
        (None, 9, 9, 9, 9),
    )
    result = masters.screen_attribute_noise(
        sales,
        {
            "product_catalog": catalog,
            "crm_customers": source(spark, "crm_customers", []),
        },
    )
    assert result.count() == 18
    quantity_result = result.filter(
        "source_table = 'product_catalog' AND measure = 'quantity'"
    )
    assert collect_sorted_rows(
        quantity_result.drop("source_table", "measure")
    ) == approx_rows(
        ("attr_1", 3, 0.25, False),
        ("attr_2", 3, 0.0, True),
        ("attr_3", 3, None, True),
        ("attr_4", 1, None, True),
    )


def test_quadrants_and_roas_use_actual_spend(spark):
    purchases = [
        ("a", "SEO", "4"),
        ("b", "SEO", "1"),
        ("c", "Ads", "2"),
        ("c", "SEO", "1"),
        ("d", "Email", None),
        (None, "SEO", "9"),
    ]
    sales = make_cleaned_sales(
        spark,
        *(
            {"customer_ref": ref, "lead_source": lead, "quantity": units}
            for ref, lead, units in purchases
        ),
    )
    spend_rows = [
        ("SEO", day(3), 20),
        ("SEO", day(3), 20),
        ("SEO", FEBRUARY, 999),
        ("Ads", day(0), 35),
        ("Ads", day(1), -5),
        ("ads", day(0), 9),
    ]
    spend = table(
        spark,
        "marketing_spend",
        "lead_source spend_date spend_eur",
        *((*row[:2], Decimal(row[2])) for row in spend_rows),
    )
    assert collect_sorted_rows(
        marketing.get_customer_value_cost_quadrants(sales, spend)
    ) == [
        ("a", "SEO", JANUARY, 476.0, 10.0, "Star"),
        ("b", "SEO", JANUARY, 119.0, 10.0, "Optimize"),
        ("c", "Ads", JANUARY, 357.0, 30.0, "Develop"),
        ("d", "Email", JANUARY, 0.0, 0.0, "Optimize"),
    ]
    assert collect_sorted_rows(
        marketing.compute_actual_roas(sales, spend).filter(
            "lead_source IN ('SEO', 'Email')"
        )
    ) == [
        ("Email", JANUARY, 0.0, 0.0, 1, 0.0, None),
        ("SEO", JANUARY, 1785.0, 20.0, 4, 5.0, 89.25),
        ("SEO", FEBRUARY, 0.0, 999.0, 0, None, 0.0),
    ]


def test_cohorts(spark):
    purchases = [
        ("a", day(0)),
        ("b", day(30)),
        ("a", MARCH),
        ("a", MARCH),
        ("c", day(31)),
        (None, day(0)),
    ]
    sales = make_cleaned_sales(
        spark,
        *(
            {"customer_ref": ref, "sale_date": sale_date}
            for ref, sale_date in purchases
        ),
    )
    assert collect_sorted_rows(customers.compute_cohort_values(sales)) == [
        (JANUARY, 0, 2, 2, 238.0, 119.0),
        (JANUARY, 2, 2, 1, 238.0, 238.0),
        (FEBRUARY, 0, 1, 1, 119.0, 119.0),
    ]


def test_returns_by_segment(spark):
    statuses = [("App", "1"), ("App", "2"), ("Store", "0"), ("Store", None)]
    sales = make_cleaned_sales(
        spark,
        *(
            {"channel": channel, "return_status": status}
            for channel, status in statuses
        ),
    )
    assert collect_sorted_rows(sales_reports.calculate_returns_by_segment(sales)) == [
        ("SEO", "App", False, 2, 1, 0.5, 2.0, 119.0, 119.0),
        ("SEO", "Store", False, 2, 0, 0.0, 0.0, 0.0, 238.0),
    ]
