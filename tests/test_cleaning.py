"""Tests for the cleaning rules, using synthetic sales with data quality issues."""

from __future__ import annotations

from datetime import date, timedelta

from tests.comparing import collect_as_dict, collect_sorted_rows
from tests.made_up import BASE_TIMESTAMP, make_raw_sales_df, make_sale
from tillhouse.plans.silver import clean_sales, get_latest_versions, standardise
from tillhouse.quality.jobs import lost_transactions

LATER_TIMESTAMP = BASE_TIMESTAMP + timedelta(hours=1)


def test_selects_version_with_max_date_string_and_drops_it_if_date_is_invalid(spark):
    raw_df = make_raw_sales_df(
        spark,
        *(make_sale("unpadded", sale_date=text) for text in ("2024-10-01", "2024-9-1")),
        *(make_sale("junk", sale_date=text) for text in ("2024-01-01", "unknown")),
        *(make_sale("missing", sale_date=text) for text in ("2024-01-01", "N/A")),
        *(
            make_sale("junk below", sale_date=text)
            for text in ("2024-01-01", "01.02.2024")
        ),
        *(
            make_sale(null_id, sale_date=text)
            for null_id, text in ((None, "2024-01-01"), ("NULL", "2024-01-02"))
        ),
    )
    assert collect_as_dict(
        standardise(get_latest_versions(raw_df)), "transaction_id", "sale_date"
    ) == {
        "unpadded": date(2024, 9, 1),
        "junk below": date(2024, 1, 1),
        None: date(2024, 1, 2),
    }


def test_dedup_breaks_ties_by_latest_arrival_then_max_string_value(spark):
    raw_df = make_raw_sales_df(
        spark,
        make_sale("arrival", quantity="9"),
        make_sale("arrival", quantity="2", received_at=LATER_TIMESTAMP),
        *(make_sale("text", quantity=text) for text in ("10", "9", None)),
    )
    assert collect_as_dict(
        get_latest_versions(raw_df), "transaction_id", "quantity"
    ) == {"arrival": "2", "text": "9"}


def test_recomputes_prices_from_valid_discount_codes_and_standard_vat_rate(spark):
    raw_df = make_raw_sales_df(
        spark,
        make_sale(
            "A",
            quantity="3",
            unit_price_eur="19.99",
            discount_code="BLACKFRIDAY",
            tax_rate_mwst="0.07",
        ),
        make_sale("B", discount_code="blackfriday"),
        make_sale("C", discount_code="WELCOME5", quantity="some"),
    )
    columns = (
        "transaction_id",
        "discount_code",
        "discount_rate",
        "net_total_calc",
        "vat_amount",
        "revenue_eur",
    )
    assert collect_sorted_rows(standardise(raw_df).select(*columns)) == [
        ("A", "BLACKFRIDAY", 0.2, 47.98, 9.12, 57.1),
        ("B", None, 0.0, 100.0, 19.0, 119.0),
        ("C", "WELCOME5", 0.05, None, None, None),
    ]


def test_postal_codes_are_zero_padded_or_flagged_invalid(spark):
    expected = {"1067.0": "01067", "99999.9": "99999"} | dict.fromkeys(
        ["999", "100000", "D-1067", None], "INVALID"
    )
    raw_df = make_raw_sales_df(
        spark, *(make_sale(code, postal_code=code) for code in expected)
    )
    assert (
        collect_as_dict(standardise(raw_df), "transaction_id", "postal_code_clean")
        == expected
    )


def test_imputation_and_manager_ids_use_only_retained_sales(spark):
    raw_df = make_raw_sales_df(
        spark,
        make_sale(
            "A",
            channel="Store",
            regional_manager="Zoe",
            state_name="NRW",
            internal_note="a made-up note",
        ),
        make_sale("B", channel="Mobile", regional_manager=None),
        make_sale("C", channel=None, regional_manager="Ben"),
        *(
            make_sale(txn_id, channel="App", regional_manager="Ada", sale_date="never")
            for txn_id in "DE"
        ),
    )
    sales = clean_sales(raw_df)
    assert collect_sorted_rows(
        sales.select("transaction_id", "channel", "regional_manager_id", "state_full")
    ) == [
        ("A", "Store", 1, "Nordrhein-Westfalen"),
        ("B", "Mobile", -1, "Berlin"),
        ("C", "Mobile", 0, "Berlin"),
    ]
    constant_columns = (
        "internal_note_gdpr",
        "tax_rate_mwst",
        "currency_normalised",
        "fx_rate_applied",
        "gross_total_calc",
    )
    assert set(collect_sorted_rows(sales.select(*constant_columns))) == {
        ("[REDACTED-GDPR]", 0.19, "EUR", 1.0, 119.0)
    }
    assert not {"regional_manager", "internal_note"} & set(sales.columns)
