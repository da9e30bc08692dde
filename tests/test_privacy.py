"""Tests for GDPR erasure and the PII audit. All names, addresses and phone numbers are synthetic."""

from __future__ import annotations

from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_as_dict, collect_sorted_rows
from tests.made_up import make_df, make_raw_sales_df, make_sale, source, write_sources
from tests.stopping import SimulatedCrash
from tillhouse.incremental.restatement import PublishedSales
from tillhouse.privacy.audit import audit_tables, get_known_identifiers
from tillhouse.privacy.jobs import (
    customer_erasure,
    gdpr_pseudonymise,
    gdpr_status_board,
    partner_data_leaks,
)
from tillhouse.reports.jobs import kpi_summary
from tillhouse.sources.months import MonthlyTable
from tillhouse.sources.storage import write_table
from tillhouse.warehouse.jobs import warehouse_load

ERASURE_REQUESTS = [{"customer_ref": "leaver", "erasure_requested": True}]


def read_stored_values(folder):
    rows = (
        row
        for file in folder.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    )
    return {value for row in rows for value in row.values()}


def test_interrupted_erasure_completes_on_rerun_and_removes_pii_from_all_files(
    spark, tmp_path
):
    source_dir = write_sources(
        tmp_path / "in",
        sales_master=[
            make_sale("A", customer_ref="leaver", city="Hof"),
            make_sale("B", customer_ref="Leaver"),
            make_sale("C", customer_ref=None, sale_date="2024-02-01"),
        ],
        crm_customers=[
            {"customer_ref": "leaver", "erasure_requested": True},
            {"customer_ref": "leaver", "erasure_requested": False},
            {"customer_ref": None, "erasure_requested": True},
        ],
    )
    table_dir = tmp_path / "table"
    with mock.patch.object(
        MonthlyTable, "_record_nothing_pending", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        customer_erasure(spark, source_dir, str(table_dir))
    erased_df = customer_erasure(spark, source_dir, str(table_dir))
    assert collect_sorted_rows(
        erased_df.select("transaction_id", "erased", "revenue_eur")
    ) == [
        ("A", True, 119.0),
        ("B", False, 119.0),
        ("C", False, 119.0),
    ]

    files = set(table_dir.rglob("*.parquet"))
    stored_values = read_stored_values(table_dir)
    pseudonyms = collect_as_dict(
        gdpr_pseudonymise(spark, source_dir), "transaction_id", "customer_hash"
    )
    assert pseudonyms["B"] in stored_values
    assert not {"leaver", "Hof", pseudonyms["A"]} & stored_values

    customer_erasure(spark, source_dir, str(table_dir))
    assert set(table_dir.rglob("*.parquet")) == files


def test_erasure_applies_to_later_batches(spark, tmp_path):
    initial_sales = [make_sale("A", customer_ref="leaver", city="Hof"), make_sale("B")]
    source_dir = write_sources(
        tmp_path / "in", sales_master=initial_sales, crm_customers=ERASURE_REQUESTS
    )
    published = PublishedSales(spark, f"{tmp_path}/table")
    published.publish(1, make_raw_sales_df(spark, *initial_sales))
    pseudonyms = collect_as_dict(
        published.table.read(), "transaction_id", "customer_hash"
    )

    customer_erasure(spark, source_dir, f"{tmp_path}/table")
    late_sales = [
        make_sale("A", customer_ref="leaver", sale_date="2024-01-02"),
        make_sale("C"),
        make_sale("D", customer_ref="leaver"),
    ]
    published.publish(2, make_raw_sales_df(spark, *late_sales))
    assert collect_as_dict(published.table.read(), "transaction_id", "erased") == {
        "A": True,
        "B": False,
        "C": False,
        "D": True,
    }
    stored_values = read_stored_values(tmp_path / "table")
    assert (
        pseudonyms["B"] in stored_values
        and not {"leaver", "Hof", pseudonyms["A"]} & stored_values
    )


def test_leak_detection_matches_embedded_names_and_notes_on_word_boundaries(
    spark, tmp_path
):
    long_note = " ".join(f"word{i}" for i in range(2000))
    notes = ["left with the neighbour, second floor", long_note, "call back"]
    remarks = [
        "c/o KIM\r\nBeispiel, 2. Stock",
        "Fwd: Left with the neighbour, second floor (done)",
        f"x {long_note[500:900]} y",
        "see account de-cust-1.",
        "Kim Beispielstraße",
        "Joakim Beispiel",
        "batch DE-CUST-1X",
        "call back",
        "3 @ 4,99",
        "",
        None,
    ]
    source_dir = write_sources(
        tmp_path,
        sales_master=[
            make_sale(str(i), internal_note=note) for i, note in enumerate(notes)
        ],
        crm_customers=[{"full_name": "Kim Beispiel"}],
        partner_sales=[
            {"line_id": i, "remark": remark, "city": "Hof"}
            for i, remark in enumerate(remarks)
        ]
        * 2,
    )
    assert collect_sorted_rows(partner_data_leaks(spark, source_dir)) == [
        (0, "remark", False, True, False, False),
        (1, "remark", False, False, False, True),
        (2, "remark", False, False, False, True),
        (3, "remark", True, False, False, False),
    ]


def test_audit_detects_pii_in_any_string_column(spark):
    crm_df = source(
        spark, "crm_customers", [{"customer_ref": "K77", "full_name": "Kim Beispiel"}]
    )
    pii_values = [
        " kim beispiel",
        "Mara Muster",
        "K77",
        "ask DE-CUST-5",
        "mail kim@example.test",
        "Tel. 030 0000000",
    ]
    non_pii_values = [
        "Berlin",
        "01067",
        "2024-01",
        "TXN-000123",
        "[REDACTED-GDPR]",
        None,
    ]
    tables = {
        "leaky": make_df(
            spark, "remark string, email int", [(text, None) for text in pii_values]
        ),
        "clean": make_df(spark, "remark string", [(text,) for text in non_pii_values]),
        "numbers": spark.range(3),
        "links": make_df(spark, "customer_ref string", [("K77",)]),
    }
    audit_df = audit_tables(
        tables,
        get_known_identifiers(make_raw_sales_df(spark, make_sale("A")), crm_df),
        restricted=["links"],
    )
    assert collect_sorted_rows(
        audit_df.filter("status != 'PASS'").drop("cells_checked")
    ) == [
        ("all tables", "overall", 9, "FAIL"),
        ("leaky", "contact_details", 2, "FAIL"),
        ("leaky", "customer_refs", 2, "FAIL"),
        ("leaky", "person_names", 2, "FAIL"),
        ("leaky", "personal_columns", 1, "FAIL"),
        ("links", "customer_refs", 1, "RESTRICTED"),
        ("links", "personal_columns", 1, "RESTRICTED"),
    ]
