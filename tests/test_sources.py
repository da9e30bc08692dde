"""Tests for reading exports and landing files. All malformed input is synthetic."""

from __future__ import annotations

import logging
import os
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_scan_metrics, collect_sorted_rows
from tests.made_up import make_raw_sales_df, make_sale
from tillhouse.errors import SourceError
from tillhouse.plans.lake import Lake
from tillhouse.settings import SOURCE_FILE
from tillhouse.sources.csv_records import CsvTable
from tillhouse.sources.exports import (
    get_malformed_records,
    parse_source,
    filter_well_formed,
    write_csv,
)


def read_source(spark, source_dir, name):
    return Lake(spark, source_dir).source(name)


@pytest.fixture(scope="module")
def splitting_spark(shuffling_spark):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_adversarial_csv(num_records):
    """Build CSV text with fields that look like records, unescaped quotes and one field spanning several splits."""
    rng = random.Random(num_records)
    fragments = ["a", "ü", ",", '""', "\n", "\r\n", "\r", "\nT0,x,y\n", " "]

    def make_field():
        quoted = '"' + "".join(rng.choices(fragments, k=rng.randrange(7))) + '"'
        return rng.choice([quoted, quoted, "plain", '5" disk', ""])

    rows = [
        ",".join([f"T{i}", *(make_field() for _ in range(rng.randrange(4)))])
        for i in range(num_records)
    ]
    rows[num_records // 2] = 'long,"' + "T1,no quotes\n" * 1500 + '",end'
    return "transaction_id,internal_note,city" + "".join(
        rng.choice(["\n", "\r\n", "\n\n"]) + row for row in rows
    )


def test_csv_without_quoted_newlines_is_scanned_directly_in_parallel(
    splitting_spark, tmp_path
):
    (tmp_path / "plain.csv").write_text("a,b\n" + '1,"x,y"\n' * 5000)
    table = CsvTable(splitting_spark, f"{tmp_path}/plain.csv")
    (scan,) = collect_scan_metrics(table.records())
    assert (
        scan.path.endswith("plain.csv")
        and scan.tasks > 8
        and table.count() == table.records().count() == 5000
    )


def test_quoted_newlines_are_preserved_and_records_with_extra_fields_are_reported(
    spark, tmp_path, caplog
):
    (tmp_path / "store_metadata.csv").write_bytes(
        b'store_code,city,state_name\r\nS1,"a\r\nb",x\r\nS2,Frankfurt, Main,Hessen\r\n'
    )
    lake = Lake(spark, str(tmp_path))
    with caplog.at_level(logging.WARNING, "tillhouse"):
        assert collect_sorted_rows(lake.source("store_metadata")) == [
            ("S1", "a\r\nb", "x", None, None)
        ]
    assert "1 records have more fields" in caplog.text
    assert collect_sorted_rows(
        get_malformed_records({"stores": lake.parsed("store_metadata")})
    ) == [("stores", "store_metadata.csv", "S2,Frankfurt, Main,Hessen")]


def test_naive_timestamps_parse_as_utc_and_source_file_name_is_configurable(
    shuffling_spark, tmp_path
):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set(SOURCE_FILE.format("web_traffic"), "Hits 2024.txt")
    timestamps = [
        "2024-01-02",
        "2024-01-02 00:00:00",
        "2024-01-02T01:00:00.000+01:00",
        "2024-01-02T00:00:00Z",
        "soon",
    ]
    (tmp_path / "Hits 2024.txt").write_text("\n".join(["hit_at", *timestamps]))
    hits_df = parse_source(session, str(tmp_path), "web_traffic", needed=["hit_at"])
    assert collect_sorted_rows(hits_df.select("hit_at")) == [
        (None,),
        *[(datetime(2024, 1, 2, tzinfo=UTC),)] * 4,
    ]


def test_csv_round_trip_preserves_edge_case_strings(shuffling_spark, tmp_path):
    notes = [
        'a, "b"',
        "ends with \\",
        '\\"',
        "two\nlines",
        "cr\rcrlf\r\n",
        "  padded ",
        " ",
        "#1",
        "Grüße" * 10_000,
    ]
    sales_df = make_raw_sales_df(
        shuffling_spark,
        *(
            make_sale(note, internal_note=note, customer_feedback=None)
            for note in notes
        ),
    )
    write_csv(sales_df, f"{tmp_path}/sales_master.csv")
    assert collect_sorted_rows(
        read_source(shuffling_spark, str(tmp_path), "sales_master")
    ) == collect_sorted_rows(sales_df)


def test_source_error_names_the_missing_source_or_column(spark, tmp_path):
    with pytest.raises(SourceError, match="exchange_rates is missing"):
        read_source(spark, str(tmp_path), "exchange_rates")
    (tmp_path / "exchange_rates.csv").write_text("rate_date,currency\n2024-01-01,USD\n")
    with pytest.raises(SourceError, match="lacks the columns units_per_eur"):
        read_source(spark, str(tmp_path), "exchange_rates")
