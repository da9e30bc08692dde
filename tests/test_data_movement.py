"""Tests for shuffle volume, mainly how many full sales rows each job shuffles. All sales are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import (
    collect_as_dict,
    get_physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tests.made_up import make_df, make_raw_sales_df, make_sale, write_sources
from tillhouse.models import jobs as models
from tillhouse.operators import sieves
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.plans import silver, star
from tillhouse.privacy import audit
from tillhouse.quality import jobs as quality
from tillhouse.quality.constraints import count_foreign_key_orphans
from tillhouse.reports import jobs as reports
from tillhouse.reports.logistics import compute_carrier_metrics
from tillhouse.reports.sales import (
    collect_member_cells,
    explode_member_filter_combinations,
    expand_grouping_sets,
)
from tillhouse.settings import temporary_conf_defaults
from tillhouse.sources import storage
from tillhouse.sources.csv_records import read_numbered_records
from tillhouse.streaming import jobs as streaming
from tillhouse.streaming.files import SalesLandingTable
from tillhouse.streaming.sales import DemandSpikes

SALE_COUNT = 200


def make_sales_history() -> list[dict]:
    """Build one version of each sale, plus a late-arriving correction to the first sale."""
    originals = [
        make_sale(f"T{i}", customer_ref=f"DE-CUST-{i}", shipping_id=f"LOG-{i}")
        for i in range(SALE_COUNT)
    ]
    return [
        *originals,
        {
            **originals[0],
            "quantity": "2",
            "received_at": datetime(2025, 8, 1, tzinfo=UTC),
        },
    ]


@pytest.fixture
def source_dir(tmp_path) -> str:
    return write_sources(tmp_path / "sources", sales_master=make_sales_history())


@pytest.fixture
def shuffled(monkeypatch) -> Counter[str]:
    """Count shuffled rows per column across all Parquet writes in the test."""
    row_counts = Counter()
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **options):
        row_counts.update(count_shuffled_rows(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return row_counts


def test_dedup_shuffles_only_sales_with_multiple_versions(spark):
    assert (
        count_shuffled_rows(
            silver.get_latest_versions(make_raw_sales_df(spark, *make_sales_history()))
        )["unit_price_eur"]
        == 2
    )


def test_saturated_prefilter_does_not_change_dedup_result(spark, monkeypatch):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", 1)
    ids = [None, *(f"T{i}" for i in range(SALE_COUNT))]
    raw_df = make_raw_sales_df(
        spark,
        *map(make_sale, ids),
        *(make_sale(txn_id, quantity="2") for txn_id in ids[:30]),
    )
    latest_df = silver.get_latest_versions(raw_df).select("transaction_id", "quantity")
    assert Counter(collect_sorted_rows(latest_df)) == Counter(
        (txn_id, "2" if txn_id in ids[:30] else "1") for txn_id in ids
    )


def test_member_filter_combinations_are_distinct_without_aggregation(spark):
    df = make_df(
        spark,
        "who int, channel string, year int",
        [(1, None, 1), (1, "App", 1), (1, "App", 2), (2, None, 1)],
    )
    members = storage.materialise(
        collect_member_cells(df, ["who"], ["channel", "year"]), "members"
    )
    exploded_df = explode_member_filter_combinations(members, ["channel", "year"])
    assert collect_sorted_rows(exploded_df) == collect_sorted_rows(
        expand_grouping_sets(df, ["channel", "year"])
        .select(exploded_df.columns)
        .distinct()
    )
    assert "Aggregate" not in get_physical_plan(exploded_df)


def test_audit_shuffles_only_suspected_pii_values(shuffling_spark):
    notes = make_df(
        shuffling_spark,
        "note string",
        [("ask Mara Muster",), *((f"note {i}",) for i in range(SALE_COUNT))],
    )
    scanned_df = audit.scan_text_values(
        {"notes": notes},
        audit.get_known_identifiers(make_raw_sales_df(shuffling_spark, make_sale("T"))),
    )
    assert count_shuffled_rows(scanned_df)["cell"] == 1
    assert collect_sorted_rows(scanned_df.groupBy("person_names").count()) == [
        (False, SALE_COUNT),
        (True, 1),
    ]


def test_channel_report_writes_sales_by_month_without_extra_shuffle(
    spark, source_dir, shuffled
):
    reports.logistics_by_channel(spark, source_dir)
    assert shuffled["unit_price_eur"] == 1


def test_temporary_conf_defaults_persist_until_last_exit_and_preserve_user_settings(
    spark,
):
    session = spark.newSession()
    session.conf.set("own", "kept")
    first_ctx, second_ctx = (
        temporary_conf_defaults(session, {"own": "lost", "borrowed": "on"})
        for _ in range(2)
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert (session.conf.get("own"), session.conf.get("borrowed")) == ("kept", "on")
    assert (session.conf.get("own"), session.conf.get("borrowed", None)) == (
        "kept",
        None,
    )


def test_tables_use_zstd_compression(spark, tmp_path):
    (file,) = storage.write_table(
        spark.range(3).coalesce(1), str(tmp_path / "table")
    ).inputFiles()
    assert file.endswith(".zstd.parquet")


def test_response_model_shuffles_full_rows_only_for_corrected_sales(
    spark, source_dir, shuffled
):
    models.marketing_response_model(spark, source_dir)
    assert shuffled["unit_price_eur"] == 1


def test_orphan_check_shuffles_full_rows_only_for_corrected_sales(
    spark, source_dir, shuffled
):
    assert (
        collect_sorted_rows(
            quality.check_orphans(spark, source_dir).select(
                "checked_rows", "orphan_rows"
            )
        )
        == [(SALE_COUNT, 0)] * 5
    )
    assert shuffled["unit_price_eur"] == 1


def test_carrier_report_shuffles_full_rows_only_for_corrected_sales(
    spark, source_dir, shuffled
):
    reports.carrier_bottlenecks(spark, source_dir)
    assert shuffled["unit_price_eur"] == 1


def test_fact_table_avoids_shuffling_derived_amounts_and_preserves_overrides(
    shuffling_spark,
):
    cleaned_df = silver.clean_sales(
        make_raw_sales_df(
            shuffling_spark,
            make_sale("A"),
            make_sale("B"),
            make_sale("C"),
            make_sale("D", quantity=None),
        )
    )
    vat = F.expr(
        "CASE transaction_id WHEN 'B' THEN 16D WHEN 'C' THEN NULL ELSE vat_amount END"
    )
    sales = storage.materialise(cleaned_df.withColumn("vat_amount", vat), "sales")
    fact_df = star.fact_sales(
        sales, **{name: star.build_dimension(name, sales) for name in star.DIMENSIONS}
    )
    expected = [("A", 19, 119), ("B", 16, 119), ("C", None, 119), ("D", None, None)]
    assert (
        collect_sorted_rows(
            fact_df.select("transaction_id", "vat_amount", "revenue_eur")
        )
        == expected
    )
    assert count_shuffled_rows(fact_df)["vat_amount"] == 0


def test_rule_check_shuffles_full_rows_only_for_corrected_sales(
    spark, source_dir, shuffled
):
    quality.check_column_rules(spark, source_dir)
    assert shuffled["unit_price_eur"] == 1


def test_small_landing_files_are_combined_into_fewer_tasks(
    spark, tmp_path, monkeypatch
):
    file_count = 50 * spark.sparkContext.defaultParallelism
    (tmp_path / "feed").mkdir()
    for i in range(file_count):
        (tmp_path / "feed" / f"{i}.csv").write_text(f"transaction_id\nT{i}\n")
    table = SalesLandingTable(spark, str(tmp_path / "table"))
    queries, original_start = [], table.start
    monkeypatch.setattr(
        table,
        "start",
        lambda *args: queries.append(original_start(*args)) or queries[0],
    )
    table.follow(str(tmp_path / "feed"))
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(queries[0].runId)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < file_count / 4
    assert table.read().count() == file_count


def test_demand_stream_ranks_only_sales_with_multiple_versions(
    spark, tmp_path, shuffled
):
    make_raw_sales_df(spark, *make_sales_history()).write.parquet(
        str(tmp_path / "feed")
    )
    signals = streaming.stream_demand_spikes(
        spark, str(tmp_path / "feed"), str(tmp_path / "table")
    )
    assert collect_sorted_rows(signals.select("units_sold")) == [(SALE_COUNT + 1,)]
    assert shuffled["transaction_id"] < 1.1 * SALE_COUNT


def test_only_sales_that_share_a_shipment_are_ranked(spark):
    earlier_sale = make_sale("earlier", shipping_id="LOG-1", sale_date="2023-12-31")
    unshipped_sales = [make_sale(txn_id, shipping_id=None) for txn_id in ("A", "B")]
    raw_df = make_raw_sales_df(
        spark, *make_sales_history(), earlier_sale, *unshipped_sales
    )
    first_sales = star.get_first_sales(
        storage.materialise(silver.clean_sales(raw_df), "sales"), "shipping_id"
    )
    assert count_shuffled_rows(first_sales)["transaction_id"] <= 4
    expected = {f"LOG-{i}": f"T{i}" for i in range(SALE_COUNT)} | {
        "LOG-1": "earlier",
        None: "A",
    }
    assert collect_as_dict(first_sales, "shipping_id", "transaction_id") == expected


def test_lookup_join_does_not_shuffle_hash_column(shuffling_spark):
    df = make_df(shuffling_spark, "no int, key string", [(1, "a"), (2, None), (3, "b")])
    lookup_df = make_df(
        shuffling_spark, "key string, value int", [("a", 10), (None, 20)]
    )
    joined_df = join_lookups(df, Lookup(lookup_df, "key"), spread_by="no")
    assert set(count_shuffled_rows(joined_df)) == {
        "no",
        "key",
        "hot_value",
        "right_key",
        "value",
    }
    assert collect_as_dict(joined_df, "no", "value") == {1: 10, 2: 20, 3: None}


def test_scratch_tables_use_zstd_compression(spark):
    (file,) = storage.materialise(spark.range(3), "numbers", row_count=3).inputFiles()
    assert file.endswith(".zstd.parquet")


def test_response_model_writes_uncorrected_sales_once(spark, source_dir, monkeypatch):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **options):
        if "unit_price_eur" in writer._df.columns:
            row_counts.append(writer._df.count())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    models.marketing_response_model(spark, source_dir)
    assert row_counts == [1, SALE_COUNT]


def test_orphan_check_groups_adjacent_keys_to_reduce_shuffle(shuffling_spark, shuffled):
    surrogate_keys = [dimension.surrogate for dimension in star.DIMENSIONS.values()]
    fk_values = [*range(1000), 63, 63, 999, -1, -2, 2**40, None]
    fact_df = make_df(
        shuffling_spark,
        ", ".join(f"{key} bigint" for key in surrogate_keys),
        [(value,) * 5 for value in fk_values],
    )
    dimension_df = make_df(
        shuffling_spark,
        "key bigint",
        [(value,) for value in (*range(960), 5, -2, None) if value != 63],
    )
    findings = count_foreign_key_orphans(
        fact_df,
        dict(zip(star.DIMENSIONS, map(dimension_df.toDF, surrogate_keys), strict=True)),
    )
    assert (shuffled + count_shuffled_rows(findings))["foreign_key"] < len(fk_values)
    assert collect_sorted_rows(findings) == [
        (key, 1007, 46, 43) for key in sorted(surrogate_keys)
    ]


@pytest.mark.parametrize("copies", [0, 5000])
def test_carrier_metrics_use_one_shuffle_that_stays_small_with_hot_keys(
    shuffling_spark, copies
):
    ids = [*(f"LOG-{i}" for i in range(SALE_COUNT)), *["LOG-0"] * copies]
    shipments = make_df(shuffling_spark, "shipping_id string", zip(ids))
    sales = shipments.selectExpr(
        "*", "DATE'2024-01-01' AS sale_date", "2 AS processing_time_days"
    )
    transport = shipments.selectExpr(
        "*",
        "'Van' AS carrier",
        "DATE'2024-01-03' AS dispatch_date",
        "DATE'2024-01-06' AS delivery_date",
    )
    report = compute_carrier_metrics(sales, transport)
    assert count_shuffled_rows(report)["shipping_id"] < 3 * SALE_COUNT
    assert collect_sorted_rows(report) == [
        ("Van", date(2024, 1, 1), SALE_COUNT + copies, SALE_COUNT, 2, 3, 5)
    ]


def test_csv_reader_shuffles_only_lines_of_multiline_records(spark, tmp_path, shuffled):
    single_line_records = [f"T{i},fine" for i in range(SALE_COUNT)]
    multiline_record = 'A,"one\n\nthree"'
    unterminated_record = 'B,"open' + "\nmore" * 2
    (tmp_path / "notes.csv").write_text(
        "\n".join([multiline_record, *single_line_records, unterminated_record])
    )
    records = read_numbered_records(spark, [str(tmp_path / "notes.csv")]).select(
        "line_no", "record"
    )
    assert (shuffled + count_shuffled_rows(records))["line"] < SALE_COUNT / 4
    assert collect_sorted_rows(records) == [
        (1, multiline_record),
        *enumerate([*single_line_records, unterminated_record], 4),
    ]


@pytest.mark.parametrize("codes", [1, 100])
def test_fact_table_dictionary_encodes_attributes_for_shuffle_and_preserves_unencoded_values(
    shuffling_spark, monkeypatch, codes
):
    monkeypatch.setattr(star, "_CODED_TRAITS", codes, raising=False)
    rare_sale = make_sale(
        "C",
        channel="Store",
        discount_code="SUMMER10",
        return_status="1",
        sale_date="2025-02-01",
    )
    cleaned_df = silver.clean_sales(
        make_raw_sales_df(
            shuffling_spark, make_sale("A"), make_sale("B"), rare_sale, make_sale("D")
        )
    )
    sales = storage.materialise(
        cleaned_df.withColumn(
            "lead_source", F.expr("if(transaction_id < 'D', 'SEO', NULL)")
        ),
        "s",
    )
    fact_df = star.fact_sales(
        sales, **{name: star.build_dimension(name, sales) for name in star.DIMENSIONS}
    )
    assert count_shuffled_rows(fact_df)["payment_method"] == 0
    shared_columns = [name for name in star.FACT_COLUMNS if name in sales.columns]
    assert collect_sorted_rows(
        fact_df.select(*shared_columns, "sale_year")
    ) == collect_sorted_rows(sales.select(*shared_columns, F.year("sale_date")))


def test_demand_stream_stores_only_fields_that_affect_demand(spark, tmp_path):
    for version in (
        make_sale("T", quantity="2", city="Zell"),
        make_sale("T", quantity="3"),
        make_sale("T", quantity="3", city="Ulm"),
    ):
        make_raw_sales_df(spark, version).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        signals = streaming.stream_demand_spikes(
            spark, str(tmp_path / "feed"), str(tmp_path / "table")
        )
        assert collect_sorted_rows(signals.select("units_sold")) == [
            (int(version["quantity"]),)
        ]
    entries = DemandSpikes(spark, str(tmp_path / "table")).ledger.entries.read()
    assert collect_sorted_rows(entries.select("quantity", "sign", "city")) == [
        ("2", -1, None),
        ("2", 1, None),
        ("3", 1, None),
    ]
