"""Builders for small test datasets. All names, addresses, notes and corrupted values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.exports import normalize_nulls
from tillhouse.sources.schemas import SOURCE_COLUMNS

BASE_DATE = date(2024, 1, 1)
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(12,6)": pa.decimal128(12, 6),
}

_DEFAULT_SALE = {
    "sale_date": "2024-01-01",
    "received_at": BASE_TIMESTAMP,
    "customer_ref": "DE-CUST-1",
    "product_sku": "SKU-1",
    "store_code": "STR-1",
    "shipping_id": "LOG-1",
    "quantity": "1",
    "unit_price_eur": "100",
    "channel": "App",
    "payment_method": "Card",
    "lead_source": "SEO",
    "return_status": "0",
    "is_wholesale": "False",
    "postal_code": "10115",
    "city": "Berlin",
    "state_name": "Berlin",
    "regional_manager": "Mara Muster",
    "customer_feedback": 4,
    "processing_time_days": 2,
}


def make_sale(transaction_id: str | None, **fields: object) -> dict:
    """Build a raw sale record, overriding the defaults (119 EUR gross) with `fields`."""
    return {**_DEFAULT_SALE, "transaction_id": transaction_id, **fields}


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def source_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named raw source's schema. Missing fields are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SOURCE_COLUMNS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def source(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a raw source DataFrame with nulls normalized, as the library does on load."""
    return normalize_nulls(spark.createDataFrame(source_table(name, rows)), name)


def make_raw_sales_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return source(spark, "sales_master", rows)


def write_sources(folder: Path, **rows: Sequence[dict]) -> str:
    """Write every source to `folder` as Parquet and return the path. Omitted sources are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SOURCE_COLUMNS:
        pq.write_table(
            source_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_sources(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all sources from small pools of edge-case values so ties, conflicts, nulls and hot keys are common."""
    rng = random.Random(seed)

    def generate_rows(count: int, **choices: Sequence) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        duplicates = rng.sample(rows, count // 8)
        if "received_at" in choices:
            duplicates += [
                {**row, "received_at": rng.choice(choices["received_at"])}
                for row in duplicates
            ]
        return rows + duplicates

    def make_skewed_keys(prefix: str, count: int) -> list[str | None]:
        """Build a key pool in which the first key accounts for about a third of the samples."""
        variants = [None, "N/A", f"{prefix}1".lower(), f"{prefix}1 ", prefix + "9" * 25]
        return [
            *(f"{prefix}{i}" for i in range(count)),
            *[f"{prefix}0"] * (count // 2),
            *variants,
        ]

    customers = make_skewed_keys("DE-CUST-", 60)
    skus = make_skewed_keys("SKU-", 8)
    stores = make_skewed_keys("STR-", 6)
    shipments = make_skewed_keys("LOG-", 150)
    dates = [BASE_DATE + timedelta(offset) for offset in range(0, 731, 5)]
    sparse_dates = [*dates[::6], None]
    unpadded_dates = [f"{day.year}-{day.month}-{day.day}" for day in dates[::9]]
    bad_dates = [
        None,
        "NULL",
        "soon",
        "2025-02-29",
        "2024/01/02",
        "9999-12-31",
        "2024-01-02 ",
        "0001-01-01",
    ]
    cutoff = datetime(2025, 7, 1, tzinfo=UTC)
    arrival_times = [
        BASE_TIMESTAMP,
        cutoff - timedelta(days=3),
        cutoff - timedelta(microseconds=1),
        cutoff,
        cutoff.replace(2026),
    ]
    lead_sources = ["SEO", "SEO", "Ads", "Email", "Referral", "seo", None, ""]
    cities = [
        "Köln",
        "Ko\N{COMBINING DIAERESIS}ln",
        "KÖLN",
        "Hof",
        "x" * 101,
        "\N{HOUSE BUILDING}" * 60,
        None,
    ]
    states = ["NRW", "Nordrhein-Westfalen", "Bayern", "Bayern", "nrw", None, "NA"]
    minute_offsets = [0, 1, 30, 60, 91, 120, 121, 600]
    return {
        "sales_master": generate_rows(
            900,
            transaction_id=make_skewed_keys("TXN-", 500) + [None] * 20,
            sale_date=[
                *map(str, dates),
                *["2025-03-01"] * 40,
                *unpadded_dates,
                *bad_dates,
            ],
            received_at=arrival_times,
            customer_ref=customers,
            product_sku=skus,
            store_code=stores,
            shipping_id=shipments,
            quantity=[
                *"112233458",
                " 7 ",
                "+3",
                ".5",
                "0.1",
                "1e1",
                "3.0",
                "0",
                "-2",
                "40000",
                "1,5",
                "2d",
                None,
            ],
            unit_price_eur=[
                "9.99",
                "19.95",
                "0.05",
                "12.345",
                "1.2e2",
                "250",
                "-9.99",
                "0",
                "2e5",
                "9.99 €",
                "inf",
            ],
            discount_code=[
                None,
                None,
                "BLACKFRIDAY",
                "SUMMER10",
                "WELCOME5",
                "welcome5",
                "ERR_404",
                "n/a",
            ],
            tax_rate_mwst=["0.19", "19%", None],
            channel=["Mobile", "Mobile", "App", "Store", "mobile", None],
            payment_method=[
                "Card",
                "Cash",
                "Invoice, payable within thirty days",
                None,
            ],
            lead_source=lead_sources,
            return_status=["0", "0", "0", "1", "1.0", "2", "-1.9", "300", "yes", None],
            is_wholesale=["True", "\tTRUE\r\n", "False", "1", "yes", None],
            postal_code=[
                "10115",
                "1067",
                "1067.0",
                "999",
                "99999.9",
                "100000",
                "D-10115",
                None,
            ],
            city=cities,
            state_name=states,
            regional_manager=[
                "Mara Muster",
                "mara muster",
                "Ömer Beispiel",
                "ｚed",
                "\U0001d400nn",
                None,
            ],
            customer_feedback=[1, 2, 3, 4, 5, 5, 0, 9, None],
            processing_time_days=[*range(1, 13), 0, -1, 365, None],
            internal_note=[None, None, 'call "Kim",\r\nkim@example.test \\'],
        ),
        "crm_customers": generate_rows(
            70,
            customer_ref=customers,
            updated_on=sparse_dates,
            full_name=["Kim Beispiel", "Sam Muster", None],
            email=[
                *(f"user{i}@example.test" for i in range(90)),
                *[" USER1@example.test\t", "none", None] * 8,
            ],
            merged_into=[*customers[:12], "DE-CUST-ABSENT", *[None] * 60],
            erasure_requested=[True, False, False, False, None],
            attr_1=[1, 2, 2_000_000_000, None],
            attr_2=[7, None],
        ),
        "product_catalog": generate_rows(
            16,
            product_sku=[*skus, "SKU-UNSOLD"],
            category=["Food", "books", "Toys", "Home", "Garden", None],
            attr_1=range(100),
            attr_2=[5],
            attr_3=[None],
            attr_4=[-3, 4, None],
        ),
        "store_metadata": generate_rows(
            8, store_code=[*stores, "STR-CLOSED"], city=cities, state_name=states
        ),
        "logistics_transport": generate_rows(
            300,
            shipping_id=shipments,
            carrier=["Fast", "Slow", None],
            dispatch_date=sparse_dates,
            delivery_date=sparse_dates,
        ),
        "stock_levels": generate_rows(
            250,
            product_sku=skus,
            count_date=[*sparse_dates, date(2026, 1, 1)],
            stock_on_hand=[-4, 0, 1, 30, 80, 500, None],
            reorder_qty=[-1, 0, 2, 50, None],
        ),
        "marketing_spend": generate_rows(
            300,
            campaign_id=[1, 2, None],
            spend_date=[*dates, None],
            lead_source=[*lead_sources, "Radio"],
            spend_eur=[*map(Decimal, ("100.01", "33.33", "0", "-50")), None],
        ),
        "exchange_rates": generate_rows(
            90,
            rate_date=sparse_dates,
            currency=["USD", "GBP", "usd", "PLN", None],
            units_per_eur=[*map(Decimal, ("1.083451", "0.85", "0", "-1")), None],
        ),
        "web_traffic": generate_rows(
            700,
            hit_id=[1, 2, None],
            hit_at=[
                None,
                *(
                    cutoff + timedelta(days, minutes=minutes)
                    for days in (-200, -0.02, 35)
                    for minutes in minute_offsets
                ),
            ],
            received_at=arrival_times,
            visitor_id=[*range(40), *[0] * 20, None],
            hit_type=[*["view"] * 9, "cart", "purchase", "Purchase", None],
            lead_source=[*lead_sources, None, None],
            product_sku=skus,
        ),
        "supplier_terms": generate_rows(
            25,
            product_sku=skus,
            valid_from=[*dates[::50], date(2026, 1, 1), None],
            lead_time_days=[-1, 0, 3, 9, None],
        ),
        "goods_receipts": generate_rows(
            60,
            receipt_id=[1, 2, None],
            product_sku=skus,
            ordered_on=sparse_dates,
            received_on=[*sparse_dates, date(2026, 1, 1)],
            received_qty=[-3, 0, 40, 2_000_000_000, None],
        ),
    }
