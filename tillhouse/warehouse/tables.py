"""Column types, defaults and constraints of the warehouse tables.

Both the load and the column checks use these specs. Surrogate keys are 64-bit, because
the number of shipments alone exceeds the 32-bit range.
"""

from __future__ import annotations

from dataclasses import dataclass

from tillhouse.plans.silver import STANDARD_VAT
from tillhouse.plans.star import DIMENSIONS


@dataclass(frozen=True)
class ColumnSpec:
    """A column's type, default and constraints. `bounds` and `max_length` are inclusive, and nulls pass both."""

    name: str
    type: str
    required: bool = False
    default: float | bool | None = None
    bounds: tuple[float, float] | None = None
    max_length: int | None = None


_LOCATION_COLUMNS = (
    ColumnSpec("city", "string", max_length=100),
    ColumnSpec("state_full", "string", max_length=50),
)

TABLE_SPECS: dict[str, tuple[ColumnSpec, ...]] = {
    "dim_date": (
        ColumnSpec("date_key", "bigint"),
        ColumnSpec("sale_date", "date"),
        ColumnSpec("year", "smallint"),
        ColumnSpec("quarter", "tinyint", bounds=(1, 4)),
        ColumnSpec("month", "tinyint", bounds=(1, 12)),
        ColumnSpec("month_name", "string"),
        ColumnSpec("week", "tinyint"),
        ColumnSpec("day_of_week", "string"),
        ColumnSpec("is_weekend", "boolean", default=False),
    ),
    "dim_customers": (
        ColumnSpec("customer_key", "bigint"),
        ColumnSpec("customer_ref", "string", required=True, max_length=20),
        ColumnSpec("customer_hash", "string"),
        *_LOCATION_COLUMNS,
    ),
    "dim_products": (
        ColumnSpec("product_key", "bigint"),
        ColumnSpec("product_sku", "string", required=True, max_length=20),
    ),
    "dim_stores": (
        ColumnSpec("store_key", "bigint"),
        ColumnSpec("store_code", "string", required=True, max_length=10),
        *_LOCATION_COLUMNS,
    ),
    "dim_logistics": (
        ColumnSpec("logistics_key", "bigint"),
        ColumnSpec("shipping_id", "string", required=True, max_length=15),
        # Wider than in the fact table: a shipment must load even if its first sale is rejected.
        ColumnSpec("processing_time_days", "int"),
        ColumnSpec("channel", "string", max_length=20),
        ColumnSpec("is_delayed", "boolean", default=False),
    ),
    "fact_sales": (
        ColumnSpec("transaction_id", "string", required=True, max_length=15),
        ColumnSpec("date_key", "bigint", required=True),
        ColumnSpec("customer_key", "bigint"),
        ColumnSpec("product_key", "bigint"),
        ColumnSpec("store_key", "bigint"),
        ColumnSpec("logistics_key", "bigint"),
        ColumnSpec("quantity", "smallint", required=True),
        ColumnSpec("unit_price_eur", "decimal(10,2)", required=True),
        ColumnSpec("net_price_eur", "decimal(10,2)"),
        ColumnSpec("net_total_calc", "decimal(12,2)"),
        ColumnSpec("vat_amount", "decimal(10,2)"),
        ColumnSpec("gross_total_calc", "decimal(12,2)"),
        ColumnSpec("revenue_eur", "decimal(12,2)"),
        ColumnSpec("discount_rate", "decimal(5,4)", default=0.0, bounds=(0.0, 0.2)),
        ColumnSpec("tax_rate_mwst", "decimal(4,4)", default=STANDARD_VAT),
        ColumnSpec("processing_time_days", "tinyint"),
        ColumnSpec("return_status", "tinyint", default=0, bounds=(0, 1)),
        ColumnSpec("customer_feedback", "tinyint", bounds=(1, 5)),
        ColumnSpec("is_wholesale", "boolean", default=False),
        ColumnSpec("payment_method", "string", max_length=20),
        ColumnSpec("lead_source", "string", max_length=20),
        ColumnSpec("channel", "string", max_length=20),
        ColumnSpec("postal_code_clean", "string", max_length=5),
        ColumnSpec("customer_hash", "string"),
    ),
}

PRIMARY_KEYS = {
    "fact_sales": "transaction_id",
    **{name: keys.surrogate for name, keys in DIMENSIONS.items()},
}
