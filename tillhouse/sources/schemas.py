"""Declared schemas of the raw sources. Sales fields that arrive dirty remain strings until cleaning."""

from __future__ import annotations

SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "sales_master": {
        "transaction_id": "string",
        "sale_date": "string",
        "received_at": "timestamp",
        "customer_ref": "string",
        "product_sku": "string",
        "store_code": "string",
        "shipping_id": "string",
        "quantity": "string",
        "unit_price_eur": "string",
        "discount_code": "string",
        "tax_rate_mwst": "string",
        "channel": "string",
        "payment_method": "string",
        "lead_source": "string",
        "return_status": "string",
        "is_wholesale": "string",
        "postal_code": "string",
        "city": "string",
        "state_name": "string",
        "regional_manager": "string",
        "customer_feedback": "int",
        "processing_time_days": "int",
        "internal_note": "string",
    },
    "crm_customers": {
        "customer_ref": "string",
        "updated_on": "date",
        "full_name": "string",
        "email": "string",
        "signup_date": "date",
        "merged_into": "string",
        "erasure_requested": "boolean",
        "attr_1": "int",
        "attr_2": "int",
    },
    "exchange_rates": {
        "rate_date": "date",
        "currency": "string",
        "units_per_eur": "decimal(12,6)",
    },
    "stock_levels": {
        "product_sku": "string",
        "count_date": "date",
        "stock_on_hand": "int",
        "reorder_qty": "int",
    },
    "logistics_transport": {
        "shipping_id": "string",
        "carrier": "string",
        "warehouse": "string",
        "dispatch_date": "date",
        "delivery_date": "date",
    },
    "marketing_spend": {
        "campaign_id": "bigint",
        "spend_date": "date",
        "lead_source": "string",
        "spend_eur": "decimal(12,2)",
        "impressions": "bigint",
    },
    "product_catalog": {
        "product_sku": "string",
        "product_name": "string",
        "category": "string",
        "list_price_eur": "decimal(10,2)",
        "attr_1": "int",
        "attr_2": "int",
        "attr_3": "int",
        "attr_4": "int",
    },
    "store_metadata": {
        "store_code": "string",
        "city": "string",
        "state_name": "string",
        "opened_on": "date",
        "floor_sqm": "int",
    },
    "web_traffic": {
        "hit_id": "bigint",
        "hit_at": "timestamp",
        "received_at": "timestamp",
        "visitor_id": "bigint",
        "hit_type": "string",
        "lead_source": "string",
        "channel": "string",
        "product_sku": "string",
    },
    "supplier_terms": {
        "product_sku": "string",
        "supplier_id": "bigint",
        "valid_from": "date",
        "lead_time_days": "int",
    },
    "goods_receipts": {
        "receipt_id": "bigint",
        "product_sku": "string",
        "supplier_id": "bigint",
        "ordered_on": "date",
        "received_on": "date",
        "received_qty": "int",
    },
    "partner_sales": {
        "line_id": "bigint",
        "transaction_id": "string",
        "sale_date": "date",
        "customer_token": "string",
        "product_sku": "string",
        "city": "string",
        "handled_by": "string",
        "revenue_eur": "decimal(12,2)",
        "remark": "string",
    },
}

# These sources are read only by specific jobs. The other nine make up a regular export.
SUPPLEMENTARY_SOURCES = ("supplier_terms", "goods_receipts", "partner_sales")
CORE_SOURCES = tuple(
    name for name in SOURCE_COLUMNS if name not in SUPPLEMENTARY_SOURCES
)

# No metric depends on these columns, so they are optional in exports.
UNUSED_COLUMNS = frozenset(
    {
        "tax_rate_mwst",
        "internal_note",
        "updated_on",
        "signup_date",
        "warehouse",
        "product_name",
        "list_price_eur",
        "opened_on",
        "floor_sqm",
    }
)


def get_source_schema(name: str) -> str:
    """Return a source's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SOURCE_COLUMNS[name].items()
    )


def get_content_columns(name: str) -> list[str]:
    """Return a source's columns except `received_at`. Rows that match on all of them are duplicates."""
    return [column for column in SOURCE_COLUMNS[name] if column != "received_at"]


def get_used_columns(name: str) -> list[str]:
    """Return the source columns required by at least one job."""
    return [column for column in SOURCE_COLUMNS[name] if column not in UNUSED_COLUMNS]
