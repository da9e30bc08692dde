"""The star schema: five dimensions with dense surrogate keys, and the sales fact table.

A null natural key is a regular dimension member, so every sale has all five foreign keys. Surrogate keys
are assigned in order of each member's first sale, which makes them deterministic across runs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_attributes
from tillhouse.functions.pseudonyms import pseudonymise
from tillhouse.operators.joins import Lookup, join_null_safe, join_lookups
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.operators.picking import min_row_per_key
from tillhouse.operators.sieves import split_candidate_duplicates
from tillhouse.plans.silver import STANDARD_VAT, with_prices
from tillhouse.sources.storage import materialise

# A shipment is delayed if processing takes at least this many days.
DELAY_DAYS = 9

FIRST_SALE_ORDER = ("sale_date", "transaction_id")

FACT_COLUMNS = (
    "transaction_id",
    "date_key",
    "customer_key",
    "product_key",
    "store_key",
    "logistics_key",
    "quantity",
    "unit_price_eur",
    "net_price_eur",
    "net_total_calc",
    "vat_amount",
    "gross_total_calc",
    "revenue_eur",
    "discount_rate",
    "tax_rate_mwst",
    "return_status",
    "is_wholesale",
    "customer_feedback",
    "payment_method",
    "lead_source",
    "channel",
    "postal_code_clean",
    "processing_time_days",
    "customer_hash",
)

# The fact table is partitioned by this extra column to enable partition pruning for the dashboard's year filter.
FACT_PARTITION = "sale_year"

_AMOUNT_COLUMNS = (
    "net_price_eur",
    "net_total_calc",
    "vat_amount",
    "revenue_eur",
    "gross_total_calc",
    "tax_rate_mwst",
)

# Low-cardinality columns. Up to `_CODED_TRAITS` value combinations are dictionary-encoded to reduce shuffle size.
_ATTRIBUTE_COLUMNS = (
    "channel",
    "payment_method",
    "lead_source",
    "return_status",
    "is_wholesale",
    "discount_rate",
    FACT_PARTITION,
)
_CODED_TRAITS = 2**16


class DimensionKeys(NamedTuple):
    """The surrogate and natural key columns of a dimension."""

    surrogate: str
    natural: str


DIMENSIONS = {
    "dim_date": DimensionKeys("date_key", "sale_date"),
    "dim_customers": DimensionKeys("customer_key", "customer_ref"),
    "dim_products": DimensionKeys("product_key", "product_sku"),
    "dim_stores": DimensionKeys("store_key", "store_code"),
    "dim_logistics": DimensionKeys("logistics_key", "shipping_id"),
}
STAR_TABLES = ("fact_sales", *DIMENSIONS)

# Dimension attributes populated from each member's first sale.
FIRST_SALE_ATTRIBUTES = {
    "dim_customers": ("customer_hash", "city", "state_full"),
    "dim_products": (),
    "dim_stores": ("city", "state_full"),
    "dim_logistics": ("processing_time_days", "channel"),
}


def get_first_sales(sales: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Return the date, id and `attributes` of the first sale for each value of `key`.

    Unlike other dimension members, most shipments have a single sale, so those rows skip the sort and shuffle.
    """
    order_by = [*FIRST_SALE_ORDER, *attributes]
    if key != DIMENSIONS["dim_logistics"].natural:
        return min_row_per_key(sales, [key], order_by)
    candidates, unique_sales = split_candidate_duplicates(
        sales.select(key, *order_by), [key]
    )
    return unique_sales.unionByName(min_row_per_key(candidates, [key], order_by))


def is_delayed() -> Column:
    """Return whether the processing time is at least `DELAY_DAYS`; false if it is null."""
    return F.coalesce(F.col("processing_time_days") >= DELAY_DAYS, F.lit(False))


def build_dimension(
    name: str, sales: DataFrame, known: DataFrame | None = None, first_key: int = 1
) -> DataFrame:
    """Build one of the `DIMENSIONS` from `sales`, excluding members already in `known`.

    The date dimension includes calendar attributes, and the logistics dimension a delay flag.
    """
    surrogate_key, natural_key = DIMENSIONS[name]
    attributes = FIRST_SALE_ATTRIBUTES.get(name, ())
    if name == "dim_date":
        members = sales.select(natural_key).distinct()
        order_by = [natural_key]
        derived_columns = calendar_attributes(natural_key)
    else:
        source_attributes = (
            attribute for attribute in attributes if attribute != "customer_hash"
        )
        members = get_first_sales(sales, natural_key, *source_attributes)
        order_by = FIRST_SALE_ORDER
        derived_columns = (
            {"is_delayed": is_delayed()} if name == "dim_logistics" else {}
        )
    if known is not None:
        members = join_null_safe(
            members, known.select(natural_key), [natural_key], "left_anti"
        )
    dimension = add_row_numbers(members, order_by, surrogate_key, start=first_key)
    if "customer_hash" in attributes:
        # Hashes do not compress, so compute one per member instead of shuffling one with every sale.
        dimension = dimension.withColumn(
            "customer_hash", pseudonymise(sales.sparkSession, natural_key)
        )
    return dimension.select(surrogate_key, natural_key, *attributes).withColumns(
        derived_columns
    )


def fact_sales(
    sales: DataFrame, *extra_columns: str, **dimensions: DataFrame
) -> DataFrame:
    """Build one fact row per sale, replacing natural keys with surrogate keys from the five named dimensions."""

    def build_lookup(name: str, *attributes: str) -> Lookup:
        return Lookup(
            dimensions[name].select(*DIMENSIONS[name], *attributes),
            DIMENSIONS[name].natural,
        )

    # `customer_hash` does not compress, so join it last to keep it out of the earlier shuffles.
    lookups = [
        *map(build_lookup, ("dim_date", "dim_stores", "dim_products", "dim_logistics")),
        build_lookup("dim_customers", "customer_hash"),
    ]
    pruned_sales = _drop_derivable_amounts(
        sales.drop("customer_hash").withColumn(FACT_PARTITION, F.year("sale_date"))
    )
    if any(lookup.needs_shuffle() for lookup in lookups):
        codes = _build_attribute_codes(pruned_sales)
        joined = _decode_attributes(
            join_lookups(
                _encode_attributes(pruned_sales, codes),
                *lookups,
                spread_by="transaction_id",
            ),
            codes,
        )
    else:
        joined = join_lookups(pruned_sales, *lookups, spread_by="transaction_id")
    return _restore_amounts(joined).selectExpr(
        *FACT_COLUMNS, *extra_columns, FACT_PARTITION
    )


def _build_attribute_codes(sales: DataFrame) -> DataFrame:
    """Assign a `trait_code` to the most frequent attribute combinations, materialised to keep the codes stable."""
    most_frequent = (
        sales.groupBy(*_ATTRIBUTE_COLUMNS)
        .count()
        .orderBy(F.desc("count"))
        .limit(_CODED_TRAITS)
        .drop("count")
    )
    return F.broadcast(
        materialise(
            most_frequent.withColumn("trait_code", F.monotonically_increasing_id()),
            "traits",
        )
    )


def _encode_attributes(sales: DataFrame, codes: DataFrame) -> DataFrame:
    """Dictionary-encode attributes to reduce shuffle size. Combinations without a code are kept in `own_traits`."""
    encoded = join_null_safe(sales, codes, _ATTRIBUTE_COLUMNS, "left")
    return encoded.withColumn(
        "own_traits", F.when(F.isnull("trait_code"), F.struct(*_ATTRIBUTE_COLUMNS))
    ).drop(*_ATTRIBUTE_COLUMNS)


def _decode_attributes(sales: DataFrame, codes: DataFrame) -> DataFrame:
    decoded_columns = {
        name: F.coalesce(name, f"own_traits.{name}") for name in _ATTRIBUTE_COLUMNS
    }
    return sales.join(codes, "trait_code", "left").withColumns(decoded_columns)


def _drop_derivable_amounts(sales: DataFrame) -> DataFrame:
    """Drop amounts derivable from quantity, price and discount to reduce shuffle size; keep others in `own_amounts`."""
    amounts = F.struct(*_AMOUNT_COLUMNS)
    original = F.col("own_amounts")
    recomputed = _recompute_amounts(sales.withColumn("own_amounts", amounts))
    return recomputed.withColumn(
        "own_amounts", F.when(~original.eqNullSafe(amounts), original)
    ).drop(*_AMOUNT_COLUMNS)


def _restore_amounts(sales: DataFrame) -> DataFrame:
    amounts = {
        name: F.expr(f"if(own_amounts IS NULL, {name}, own_amounts.{name})")
        for name in _AMOUNT_COLUMNS
    }
    return _recompute_amounts(sales).withColumns(amounts)


def _recompute_amounts(sales: DataFrame) -> DataFrame:
    bookkeeping_columns = {
        "gross_total_calc": F.col("revenue_eur"),
        "tax_rate_mwst": F.lit(STANDARD_VAT),
    }
    return with_prices(sales).withColumns(bookkeeping_columns)
