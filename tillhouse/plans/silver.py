"""Silver layer: deduplicate and clean raw sales to produce one validated row per transaction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import round_to_cents
from tillhouse.functions.parsing import number, parse_boolean, parse_date, parse_integer
from tillhouse.functions.pseudonyms import pseudonymise
from tillhouse.operators.numbering import ordinal_encode
from tillhouse.operators.picking import get_column_modes, max_row_per_key, value_counts
from tillhouse.operators.sieves import split_candidate_duplicates
from tillhouse.sources.schemas import SOURCE_COLUMNS
from tillhouse.sources.storage import materialise

# Business rules: active discount codes, German VAT rate, valid postal code range and state abbreviations.
DISCOUNT_RATES = {"BLACKFRIDAY": 0.20, "SUMMER10": 0.10, "WELCOME5": 0.05}
STANDARD_VAT = 0.19
POSTAL_CODE_RANGE = (1000, 99999)
INVALID_POSTAL_CODE = "INVALID"
STATE_NAMES = {"NRW": "Nordrhein-Westfalen"}
REDACTED_NOTE = "[REDACTED-GDPR]"
BASE_CURRENCY = "EUR"

IMPUTED_COLUMNS = ("channel", "payment_method", "lead_source")

# Sort columns for ranking a transaction's versions, in priority order. `internal_note` would be the last
# tie-breaker and is always discarded, so it cannot affect the result and is not read.
VERSION_COLUMNS = [
    name
    for name in SOURCE_COLUMNS["sales_master"]
    if name not in ("transaction_id", "internal_note")
]
_UNDATED = "sale_date IS NULL AS undated"

SALE_COLUMNS = (
    "transaction_id",
    "sale_date",
    "customer_ref",
    "product_sku",
    "store_code",
    "shipping_id",
    "quantity",
    "unit_price_eur",
    "discount_code",
    "discount_rate",
    "net_price_eur",
    "net_total_calc",
    "vat_amount",
    "revenue_eur",
    "channel",
    "payment_method",
    "lead_source",
    "return_status",
    "is_wholesale",
    "postal_code_clean",
    "city",
    "state_full",
    "customer_feedback",
    "processing_time_days",
)
PSEUDONYMISED_COLUMNS = ("customer_hash", "regional_manager_id", "internal_note_gdpr")
BOOKKEEPING_COLUMNS = (
    "tax_rate_mwst",
    "gross_total_calc",
    "currency_normalised",
    "fx_rate_applied",
    "discount_rejected",
)


def clean_sales(raw_sales: DataFrame, *, prefer_valid_dates: bool = False) -> DataFrame:
    """Build the silver table from raw sales.

    By default a version with an invalid date outranks a valid one, which drops the whole transaction.
    With `prefer_valid_dates`, versions without a valid date are filtered out before deduplication.
    """
    if prefer_valid_dates:
        raw_sales = raw_sales.filter(parse_date("sale_date").isNotNull())
    return _impute_and_pseudonymise(
        _validate(get_latest_versions(raw_sales, store_winners=True))
    )


def version_sort_key() -> Column:
    """Return a struct sort key for raw rows whose maximum is the version that `get_latest_versions` keeps."""
    return F.expr(f"struct({_UNDATED}, {', '.join(VERSION_COLUMNS)})")


def get_latest_versions(
    raw_sales: DataFrame, *, store_winners: bool = False
) -> DataFrame:
    """Return the highest-ranked version of each transaction, unparsed. All null ids count as one transaction.

    Dates are compared as strings, with nulls ranked highest. Most transactions have a single version and skip the
    sort and shuffle. With `store_winners`, the rest are materialised after deduplication so that repeated reads do
    not recompute the ranking.
    """
    candidates, unique_sales = split_candidate_duplicates(
        raw_sales.selectExpr("transaction_id", *VERSION_COLUMNS), ["transaction_id"]
    )
    top_ranked = max_row_per_key(
        candidates.selectExpr("*", _UNDATED),
        ["transaction_id"],
        ["undated", *VERSION_COLUMNS],
    )
    deduplicated = top_ranked.drop("undated")
    return unique_sales.unionByName(
        materialise(deduplicated, "winners") if store_winners else deduplicated
    )


def standardise(versions: DataFrame) -> DataFrame:
    """Parse, validate and price each version independently, dropping rows without a valid date."""
    return with_prices(_validate(versions))


def with_prices(sales: DataFrame) -> DataFrame:
    """Recompute net amounts, VAT and revenue from the unit price; the point-of-sale VAT rate is not trusted."""
    return (
        sales.withColumn(
            "net_price_eur", F.col("unit_price_eur") * (1 - F.col("discount_rate"))
        )
        .withColumn(
            "net_total_calc", round_to_cents(F.col("net_price_eur") * F.col("quantity"))
        )
        .withColumn(
            "vat_amount", round_to_cents(F.col("net_total_calc") * STANDARD_VAT)
        )
        .withColumn(
            "revenue_eur", round_to_cents(F.col("net_total_calc") + F.col("vat_amount"))
        )
    )


def discount_rejected() -> Column:
    """Return whether a raw row has a discount code that is not active. Never null."""
    return F.expr(
        f"coalesce(discount_code NOT IN ({', '.join(map(repr, DISCOUNT_RATES))}), false)"
    )


def is_postal_code_invalid() -> Column:
    """Return whether a raw row's postal code is missing or invalid. Never null."""
    return ~F.coalesce(parse_integer("postal_code"), F.lit(0)).between(
        *POSTAL_CODE_RANGE
    )


def with_bookkeeping(sales: DataFrame) -> DataFrame:
    """Conform priced sales to the silver schema. Sales from a ledger get a null `regional_manager_id`."""
    enriched = sales.withColumns(
        {
            "customer_hash": pseudonymise(sales.sparkSession, "customer_ref"),
            "internal_note_gdpr": F.lit(REDACTED_NOTE),
            "tax_rate_mwst": F.lit(STANDARD_VAT),
            "gross_total_calc": F.col("revenue_eur"),
            "currency_normalised": F.lit(BASE_CURRENCY),
            "fx_rate_applied": F.lit(1.0),
        }
    )
    if "regional_manager_id" not in sales.columns:
        enriched = enriched.withColumn("regional_manager_id", F.lit(None).cast("int"))
    return enriched.selectExpr(
        *SALE_COLUMNS, *PSEUDONYMISED_COLUMNS, *BOOKKEEPING_COLUMNS
    )


def _validate(versions: DataFrame) -> DataFrame:
    with_valid_dates = versions.withColumn("sale_date", parse_date("sale_date")).filter(
        "sale_date IS NOT NULL"
    )
    parsed = with_valid_dates.withColumns(
        {
            "quantity": number("quantity"),
            "unit_price_eur": number("unit_price_eur"),
            "discount_rejected": discount_rejected(),
            "discount_code": F.when(~discount_rejected(), F.col("discount_code")),
            "discount_rate": _map_values(
                "discount_code", DISCOUNT_RATES, otherwise="0D"
            ),
            "return_status": F.coalesce(parse_integer("return_status"), F.lit(0)),
            "is_wholesale": parse_boolean("is_wholesale"),
            "postal_code": parse_integer("postal_code"),
            "state_full": _map_values(
                "state_name", STATE_NAMES, otherwise="state_name"
            ),
        }
    )
    postal_code = F.col("postal_code")
    padded_code = F.when(
        postal_code.between(*POSTAL_CODE_RANGE),
        F.lpad(postal_code.cast("string"), 5, "0"),
    )
    validated = parsed.withColumn(
        "postal_code_clean", F.coalesce(padded_code, F.lit(INVALID_POSTAL_CODE))
    )
    return validated.drop("received_at", "postal_code", "state_name", "tax_rate_mwst")


def _impute_and_pseudonymise(sales: DataFrame) -> DataFrame:
    """Impute nulls and encode managers, both of which need the full dataset, and remove personal text.

    A missing channel, payment method or lead source is imputed with the column's mode. A single scan of a few columns
    counts those values and lists the managers, which is cheaper than materialising the sales.
    """
    counts = materialise(
        value_counts(sales, [*IMPUTED_COLUMNS, "regional_manager"]), "value-counts"
    )
    is_manager = F.col("name") == "regional_manager"
    imputed = sales.fillna(get_column_modes(counts.filter(~is_manager)))
    managers = counts.filter(is_manager).select("value")
    encoded = ordinal_encode(
        imputed, "regional_manager", "regional_manager_id", "transaction_id", managers
    )
    return with_bookkeeping(with_prices(encoded))


def _map_values(
    column: str, mapping: Mapping[str, str | float], otherwise: str
) -> Column:
    when_clauses = " ".join(
        f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items()
    )
    return F.expr(f"CASE {column} {when_clauses} ELSE {otherwise} END")
