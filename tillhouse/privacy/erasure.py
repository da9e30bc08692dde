"""Permanently erase customer identifiers from the published sales while preserving the amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.pseudonyms import pseudonymise
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.plans.silver import SALE_COLUMNS
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.months import MONTH_COLUMN, MonthlyTable
from tillhouse.sources.storage import get_restricted_folder

IDENTIFYING_COLUMNS = ("customer_ref", "customer_hash", "city", "postal_code_clean")
PUBLISHED_COLUMNS = (
    *SALE_COLUMNS,
    "customer_hash",
    "regional_manager_id",
    "discount_rejected",
)


def get_erasure_requests(crm: DataFrame) -> DataFrame:
    """Return customers with an erasure request in any CRM version. A later version does not withdraw the request."""
    return (
        crm.filter("erasure_requested AND customer_ref IS NOT NULL")
        .select("customer_ref")
        .distinct()
    )


class ErasableSales:
    """Cleaned sales partitioned by month under `folder`, with a suppression list of erased customers.

    The list applies past erasures to all later loads. It is stored in the restricted folder and contains only digests
    of pseudonyms, so it does not retain the erased identifiers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = MonthlyTable(spark, folder)
        self._erased = BatchTable(
            spark,
            f"{get_restricted_folder(folder)}/erased_customers",
            "customer_digest string",
        )

    def publishable(self, sales: DataFrame) -> DataFrame:
        """Select the published columns, setting `erased` and nulling the identifiers for erased customers."""
        return self._blanked(sales.selectExpr(*PUBLISHED_COLUMNS, "false AS erased"))

    def note(self, requests: DataFrame) -> None:
        """Add the requested customers to the suppression list so that data published later cannot identify them."""
        hashed_requests = requests.withColumn(
            "customer_hash", pseudonymise(requests.sparkSession, "customer_ref")
        )
        new_digests = (
            hashed_requests.select(_customer_digest())
            .distinct()
            .join(self._erased.read(), "customer_digest", "left_anti")
        )
        if not new_digests.isEmpty():
            self._erased.append(len(self._erased.batches()), new_digests)

    def erase(self, requests: DataFrame) -> None:
        """Null out the requested customers' identifiers, rewriting only the affected month partitions.

        This is idempotent because erased sales no longer match any request. An interrupted run is completed by the
        next one, regardless of the requests passed to it.
        """
        self.note(requests)
        sales = self.table.read()
        customer_months = (
            sales.select("customer_hash", MONTH_COLUMN)
            .distinct()
            .select(_customer_digest(), MONTH_COLUMN)
        )
        affected_months = (
            customer_months.join(self._erased.read(), "customer_digest", "left_semi")
            .select(MONTH_COLUMN)
            .distinct()
        )
        if months := [month for (month,) in affected_months.collect()]:
            self.table.replace_months(
                months, self._blanked(sales.filter(F.col(MONTH_COLUMN).isin(months)))
            )

    def _blanked(self, sales: DataFrame) -> DataFrame:
        if not self._erased.batches():
            return sales
        erased_lookup = Lookup(
            self._erased.read().selectExpr("customer_digest", "true AS listed"),
            "customer_digest",
        )
        flagged = join_lookups(
            sales.select("*", _customer_digest()),
            erased_lookup,
            spread_by="transaction_id",
        )
        redacted_columns = {
            name: F.expr(f"if(listed, NULL, {name})") for name in IDENTIFYING_COLUMNS
        }
        return flagged.withColumns(
            {**redacted_columns, "erased": F.expr("erased OR listed IS NOT NULL")}
        ).select(*sales.columns)


def _customer_digest() -> Column:
    return F.sha2("customer_hash", 256).alias("customer_digest")
