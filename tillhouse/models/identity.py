"""Customer identity resolution, so that lifetime value is not split across duplicate accounts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import as_eur, exact_sum
from tillhouse.functions.parsing import WHITE_SPACE
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.sources.storage import materialise


def resolve_identities(sales: DataFrame, crm: DataFrame) -> DataFrame:
    """Map each account to the minimum `customer_ref` in its group, with the group's size and total revenue."""
    account_sources = [
        sales.select("customer_ref", "revenue_eur"),
        crm.select(
            F.explode(F.array("customer_ref", "merged_into")).alias("customer_ref")
        ),
    ]
    account_revenue = (
        union_all(account_sources)
        .filter("customer_ref IS NOT NULL")
        .groupBy("customer_ref")
        .agg(exact_sum("revenue_eur").alias("revenue"))
    )
    components = find_connected_components(build_account_edges(crm)).toDF(
        "customer_ref", "root"
    )
    accounts = materialise(
        account_revenue.join(components, "customer_ref", "left").withColumn(
            "master_ref", F.coalesce("root", "customer_ref")
        ),
        "accounts",
    )
    group_totals = accounts.groupBy("master_ref").agg(
        F.count("*").alias("group_size"),
        as_eur(F.sum("revenue")).alias("group_clv_eur"),
    )
    members = accounts.select("customer_ref", "master_ref")
    return join_lookups(
        members, Lookup(group_totals, "master_ref"), spread_by="customer_ref"
    )


def build_account_edges(crm: DataFrame) -> DataFrame:
    """Build edges between accounts linked by a merge or a shared email address in any CRM record version.

    Accounts that share an address are linked to their minimum `customer_ref` rather than pairwise, so the edge
    count grows linearly with the number of accounts per address.
    """
    accounts = crm.filter("customer_ref IS NOT NULL")
    merge_edges = accounts.filter("merged_into IS NOT NULL").selectExpr(
        "customer_ref", "merged_into AS linked"
    )
    normalised_email = F.translate(
        F.btrim("email", F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase
    )
    account_emails = (
        accounts.filter("contains(email, '@')")
        .select("customer_ref", normalised_email.alias("address"))
        .distinct()
    )
    min_ref_by_email = account_emails.groupBy("address").agg(
        F.min("customer_ref").alias("linked")
    )
    email_edges = join_lookups(
        account_emails, Lookup(min_ref_by_email, "address"), spread_by="customer_ref"
    )
    return union_all([merge_edges, email_edges.drop("address")])
