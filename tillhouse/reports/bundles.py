"""Market basket analysis: product pairs that the same retail customers buy more often than expected by chance.

Pair generation is quadratic in basket size, so its input is pruned. Products below the minimum support are dropped
first. The largest baskets are also excluded: with a minimum support of three, every frequent pair occurs outside
the two largest baskets, so those two only add to the counts of existing candidate pairs. The remaining baskets are
paired in tiles of bounded size, and the counts are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.settings import get_shuffle_partitions
from tillhouse.sources.storage import materialise

MIN_PAIR_CUSTOMERS = 3
PRODUCTS_PER_TILE = 500


def find_bundle_pairs(
    sales: DataFrame,
    min_customers: int = MIN_PAIR_CUSTOMERS,
    tile_products: int = PRODUCTS_PER_TILE,
) -> DataFrame:
    """Return product pairs with at least `min_customers` buyers and lift above 1, with confidence in both directions.

    A customer is retail if fewer than half of their sales are wholesale, and is counted once per product.
    """
    valid_sales = sales.dropna(subset=["customer_ref", "product_sku"])
    customers = valid_sales.groupBy("customer_ref").agg(
        F.expr("2 * count_if(is_wholesale) < count(*) AS is_retail")
    )
    retail_customers = materialise(customers.filter("is_retail"), "retail")
    distinct_purchases = (
        valid_sales.select("customer_ref", "product_sku")
        .distinct()
        .join(retail_customers, "customer_ref", "left_semi")
    )
    purchases = materialise(distinct_purchases, "purchases")
    buyer_counts = purchases.groupBy("product_sku").agg(F.count("*").alias("customers"))
    buyer_counts = materialise(
        buyer_counts.filter(F.col("customers") >= min_customers), "buyers"
    )
    baskets = materialise(
        join_lookups(
            purchases, Lookup(buyer_counts, "product_sku"), spread_by="customer_ref"
        ).dropna(),
        "baskets",
    )

    basket_sizes = materialise(
        baskets.groupBy("customer_ref").agg(F.count("*").alias("products")),
        "basket-sizes",
    )
    largest_baskets = materialise(
        basket_sizes.orderBy(F.desc("products"), "customer_ref").limit(
            min_customers - 1
        ),
        "largest-baskets",
    )
    smaller_baskets_lookup = Lookup(
        basket_sizes.join(largest_baskets, "customer_ref", "left_anti"), "customer_ref"
    )
    candidate_pairs = _count_pairs(
        join_lookups(baskets, smaller_baskets_lookup, spread_by="product_sku").dropna(),
        tile_products,
    )

    large_basket_buyers = (
        baskets.join(largest_baskets, "customer_ref")
        .groupBy("product_sku")
        .agg(F.collect_list("customer_ref"))
    )
    products = materialise(
        buyer_counts.join(large_basket_buyers, "product_sku", "left").toDF(
            "sku", "customers", "large"
        ),
        "products",
    )
    product_lookups = (
        Lookup(
            products.toDF(*(f"{name}_{suffix}" for name in products.columns)),
            f"sku_{suffix}",
        )
        for suffix in "ab"
    )
    pairs = join_lookups(
        materialise(candidate_pairs, "pairs"),
        *product_lookups,
        spread_by="sku_a, sku_b",
    ).withColumn(
        "pair_customers",
        F.expr("count + coalesce(array_size(array_intersect(large_a, large_b)), 0)"),
    )
    lift_numerator = (
        F.col("pair_customers").cast("decimal(18,0)") * retail_customers.count()
    )
    lift_denominator = F.col("customers_a").cast("decimal(18,0)") * F.col("customers_b")
    return pairs.filter(
        (F.col("pair_customers") >= min_customers) & (lift_numerator > lift_denominator)
    ).select(
        "sku_a",
        "sku_b",
        "pair_customers",
        "customers_a",
        "customers_b",
        safe_divide(lift_numerator, lift_denominator).alias("lift"),
        safe_divide("pair_customers", "customers_a").alias("confidence_a"),
        safe_divide("pair_customers", "customers_b").alias("confidence_b"),
    )


def _count_pairs(baskets: DataFrame, tile_products: int) -> DataFrame:
    """Count product pairs by hashing each basket into blocks and replicating each product to one tile per block."""
    replicated = baskets.withColumn(
        "blocks", F.ceil(F.col("products") / tile_products)
    ).selectExpr(
        "*",
        "pmod(xxhash64(product_sku), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tile_keys = [
        F.col("customer_ref"),
        F.least("own", "other"),
        F.greatest("own", "other"),
    ]
    tiles = (
        replicated.repartition(get_shuffle_partitions(baskets.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.expr("collect_list(if(own <= other, product_sku, NULL)) AS ones"),
            F.expr("collect_list(if(own >= other, product_sku, NULL)) AS others"),
            F.expr("bool_or(own != other) AS two_blocks"),
        )
    )
    return (
        tiles.selectExpr("explode(ones) AS one", "others", "two_blocks")
        .selectExpr("one", "explode(others) AS other", "two_blocks")
        .filter("two_blocks OR one < other")
        .groupBy(
            F.least("one", "other").alias("sku_a"),
            F.greatest("one", "other").alias("sku_b"),
        )
        .count()
    )
