"""Master data checks against the sales: key coverage and attribute noise screening."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import as_eur, exact_sum
from tillhouse.operators.frames import create_label_df, union_all
from tillhouse.sources.storage import materialise

MASTER_KEYS = {
    "crm_customers": "customer_ref",
    "product_catalog": "product_sku",
    "store_metadata": "store_code",
    "logistics_transport": "shipping_id",
}

UNEXPLAINED_ATTRIBUTES = {
    "product_catalog": ["attr_1", "attr_2", "attr_3", "attr_4"],
    "crm_customers": ["attr_1", "attr_2"],
}
SCREENED_MEASURES = ["unit_price_eur", "quantity", "revenue_eur"]

# An attribute is classified as noise if its ratio of explained to unexplained variance is below this threshold.
MIN_SIGNAL_TO_NOISE = 0.01


def compute_key_coverage(
    sales: DataFrame, masters: Mapping[str, DataFrame]
) -> DataFrame:
    """For each master table, count the sales keys it is missing (with their orders and revenue) and its unused keys."""
    stack_args = ", ".join(f"'{name}', {key}" for name, key in MASTER_KEYS.items())
    sales_keys = sales.selectExpr(
        f"stack({len(MASTER_KEYS)}, {stack_args}) AS (source_table, key)",
        "revenue_eur",
        "true AS sold",
    )
    master_key_dfs = (
        masters[name]
        .filter(f"{key} IS NOT NULL")
        .selectExpr(f"'{name}' AS source_table", f"{key} AS key")
        for name, key in MASTER_KEYS.items()
    )
    key_stats = (
        union_all([sales_keys, *master_key_dfs])
        .groupBy("source_table", "key")
        .agg(
            F.count("sold").alias("orders"),
            exact_sum("revenue_eur").alias("revenue"),
            F.expr("key IS NOT NULL AND count(sold) = count(*) AS unregistered"),
        )
    )
    coverage = key_stats.groupBy("source_table").agg(
        F.expr("count_if(key IS NOT NULL AND orders > 0) AS sold_keys"),
        F.expr("count_if(unregistered) AS unregistered_keys"),
        F.expr("sum(orders) FILTER (WHERE unregistered) AS unregistered_orders"),
        as_eur(F.expr("sum(revenue) FILTER (WHERE unregistered)")).alias(
            "unregistered_revenue_eur"
        ),
        F.expr("count_if(orders = 0) AS unused_keys"),
        F.expr("sum(orders) FILTER (WHERE key IS NULL) AS keyless_orders"),
    )
    return (
        create_label_df(sales.sparkSession, source_table=MASTER_KEYS)
        .join(coverage, "source_table", "left")
        .fillna(0)
    )


def screen_attribute_noise(
    sales: DataFrame, masters: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute R-squared for each pair of undocumented attribute and sales measure, and flag the noise.

    All sales of a key share its attribute value, so the row-level correlation can be derived from per-key counts,
    means and variances. Values are centred on means from a first pass for numerical stability with large offsets.
    """
    group_cols = ["source_table", "attribute", "measure"]
    key_stats = materialise(
        union_all(
            _build_attribute_measure_pairs(sales, masters[name], name)
            for name in UNEXPLAINED_ATTRIBUTES
        ),
        "keys",
    )
    means = key_stats.groupBy(*group_cols).agg(
        F.expr("sum(n * x) / sum(n) AS all_x"), F.expr("sum(n * y) / sum(n) AS all_y")
    )
    # Safe to broadcast: `means` has one row for each of a small, fixed set of attribute-measure pairs.
    sums = (
        key_stats.join(F.broadcast(means), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n) AS pairs"),
            F.expr("min(x) < max(x) AND min(low_y) < max(high_y) AS varies"),
            F.expr("sum(n * (x - all_x) * (y - all_y)) AS xy"),
            F.expr("sum(n * pow(x - all_x, 2)) AS xx"),
            F.expr("sum(n * (pow(y - all_y, 2) + variance_y)) AS yy"),
        )
    )
    pair_rows = [
        (name, attribute, measure)
        for name, attributes in UNEXPLAINED_ATTRIBUTES.items()
        for attribute in attributes
        for measure in SCREENED_MEASURES
    ]
    all_pairs = create_label_df(
        sales.sparkSession,
        **dict(zip(group_cols, zip(*pair_rows, strict=True), strict=True)),
    )
    scores = all_pairs.join(sums, group_cols, "left").selectExpr(
        *group_cols,
        "coalesce(pairs, 0) AS pair_count",
        "if(varies, try_divide(xy * xy, xx * yy), NULL) AS r_squared",
    )
    is_noise = F.col("r_squared") < MIN_SIGNAL_TO_NOISE / (1 + MIN_SIGNAL_TO_NOISE)
    return scores.withColumn("is_noise", F.coalesce(is_noise, F.lit(True)))


def _build_attribute_measure_pairs(
    sales: DataFrame, master: DataFrame, table_name: str
) -> DataFrame:
    """Return one row per key, attribute and measure, with the attribute value `x` and statistics of the measure `y`."""
    join_key = MASTER_KEYS[table_name]
    attributes = (
        master.unpivot(
            join_key, UNEXPLAINED_ATTRIBUTES[table_name], "attribute", "value"
        )
        .dropna()
        .groupBy(join_key, "attribute")
        .agg(F.expr("avg(DISTINCT value) AS x"))
    )
    measures = (
        sales.unpivot(join_key, SCREENED_MEASURES, "measure", "value")
        .dropna()
        .groupBy(join_key, "measure")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(value) AS y"),
            F.expr("var_pop(value) AS variance_y"),
            F.expr("min(value) AS low_y"),
            F.expr("max(value) AS high_y"),
        )
    )
    return (
        attributes.join(measures, join_key)
        .drop(join_key)
        .withColumn("source_table", F.lit(table_name))
    )
