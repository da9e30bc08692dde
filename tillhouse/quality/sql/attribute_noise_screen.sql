-- uses: silver_sales, loaded_product_catalog, loaded_crm_customers
WITH attributes AS (
    SELECT 'product_catalog' AS source_table, attribute, product_sku AS id, avg(DISTINCT value) AS x
    FROM loaded_product_catalog UNPIVOT (value FOR attribute IN (attr_1, attr_2, attr_3, attr_4))
    GROUP BY ALL
    UNION ALL
    SELECT 'crm_customers', attribute, customer_ref, avg(DISTINCT value)
    FROM loaded_crm_customers UNPIVOT (value FOR attribute IN (attr_1, attr_2))
    GROUP BY ALL
), measures AS (
    FROM silver_sales UNPIVOT (y FOR measure IN (unit_price_eur, quantity, revenue_eur))
), pairs AS (
    SELECT source_table, attribute, measure, x, y
    FROM attributes JOIN measures ON source_table = 'product_catalog' AND id = product_sku
    UNION ALL
    SELECT source_table, attribute, measure, x, y
    FROM attributes JOIN measures ON source_table = 'crm_customers' AND id = customer_ref
), screens AS (
    SELECT *, unnest(['unit_price_eur', 'quantity', 'revenue_eur']) AS measure
    FROM (
        SELECT 'product_catalog' AS source_table, unnest(['attr_1', 'attr_2', 'attr_3', 'attr_4']) AS attribute
        UNION ALL SELECT 'crm_customers', unnest(['attr_1', 'attr_2'])
    )
)
SELECT
    source_table,
    attribute,
    measure,
    count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ^ 2 END AS r_squared,
    coalesce(r_squared < 1 / 101, true) AS is_noise
FROM screens LEFT JOIN pairs USING (source_table, attribute, measure)
GROUP BY source_table, attribute, measure
