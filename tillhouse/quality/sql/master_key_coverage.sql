-- uses: ordered_sales, loaded_crm_customers, loaded_product_catalog, loaded_store_metadata, loaded_logistics_transport
WITH sold(source_table, id, revenue) AS (
    SELECT 'crm_customers', customer_ref, revenue FROM ordered_sales
    UNION ALL SELECT 'product_catalog', product_sku, revenue FROM ordered_sales
    UNION ALL SELECT 'store_metadata', store_code, revenue FROM ordered_sales
    UNION ALL SELECT 'logistics_transport', shipping_id, revenue FROM ordered_sales
), listed(source_table, id) AS (
    SELECT 'crm_customers', customer_ref FROM loaded_crm_customers
    UNION SELECT 'product_catalog', product_sku FROM loaded_product_catalog
    UNION SELECT 'store_metadata', store_code FROM loaded_store_metadata
    UNION SELECT 'logistics_transport', shipping_id FROM loaded_logistics_transport
), unregistered AS (
    FROM sold ANTI JOIN listed USING (source_table, id) WHERE id IS NOT NULL
), unused AS (
    FROM listed ANTI JOIN sold USING (source_table, id)
)
SELECT
    master AS source_table,
    (SELECT count(DISTINCT id) FROM sold WHERE source_table = master) AS sold_keys,
    (SELECT count(DISTINCT id) FROM unregistered WHERE source_table = master) AS unregistered_keys,
    (SELECT count(*) FROM unregistered WHERE source_table = master) AS unregistered_orders,
    coalesce((SELECT sum(revenue) FROM unregistered WHERE source_table = master), 0)::DOUBLE AS unregistered_revenue_eur,
    (SELECT count(id) FROM unused WHERE source_table = master) AS unused_keys,
    (SELECT count(*) - count(id) FROM sold WHERE source_table = master) AS keyless_orders
FROM (VALUES ('crm_customers'), ('product_catalog'), ('store_metadata'), ('logistics_transport')) masters(master)
