-- uses: loaded_crm_customers, loaded_product_catalog, loaded_store_metadata, loaded_logistics_transport, fact_sales
WITH keys(table_name, column_name, cells) AS (
    SELECT 'sales_master', 'transaction_id', list(transaction_id) FROM loaded_sales_master
    UNION ALL SELECT 'crm_customers', 'customer_ref', list(customer_ref) FROM loaded_crm_customers
    UNION ALL SELECT 'product_catalog', 'product_sku', list(product_sku) FROM loaded_product_catalog
    UNION ALL SELECT 'store_metadata', 'store_code', list(store_code) FROM loaded_store_metadata
    UNION ALL SELECT 'logistics_transport', 'shipping_id', list(shipping_id) FROM loaded_logistics_transport
    UNION ALL SELECT 'fact_sales', 'transaction_id', list(transaction_id) FROM fact_sales
    UNION ALL SELECT 'dim_customers', 'customer_key', list(customer_key::VARCHAR) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'customer_ref', list(customer_ref) FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_key', list(product_key::VARCHAR) FROM dim_products
    UNION ALL SELECT 'dim_products', 'product_sku', list(product_sku) FROM dim_products
    UNION ALL SELECT 'dim_stores', 'store_key', list(store_key::VARCHAR) FROM dim_stores
    UNION ALL SELECT 'dim_stores', 'store_code', list(store_code) FROM dim_stores
    UNION ALL SELECT 'dim_date', 'date_key', list(date_key::VARCHAR) FROM dim_date
    UNION ALL SELECT 'dim_date', 'sale_date', list(sale_date::VARCHAR) FROM dim_date
    UNION ALL SELECT 'dim_logistics', 'logistics_key', list(logistics_key::VARCHAR) FROM dim_logistics
    UNION ALL SELECT 'dim_logistics', 'shipping_id', list(shipping_id) FROM dim_logistics
), counted AS (
    SELECT table_name, column_name, cell, count(*) AS copies
    FROM (SELECT table_name, column_name, unnest(cells) AS cell FROM keys)
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
    count(cell) FILTER (copies > 1) AS repeated_values,
    (row_count - null_rows - count(cell))::BIGINT AS surplus_rows,
    row_count = count(cell) AS passed
FROM (SELECT table_name, column_name FROM keys)
LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
