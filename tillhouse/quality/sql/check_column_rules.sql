-- uses: fact_sales
WITH checked(table_name, row_count, rules) AS (
    SELECT 'fact_sales', count(*), [
        ('transaction_id', 'not_null', count(*) - count(transaction_id)),
        ('date_key', 'not_null', count(*) - count(date_key)),
        ('quantity', 'not_null', count(*) - count(quantity)),
        ('unit_price_eur', 'not_null', count(*) - count(unit_price_eur)),
        ('customer_feedback', 'range', count(*) FILTER (customer_feedback < 1 OR customer_feedback > 5)),
        ('return_status', 'range', count(*) FILTER (return_status NOT IN (0, 1))),
        ('discount_rate', 'range', count(*) FILTER (discount_rate < 0 OR discount_rate > 0.2)),
        ('transaction_id', 'length', count(*) FILTER (length(transaction_id) > 15)),
        ('payment_method', 'length', count(*) FILTER (length(payment_method) > 20)),
        ('lead_source', 'length', count(*) FILTER (length(lead_source) > 20)),
        ('channel', 'length', count(*) FILTER (length(channel) > 20)),
        ('postal_code_clean', 'length', count(*) FILTER (length(postal_code_clean) > 5))
    ] FROM fact_sales
    UNION ALL SELECT 'dim_customers', count(*), [
        ('customer_ref', 'not_null', count(*) - count(customer_ref)),
        ('customer_ref', 'length', count(*) FILTER (length(customer_ref) > 20)),
        ('city', 'length', count(*) FILTER (length(city) > 100)),
        ('state_full', 'length', count(*) FILTER (length(state_full) > 50))
    ] FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*), [
        ('product_sku', 'not_null', count(*) - count(product_sku)),
        ('product_sku', 'length', count(*) FILTER (length(product_sku) > 20))
    ] FROM dim_products
    UNION ALL SELECT 'dim_stores', count(*), [
        ('store_code', 'not_null', count(*) - count(store_code)),
        ('store_code', 'length', count(*) FILTER (length(store_code) > 10)),
        ('city', 'length', count(*) FILTER (length(city) > 100)),
        ('state_full', 'length', count(*) FILTER (length(state_full) > 50))
    ] FROM dim_stores
    UNION ALL SELECT 'dim_logistics', count(*), [
        ('shipping_id', 'not_null', count(*) - count(shipping_id)),
        ('shipping_id', 'length', count(*) FILTER (length(shipping_id) > 15)),
        ('channel', 'length', count(*) FILTER (length(channel) > 20))
    ] FROM dim_logistics
    UNION ALL SELECT 'dim_date', count(*), [
        ('quarter', 'range', count(*) FILTER (quarter < 1 OR quarter > 4)),
        ('month', 'range', count(*) FILTER (month < 1 OR month > 12))
    ] FROM dim_date
)
SELECT table_name, rule[1] AS column_name, rule[2] AS rule_name, row_count, rule[3] AS violations
FROM (SELECT table_name, row_count, unnest(rules) AS rule FROM checked)
