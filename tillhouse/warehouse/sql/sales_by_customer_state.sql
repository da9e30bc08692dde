-- uses: ordered_sales, dim_customers
-- Cleaned sales with the state of their customer in place of their own.
SELECT s.* REPLACE (c.state_full AS state_full), c.customer_key
FROM ordered_sales s
JOIN dim_customers c ON s.customer_ref IS NOT DISTINCT FROM c.customer_ref
