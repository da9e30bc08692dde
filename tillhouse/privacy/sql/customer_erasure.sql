-- uses: silver_sales, loaded_crm_customers
SELECT
    transaction_id,
    erased,
    CASE WHEN NOT erased THEN customer_ref END AS customer_ref,
    CASE WHEN NOT erased THEN city END AS city,
    CASE WHEN NOT erased THEN postal_code_clean END AS postal_code_clean,
    sale_date,
    state_full,
    revenue_eur
FROM (
    SELECT *, EXISTS (
        FROM loaded_crm_customers c WHERE c.erasure_requested AND c.customer_ref = s.customer_ref
    ) AS erased
    FROM silver_sales s
)
