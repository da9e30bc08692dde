-- uses: ordered_sales, loaded_crm_customers
WITH RECURSIVE addresses AS (
    SELECT DISTINCT
        customer_ref,
        translate(
            trim(email, ' ' || chr(9) || chr(13) || chr(10)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS address
    FROM loaded_crm_customers
    WHERE contains(email, '@') AND customer_ref IS NOT NULL
), pairs(one, other) AS (
    SELECT customer_ref, merged_into FROM loaded_crm_customers WHERE customer_ref <> merged_into
    UNION SELECT customer_ref, min(customer_ref) OVER (PARTITION BY address) FROM addresses
), links AS (
    FROM pairs UNION SELECT other, one FROM pairs
), accounts AS (
    SELECT customer_ref FROM loaded_crm_customers
    UNION SELECT merged_into FROM loaded_crm_customers
    UNION SELECT customer_ref FROM ordered_sales
), reached(customer_ref, origin) AS (
    SELECT customer_ref, customer_ref FROM accounts WHERE customer_ref IS NOT NULL
    UNION SELECT other, origin FROM reached JOIN links ON one = customer_ref AND origin < other
)
SELECT
    customer_ref,
    master_ref,
    count(*) OVER (PARTITION BY master_ref) AS group_size,
    coalesce(sum(revenue) OVER (PARTITION BY master_ref), 0)::DOUBLE AS group_clv_eur
FROM (SELECT customer_ref, min(origin) AS master_ref FROM reached GROUP BY customer_ref)
LEFT JOIN (SELECT customer_ref, sum(revenue) AS revenue FROM ordered_sales GROUP BY customer_ref) USING (customer_ref)
