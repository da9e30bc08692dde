-- uses: sales_by_customer_state
WITH sales AS (
    FROM sales_by_customer_state WHERE customer_ref IS NOT NULL AND state_full IS NOT NULL
), lines AS (
    SELECT state_full, state_customers, unnest((SELECT list(DISTINCT lead_source) FROM sales)) AS lead_source
    FROM (SELECT state_full, count(DISTINCT customer_ref) AS state_customers FROM sales GROUP BY state_full)
), shares AS (
    SELECT l.lead_source, l.state_full, l.state_customers, count(DISTINCT s.customer_ref) AS reached_customers
    FROM lines l
    LEFT JOIN sales s ON s.state_full = l.state_full AND s.lead_source IS NOT DISTINCT FROM l.lead_source
    GROUP BY ALL
)
SELECT
    *,
    reached_customers / state_customers AS penetration,
    rank() OVER (PARTITION BY lead_source ORDER BY reached_customers / state_customers)::INTEGER AS weakness_rank
FROM shares
