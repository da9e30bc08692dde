-- uses: fact_sales
SELECT
    *,
    total_revenue AS clv_eur,
    18.5::DOUBLE AS cac_eur,
    CASE WHEN total_revenue >= median(total_revenue) OVER () THEN 'Star' ELSE 'Optimize' END AS quadrant
FROM (
    SELECT
        customer_key,
        coalesce(sum(revenue_eur::DECIMAL(24, 2)), 0)::DOUBLE AS total_revenue,
        count(transaction_id) AS order_count,
        avg(revenue_eur) AS avg_order,
        avg(customer_feedback) AS feedback
    FROM fact_sales
    GROUP BY customer_key
)
