-- uses: sales_by_customer_state
SELECT *, CASE WHEN clv_eur >= median(clv_eur) OVER () THEN 'High-CLV' ELSE 'Low-CLV' END AS clv_segment
FROM (
    SELECT
        customer_key,
        count(transaction_id) AS order_count,
        sum(revenue)::DOUBLE AS clv_eur,
        avg(revenue) AS avg_order_eur,
        avg(customer_feedback) AS avg_feedback,
        sum(return_status)::BIGINT AS total_returns
    FROM sales_by_customer_state
    GROUP BY customer_key
)
