-- uses: sales_by_customer_state
SELECT
    state_full,
    count(DISTINCT customer_key) AS unique_customers,
    count(transaction_id) AS total_orders,
    sum(revenue)::DOUBLE AS revenue_eur,
    avg(revenue) AS avg_order_eur,
    avg(customer_feedback) AS avg_feedback,
    sum(return_status)::BIGINT AS returns,
    sign(sum(return_status)) * ((abs(sum(return_status)) * 20000 + count(*)) // (2 * count(*))) / 100 AS return_rate_pct
FROM sales_by_customer_state
GROUP BY state_full
