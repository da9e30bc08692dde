-- uses: sales_by_customer_state
SELECT
    year(sale_date)::INTEGER AS year,
    month(sale_date)::INTEGER AS month,
    count(*) AS orders,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue_eur,
    avg(revenue) AS avg_order_eur,
    avg(processing_time_days) AS avg_processing_days,
    avg(return_status) AS return_rate
FROM sales_by_customer_state
WHERE state_full = 'Bayern' AND channel = 'Mobile' AND year(sale_date) = 2025
GROUP BY 1, 2
