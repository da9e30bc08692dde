-- uses: silver_sales
SELECT *, orders / (SELECT count(*) FROM silver_sales) AS order_share
FROM (
    SELECT 'processing_time_days' AS measure, processing_time_days AS measure_value, count(*) AS orders
    FROM silver_sales GROUP BY 2
    UNION ALL
    SELECT 'customer_feedback', customer_feedback, count(*) FROM silver_sales GROUP BY 2
)
