-- uses: silver_sales
-- Cleaned sales with their place in time, their month and their revenue as a decimal.
SELECT
    *,
    row_number() OVER (ORDER BY sale_date, transaction_id NULLS FIRST) AS sale_no,
    CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
    CAST(revenue_eur AS DECIMAL(24, 2)) AS revenue
FROM silver_sales
