-- uses: silver_sales
SELECT
    row_number() OVER (ORDER BY sale_date) AS date_key,
    sale_date,
    year(sale_date)::INTEGER AS year,
    quarter(sale_date)::INTEGER AS quarter,
    month(sale_date)::INTEGER AS month,
    monthname(sale_date) AS month_name,
    week(sale_date)::INTEGER AS week,
    dayname(sale_date) AS day_of_week,
    isodow(sale_date) >= 6 AS is_weekend
FROM (SELECT DISTINCT sale_date FROM silver_sales)
