-- uses: silver_sales
-- Units, moving averages and spike flags per SKU and selling day.
WITH daily AS (
    SELECT product_sku, sale_date, coalesce(sum(CAST(quantity AS DECIMAL(18, 8))), 0) AS units
    FROM silver_sales
    GROUP BY ALL
), windows AS (
    SELECT
        *,
        sum(units) OVER short AS short_sum, count(*) OVER short AS short_days,
        sum(units) OVER long AS long_sum, count(*) OVER long AS long_days
    FROM daily
    WINDOW short AS (PARTITION BY product_sku ORDER BY sale_date ROWS 6 PRECEDING),
        long AS (PARTITION BY product_sku ORDER BY sale_date ROWS 29 PRECEDING)
)
SELECT
    product_sku,
    sale_date,
    units::DOUBLE AS units_sold,
    short_sum::DOUBLE / short_days AS ma_7d,
    long_sum::DOUBLE / long_days AS ma_30d,
    10 * short_sum * long_days > 13 * long_sum * short_days AS oos_risk,
    short_sum * long_days > 2 * long_sum * short_days AS critical
FROM windows
