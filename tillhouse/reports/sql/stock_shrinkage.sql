-- uses: silver_sales, loaded_stock_levels
WITH periods AS (
    SELECT
        product_sku,
        count_date,
        lag(count_date) OVER earlier AS previous_date,
        lag(min(stock_on_hand)) OVER earlier AS opening_units,
        min(stock_on_hand) AS closing_units
    FROM loaded_stock_levels
    WHERE product_sku IS NOT NULL AND count_date IS NOT NULL AND stock_on_hand IS NOT NULL
    GROUP BY product_sku, count_date
    WINDOW earlier AS (PARTITION BY product_sku ORDER BY count_date)
), moved AS (
    SELECT
        *,
        (
            SELECT coalesce(sum(received_qty), 0)::BIGINT FROM (SELECT DISTINCT * FROM goods_receipts) r
            WHERE r.product_sku = periods.product_sku AND received_on > previous_date AND received_on <= count_date
        ) AS received_units,
        (
            SELECT coalesce(sum(quantity), 0) FROM silver_sales s
            WHERE s.product_sku = periods.product_sku AND sale_date > previous_date AND sale_date <= count_date
        ) AS sold_units
    FROM periods
    WHERE previous_date IS NOT NULL
)
SELECT *, opening_units + received_units - sold_units - closing_units AS missing_units FROM moved
