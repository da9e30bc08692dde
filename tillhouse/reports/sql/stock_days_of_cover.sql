-- uses: silver_sales, loaded_stock_levels
SELECT *, CASE WHEN daily_demand > 0 THEN greatest(stock_on_hand, 0) / daily_demand END AS days_of_cover
FROM (
    SELECT
        product_sku,
        count_date,
        stock_on_hand,
        coalesce((
            SELECT sum(quantity) FROM silver_sales s
            WHERE s.product_sku = k.product_sku AND s.sale_date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
        ), 0) / 30 AS daily_demand
    FROM loaded_stock_levels k
    WHERE product_sku IS NOT NULL AND stock_on_hand IS NOT NULL AND count_date <= DATE '2025-12-31'
    QUALIFY row_number() OVER (PARTITION BY product_sku ORDER BY count_date DESC, stock_on_hand) = 1
)
