-- uses: daily_demand, loaded_stock_levels
SELECT *, least(reorder_qty, ma_30d * safety_factor) AS order_qty
FROM (
    SELECT
        product_sku,
        sale_date,
        ma_30d,
        CASE WHEN critical THEN 1.5 ELSE 1.2 END::DOUBLE AS safety_factor,
        (
            SELECT reorder_qty FROM loaded_stock_levels k
            WHERE k.product_sku = d.product_sku AND k.reorder_qty > 0 AND k.count_date <= d.sale_date
            ORDER BY count_date DESC, reorder_qty DESC LIMIT 1
        ) AS reorder_qty
    FROM daily_demand d
    WHERE oos_risk AND product_sku IS NOT NULL
)
