-- uses: silver_sales, stock_days_of_cover
WITH calendar AS (
    SELECT product_sku, DATE '2025-01-01' + unnest(range(365))::INT AS sale_date
    FROM (SELECT DISTINCT product_sku FROM silver_sales WHERE product_sku IS NOT NULL)
), demand AS (
    SELECT product_sku, avg(units) AS daily_demand, stddev_pop(units) AS demand_stddev
    FROM (
        SELECT product_sku, coalesce(sum(quantity), 0) AS units
        FROM calendar LEFT JOIN silver_sales USING (product_sku, sale_date)
        GROUP BY product_sku, sale_date
    )
    GROUP BY product_sku
), waits AS (
    SELECT product_sku, count(*) AS seen, avg(received_on - ordered_on) AS mean, stddev_pop(received_on - ordered_on) AS spread
    FROM (SELECT DISTINCT * FROM goods_receipts)
    WHERE ordered_on <= received_on AND received_on <= DATE '2025-12-31'
    GROUP BY product_sku
), quotes AS (
    SELECT product_sku, first(lead_time_days ORDER BY valid_from DESC, lead_time_days DESC) AS quoted
    FROM supplier_terms
    WHERE lead_time_days > 0 AND valid_from <= DATE '2025-12-31'
    GROUP BY product_sku
)
SELECT
    demand.*,
    coalesce(seen, 0) AS receipts,
    CASE WHEN seen >= 2 THEN mean ELSE quoted END AS lead_days,
    CASE WHEN seen >= 2 THEN spread ELSE 0 END AS lead_stddev,
    1.645 * sqrt(lead_days * demand_stddev ** 2 + demand.daily_demand ** 2 * lead_stddev ** 2) AS safety_stock,
    demand.daily_demand * lead_days + safety_stock AS reorder_point,
    stock_on_hand,
    stock_on_hand < reorder_point AS reorder_now
FROM demand
LEFT JOIN waits USING (product_sku)
LEFT JOIN quotes USING (product_sku)
LEFT JOIN stock_days_of_cover USING (product_sku)
