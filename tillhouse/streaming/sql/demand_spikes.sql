-- uses: daily_demand
SELECT product_sku, sale_date AS last_sale_date, units_sold, ma_7d, ma_30d, oos_risk
FROM daily_demand
WHERE product_sku IS NOT NULL
QUALIFY sale_date = max(sale_date) OVER (PARTITION BY product_sku)
