-- uses: daily_demand, dim_products, dim_date
SELECT p.product_key, d.date_key, m.units_sold, m.ma_7d, m.ma_30d, m.oos_risk
FROM daily_demand m
JOIN dim_products p ON m.product_sku IS NOT DISTINCT FROM p.product_sku
JOIN dim_date d ON m.sale_date = d.sale_date
