-- uses: ordered_sales, daily_demand
SELECT
    row_number() OVER (ORDER BY revenue_eur DESC, product_sku)::INTEGER AS revenue_rank,
    product_sku,
    revenue_eur,
    last_spike_date IS NOT NULL AS oos_risk,
    last_spike_date
FROM (SELECT product_sku, coalesce(sum(revenue), 0)::DOUBLE AS revenue_eur FROM ordered_sales GROUP BY 1)
JOIN (SELECT product_sku, max(sale_date) FILTER (oos_risk) AS last_spike_date FROM daily_demand GROUP BY 1)
    USING (product_sku)
QUALIFY revenue_rank <= 50
