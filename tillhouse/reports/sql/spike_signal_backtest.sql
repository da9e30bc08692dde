-- uses: daily_demand, loaded_stock_levels
WITH counts AS (
    SELECT product_sku, count_date, min(stock_on_hand) AS stock
    FROM loaded_stock_levels
    WHERE product_sku IS NOT NULL AND count_date IS NOT NULL AND stock_on_hand IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT *, lead(count_date) OVER by_day AS next_date, lead(stock) OVER by_day AS next_stock
    FROM counts
    WINDOW by_day AS (PARTITION BY product_sku ORDER BY count_date)
), tiers AS (
    SELECT
        next_stock <= 0 AS ran_out,
        CASE WHEN bool_or(critical) THEN 'Critical' WHEN bool_or(oos_risk) THEN 'High' ELSE 'Normal' END AS risk_tier
    FROM spans s
    LEFT JOIN daily_demand d ON d.product_sku = s.product_sku AND sale_date >= count_date AND sale_date < next_date
    WHERE stock > 0 AND next_date IS NOT NULL
    GROUP BY s.product_sku, count_date, next_stock
)
SELECT risk_tier, count(*) AS periods, count(*) FILTER (ran_out) AS stockouts, avg(ran_out::INTEGER) AS stockout_rate
FROM tiers
GROUP BY risk_tier
