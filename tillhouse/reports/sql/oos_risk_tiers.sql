-- uses: daily_demand
SELECT
    product_sku,
    ['Normal', 'High', 'Critical'][worst] AS risk_tier,
    ['Monitor weekly', 'Scheduled reorder', 'Emergency reorder'][worst] AS tier_action,
    selling_days,
    spike_days
FROM (
    SELECT
        product_sku,
        max(CASE WHEN critical THEN 3 WHEN oos_risk THEN 2 ELSE 1 END) AS worst,
        count(*) AS selling_days,
        count(*) FILTER (oos_risk) AS spike_days
    FROM daily_demand
    GROUP BY product_sku
)
