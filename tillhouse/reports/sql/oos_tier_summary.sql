-- uses: oos_risk_tiers
SELECT
    risk_tier,
    tier_action,
    count(selling_days) AS skus,
    count(selling_days) / nullif((SELECT count(*) FROM oos_risk_tiers), 0) AS sku_share
FROM (VALUES ('Critical', 'Emergency reorder'), ('High', 'Scheduled reorder'), ('Normal', 'Monitor weekly'))
    tiers(risk_tier, tier_action)
LEFT JOIN oos_risk_tiers USING (risk_tier, tier_action)
GROUP BY risk_tier, tier_action
