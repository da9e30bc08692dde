-- uses: silver_sales, dim_logistics
SELECT
    s.transaction_id, s.shipping_id, s.channel, l.processing_time_days, 'PROCESSING_DELAY_P90' AS alert_type,
    s.revenue_eur
FROM silver_sales s
JOIN dim_logistics l ON s.shipping_id IS NOT DISTINCT FROM l.shipping_id
WHERE l.is_delayed
